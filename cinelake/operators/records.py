"""Operators over semi-structured records held as a map from key to typed value.

The map is ``MAP<STRING, STRUCT<shape, items, v>>`` as built by
:func:`cinelake.functions.variants.typed_map` (presence tests also work on the
raw ``MAP<STRING, VARIANT>``).

Records with differently shaped keys stay in one map column until they are
normalised, so key spelling, JSON nulls and value shapes survive. Every operator
is a narrow transformation (no shuffle) except :func:`key_inventory`, which is a
partially aggregated group-by over distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.variants import has_key, sql_string


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add (or replace) columns computed by a one-row generator.

    Catalyst pushes filters through projections by substituting the projected
    expressions, which would copy a large map-building expression into every
    later predicate and evaluate it twice. Filters are not pushed below a
    generator on its own output, so expressions placed here are evaluated once
    per row and later plans stay small.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c not in exprs]
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def filter_by_keys(
    df: DataFrame,
    record: str = "m",
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records that hold one of ``any_of``, all of ``all_of`` and none of ``none_of``.

    A key counts as present even when it holds JSON null. Keys match exactly.
    """
    m = F.col(record)
    cond = F.lit(True)
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(m, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(m, k)
    for k in none_of:
        cond = cond & ~has_key(m, k)
    return df.filter(cond)


def _sql_array(keys: Iterable[str]) -> str:
    return "array(" + ", ".join(sql_string(k) for k in keys) + ")"


def _without_keys_sql(m: str, keys: Iterable[str]) -> str:
    return f"map_filter({m}, (k, v) -> NOT array_contains({_sql_array(keys)}, k))"


def fold_keys_column(m: Column, keys: Sequence[str]) -> Column:
    """Map of the listed keys present in typed map ``m`` to their string items, NULL if none.

    A string becomes a one-element array, a list keeps its order, JSON null stays NULL.
    """
    wanted = F.array(*[F.lit(k) for k in keys])
    picked = F.map_filter(m, lambda k, v: F.array_contains(wanted, k))
    as_arrays = F.transform_values(picked, lambda k, v: v["items"])
    return F.when(F.size(picked) > 0, as_arrays)


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, record: str = "m") -> DataFrame:
    """Move ``keys`` out of the typed record map into a separate map column ``into``."""
    m = f"`{record}`"
    picked = f"map_filter({m}, (k, v) -> array_contains({_sql_array(keys)}, k))"
    folded = F.expr(f"CASE WHEN size({picked}) > 0 THEN transform_values({picked}, (k, v) -> v.items) END")
    return df.withColumns({into: folded, record: F.expr(_without_keys_sql(m, keys))})


def merge_synonym_keys(df: DataFrame, precedence: dict[str, Sequence[str]], record: str = "m") -> DataFrame:
    """Rewrite the record map so each canonical key holds its strongest synonym's value.

    ``precedence`` maps a canonical key to its source keys, strongest first (the
    canonical key itself may appear, usually last). Source keys disappear from
    the map; a canonical key is present when any of its sources was. The
    rewrite is one SQL expression, built with a single call into the JVM.
    """
    m = f"`{record}`"
    all_sources = sorted({k for ks in precedence.values() for k in ks} | set(precedence))
    entries = []
    for canon, srcs in precedence.items():
        resolve = "CASE " + " ".join(
            f"WHEN map_contains_key({m}, {sql_string(k)}) THEN {m}[{sql_string(k)}]" for k in srcs
        ) + " END"
        present = " OR ".join(f"map_contains_key({m}, {sql_string(k)})" for k in srcs)
        entries.append(f"named_struct('key', {sql_string(canon)}, 'value', {resolve}, 'present', {present})")
    resolved = (
        "map_from_entries(transform(filter(array(" + ", ".join(entries) + "), e -> e.present), "
        "e -> struct(e.key, e.value)))"
    )
    return df.withColumn(record, F.expr(f"map_concat({_without_keys_sql(m, all_sources)}, {resolved})"))


def widen_records(
    df: DataFrame,
    keys: Sequence[str],
    record: str = "m",
    keep: Sequence[str] = (),
    names: dict[str, str] | None = None,
) -> DataFrame:
    """``keep`` columns, then one ``ARRAY<STRING>`` column per key (absent or JSON null gives NULL).

    ``names`` renames key columns (for example to keep names unique when keys
    differ only by case).
    """
    names = names or {}
    cols = [F.col(f"`{c}`") for c in keep]
    cols += [F.col(record)[k]["items"].alias(names.get(k, k)) for k in keys]
    return df.select(*cols)


def explode_entries(df: DataFrame, record: str = "m", id_cols: Sequence[str] = ("ordinal",)) -> DataFrame:
    """Long form: one row per record and key, with the raw variant value."""
    return df.select(*id_cols, F.explode(F.col(record)).alias("key", "value"))


def key_inventory(df: DataFrame, record: str = "m") -> DataFrame:
    """Every distinct key with the number of records holding it and of non-null holders."""
    e = df.select(F.explode(F.map_entries(F.col(record))).alias("e"))
    return e.groupBy(F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("e.value.shape") != "null").alias("n_non_null"),
    )
