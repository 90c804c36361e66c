"""Expressions over semi-structured JSON values held as Spark VARIANT.

A scraped record is parsed once into ``MAP<STRING, VARIANT>`` so that every key
keeps its exact spelling (``Release date`` and ``Release Date`` are different
keys), a key holding JSON null stays distinguishable from an absent key, and a
value keeps its shape: a string ``"[1] foo"`` is never mistaken for a list.
Everything here is a built-in JVM expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_MAP_TYPE = "map<string,variant>"

# Spark type names that schema_of_variant reports for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_record(col: Column | str) -> Column:
    """Parse JSON object text into ``MAP<STRING, VARIANT>``; fail on anything else.

    The parser itself takes blank text for NULL and stops after the first value, so the
    text must also be the one element of a JSON array.
    """
    text = F.col(col) if isinstance(col, str) else col
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, text.isNull())
    parsed = F.from_json(text, RECORD_MAP_TYPE, {"mode": "FAILFAST"})
    return F.when(single, parsed).otherwise(F.raise_error(F.lit("record is not a JSON object")).cast(RECORD_MAP_TYPE))


def kind_of(v: Column, t: Column) -> Column:
    """Shape of variant ``v`` whose ``schema_of_variant`` is ``t`` (see :func:`variant_kind`)."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("list"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def variant_kind(v: Column) -> Column:
    """Shape of a variant: ``string``, ``list``, ``null``, ``number`` or ``other``.

    A SQL NULL (absent key) gives SQL NULL; a JSON null gives ``'null'``.
    """
    return kind_of(v, F.schema_of_variant(v))


def _element_text(e: Column, null_as_text: bool) -> Column:
    t = F.schema_of_variant(e)
    text = F.when(t == "STRING", F.variant_get(e, "$", "string")).otherwise(F.to_json(e))
    if null_as_text:
        return text
    return F.when(F.is_variant_null(e), F.lit(None).cast("string")).otherwise(text)


def items_of(v: Column, kind: Column, null_elements_as_text: bool = True) -> Column:
    """String items of variant ``v`` whose shape is ``kind`` (see :func:`variant_items`)."""
    as_list = F.variant_get(v, "$", "array<variant>")
    return (
        F.when(kind == "string", F.array(F.variant_get(v, "$", "string")))
        .when(kind == "list", F.transform(as_list, lambda e: _element_text(e, null_elements_as_text)))
        .when(kind == "number", F.array(F.to_json(v)))
        .otherwise(F.lit(None).cast("array<string>"))
    )


def variant_items(v: Column, null_elements_as_text: bool = True) -> Column:
    """The value as ``ARRAY<STRING>``, keeping its elements and their order.

    A string gives a one-element array; a list gives its elements, strings as they
    are and other elements as their JSON text; a number gives a one-element array
    of its JSON text; JSON null, objects, booleans and absent values give NULL.
    With ``null_elements_as_text=False`` a JSON null inside a list stays NULL.
    """
    return items_of(v, variant_kind(v), null_elements_as_text)


def string_items(v: Column) -> Column:
    """A string as a one-element array, a list as its elements; JSON null or absent is NULL.

    Used for the people and place fields of a film record, where ``'English'`` and
    ``['English']`` mean the same thing.
    """
    return variant_items(v, null_elements_as_text=False)


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(variant_kind(v) == "string", F.variant_get(v, "$", "string"))


def typed_value(v: Column) -> Column:
    """``STRUCT<shape, items, v>``: the value's shape, its string items and the raw variant.

    Computed once per value so later steps read plain fields instead of
    re-inspecting the variant.
    """
    return F.struct(variant_kind(v).alias("shape"), string_items(v).alias("items"), v.alias("v"))


def sql_string(s: str) -> str:
    """A SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Typing of one record map as a single SQL expression: the variant's schema is
# computed once per value, then shape and string items are derived from it.
_TYPED_MAP_SQL = """
transform_values(
  transform_values({m}, (k, v) -> named_struct('v', v, 't', schema_of_variant(v))),
  (k, s) -> named_struct(
    'shape', CASE WHEN is_variant_null(s.v) THEN 'null'
                  WHEN s.t = 'STRING' THEN 'string'
                  WHEN startswith(s.t, 'ARRAY') THEN 'list'
                  WHEN s.t RLIKE '{number_types}' THEN 'number'
                  ELSE 'other' END,
    'items', CASE WHEN is_variant_null(s.v) THEN CAST(NULL AS ARRAY<STRING>)
                  WHEN s.t = 'STRING' THEN array(variant_get(s.v, '$', 'string'))
                  WHEN startswith(s.t, 'ARRAY') THEN transform(
                       variant_get(s.v, '$', 'array<variant>'),
                       e -> CASE WHEN is_variant_null(e) THEN CAST(NULL AS STRING)
                                 WHEN schema_of_variant(e) = 'STRING' THEN variant_get(e, '$', 'string')
                                 ELSE to_json(e) END)
                  WHEN s.t RLIKE '{number_types}' THEN array(to_json(s.v))
                  ELSE CAST(NULL AS ARRAY<STRING>) END,
    'v', s.v))
"""


def typed_map(column_name: str) -> Column:
    """Type every value of the record map column ``column_name`` (see :func:`typed_value`).

    Built as one SQL expression, so constructing it costs a single call into
    the JVM however many branches it has.
    """
    return F.expr(_TYPED_MAP_SQL.format(m=f"`{column_name}`", number_types=_NUMBER_TYPES.replace("\\", "\\\\")))


def has_key(m: Column, key: str) -> Column:
    """True when the map holds the key, whatever its value (JSON null included)."""
    return F.map_contains_key(m, F.lit(key))
