"""Infobox cleaning: scraped JSON records to one typed row per film.

Stages, each a DataFrame transform:

1. :func:`parse_records`: JSON text to ``MAP<STRING, VARIANT>`` (keys exact, JSON
   null distinct from absent, shapes kept).
2. :func:`film_records`: keep records with a director key, an ``imdb_link`` key
   and no episode count (series pages).
3. :func:`with_imdb_id` and :func:`dedupe_films`: seven-digit id from the link,
   then one record per id, the first in file order.
4. :func:`normalize_films`: fold alternate-title keys into one map and resolve
   synonym keys onto canonical keys by a fixed precedence.
5. :func:`clean_wiki`: typed columns (arrays of names, dollars, dates, minutes).

Every step is a narrow transformation except the dedupe, a partially
aggregated group-by plus a semi-join on the unique ordinal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import (
    DATE_FORMS,
    MONEY_GROUPED_PATTERN,
    MONEY_SCALED_PATTERN,
    extract_imdb_id,
    has_duration,
    parse_minutes,
    parse_money,
    parse_release_date,
    release_date_match,
)
from cinelake.functions.variants import (
    parse_record,
    string_value,
    typed_map,
    variant_items,
    variant_kind,
)
from cinelake.operators.dedupe import dedupe_keep_first, dropped_duplicates, duplicate_groups
from cinelake.operators.records import (
    compute_once,
    explode_entries,
    filter_by_keys,
    fold_keys,
    fold_keys_column,
    key_inventory,
    merge_synonym_keys,
    widen_records,
)
from cinelake.operators.rows import head_rows, slice_rows, tail_rows
from cinelake.sources.tables import wiki_records

# Keys that hold a film's title in another language or script.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer",
    "Original title", "Polish", "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Canonical key -> synonym keys, strongest first; the canonical key itself ranks last.
SYNONYM_PRECEDENCE = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
}

# Output name of each canonical key in merge_synonym_keys.
SYNONYM_OUTPUT_NAMES = {
    "Writer(s)": "writers",
    "Country": "country",
    "Director": "director",
    "Distributor": "distributor",
    "Editor(s)": "editors",
    "Running time": "running_time_text",
    "Release date": "release_date_text",
    "Composer(s)": "composers",
    "Producer(s)": "producers",
    "Production company(s)": "production_companies",
}

DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Array columns of a clean film row and the record key each comes from.
ARRAY_FIELDS = [
    ("director", "Director"),
    ("writers", "Writer(s)"),
    ("producers", "Producer(s)"),
    ("composers", "Composer(s)"),
    ("editors", "Editor(s)"),
    ("cinematography", "Cinematography"),
    ("starring", "Starring"),
    ("distributor", "Distributor"),
    ("country", "Country"),
    ("language", "Language"),
    ("production_companies", "Production company(s)"),
    ("based_on", "Based on"),
]

CLEAN_WIKI_COLUMNS = [
    "ordinal", "imdb_id", "url", "imdb_link", "title", "director", "writers", "producers",
    "composers", "editors", "cinematography", "starring", "distributor", "country", "language",
    "production_companies", "based_on", "budget", "box_office", "release_date", "running_time",
]

# Fields whose text is typed, as (output field name, record key after synonym merge).
TEXT_FIELDS = ["Budget", "Box office", "Release date", "Running time"]


# ---------------------------------------------------------------- stages


def parse_records(records: DataFrame) -> DataFrame:
    """``ordinal, record`` to ``ordinal, record, m`` with ``m`` the parsed key map."""
    return compute_once(records, m=parse_record(F.col("record")))


def film_records(parsed: DataFrame) -> DataFrame:
    """Records describing films: a director key, a link key, no episode count."""
    return filter_by_keys(parsed, "m", any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[SERIES_KEY])


def imdb_id_of(m: Column) -> Column:
    """The id in the record's link, only when the link is a JSON string."""
    return extract_imdb_id(string_value(m[LINK_KEY]))


def with_imdb_id(df: DataFrame) -> DataFrame:
    return df.withColumn("imdb_id", imdb_id_of(F.col("m")))


def dedupe_films(films: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One film record per imdb id (records without an id form one group), lowest ordinal kept."""
    return dedupe_keep_first(films, ["imdb_id"], "ordinal", within)


def typed_records(df: DataFrame) -> DataFrame:
    """Replace the variant map ``m`` by its typed form (shape and string items per key)."""
    return df.withColumn("m", typed_map("m"))


def normalize_films(df: DataFrame) -> DataFrame:
    """Type values, fold alternate titles into ``alt_titles`` and resolve synonym keys in ``m``."""
    merged = merge_synonym_keys(fold_keys(typed_records(df), ALT_TITLE_KEYS, "alt_titles"), SYNONYM_PRECEDENCE)
    return compute_once(merged, m=F.col("m"), alt_titles=F.col("alt_titles"))


def kept_films(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicated, normalised film records: ``ordinal, record, m, imdb_id, alt_titles``, and other columns as they are."""
    return normalize_films(dedupe_films(with_imdb_id(film_records(parse_records(records))), within))


def field_items(m: Column, key: str) -> Column:
    """A typed-map field as ``ARRAY<STRING>``: a string as one element, a list as its elements."""
    return m[key]["items"]


def field_text(m: Column, key: str) -> Column:
    """A typed-map field as one text: list elements joined by single spaces."""
    return F.array_join(field_items(m, key), " ")


def typed_films(kept: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed film rows from :func:`kept_films` output (``keep`` and all clean columns, any extras dropped)."""
    m = F.col("m")
    texts = kept.select(
        *keep,
        F.col("ordinal"),
        F.col("imdb_id"),
        field_text(m, "url").alias("url"),
        field_text(m, LINK_KEY).alias("imdb_link"),
        field_text(m, "title").alias("title"),
        *[field_items(m, key).alias(name) for name, key in ARRAY_FIELDS],
        *[field_text(m, key).alias(f"_text{i}") for i, key in enumerate(TEXT_FIELDS)],
    )
    return texts.select(
        *keep,
        *[c for c in CLEAN_WIKI_COLUMNS if c not in ("budget", "box_office", "release_date", "running_time")],
        parse_money("_text0", strip_citation_marks=True).alias("budget"),
        parse_money("_text1").alias("box_office"),
        parse_release_date("_text2").alias("release_date"),
        parse_minutes("_text3").alias("running_time"),
    ).select(*keep, *CLEAN_WIKI_COLUMNS)


def clean_wiki(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Raw infobox records to one typed row per film, keyed by ordinal.

    ``within`` names columns that keep several inputs apart, such as deliveries; they stay in front.

    Output columns are fixed (:data:`CLEAN_WIKI_COLUMNS`); the 90 % null rule
    that prunes the other record keys is applied by :func:`widen_films`, which
    keeps these columns protected, so it cannot change this output.
    """
    return typed_films(kept_films(records, within), within)


# ---------------------------------------------------------------- record views


def records_long(records: DataFrame) -> DataFrame:
    """One row per record and key: ``ordinal, key, shape, items`` (keys exactly as written)."""
    e = explode_entries(parse_records(records), "m", ["ordinal"])
    return e.select(
        "ordinal",
        "key",
        variant_kind(F.col("value")).alias("shape"),
        variant_items(F.col("value")).alias("items"),
    )


def film_records_raw(records: DataFrame) -> DataFrame:
    """The film records, unchanged: ``ordinal, record``."""
    return film_records(parse_records(records)).select("ordinal", "record")


def alt_titles(records: DataFrame) -> DataFrame:
    """``ordinal, alt_titles`` for every film record."""
    films = typed_records(film_records(parse_records(records)))
    return films.select("ordinal", fold_keys_column(F.col("m"), ALT_TITLE_KEYS).alias("alt_titles"))


def synonym_fields(records: DataFrame) -> DataFrame:
    """The ten canonical fields of every film record, as string arrays."""
    films = merge_synonym_keys(typed_records(film_records(parse_records(records))), SYNONYM_PRECEDENCE)
    m = F.col("m")
    return films.select(
        "ordinal", *[field_items(m, canon).alias(name) for canon, name in SYNONYM_OUTPUT_NAMES.items()]
    )


def imdb_ids(records: DataFrame) -> DataFrame:
    """``ordinal, imdb_id`` for every record."""
    return parse_records(records).select("ordinal", imdb_id_of(F.col("m")).alias("imdb_id"))


def deduplicated_records(records: DataFrame) -> DataFrame:
    """``ordinal, imdb_id, record`` of the first film record per id."""
    return dedupe_films(with_imdb_id(film_records(parse_records(records)))).select("ordinal", "imdb_id", "record")


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids carried by two or more film records, with kept and dropped ordinals."""
    films = with_imdb_id(film_records(parse_records(records))).select("imdb_id", "ordinal")
    return duplicate_groups(films, ["imdb_id"], "ordinal")


def dropped_duplicate_records(records: DataFrame) -> DataFrame:
    """One row per film record dropped by the dedupe: ``imdb_id, kept_ordinal, dropped_ordinal``."""
    films = with_imdb_id(film_records(parse_records(records))).select("imdb_id", "ordinal")
    return dropped_duplicates(films, "imdb_id", "ordinal")


def stage_counts(records: DataFrame) -> DataFrame:
    """Record counts per cleaning stage, in one pass plus the dedupe."""
    parsed = parse_records(records)
    m = F.col("m")
    with_dir_link = (F.map_contains_key(m, F.lit("Director")) | F.map_contains_key(m, F.lit("Directed by"))) & \
        F.map_contains_key(m, F.lit(LINK_KEY))
    film = with_dir_link & ~F.map_contains_key(m, F.lit(SERIES_KEY))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(with_dir_link).alias("with_director_and_link"),
        F.count_if(film).alias("films"),
    )
    dedup = dedupe_films(with_imdb_id(film_records(parsed))).select(F.count(F.lit(1))).scalar()
    entries = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows")),
        F.struct(F.lit("with_director_and_link").alias("stage"), F.col("with_director_and_link").alias("rows")),
        F.struct(F.lit("films").alias("stage"), F.col("films").alias("rows")),
        F.struct(F.lit("deduplicated").alias("stage"), dedup.alias("rows")),
    )
    return counts.select(F.inline(entries))


def key_counts(records: DataFrame) -> DataFrame:
    """Every distinct key with the records carrying it and those where it is not JSON null."""
    return key_inventory(typed_records(parse_records(records)), "m")


def column_null_rates(records: DataFrame) -> DataFrame:
    """Null count per column of the kept films and the keep-or-drop decision of the 90 % null rule.

    One aggregation over (column, filled) entries. Every record contributes
    exactly one ``imdb_id`` entry, so that key's entry count is the record
    count; it is read from the same aggregate, whose exchange Spark reuses.
    """
    kept = kept_films(records)
    per_key = kept.select(F.explode("m").alias("key", "value")).select(
        "key", (F.col("value.shape") != "null").cast("int").alias("filled")
    )
    extra = kept.select(
        F.inline(
            F.array(
                F.struct(F.lit("imdb_id").alias("key"), F.col("imdb_id").isNotNull().cast("int").alias("filled")),
                F.struct(F.lit("alt_titles").alias("key"), F.col("alt_titles").isNotNull().cast("int").alias("filled")),
            )
        )
    )
    counts = per_key.unionByName(extra).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("filled").alias("n_filled")
    )
    rows = counts.filter(F.col("key") == "imdb_id").select("n_entries").scalar()
    present = counts.filter((F.col("key") != "alt_titles") | (F.col("n_filled") > 0))
    return present.select(
        F.col("key").alias("column"),
        rows.alias("rows"),
        (rows - F.col("n_filled")).alias("n_null"),
        ((rows - F.col("n_filled")) < rows * F.lit(0.9)).alias("kept"),
    )


def non_string_values(records: DataFrame) -> DataFrame:
    """Typed fields of kept films holding lists, numbers or other non-text values."""
    kept = kept_films(records)
    fields = ["Box office", "Budget", "Release date", "Running time", "Language"]
    long = kept.select(
        "ordinal",
        "imdb_id",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col("m")[f]["v"].alias("v")) for f in fields])),
    )
    shape = variant_kind(F.col("v"))
    return long.filter(shape.isin("list", "number", "other")).select(
        "ordinal",
        "imdb_id",
        "field",
        shape.alias("shape"),
        F.when(shape == "list", variant_items(F.col("v"))).otherwise(F.array(F.to_json(F.col("v")))).alias("items"),
    )


def text_fields(records: DataFrame) -> DataFrame:
    """``ordinal, key, text`` for the four typed fields of every kept film, when non-null."""
    kept = kept_films(records)
    long = kept.select(
        "ordinal",
        F.inline(F.array(*[F.struct(F.lit(k).alias("key"), field_text(F.col("m"), k).alias("text")) for k in TEXT_FIELDS])),
    )
    return long.filter(F.col("text").isNotNull())


def budgets(records: DataFrame) -> DataFrame:
    """Each kept film's budget text and its amount in dollars (citation marks removed first)."""
    kept = kept_films(records).select("ordinal", "imdb_id", field_text(F.col("m"), "Budget").alias("budget_text"))
    return kept.filter(F.col("budget_text").isNotNull()).withColumn(
        "budget", parse_money("budget_text", strip_citation_marks=True)
    )


def box_office(records: DataFrame) -> DataFrame:
    """Each kept film's box-office text and its amount in dollars."""
    kept = kept_films(records).select("ordinal", "imdb_id", field_text(F.col("m"), "Box office").alias("box_office_text"))
    return kept.filter(F.col("box_office_text").isNotNull()).withColumn(
        "box_office", parse_money("box_office_text")
    )


def release_dates(records: DataFrame) -> DataFrame:
    """Each kept film's release text and the date of its leftmost recognised form."""
    kept = kept_films(records).select("ordinal", "imdb_id", field_text(F.col("m"), "Release date").alias("release_text"))
    return kept.filter(F.col("release_text").isNotNull()).withColumn(
        "release_date", parse_release_date("release_text")
    )


def running_times(records: DataFrame) -> DataFrame:
    """Each kept film's running-time text and its length in minutes (0 when no form matches)."""
    kept = kept_films(records).select(
        "ordinal", "imdb_id", field_text(F.col("m"), "Running time").alias("running_time_text")
    )
    return kept.filter(F.col("running_time_text").isNotNull()).withColumn(
        "running_time", parse_minutes("running_time_text")
    )


def _ci(p: str) -> str:
    return "(?iU)" + p


def money_coverage(records: DataFrame) -> DataFrame:
    """Per money field, one row even without texts: those matching the scaled form, the grouped form, both, neither."""
    fields = ["Budget", "Box office"]
    texts = kept_films(records).select(*[field_text(F.col("m"), name).alias(name) for name in fields])
    counts = []
    for name in fields:
        text = F.col(f"`{name}`")
        scaled, grouped = text.rlike(_ci(MONEY_SCALED_PATTERN)), text.rlike(_ci(MONEY_GROUPED_PATTERN))
        counts.append(
            F.struct(
                F.lit(name).alias("field"),
                F.count(text).alias("n_values"),
                F.count_if(scaled).alias("n_scaled"),
                F.count_if(grouped).alias("n_grouped"),
                F.count_if(scaled & grouped).alias("n_both"),
                F.count_if(~scaled & ~grouped).alias("n_neither"),
            )
        )
    return texts.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))


def date_coverage(records: DataFrame) -> DataFrame:
    """Per date form: release texts containing a match, plus texts matching none."""
    texts = release_dates(records)
    patterns = {name: "(?dU)" + p for name, p in DATE_FORMS}
    c = F.col("release_text")
    any_match = F.lit(False)
    for p in patterns.values():
        any_match = any_match | c.rlike(p)
    one = texts.agg(
        F.count(F.lit(1)).alias("n_values"),
        *[F.count_if(c.rlike(p)).alias(name) for name, p in patterns.items()],
        F.count_if(~any_match).alias("none"),
    )
    names = [n for n, _ in DATE_FORMS] + ["none"]
    return one.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("form"), F.col("n_values"), F.col(n).alias("n_matching")) for n in names])
        )
    )


def duration_coverage(records: DataFrame) -> DataFrame:
    """How running-time texts split between plain minutes, ``m`` forms, parsable and not."""
    texts = running_times(records)
    c = F.col("running_time_text")
    return texts.agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(c.rlike(r"(?iU)^\d*\s*minutes$")).alias("n_plain_minutes"),
        F.count_if(c.rlike(r"(?iU)^\d*\s*m")).alias("n_starts_m"),
        F.count_if(has_duration(c)).alias("n_parsable"),
    ).withColumn("n_unparsable", F.col("n_values") - F.col("n_parsable"))


def unparsed_money(records: DataFrame) -> DataFrame:
    """Money texts of kept films that yield no amount."""
    b = budgets(records).filter(F.col("budget").isNull()).select(
        "ordinal", F.lit("Budget").alias("field"), F.col("budget_text").alias("text")
    )
    o = box_office(records).filter(F.col("box_office").isNull()).select(
        "ordinal", F.lit("Box office").alias("field"), F.col("box_office_text").alias("text")
    )
    return b.unionByName(o)


def unparsed_dates(records: DataFrame) -> DataFrame:
    """Release texts that yield no date, with ``no_match`` or ``invalid_date``."""
    d = release_dates(records).filter(F.col("release_date").isNull())
    return d.select(
        "ordinal",
        "release_text",
        F.when(release_date_match("release_text").isNull(), F.lit("no_match"))
        .otherwise(F.lit("invalid_date"))
        .alias("reason"),
    )


def unparsed_durations(records: DataFrame) -> DataFrame:
    """Running-time texts with no duration match (they become 0 minutes)."""
    return running_times(records).filter(~has_duration(F.col("running_time_text"))).select(
        "ordinal", "running_time_text"
    )


def widen_films(records: DataFrame, max_null: float = 0.9) -> DataFrame:
    """One column per key of the kept film records (absent keys NULL), sparse columns dropped.

    Values are string arrays; ``ordinal`` and ``imdb_id`` are always kept and
    ``alt_titles`` follows the same null rule. Only keys that pass the rule reach
    the driver; each fills a tenth of the records, so they are few. Keys that differ only
    by case get a trailing ``_`` so column names stay unique.
    """
    kept = kept_films(records)
    entries = kept.select(F.explode("m").alias("key", "value")).select(
        "key", (F.col("value.shape") != "null").cast("int").alias("filled")
    )
    extra = kept.select(F.lit("alt_titles").alias("key"), F.col("alt_titles").isNotNull().cast("int").alias("filled"))
    rows = kept.count()
    filled = entries.unionByName(extra).groupBy("key").agg(F.sum("filled").alias("n_filled"))
    keep = sorted(r["key"] for r in filled.where(rows - F.col("n_filled") < max_null * rows).select("key").collect())
    names, seen = {}, {"ordinal", "imdb_id"}
    for k in keep:
        name = k
        while name.lower() in seen:
            name = name + "_"
        seen.add(name.lower())
        names[k] = name
    base = ["ordinal", "imdb_id"] + (["alt_titles"] if "alt_titles" in names else [])
    return widen_records(kept, [k for k in keep if k != "alt_titles"], "m", keep=base, names=names)


# ---------------------------------------------------------------- jobs over a table folder


def clean_wiki_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed film rows from the infobox table under ``root``."""
    return clean_wiki(wiki_records(spark, root))


def parse_wiki_records_job(spark: SparkSession, root: str) -> DataFrame:
    return records_long(wiki_records(spark, root))


def filter_film_records_job(spark: SparkSession, root: str) -> DataFrame:
    return film_records_raw(wiki_records(spark, root))


def fold_alt_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return alt_titles(wiki_records(spark, root))


def merge_synonym_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return synonym_fields(wiki_records(spark, root))


def extract_imdb_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return imdb_ids(wiki_records(spark, root))


def dedupe_wiki_keep_first_job(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_records(wiki_records(spark, root))


def wiki_duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_ids(wiki_records(spark, root))


def wiki_dropped_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return dropped_duplicate_records(wiki_records(spark, root))


def wiki_stage_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_counts(wiki_records(spark, root))


def wiki_key_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return key_counts(wiki_records(spark, root))


def wiki_column_null_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return column_null_rates(wiki_records(spark, root))


def wiki_non_string_values_job(spark: SparkSession, root: str) -> DataFrame:
    return non_string_values(wiki_records(spark, root))


def wiki_text_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return text_fields(wiki_records(spark, root))


def parse_wiki_budget_job(spark: SparkSession, root: str) -> DataFrame:
    return budgets(wiki_records(spark, root))


def parse_wiki_box_office_job(spark: SparkSession, root: str) -> DataFrame:
    return box_office(wiki_records(spark, root))


def parse_wiki_release_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return release_dates(wiki_records(spark, root))


def parse_wiki_running_times_job(spark: SparkSession, root: str) -> DataFrame:
    return running_times(wiki_records(spark, root))


def money_pattern_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return money_coverage(wiki_records(spark, root))


def date_pattern_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return date_coverage(wiki_records(spark, root))


def duration_pattern_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_coverage(wiki_records(spark, root))


def unparsed_money_values_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_money(wiki_records(spark, root))


def unparsed_release_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_dates(wiki_records(spark, root))


def unparsed_running_times_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_durations(wiki_records(spark, root))


def wiki_head_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The first five records in file order, with ``pos`` from 0."""
    return head_rows(wiki_records(spark, root), "ordinal", 5).select("pos", "ordinal", "record")


def wiki_tail_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The last five records, in file order, with ``pos`` from 0."""
    return tail_rows(wiki_records(spark, root), "ordinal", 5).select("pos", "ordinal", "record")


def wiki_slice_rows_job(spark: SparkSession, root: str, start: int = 1000, stop: int = 1100) -> DataFrame:
    """Records at zero-based file positions ``start`` up to ``stop`` (half-open)."""
    out = slice_rows(wiki_records(spark, root), "ordinal", start, stop)
    return out.select(F.col("pos").cast("bigint").alias("pos"), "ordinal", "record")


def widen_wiki_records_job(spark: SparkSession, root: str) -> DataFrame:
    return widen_films(wiki_records(spark, root))


# Reference SQL (DuckDB) for the record-level queries, over a view named wiki_records.
_FILM_FILTER_SQL = (
    "(list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) "
    "AND list_contains(json_keys(record), 'imdb_link') AND NOT list_contains(json_keys(record), 'No. of episodes')"
)
_IMDB_ID_SQL = (
    "CASE WHEN json_type(record, '$.\"imdb_link\"') = 'VARCHAR' "
    "THEN nullif(regexp_extract(json_extract_string(record, '$.\"imdb_link\"'), 'tt[0-9]{7}'), '') END"
)

FILTER_FILM_RECORDS_SQL = f"SELECT ordinal, record FROM wiki_records WHERE {_FILM_FILTER_SQL}"

EXTRACT_IMDB_IDS_SQL = f"SELECT ordinal, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records"

DEDUPE_WIKI_KEEP_FIRST_SQL = f"""
WITH films AS (SELECT ordinal, {_IMDB_ID_SQL} AS imdb_id, record FROM wiki_records WHERE {_FILM_FILTER_SQL})
SELECT ordinal, imdb_id, record FROM films
WHERE ordinal IN (SELECT min(ordinal) FROM films GROUP BY imdb_id)
"""

WIKI_DUPLICATE_IDS_SQL = f"""
WITH films AS (SELECT ordinal, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_FILTER_SQL})
SELECT imdb_id, count(*) AS n_records, min(ordinal) AS kept_ordinal,
       list_sort(list(ordinal))[2:] AS dropped_ordinals
FROM films GROUP BY imdb_id HAVING count(*) >= 2
"""

WIKI_DROPPED_DUPLICATES_SQL = f"""
WITH films AS (SELECT ordinal, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_FILTER_SQL}),
firsts AS (SELECT imdb_id, min(ordinal) AS kept_ordinal FROM films GROUP BY imdb_id)
SELECT f.imdb_id, k.kept_ordinal, f.ordinal AS dropped_ordinal
FROM films f JOIN firsts k ON f.imdb_id IS NOT DISTINCT FROM k.imdb_id
WHERE f.ordinal <> k.kept_ordinal
"""

WIKI_STAGE_COUNTS_SQL = f"""
WITH films AS (SELECT ordinal, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_FILTER_SQL})
SELECT 'raw' AS stage, count(*) AS rows FROM wiki_records
UNION ALL
SELECT 'with_director_and_link', count(*) FROM wiki_records
WHERE (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by'))
  AND list_contains(json_keys(record), 'imdb_link')
UNION ALL
SELECT 'films', count(*) FROM films
UNION ALL
SELECT 'deduplicated', count(DISTINCT coalesce(imdb_id, '')) FROM films
"""

WIKI_KEY_INVENTORY_SQL = """
WITH k AS (SELECT record, unnest(json_keys(record)) AS key FROM wiki_records)
SELECT key, count(*) AS n_records,
       count(*) FILTER (WHERE json_type(record, '$."' || key || '"') <> 'NULL') AS n_non_null
FROM k GROUP BY key
"""

WIKI_HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal) - 1 AS INTEGER) AS pos, ordinal, record
FROM wiki_records ORDER BY ordinal LIMIT 5
"""

WIKI_TAIL_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal) - 1 AS INTEGER) AS pos, ordinal, record
FROM (SELECT * FROM wiki_records ORDER BY ordinal DESC LIMIT 5)
"""

WIKI_SLICE_ROWS_SQL = """
SELECT pos, ordinal, record FROM (
  SELECT row_number() OVER (ORDER BY ordinal) - 1 AS pos, ordinal, record FROM wiki_records)
WHERE pos >= 1000 AND pos < 1100
"""
