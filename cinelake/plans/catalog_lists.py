"""The catalog's list fields: genres, companies, countries and languages.

They arrive as texts of lists of dicts. The audit finds delivered texts that are none, the
typing job gives one row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.literals import dict_list_items, is_dict_list, last_value
from cinelake.operators.audits import keep_flag_value
from cinelake.session import new_run_dir
from cinelake.sources.sinks import parquet_target, write_replace
from cinelake.sources.tables import delivered_catalog, film_catalog

#: List fields, and the key that holds an entry's code in each.
CODE_KEYS = {"genres": "id", "production_companies": "id", "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1"}
#: The list fields that deliveries are audited for.
AUDITED_FIELDS = ["genres", "production_companies", "spoken_languages"]


def _field_texts(catalog: DataFrame, fields: list[str], *keep: str) -> DataFrame:
    """``keep, field, text``: one row for each input row and list field that isn't NULL."""
    texts = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in fields])
    return catalog.select(*keep, F.inline(texts)).where("text is not null")


def unparsed_fields(delivered: DataFrame) -> DataFrame:
    """``delivery_id, id, field, text`` of every delivered list field that is no list of dicts."""
    return _field_texts(delivered, AUDITED_FIELDS, "delivery_id", "id").where(~is_dict_list(F.col("text")))


def list_items(catalog: DataFrame) -> DataFrame:
    """``id, imdb_id, field, position, code, name``: one row per list entry of every non-adult catalog row.

    Texts that are no list of dicts give no row; :func:`unparsed_lists` has them. Repeated
    catalog rows repeat their entries.
    """
    texts = _field_texts(keep_flag_value(catalog, "adult", "False"), list(CODE_KEYS), "id", "imdb_id").where(is_dict_list(F.col("text")))
    items = texts.select("id", "imdb_id", "field", F.posexplode(dict_list_items(F.col("text"))).alias("position", "pairs"))
    code = F.coalesce(*[F.when(F.col("field") == name, last_value(F.col("pairs"), key)) for name, key in CODE_KEYS.items()])
    return items.select("id", "imdb_id", "field", "position", code.alias("code"), last_value(F.col("pairs"), "name").alias("name"))


def unparsed_lists(catalog: DataFrame) -> DataFrame:
    """``id, imdb_id, field, text`` of the list fields of non-adult rows that are no list of dicts."""
    texts = _field_texts(keep_flag_value(catalog, "adult", "False"), list(CODE_KEYS), "id", "imdb_id")
    return texts.where(~is_dict_list(F.col("text")))


# ---------------------------------------------------------------- jobs over a table folder


def catalog_field_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_fields(delivered_catalog(spark, root))


def catalog_list_items_job(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the list fields that don't parse to a quarantine table and return the entries of the others."""
    catalog = film_catalog(spark, root)
    write_replace(unparsed_lists(catalog), parquet_target(quarantine_dir or f"{new_run_dir(spark, 'catalog_lists')}/quarantine"))
    return list_items(catalog)
