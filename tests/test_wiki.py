"""Infobox record handling on small made-up records, including odd ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cinelake.plans import wiki as W


def records(spark, objs):
    rows = [(i, o if isinstance(o, str) else json.dumps(o)) for i, o in enumerate(objs)]
    return spark.createDataFrame(rows, "ordinal BIGINT, record STRING")


LINK = "https://films.example.net/title/tt{:07d}/"

FILMS = [
    {"title": "A", "Director": "Ann", "imdb_link": LINK.format(1), "Budget": "$5 million"},
    {"title": "B", "Directed by": None, "imdb_link": LINK.format(2)},
    {"title": "Series", "Director": "Sam", "imdb_link": LINK.format(3), "No. of episodes": 12},
    {"title": "No link", "Director": "Nia"},
    {"title": "No director", "imdb_link": LINK.format(4)},
    {"title": "A again", "Director": "Ann", "imdb_link": LINK.format(1)},
    {"title": ["Multi", "part"], "Director": ["X", "Y"], "imdb_link": "https://films.example.net/title/tt12345678/",
     "Writer(s)": "W0", "Story by": "W1", "Written by": "W2",
     "Release date": "R0", "Release Date": "R1", "Released": "1999",
     "Running time": ["1 hour", "30 minutes"], "Hangul": "H", "McCune–Reischauer": ["M1", "M2"],
     "Language": "English", "year": 1999},
    {"title": "Empty link", "Director": "E", "imdb_link": "no id here"},
    {"title": "Link list", "Director": "E", "imdb_link": [LINK.format(9)]},
    {},
]


def test_film_filter_keeps_present_null_director(spark):
    got = {r["ordinal"] for r in W.film_records_raw(records(spark, FILMS)).collect()}
    assert got == {0, 1, 5, 6, 7, 8}


def test_extract_ids(spark):
    got = dict(W.imdb_ids(records(spark, FILMS)).collect())
    assert got[0] == "tt0000001"
    assert got[6] == "tt1234567"
    assert got[7] is None and got[8] is None and got[9] is None


def test_dedupe_keeps_first_and_one_null_id(spark):
    got = W.deduplicated_records(records(spark, FILMS)).collect()
    assert sorted(r["ordinal"] for r in got) == [0, 1, 6, 7]
    # 7 and 8 have no id and form one group; the lowest ordinal stays.


def test_dedupe_is_partition_independent_and_idempotent(spark):
    rec = records(spark, FILMS * 3).withColumn("ordinal", F.monotonically_increasing_id())
    rec = spark.createDataFrame(rec.collect(), rec.schema)
    a = sorted(r["ordinal"] for r in W.deduplicated_records(rec).collect())
    b = sorted(r["ordinal"] for r in W.deduplicated_records(rec.repartition(7)).collect())
    assert a == b
    once = W.deduplicated_records(rec).select("ordinal", "record")
    twice = W.deduplicated_records(once).select("ordinal")
    assert sorted(r["ordinal"] for r in twice.collect()) == a


def test_alt_titles_fold(spark):
    got = dict(W.alt_titles(records(spark, FILMS)).collect())
    assert got[0] is None
    assert got[6] == {"Hangul": ["H"], "McCune–Reischauer": ["M1", "M2"]}


def test_synonym_precedence(spark):
    got = {r["ordinal"]: r for r in W.synonym_fields(records(spark, FILMS)).collect()}
    assert got[6]["writers"] == ["W2"]
    assert got[6]["release_date_text"] == ["1999"]
    assert got[6]["director"] == ["X", "Y"]
    assert got[1]["director"] is None
    assert got[0]["writers"] is None


def test_clean_wiki_rows(spark):
    rows = {r["ordinal"]: r for r in W.clean_wiki(records(spark, FILMS)).collect()}
    assert set(rows) == {0, 1, 6, 7}
    assert rows[0]["budget"] == 5_000_000.0
    assert rows[0]["director"] == ["Ann"]
    assert rows[6]["title"] == "Multi part"
    assert rows[6]["release_date"] == dt.date(1999, 1, 1)
    assert rows[6]["running_time"] == 90.0
    assert rows[6]["language"] == ["English"]
    assert rows[6]["imdb_id"] == "tt1234567"
    assert W.clean_wiki(records(spark, FILMS)).columns == W.CLEAN_WIKI_COLUMNS


def test_long_form_shapes(spark):
    rows = W.records_long(records(spark, FILMS)).collect()
    by = {(r["ordinal"], r["key"]): r for r in rows}
    assert by[(1, "Directed by")]["shape"] == "null" and by[(1, "Directed by")]["items"] is None
    assert by[(2, "No. of episodes")]["shape"] == "number"
    assert by[(2, "No. of episodes")]["items"] == ["12"]
    assert by[(6, "Director")]["shape"] == "list"
    assert not [r for r in rows if r["ordinal"] == 9]


def test_not_an_object_fails(spark):
    with pytest.raises(Exception):
        W.records_long(records(spark, ['["a", "b"]'])).collect()


def test_key_inventory_counts_null_values(spark):
    got = {r["key"]: (r["n_records"], r["n_non_null"]) for r in W.key_counts(records(spark, FILMS)).collect()}
    assert got["Directed by"] == (1, 0)
    assert got["imdb_link"] == (8, 8)


def test_stage_counts_never_grow(spark):
    got = dict(W.stage_counts(records(spark, FILMS)).collect())
    assert got == {"raw": 10, "with_director_and_link": 7, "films": 6, "deduplicated": 4}


def test_column_null_rates(spark):
    got = {r["column"]: r for r in W.column_null_rates(records(spark, FILMS)).collect()}
    assert got["imdb_id"]["n_null"] == 1
    assert got["Director"]["rows"] == 4
    assert got["Director"]["n_null"] == 1
    assert got["alt_titles"]["n_null"] == 3
    assert "Directed by" not in got and "Hangul" not in got


def test_duplicate_ids(spark):
    got = {r["imdb_id"]: r for r in W.duplicate_ids(records(spark, FILMS)).collect()}
    assert got["tt0000001"]["kept_ordinal"] == 0 and got["tt0000001"]["dropped_ordinals"] == [5]
    assert got[None]["n_records"] == 2 and got[None]["dropped_ordinals"] == [8]


def test_head_tail_slice(spark):
    rec = records(spark, [{"i": i} for i in range(30)])
    from cinelake.operators.rows import head_rows, slice_rows, tail_rows

    assert [(r["pos"], r["ordinal"]) for r in head_rows(rec, "ordinal", 3).orderBy("pos").collect()] == [
        (0, 0), (1, 1), (2, 2)]
    assert [(r["pos"], r["ordinal"]) for r in tail_rows(rec, "ordinal", 3).orderBy("pos").collect()] == [
        (0, 27), (1, 28), (2, 29)]
    assert [(r["pos"], r["ordinal"]) for r in slice_rows(rec, "ordinal", 10, 13).orderBy("pos").collect()] == [
        (10, 10), (11, 11), (12, 12)]
    assert slice_rows(rec, "ordinal", 40, 50).count() == 0


def test_dropped_duplicates_long_form(spark):
    got = {tuple(r) for r in W.dropped_duplicate_records(records(spark, FILMS)).collect()}
    assert got == {(None, 7, 8), ("tt0000001", 0, 5)}


def test_widen_keeps_columns_under_the_null_rule(spark):
    wide = W.widen_films(records(spark, FILMS))
    assert set(wide.columns) == {
        "ordinal", "imdb_id", "title", "Director", "imdb_link", "Budget", "Writer(s)", "Release date",
        "Running time", "Language", "year", "alt_titles",
    }
    rows = {r["ordinal"]: r for r in wide.collect()}
    assert rows[6]["Director"] == ["X", "Y"] and rows[1]["Director"] is None
    sparse = W.widen_films(records(spark, FILMS), max_null=0.5)
    assert "Budget" not in sparse.columns and "Director" in sparse.columns


def test_widen_keeps_case_distinct_keys_apart(spark):
    objs = [{"Director": "D", "imdb_link": LINK.format(i), "Tagline": "a", "tagline": "b"} for i in range(3)]
    wide = W.widen_films(records(spark, objs))
    assert {"Tagline", "tagline_"} <= set(wide.columns)
    row = wide.orderBy("ordinal").first()
    assert (row["Tagline"], row["tagline_"]) == (["a"], ["b"])
