"""Catalog typing and the reconciliation of infoboxes with the catalog, on made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cinelake.plans import catalog as C
from cinelake.plans import movies as M
from cinelake.sources.tables import CATALOG_COLUMNS


def catalog_rows(spark, rows):
    full = [{c: r.get(c) for c in CATALOG_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in full],
                                 ", ".join(f"{c} STRING" for c in CATALOG_COLUMNS))


def film(i, **kw):
    base = {"id": str(i), "adult": "False", "budget": "0", "popularity": "1.5", "imdb_id": f"tt{i:07d}",
            "title": f"T{i}", "release_date": "2000-01-01", "runtime": "90.0", "revenue": "0", "video": "False"}
    base.update(kw)
    return base


def test_clean_catalog_keeps_only_exact_false(spark):
    rows = [film(1), film(2, adult="True"), film(3, adult=" False"), film(4, adult="junk"), film(5, adult=None),
            film(6, video="True"), film(7, video=None)]
    out = {r["id"]: r for r in C.clean_catalog(catalog_rows(spark, rows)).collect()}
    assert set(out) == {1, 6, 7}
    assert out[6]["video"] is True and out[7]["video"] is False
    assert out[1]["release_date"] == dt.date(2000, 1, 1)


@pytest.mark.parametrize("bad", [{"budget": "abc"}, {"budget": None}, {"id": "12a"}, {"popularity": "x"}])
def test_strict_casts_fail_the_job(spark, bad):
    with pytest.raises(Exception):
        C.clean_catalog(catalog_rows(spark, [film(1), film(2, **bad)])).collect()


def test_cast_failures_list_the_bad_cells(spark):
    rows = [film(1), film(2, budget=None), film(3, id="x3", popularity="p"), film(4, adult="True", budget="z")]
    got = sorted((r["id"], r["column"], r["value"]) for r in C.cast_failures(catalog_rows(spark, rows)).collect())
    assert got == [("2", "budget", None), ("x3", "id", "x3"), ("x3", "popularity", "p")]


def test_quarantine_reasons(spark):
    rows = [film(1), film(2, adult="junk"), film(3, id="3x"), film(4, budget=None), film(5, popularity=None),
            film(6, release_date="2001-02-30"), film(7, adult="True")]
    bad, good = C.split_quarantine(catalog_rows(spark, rows))
    assert dict((r["id"], r["reason"]) for r in bad.collect()) == {
        "2": "bad_flag", "3x": "bad_id", "4": "bad_budget", "5": "bad_popularity", "6": "bad_date"}
    assert [r["id"] for r in good.collect()] == [1]


def test_duplicate_keys(spark):
    rows = [film(1), film(1), film(2, imdb_id="tt0000009"), film(3, imdb_id="tt0000009"), film(4, imdb_id=None),
            film(5, imdb_id=None)]
    got = {(r["key_type"], r["value"]): r for r in C.duplicate_keys(catalog_rows(spark, rows)).collect()}
    assert set(got) == {("id", "1"), ("imdb_id", "tt0000001"), ("imdb_id", "tt0000009")}
    assert got[("id", "1")]["n_rows"] == 2 and got[("id", "1")]["n_distinct_rows"] == 1
    assert got[("imdb_id", "tt0000009")]["other_keys"] == ["2", "3"]


def wiki_rows(spark, objs):
    return spark.createDataFrame([(i, json.dumps(o)) for i, o in enumerate(objs)], "ordinal BIGINT, record STRING")


def wiki_film(i, **kw):
    o = {"title": f"W{i}", "Director": "D", "imdb_link": f"https://films.example.net/title/tt{i:07d}/"}
    o.update(kw)
    return o


def test_build_movies_rules(spark):
    wiki = wiki_rows(spark, [
        wiki_film(1, **{"Release date": "2000", "Running time": "95 minutes", "Budget": "$7 million"}),
        wiki_film(2, **{"Release date": "1996-01-01"}),
        wiki_film(3),
        wiki_film(4, **{"Running time": "100 minutes"}),
        wiki_film(5),
    ])
    cat = catalog_rows(spark, [
        film(1, release_date="1960-05-05"),
        film(2, release_date="1960-05-05"),
        film(3, release_date="1960-05-05"),
        film(4, runtime="0", budget="100", revenue="0"),
        film(4, runtime=None, id="44"),
        film(5, runtime="0"),
    ])
    movies = M.build_movies(wiki, cat)
    assert movies.columns == M.MOVIES_COLUMNS
    rows = {(r["imdb_id"], r["kaggle_id"]): r for r in movies.collect()}
    assert ("tt0000001", 1) not in rows
    assert ("tt0000002", 2) in rows and ("tt0000003", 3) in rows
    assert rows[("tt0000004", 4)]["runtime"] == 100.0
    assert rows[("tt0000004", 4)]["budget"] == 100.0
    assert rows[("tt0000004", 4)]["revenue"] is None
    assert rows[("tt0000004", 44)]["runtime"] is None
    assert rows[("tt0000005", 5)]["runtime"] is None
    assert rows[("tt0000004", 4)]["director"] == ["D"]


def test_movies_with_ratings_zero_fill_and_law(spark):
    movies = spark.createDataFrame(
        [(f"tt{i:07d}", i) for i in (1, 2, 3)], "imdb_id STRING, kaggle_id BIGINT"
    )
    for c in M.MOVIES_COLUMNS[2:]:
        movies = movies.withColumn(c, F.lit(None))
    movies = movies.select(*M.MOVIES_COLUMNS)
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (2, 1, 4.0, 0), (2, 1, 4.0, 0), (None, 1, 3.0, 0), (3, 1, None, 0), (3, None, 5.0, 0),
         (4, 2, 0.5, 0), (4, 2, 2.75, 0), (5, 9, 5.0, 0)],
        "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT",
    )
    out = {r["kaggle_id"]: r for r in M.movies_with_ratings_from(movies, ratings).collect()}
    assert out[1]["rating_4_0"] == 3 and out[1]["rating_3_0"] == 0
    assert out[2]["rating_0_5"] == 1 and sum(out[2][c] for c in M.RATING_COLUMNS) == 1
    assert all(out[3][c] == 0 for c in M.RATING_COLUMNS)
    assert len(out) == 3


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(None, 1, "a", [1]), (None, 1, None, [1])], "allnull STRING, same INT, withnull STRING, arr ARRAY<INT>"
    )
    from cinelake.operators.profile import constant_columns

    assert sorted(r["column"] for r in constant_columns(df).collect()) == ["allnull", "arr", "same"]
    assert constant_columns(df.filter("false")).count() == 0


def test_release_year_density_counts_every_pair(spark, data_root):
    import os

    root = os.path.join(data_root, "sf0.01")
    pairs = M._pairs(spark, root)
    dens = M.release_year_density(pairs).collect()
    assert sum(r["n"] for r in dens) == pairs.count()
    assert len({(r["wiki_year"], r["catalog_year"]) for r in dens}) == len(dens)
