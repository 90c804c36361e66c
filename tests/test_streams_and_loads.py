"""Streams and loads: exactly-once ingestion, merges, reruns, refusals and archiving."""

import os

import pytest
from cinelake.plans import ratings as R
from cinelake.sources.tables import table_path, user_ratings
from cinelake.streaming import jobs as streaming_jobs
from cinelake.streaming.jobs import ingest_ratings_folder
from cinelake.streaming.ratings import (
    daily_rating_counts,
    merge_ratings_latest,
    ratings_stream,
    read_current_ratings,
    running_rating_counts,
)
from comparing import norm_rows

SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"

# Made-up ratings arriving in three files; the last file holds late, older rows.
FILES = [
    [(1, 10, 4.0, 1000), (1, 10, 4.0, 1000), (2, 10, 3.0, 1100), (3, None, 2.0, 1200)],
    [(1, 10, 2.5, 2000), (2, 11, 5.0, 90000), (4, 12, None, 90001)],
    [(1, 10, 5.0, 500), (2, 11, 1.0, 90000), (5, 13, 0.5, 10)],
]


def write_files(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def all_rows():
    return [r for f in FILES for r in f]


@pytest.fixture()
def table_of_files(spark, scratch):
    """Folder of tables in which the ratings are several files."""
    spark.createDataFrame(all_rows(), SCHEMA).repartition(3).write.parquet(table_path(scratch, "user_ratings"))
    return scratch


def test_daily_counts_of_a_table_of_several_files(spark, table_of_files):
    found = streaming_jobs.daily_rating_counts_stream_job(spark, table_of_files).select("n_ratings").collect()
    assert sorted(r["n_ratings"] for r in found) == [2, 7]


def test_latest_ratings_of_a_table_of_several_files(spark, table_of_files):
    found = streaming_jobs.merge_ratings_latest_job(spark, table_of_files).collect()
    assert norm_rows(found) == norm_rows(R.latest_per_user_film(user_ratings(spark, table_of_files)).drop("n_versions").collect())


def test_running_counts_of_a_table_of_several_files(spark, table_of_files):
    found = streaming_jobs.streaming_rating_counts_job(spark, table_of_files).collect()
    assert norm_rows(found) == norm_rows(R.counts_long(user_ratings(spark, table_of_files)).collect())


def test_ingest_once_loads_each_file_once_and_archives(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    write_files(spark, incoming, FILES[:2])
    run = os.path.join(scratch, "run")
    ingest_ratings_folder(spark, incoming + "/*", run)
    assert ingest_ratings_folder(spark, incoming + "/*", run).count() == len(FILES[0]) + len(FILES[1])
    write_files(spark, os.path.join(scratch, "more"), FILES[2:])
    os.rename(os.path.join(scratch, "more", "part0"), os.path.join(incoming, "part2"))
    out = ingest_ratings_folder(spark, incoming + "/*", run)
    assert out.count() == len(all_rows())
    assert out.schema["timestamp"].dataType.simpleString() == "timestamp"
    archived = [f for _, _, fs in os.walk(os.path.join(run, "archive")) for f in fs if f.endswith(".parquet")]
    assert len(archived) == 3
    assert not [f for _, _, fs in os.walk(incoming) for f in fs if f.endswith(".parquet")]


def test_streaming_counts_equal_batch_counts(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, FILES)
    table = os.path.join(scratch, "counts")
    running_rating_counts(ratings_stream(spark, src + "/*", max_files_per_trigger=1), table, os.path.join(scratch, "ck"))
    batch = R.counts_long(spark.createDataFrame(all_rows(), SCHEMA))
    assert norm_rows(spark.read.parquet(table).collect()) == norm_rows(batch.select("movieId", "rating", "n").collect())


def test_daily_counts_include_late_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, FILES)
    table = os.path.join(scratch, "daily")
    daily_rating_counts(ratings_stream(spark, src + "/*", max_files_per_trigger=1), table, os.path.join(scratch, "ck"))
    got = {r["day"].isoformat(): r["n_ratings"] for r in spark.read.parquet(table).collect()}
    assert got == {"1970-01-01": 7, "1970-01-02": 2}


def test_merge_latest_any_order_equals_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, FILES[::-1])
    table = os.path.join(scratch, "current")
    merge_ratings_latest(
        spark, ratings_stream(spark, src + "/*", max_files_per_trigger=1), table,
        os.path.join(scratch, "ck"), os.path.join(scratch, "staging"),
    )
    batch = R.latest_per_user_film(spark.createDataFrame(all_rows(), SCHEMA)).drop("n_versions")
    assert norm_rows(read_current_ratings(spark, table).collect()) == norm_rows(batch.collect())


def test_ingest_csv_rating_files(spark, scratch):
    from cinelake.streaming.ratings import ingest_ratings_once

    incoming = os.path.join(scratch, "csv")
    os.makedirs(incoming)
    for i, rows in enumerate(FILES):
        with open(os.path.join(incoming, f"ratings_{i}.csv"), "w") as f:
            f.write("userId,movieId,rating,timestamp\n")
            for r in rows:
                f.write(",".join("" if v is None else str(v) for v in r) + "\n")
    table = os.path.join(scratch, "ratings")
    stream = ratings_stream(spark, incoming, fmt="csv", max_files_per_trigger=1)
    ingest_ratings_once(stream, table, os.path.join(scratch, "ck"))
    ingest_ratings_once(ratings_stream(spark, incoming, fmt="csv"), table, os.path.join(scratch, "ck"))
    got = spark.read.parquet(table)
    assert got.count() == len(all_rows())
    assert got.filter("movieId IS NULL").count() == 1 and got.filter("rating IS NULL").count() == 1


@pytest.mark.parametrize("lines", [False, True])
def test_raw_files_that_share_a_film_give_it_once(spark, scratch, lines):
    import json

    import small_films
    from cinelake.plans.wiki import clean_wiki
    from cinelake.sources.files import numbered_records, read_json_array_records, read_json_lines_records

    for name, records in (("a", small_films.RECORDS[:3]), ("b", small_films.RECORDS[:5])):
        with open(os.path.join(scratch, f"{name}.json"), "w") as f:
            f.write("\n".join(map(json.dumps, records)) if lines else json.dumps(records))
    read = read_json_lines_records if lines else read_json_array_records
    numbered = numbered_records(read(spark, os.path.join(scratch, "*.json")))
    assert numbered.select("ordinal").distinct().count() == 8
    assert sorted(r.imdb_id for r in clean_wiki(numbered).collect()) == [f"tt000000{n}" for n in (1, 2, 3, 4, 6)]


def test_merge_tasks_follow_the_data(spark, scratch):
    from cinelake.streaming.ratings import _latest

    plan = _latest(spark.range(5).selectExpr("id userId", "id movieId", "1.0D rating", "id timestamp")).hint("rebalance", "bucket")._jdf.queryExecution().toString()
    assert "REBALANCE" in plan.upper() and "REPARTITION_BY_NUM" not in plan
