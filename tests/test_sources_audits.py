"""Raw-format readers (JSON array, JSON Lines, CSV) and the audit operators, on made-up files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators import audits as A
from cinelake.operators.profile import missing_counts, profile_columns
from cinelake.sources.files import (
    read_catalog_csv,
    read_json_array_records,
    read_json_lines_records,
    read_ratings_csv,
)
from cinelake.sources.tables import CATALOG_COLUMNS


def test_json_array_records_keep_order(spark, scratch):
    objs = [{"title": f"T{i}", "Director": None if i % 2 else "D"} for i in range(50)]
    path = os.path.join(scratch, "wiki.json")
    with open(path, "w") as f:
        json.dump(objs, f)
    rows = read_json_array_records(spark, path).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(50))
    assert [json.loads(r["record"]) for r in rows] == objs


def test_json_array_rejects_non_objects(spark, scratch):
    path = os.path.join(scratch, "bad.json")
    with open(path, "w") as f:
        json.dump([{"a": 1}, 2], f)
    with pytest.raises(Exception):
        read_json_array_records(spark, path).collect()


def test_json_lines_records_keep_file_order(spark, scratch):
    path = os.path.join(scratch, "wiki.jsonl")
    with open(path, "w") as f:
        for i in range(200):
            f.write(json.dumps({"i": i}) + "\n")
        f.write("\n")
    rows = read_json_lines_records(spark, path).orderBy("ordinal").collect()
    assert [json.loads(r["record"])["i"] for r in rows] == list(range(200))


def test_catalog_csv_multiline_and_empty_fields(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    header = ",".join(CATALOG_COLUMNS)
    values = {c: "" for c in CATALOG_COLUMNS}
    values.update(id="7", adult="False", overview='"Two\nlines, with ""quotes"""', title="NA", budget="0")
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(values[c] for c in CATALOG_COLUMNS) + "\n")
    row = read_catalog_csv(spark, path).collect()[0]
    assert row["overview"] == 'Two\nlines, with "quotes"'
    assert row["title"] == "NA"
    assert row["tagline"] is None


def test_ratings_csv_declared_types(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,31,2.5,1260759144\n1,,4.0,1260759179\n")
    rows = read_ratings_csv(spark, path).collect()
    assert rows[0]["rating"] == 2.5 and rows[1]["movieId"] is None
    assert dict(read_ratings_csv(spark, path).dtypes)["timestamp"] == "bigint"


def test_audits(spark):
    df = spark.createDataFrame([("a", "True", "x"), ("", "False", "x"), (None, "junk", "y"), ("$5", None, None)], "t STRING, flag STRING, l STRING")
    assert [r["flag"] for r in A.audit_domain(df, "flag", ["True", "False"]).collect()] == ["junk", None]
    assert A.keep_flag_value(df, "flag", "False").columns == ["t", "l"]
    assert A.drop_implausible_matches(df, F.col("l") == "x").count() == 2


def test_profiles(spark):
    rows = [(i, None if i < 8 else i, None if i < 9 else i) for i in range(10)]
    df = spark.createDataFrame(rows, "k INT, eight INT, nine INT")
    prof = {r["column"]: (r["n_null"], r["n_non_null"]) for r in profile_columns(df).collect()}
    assert prof == {"k": (0, 10), "eight": (8, 2), "nine": (9, 1)}
    text = spark.createDataFrame([("",), ("  ",), (None,), ("x",)], "c STRING")
    m = missing_counts(text).first()
    assert (m["rows"], m["n_missing"], m["n_blank"]) == (4, 2, 2)
