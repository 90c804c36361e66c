"""Typing free text: money, dates, durations and ids, case by case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.functions.parsing import extract_imdb_id, parse_minutes, parse_money, parse_release_date

NBSP = " "


def _eval(spark, values, fn, arg="t"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    rows = df.select("i", fn(arg).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


MONEY_CASES = [
    ("$21.4 million", 21_400_000.0),
    (f"$21.4{NBSP}million", 21_400_000.0),
    ("$1.2 BILLION", 1_200_000_000.0),
    ("$12 millon", 12_000_000.0),
    ("$ 1,234,567", 1_234_567.0),
    ("$4.35-4.37 million", 4_370_000.0),
    ("$5–$10 million", 10_000_000.0),
    ("$3 million (re-release)", 3_000_000.0),
    ("$3 million (non-US)", None),
    ("$20 million (1997–98)", None),
    ("HK$5 million", 5_000_000.0),
    ("$2 million (US) $9 million", 2_000_000.0),
    ("$1,234.56", 1_234.0),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$1,234 million", None),
    ("$1,234,567 million", 1_234.0),
    ("$309", None),
    ("$1234567", None),
    ("£3 million", None),
    (None, None),
    ("$60[1] million", None),
]


def test_box_office_money(spark):
    got = _eval(spark, [c for c, _ in MONEY_CASES], parse_money)
    for (text, want), value in zip(MONEY_CASES, got):
        assert value == pytest.approx(want) if want is not None else value is None, text


def test_budget_strips_citations(spark):
    got = _eval(spark, ["$60[1] million", "$5 million[3][4]", "$7,000,000 [12]"],
                lambda c: parse_money(c, strip_citation_marks=True))
    assert got == [60_000_000.0, 5_000_000.0, 7_000_000.0]


DATE_CASES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    (f"July{NBSP}11,{NBSP}1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("1989 (festival) July 11, 1990", dt.date(1989, 1, 1)),
    ("February 30, 1990", None),
    ("TBA", None),
    (None, None),
    ("1080", None),
    ("3000", None),
]


def test_release_dates(spark):
    got = _eval(spark, [c for c, _ in DATE_CASES], parse_release_date)
    assert list(zip([c for c, _ in DATE_CASES], got)) == DATE_CASES


DURATION_CASES = [
    ("102 minutes", 102.0),
    ("95 min", 95.0),
    ("90-95 minutes", 95.0),
    ("1 hour 32 minutes", 92.0),
    ("1h 48m", 108.0),
    ("2 hours", 120.0),
    ("90 minutes 120 minutes", 90.0),
    ("1 hour and 30 minutes", 60.0),
    ("1.5 hours", 300.0),
    ("102 Minutes", 0.0),
    ("unknown", 0.0),
    (None, None),
]


def test_running_times(spark):
    got = _eval(spark, [c for c, _ in DURATION_CASES], parse_minutes)
    assert list(zip([c for c, _ in DURATION_CASES], got)) == DURATION_CASES


def test_imdb_ids(spark):
    got = _eval(
        spark,
        ["https://films.example.net/title/tt0106786/", "/title/tt12345678/", "/title/tt123/", "TT1234567", None],
        extract_imdb_id,
        F.col("t"),
    )
    assert got == ["tt0106786", "tt1234567", None, None, None]
