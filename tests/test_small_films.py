"""Answers of the audit and counting jobs, worked out by hand for a few made-up films."""

import datetime as dt

import pytest
from comparing import norm_rows

import small_films
from cinelake.plans import catalog, movies, ratings, wiki

D, T = dt.date, dt.datetime

ANSWERS = [
    (movies.wiki_catalog_matches_job, [
        ("tt0000001", 0, 10, "One", "One", D(2001, 5, 12), D(2001, 5, 12)), ("tt0000002", 1, 20, "Two", "Deux", D(2002, 1, 1), D(2002, 1, 1)),
        ("tt0000003", 2, 30, "Three", "Three", D(1999, 6, 10), D(1950, 1, 1)), ("tt0000006", 4, 60, "Six", "Six", None, D(1998, 3, 4)),
    ]),
    (movies.implausible_matches_job, [("tt0000003", 2, 30, "Three", "Three", D(1999, 6, 10), D(1950, 1, 1))]),
    # The fields of the four matches: pairs, differing ones, missing in the infobox, missing in the catalog.
    (movies.source_disagreements_job, [("title", 4, 1, 0, 0), ("release_date", 4, 2, 1, 0), ("runtime", 4, 3, 2, 0), ("budget", 4, 3, 2, 0), ("revenue", 4, 4, 3, 0)]),
    (movies.title_disagreements_job, [("tt0000002", 1, 20, "Two", "Deux")]),
    (movies.unmatched_wiki_films_job, [(3, "tt0000004", "Four", "not_in_catalog"), (6, None, "Lost", "no_id")]),
    (movies.catalog_films_without_wiki_job, [(50, "tt0000005", "Five", D(2010, 1, 1))]),
    (movies.reconcile_fill_counts_job, [("runtime", 2, 0, 1, 0), ("budget", 1, 1, 1, 0), ("revenue", 1, 0, 2, 0)]),
    (movies.wiki_language_list_counts_job, [(["English"], 2), (["English", "French"], 1), (None, 1)]),
    (movies.original_language_counts_job, [("en", 2), ("fr", 1), (None, 1)]),
    (movies.runtime_pair_density_job, [(100.0, 100.0, 1), (0.0, 90.0, 1), (0.0, 0.0, 2)]),
    (movies.budget_pair_density_job, [(0.0, 0.0, 4)]),
    (movies.revenue_pair_density_job, [(0.0, 0.0, 1)]),
    (movies.unrated_movies_job, [("tt0000002", 20, "Deux")]),
    (movies.ratings_by_release_decade_job, [(2000, 2, 3, 10 / 3), (1990, 1, 1, 5.0)]),
    (movies.director_film_counts_job, [("Ann", 2, 3, 10 / 3), ("Bob", 1, 0, None), ("Di", 1, 1, 5.0)]),
    (wiki.money_pattern_coverage_job, [("Budget", 3, 1, 1, 0, 1), ("Box office", 1, 0, 1, 0, 0)]),
    (wiki.date_pattern_coverage_job, [("month_day_year", 4, 2), ("numeric", 4, 0), ("month_year", 4, 0), ("year", 4, 3), ("none", 4, 1)]),
    (wiki.duration_pattern_coverage_job, [(3, 1, 1, 2, 1)]),
    (wiki.unparsed_money_values_job, [(1, "Budget", "unknown")]),
    (wiki.unparsed_release_dates_job, [(3, "long ago", "no_match")]),
    (wiki.unparsed_running_times_job, [(1, "two hours")]),
    (wiki.wiki_non_string_values_job, [(1, "tt0000002", "Language", "list", ["English", "French"])]),
    (ratings.approx_distinct_users_by_month_job, [(D(2001, 1, 1), 2.0), (D(2001, 3, 1), 3.0)]),
    (ratings.typed_ratings_job, [
        (1, 10, 4.0, T(2001, 1, 1)), (1, 10, 4.0, T(2001, 1, 1)), (2, 10, 2.0, T(2001, 1, 2)), (1, 60, 5.0, T(2001, 3, 1)),
        (3, 99, 1.0, T(2001, 3, 1, 0, 0, 5)), (3, None, 3.0, T(2001, 3, 1)), (4, 10, None, T(2001, 3, 1)),
    ]),
    (ratings.rating_counts_long_job, [(10, 2.0, 1), (10, 4.0, 2), (60, 5.0, 1), (99, 1.0, 1)]),
    (ratings.film_rating_stats_job, [
        (10, 3, 2, 10 / 3, T(2001, 1, 1), T(2001, 1, 2)), (60, 1, 1, 5.0, T(2001, 3, 1), T(2001, 3, 1)), (99, 1, 1, 1.0, T(2001, 3, 1, 0, 0, 5), T(2001, 3, 1, 0, 0, 5)),
    ]),
    (ratings.user_activity_profile_job, [
        (1, 3, 2, 13 / 3, T(2001, 1, 1), T(2001, 3, 1), 59.0), (2, 1, 1, 2.0, T(2001, 1, 2), T(2001, 1, 2), 0.0), (3, 2, 1, 2.0, T(2001, 3, 1), T(2001, 3, 1, 0, 0, 5), 5 / 86400),
    ]),
    (ratings.ratings_by_month_job, [(D(2001, 1, 1), 3, 2, 1, 10 / 3), (D(2001, 3, 1), 3, 2, 2, 3.0)]),
    (ratings.duplicate_rating_rows_job, [(1, 10, 4.0, small_films.JANUARY, 2)]),
    (ratings.orphan_ratings_job, [(99, 1)]),
    (catalog.catalog_flag_counts_job, [("video", "False", 6), ("adult", "False", 5), ("adult", "True", 1)]),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("films"))
    small_films.write_tables(spark, folder)
    return folder


@pytest.mark.parametrize("job, answer", ANSWERS, ids=[job.__name__ for job, _ in ANSWERS])
def test_answer(spark, root, job, answer):
    assert norm_rows(job(spark, root).collect()) == norm_rows(answer)


def test_money_coverage_without_texts(spark):
    records = spark.createDataFrame([(0, '{"Director": "Ann", "imdb_link": "https://www.imdb.com/title/tt0000001/"}')], "ordinal long, record string")
    assert sorted(map(tuple, wiki.money_coverage(records).collect())) == [("Box office", 0, 0, 0, 0, 0), ("Budget", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("text", ["", "  ", '{"a": 1} x', '{"a": 1} {"b": 2}', "[1]", "7"])
def test_records_that_are_no_single_object_fail(spark, text):
    from cinelake.functions.variants import parse_record

    df = spark.createDataFrame([(text,)], "record string").select(parse_record("record").alias("m"))
    with pytest.raises(Exception):
        df.collect()


def test_catalog_checks_agree(spark):
    row = small_films.catalog_row("10", 1, "One", "2001-05-12")
    odd = [row | {"id": "99999999999999999999"}, row | {"id": "12\n"}, row | {"budget": "99999999999999999999"}, row | {"budget": "1\n"}, row | {"popularity": "1.5\n"}]
    columns = ", ".join(f"`{c}` string" for c in row)
    for bad, reason in zip(odd, ["bad_id", "bad_id", "bad_budget", "bad_budget", "bad_popularity"]):
        df = spark.createDataFrame([tuple(bad.values())], columns)
        assert catalog.cast_failures(df).count() == 1
        quarantined, loaded = catalog.split_quarantine(df)
        assert [r.reason for r in quarantined.collect()] == [reason] and loaded.count() == 0
        with pytest.raises(Exception):
            catalog.clean_catalog(df).collect()
    good = spark.createDataFrame([tuple(row.values())], columns)
    assert catalog.cast_failures(good).count() == 0 and catalog.clean_catalog(good).count() == 1 and catalog.split_quarantine(good)[1].count() == 1


def test_money_coverage_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "ordinal long, record string")
    assert sorted(map(tuple, wiki.money_coverage(empty).collect())) == [("Box office", 0, 0, 0, 0, 0), ("Budget", 0, 0, 0, 0, 0)]
