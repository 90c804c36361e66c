"""Similar and recommended films, drifting ratings, versions of the movies table, and loads from and into other stores."""

import datetime as dt
import json
import os
import random
import re
from collections import defaultdict
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cinelake.plans.movies import MOVIES_COLUMNS
from cinelake.plans.ratings import latest_per_user_film
from cinelake.plans import tastes
from cinelake.plans.tastes import FilmProducts, best_open_films, recommend_films, similar_films
from cinelake.sources.run_tables import run_table
from cinelake.sources.tables import CATALOG_SCHEMA, member_ratings
from comparing import norm_rows
from small_films import CATALOG, RECORDS, write_tables

RATINGS_DDL = "userId long, movieId long, rating double, timestamp long"


def test_similar_films(spark):
    rng = random.Random(4)
    rows = [(u, m, rng.randint(1, 10) / 2, rng.randint(0, 50)) for u in range(30) for m in rng.sample(range(25), 3 if u else 25) * 2]
    rows += [(1, None, 5.0, 1), (1, 3, None, 99), (77, 99, 4.0, 1)]
    latest = {}
    for u, m, r, t in rows:
        if m is not None and r is not None:
            latest[u, m] = max(latest.get((u, m), (-1, 0)), (t, r))
    by_user = defaultdict(dict)
    for (u, m), (_, r) in latest.items():
        by_user[u][m] = r
    d = defaultdict(dict)
    for u, films in by_user.items():
        for m, r in films.items():
            d[m][u] = r - sum(films.values()) / len(films)
    want = []
    for a in d:
        found = []
        for b in set(d) - {a}:
            common, norm = d[a].keys() & d[b].keys(), sum(x * x for x in d[a].values()) * sum(x * x for x in d[b].values())
            if common and norm:
                s = round(sum(d[a][u] * d[b][u] for u in common) / sqrt(norm), 6)
                if s > 0:
                    found.append((-s, b, len(common)))
        want += [(a, i + 1, b, -s, n) for i, (s, b, n) in enumerate(sorted(found)[:10])]
    assert norm_rows(similar_films(spark.createDataFrame(rows, RATINGS_DDL)).collect()) == norm_rows(want)


def test_similar_films_of_odd_ratings(spark):
    rows = [(1, 10, 5.0, 1), (1, 11, 4.5, 1), (1, 12, 1.0, 1), (2, 10, 4.0, None), (2, 11, 4.0, 2), (2, 12, 2.0, 2)]
    odd = [(None, 10, 5.0, 1), (None, 12, 5.0, 1), (3, None, 5.0, 1), (3, 12, None, 1)]
    want = norm_rows(similar_films(spark.createDataFrame(rows, RATINGS_DDL)).collect())
    assert [(r[0], r[2]) for r in want] == [(10, 11), (11, 10)]
    assert norm_rows(similar_films(spark.createDataFrame(rows + odd + rows, RATINGS_DDL)).collect()) == want
    assert similar_films(spark.createDataFrame([], RATINGS_DDL)).collect() == []


def test_similar_films_look_up_current_ratings_once(spark, data_root, monkeypatch):
    plans, plan_of = [], lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(tastes, "run_table", lambda df, name: plans.append(plan_of(df)) or run_table(df, name))
    plans.append(plan_of(similar_films(member_ratings(spark, os.path.join(data_root, "sf0.001")))))
    assert len(re.findall(r"FileScan parquet \[[^\]]*timestamp#", "".join(plans))) == 1


@pytest.mark.parametrize("same", [False, True])
def test_blocks_of_films_return_only_the_most_alike(monkeypatch, same):
    monkeypatch.setattr(tastes, "RATING_PAIRS", 50)
    rng = np.random.default_rng(2)
    d = rng.choice([0.0, -1.5, -0.5, 0.5, 2.0], (60, 40), p=[0.6, 0.1, 0.1, 0.1, 0.1])
    blocks = (d, d) if same else (d[:, :25], d[:, 25:])
    ids = tuple(np.arange(x.shape[1]) * 7 + 1000 * (k and not same) for k, x in enumerate(blocks))
    norms = tuple((x * x).sum(axis=0) for x in blocks)
    products = FilmProducts(ids, norms, same)
    for members in (slice(0, 33), slice(33, 60)):
        lists = [[np.flatnonzero(row) for row in x[members]] for x in blocks]
        places = tuple(pa.array([x.tolist() for x in of], pa.list_(pa.int64())) for of in lists)
        products.add(places, tuple(pa.array([row[x].tolist() for row, x in zip(b[members], of)], pa.list_(pa.float64())) for b, of in zip(blocks, lists)))
    found = [tuple(r.values()) for batch in products.most_alike() for r in batch.to_pylist()]
    want = []
    for one, two in ((0, 1),) if same else ((0, 1), (1, 0)):
        for i, a in enumerate(blocks[one].T):
            others = [(-round(a @ b / sqrt(norms[one][i] * norms[two][j]), 6), ids[two][j], np.count_nonzero(a * b)) for j, b in enumerate(blocks[two].T) if not (same and i == j)]
            want += [(ids[one][i], j, -s, n) for s, j, n in sorted(others)[:10] if s < 0]
    assert norm_rows(found) == norm_rows(want)


def test_recommendations_are_films_that_members_like(spark, data_root):
    ratings = member_ratings(spark, os.path.join(data_root, "sf0.01"))
    held = F.pmod(F.xxhash64("userId", "movieId"), F.lit(10)) == 3
    found = [tuple(r) for r in recommend_films(ratings.where(~held)).collect()]
    counted = [(r["userId"], r["movieId"], r["rating"], r["held"]) for r in latest_per_user_film(ratings).withColumn("held", held).collect()]
    known = {(u, m) for u, m, _, h in counted if not h}
    assert not known & {(u, m) for u, _, m, _ in found}
    by_user = defaultdict(list)
    for u, rank, m, predicted in sorted(found):
        by_user[u].append((rank, -predicted, m))
    assert set(by_user) == {u for u, _ in known}
    for rows in by_user.values():
        assert [r for r, _, _ in rows] == list(range(1, len(rows) + 1)) and len({m for _, _, m in rows}) == len(rows)
        assert [x[1:] for x in rows] == sorted(x[1:] for x in rows) and all(0.5 <= -p <= 5 for _, p, _ in rows)
    mean = sum(r for *_, r, h in counted if not h) / len(known)
    film = defaultdict(list)
    for _, m, r, h in counted:
        if not h:
            film[m].append(r)
    assert sum(sum(film[m]) / len(film[m]) for _, _, m, _ in found) / len(found) >= mean + 0.2
    recommended = {(u, m) for u, _, m, _ in found}
    hits = [r for u, m, r, h in counted if h and (u, m) in recommended]
    assert len(hits) >= 50 and sum(hits) / len(hits) >= mean + 0.5


def test_best_open_films():
    rng = np.random.default_rng(8)
    for films in (1, 9, 10, 11, 60):
        ids, scores = np.sort(rng.choice(500, films, replace=False)), rng.integers(0, 6, (20, films)) / 1.0
        rated = [rng.choice(500, 200, replace=False).tolist() for _ in scores]
        want = [(k, j) for k, row in enumerate(scores) for _, j in sorted((-s, j) for j, s in enumerate(row) if ids[j] not in rated[k])[:10]]
        assert list(zip(*(x.tolist() for x in best_open_films(scores, ids, pa.array(rated)[0:])))) == want


def test_few_members(spark):
    rows = [(1, 10, 4.0, 1), (1, 11, 1.0, 1), (2, 10, 5.0, 1), (3, None, 5.0, 1)]
    found = [tuple(r)[:3] for r in recommend_films(spark.createDataFrame(rows, RATINGS_DDL)).collect()]
    assert found == [(2, 1, 11)]


# ---------------------------------------------------------------- versions of the movies table


def content(spark, deliveries):
    """Records and catalog rows of made-up deliveries: lists of film numbers whose rows they hold, and a title each."""
    wiki, catalog = [], []
    names = [part.split()[0] for part in CATALOG_SCHEMA.split(", ")]
    for delivery, films in deliveries.items():
        for n, title in films:
            wiki.append((delivery, 0, json.dumps(RECORDS[n] | {"title": title})))
            catalog.append((delivery, *[(CATALOG[n] | {"title": title})[name] for name in names]))
        catalog.append((delivery, *[{"id": "junk", "adult": "False"}.get(name) for name in names]))
    records = spark.createDataFrame(wiki, "delivery_id long, ordinal long, record string")
    rows = spark.createDataFrame(catalog, f"delivery_id long, {CATALOG_SCHEMA}")
    return lambda _, ids: (records.where(F.col("delivery_id").isin(ids)), rows.where(F.col("delivery_id").isin(ids)))


def write_manifest(spark, folder, name, files):
    rows = [(i, delivery, kind, "p", dt.datetime(2021, 1, day), 1) for i, (delivery, kind, day) in enumerate(files)]
    ddl = "file_id BIGINT, delivery_id BIGINT, kind STRING, path STRING, arrived_at TIMESTAMP, n_bytes BIGINT"
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


# ---------------------------------------------------------------- other stores
