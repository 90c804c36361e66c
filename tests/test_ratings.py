"""Ratings analytics against brute-force answers on made-up rows."""

import datetime as dt
import random

import pytest

from cinelake.operators.profile import describe_numeric, histogram
from cinelake.plans import ratings as R


@pytest.fixture()
def small(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        film = 1 if rnd.random() < 0.3 else rnd.randint(2, 60)
        rows.append((rnd.randint(1, 200), film, rnd.randint(1, 10) / 2, rnd.randint(820454400, 1546300799)))
    rows += rows[:50]
    rows += [(5, None, 3.0, 900000000), (6, 7, None, 900000000)]
    return rows, spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "rating DOUBLE")
    r = describe_numeric(df, "rating").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert r["stddev"] == pytest.approx(1.2909944, rel=1e-6)


def test_histogram_bins(spark, small):
    rows, df = small
    out = histogram(spark, df, "rating", 10).orderBy("bin").collect()
    assert [r["bin"] for r in out] == list(range(1, 11))
    vals = [r[2] for r in rows if r[2] is not None]
    assert sum(r["n"] for r in out) == len(vals)
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 10
    brute = [0] * 10
    for v in vals:
        b = 1 + sum(1 for i in range(1, 10) if v >= lo + w * i)
        brute[b - 1] += 1
    assert [r["n"] for r in out] == brute


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "rating DOUBLE")
    out = histogram(spark, df, "rating", 10).orderBy("bin").collect()
    assert out[0]["lower"] == 2.5 and out[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["n"] for r in out) == 2


def test_latest_rating(spark, small):
    rows, df = small
    best = {}
    for u, m, r, t in rows:
        if m is None or r is None:
            continue
        k = (u, m)
        cur = best.get(k)
        n = cur[2] + 1 if cur else 1
        if cur is None or (t, r) > (cur[0], cur[1]):
            best[k] = (t, r, n)
        else:
            best[k] = (cur[0], cur[1], n)
    got = {(r["userId"], r["movieId"]): (r["rated_at"], r["rating"], r["n_versions"])
           for r in R.latest_per_user_film(df).collect()}
    assert len(got) == len(best)
    for k, (t, r, n) in best.items():
        at, rating, versions = got[k]
        assert rating == r and versions == n
        assert at.replace(tzinfo=dt.timezone.utc).timestamp() == t


def test_most_rated_ties_and_rank(spark, small):
    rows, df = small
    counts = {}
    for _, m, _, _ in rows:
        if m is not None:
            counts[m] = counts.get(m, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["movieId"], r["n_ratings"]) for r in R.most_rated(df).orderBy("rank").collect()]
    assert got == want


def test_approximations_within_bounds(spark, small):
    rows, df = small
    users = {}
    for u, m, _, _ in rows:
        if m is not None:
            users.setdefault(m, set()).add(u)
    for r in R.approx_raters_per_film(df).collect():
        exact = len(users[r["movieId"]])
        assert abs(r["n_users_est"] - exact) <= 0.08 * exact
    per_user = {}
    for u, _, rt, _ in rows:
        if rt is not None:
            per_user[u] = per_user.get(u, 0) + 1
    counts = sorted(per_user.values())
    n = len(counts)
    for r in R.approx_activity_quantiles(df).collect():
        ranks = [i for i, c in enumerate(counts, 1) if c == r["value"]]
        assert any(abs(i - r["p"] * n) <= 0.01 * n + 1 for i in ranks)


def test_sketches_of_raters_are_not_all_held_at_once(spark, small):
    plan = R.approx_raters_per_film(small[1])._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # sorts by film once it meets many


def _global_mean_rmse(train, scored):
    mu = train.agg({"rating": "avg"}).first()[0]
    return scored.selectExpr(f"sqrt(avg(pow({mu} - rating, 2))) AS r").first()["r"]
