import numpy as np
import pytest

from cinelake.llm.neighbours import hilbert_keys, nearest, on_curves, possibly_nearest, ranked

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_places_on_curves_come_without_vectors(spark):
    rows = spark.createDataFrame([(i, [float(i % 7), float(i % 5), 1.0]) for i in range(60)], "vec_id long, vector array<float>")
    places = ranked(on_curves(rows, 3))
    assert places.columns == ["curve", "vec_id", "rank"]
    found = places.collect()
    for curve in range(3):
        assert sorted(r["rank"] for r in found if r.curve == curve) == list(range(60)) == sorted(r.vec_id for r in found if r.curve == curve)


def exact(x, query, k):
    score = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
    return [i for i in np.lexsort((np.arange(len(x)), score)) if i != query][:k], score


@pytest.mark.parametrize("scale, offset", [(1, 0), (1, 1e6), (1e-170, 0), (1e154, 0), (1e200, 0)])
def test_few_vectors_are_left_to_compare_and_none_of_the_nearest_is_lost(scale, offset):
    x = np.random.default_rng(2).normal(size=(500, 8))
    x[100:120] = x[7]
    x = (x + offset) * scale
    near = np.arange(10, 490)
    with np.errstate(over="ignore"):
        squares = (x**2).sum(axis=1)
        for y in x[:10]:
            score = np.sqrt(((x[near] - y) ** 2).sum(axis=1))
            left = possibly_nearest(x, squares, y, near, 5)
            assert set(near[score <= np.sort(score)[4]]) <= set(left)
            assert scale != 1 or offset or len(left) <= 20
    assert list(possibly_nearest(x, squares, x[0], near[:4], 5)) == list(near[:4])


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    x[5] = x[6] = x[100]
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA).repartition(3)
    rows = nearest(df, lambda id: id % 100 == 0, block=256).collect()
    hits = 0
    for query in range(0, 3000, 100):
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        best, score = exact(x, query, 10)
        assert [r.rank for r in found] == list(range(1, 11)) and [(r.score, r.vec_id) for r in found] == sorted((r.score, r.vec_id) for r in found)
        assert [r.score for r in found] == pytest.approx([score[r.vec_id] for r in found], rel=1e-12)
        hits += len({r.vec_id for r in found} & set(best))
    assert hits >= 0.9 * 300


def test_odd_vectors(spark):
    odd = [(100, None, 0), (200, [0.0, 0.0], 0), (300, [1.0, None], 0), (400, [float("nan"), 1.0], 0), (500, [float("inf"), 1.0], 0), (None, [1.0, 1.0], 0), (600, [1.0], 0), (700, [], 0)]
    good = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (2, [0.0, 1.0], 0)]
    found = nearest(spark.createDataFrame(odd + good, SCHEMA), lambda id: id % 100 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in found) == [(0, 1, 1, 0.0), (0, 2, 2, 1.414214)]
    assert nearest(spark.createDataFrame([], SCHEMA), lambda id: id % 100 == 0).collect() == []
