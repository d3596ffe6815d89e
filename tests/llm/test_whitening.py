import math

import numpy as np
import pytest

from flatfold.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, white int, place int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in vectors], SCHEMA)


def by_hand(vectors, components):
    """{(id, component): (n, deviation, |whitened|, explained)} with one local matrix and whole numbers."""
    good = [(i, v) for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for _, v in good]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    apart = [[n * c - s for c, s in zip(row, sums)] for row in x]
    centred = np.array(apart, float) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for k in range(1, components + 1):
        for (i, _), row, own in zip(good, apart, centred @ axes[:, -k] / variances[-k] ** 0.5):
            found[i, k] = (n, sum(c * c for c in row), abs(own), variances[-k] / variances.sum())
    return found


@pytest.mark.parametrize("rows, block", [(300, 1 << 16), (300, 60), (7, 60)])
def test_components_match_one_local_matrix(spark, monkeypatch, rows, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    monkeypatch.setattr(whitening, "BLOCKS_IN_TASK", 2)
    draw = np.random.default_rng(rows)
    vectors = [(i, (draw.normal(size=6) * [3, 2, 1, 0.5, 0.2, 0.1] + 7).tolist()) for i in range(rows)]
    vectors += [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, vectors[3][1])]
    found = whitening.whiten(table(spark, vectors), 4).collect()
    expected = by_hand(vectors, 4)
    assert {(r.vec_id, r.component) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        n, deviation, size, explained = expected[r.vec_id, r.component]
        assert (r.n, int(r.deviation)) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-9)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
    same = {r.component: r.whitened for r in found if r.vec_id == 3}
    assert all(r.whitened == pytest.approx(same[r.component], abs=1e-9) for r in found if r.vec_id == 904)


def test_deviation_is_exact_beyond_a_long(spark):
    vectors = [(i, [1e12 * i, 1.0]) for i in range(3)]
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(table(spark, vectors)).collect()}
    assert found == {i: by_hand(vectors, 1)[i, 1][1] for i in range(3)}
    assert found[0] > 1 << 63


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        assert whitening.whiten(table(spark, vectors)).count() == 0


def test_other_lengths_are_left_out(spark):
    vectors = [(1, [1.0, 2.0]), (2, [2.0, 5.0]), (3, [4.0, 1.0]), (4, [1.0]), (None, [0.0, 0.0])]
    assert {r.vec_id for r in whitening.whiten(table(spark, vectors)).collect()} == {1, 2, 3, None}


def test_whitened_embeddings(spark, small):
    found = whitening.whitened_embeddings(spark, small)
    assert dict(found.dtypes)["deviation"] == "bigint"
    assert found.count() == 8 * spark.read.parquet(f"{small}/embeddings.parquet").count()
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-4
