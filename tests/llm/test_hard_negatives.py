"""Hard negatives against scores computed for every pair."""

import math

import numpy as np
import pytest

from erpmart.llm.hard_negatives import embedding_negatives, windowed_pairs

SCHEMA = "vec_id long, embedding array<float>, label int"


def every_pair(rows):
    used = []
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used.append((i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(vector, float)).astype(int)))
    out = []
    for anchor, label, vector in used:
        if anchor % 100:
            continue
        scores = sorted((-int(v @ vector), i, other) for i, other, v in used if i != anchor)
        for positive_score, positive, _ in [s for s in scores if s[2] == label][:5]:
            p = -positive_score
            near = [(i, -s) for s, i, other in scores if other != label and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(anchor, positive, k + 1, i, p, n) for k, (i, n) in enumerate(near)]
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in embedding_negatives(df).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_equals_scores_of_every_pair(spark, data_root, scale):
    df = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "embedding", "label")
    assert sorted(tuple(r) for r in embedding_negatives(df).collect()) == every_pair([tuple(r) for r in df.collect()])


def test_copies_ties_and_zero_scores(spark):
    # Made-up vectors: many equal ones, zeros and opposite directions.
    rows = [(i, [1.0, 0.5] if i % 3 else [0.0, 0.0], i % 2) for i in range(60)]
    rows += [(100, [-1.0, 0.0], 0), (200, [1.0, 0.25], 1), (300, [0.0, 0.0], 1)]
    assert found(spark, rows) == every_pair(rows)


def test_odd_rows_take_no_part(spark):
    # Made-up vectors with missing and infinite parts.
    bad = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 2), (6, [1.0, 1.0], None)]
    good = [(100, [1.0, 1.0], 1), (101, [1.0, 1.0], 1), (102, [1.0, 0.9], 2)]
    assert found(spark, bad + good) == [(100, 101, 1, 102, 131072, 124416)]
    assert found(spark, bad) == [] and found(spark, good[1:]) == []


def test_join_finds_every_pair_in_the_window():
    rng = np.random.default_rng(5)
    queries, rows = rng.normal(size=(20, 30)) * np.geomspace(1, 20, 30), rng.normal(size=(400, 30)) * np.geomspace(0.1, 20, 30)
    scores = queries @ rows.T
    allowed = rng.random(scores.shape) < 0.7
    for quantiles in [(0.9, 0.99), (0.4, 0.6), (0.999, 1.0)]:
        # A little wider, as two ways to sum a product differ in the last digits.
        low, high = np.quantile(scores, quantiles, axis=1) + np.array([[-1e-9], [1e-9]])
        q, r, score = windowed_pairs(queries, low, high, rows, allowed)
        expected = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
        assert sorted(zip(q, r, strict=True)) == sorted(zip(*expected, strict=True)) and len(q)
        assert np.allclose(score, scores[q, r])
