"""Hard-negative mining against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestar.llm.hard_negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def every_pair(rows):
    """What mining must return, from all scores of all rows."""
    usable = [(i, lab, [math.floor(256 * float(x)) for x in v]) for i, lab, v, *_ in rows if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, label, q in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, lab) for i, lab, v in usable if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [(-n, i) for n, i, lab in scored if lab != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            result += [(anchor, positive, k, i, -p, n) for k, (n, i) in enumerate(hard, 1)]
    return sorted(result)


@pytest.mark.parametrize("round_anchors", [50_000, 20])
def test_equals_scoring_every_pair(spark, round_anchors):
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 1, (12, 8))
    rows = []
    for i in range(600):
        v = (centers[i % 12] + rng.normal(0, 0.02 if i % 3 else 0.5, 8)) * rng.choice([0.1, 1, 4])
        rows.append((i, int(rng.integers(3)), [float(np.float32(x)) for x in v], "x", 1))
    rows += [(1000 + i, r[1], r[2], "x", 1) for i, r in enumerate(rows[:60])]  # equal vectors
    rows += [
        (2000, 1, None, "x", 1), (2005, None, rows[0][2], "x", 1), (2010, 1, [float("nan")] * 8, "x", 1), (2015, 1, [None, 1.0], "x", 1),
        (2020, 1, [], "x", 1), (2025, 2, [0.0] * 8, "x", 1), (2030, 0, [1.0, 2.0], "x", 1), (None, 1, rows[0][2], "x", 1), (2035, 0, [float("inf")] * 8, "x", 1),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, round_anchors=round_anchors).collect())
    assert got == every_pair(rows) and len(got) > 500


def test_ranges_leave_out_rows_but_none_that_reach_the_score():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(0, 100, (40, 16)), 25, axis=0) + rng.normal(0, 1, (1000, 16))
    vectors *= 400 / np.linalg.norm(vectors, axis=1, keepdims=True)
    bucket = Bucket(np.arange(1000), np.zeros(1000, int), vectors)
    anchors = vectors[::50]
    needed = 0.995 * (anchors**2).sum(axis=1)
    seen = 0
    for a, rows in bucket.candidates(anchors, needed):
        reach = np.flatnonzero(vectors @ anchors[a] >= needed[a])
        if rows is not None:
            assert set(reach) <= set(rows)
            seen += len(rows) < 500
    assert seen > 10


def test_no_vectors_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).count() == 0 and mine_hard_negatives(one, F.lit(False)).count() == 0
