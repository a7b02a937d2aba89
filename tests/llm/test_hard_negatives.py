"""Hard negatives against a comparison of all vectors. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from profilesync.llm import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, score string"


def expected_rows(rows, is_anchor):
    kept = sorted({(i, label, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v)) for i, label, v in rows
                   if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)})
    found = []
    for anchor, own, vector in kept:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in kept if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("components", [400, 1_024_000])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, components):
    """With small blocks, anchors and rows meet in many tasks."""
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    rng = np.random.default_rng(components)
    centres = rng.standard_normal((6, 8))
    vectors = [(rng.choice([0.1, 1, 3]) * (centres[rng.integers(6)] + 0.4 * rng.standard_normal(8))).tolist() for _ in range(150)]
    vectors += [vectors[3]] * 30 + [[0.0] * 8] * 4 + [[1.0, 2.0]] * 3
    rows = [(i, int(rng.integers(3)), v) for i, v in enumerate(vectors)]
    rows += [rows[0], (900, None, vectors[0]), (901, 1, None), (902, 1, [None] * 8), (903, 1, [float("nan")] * 8), (None, 1, vectors[1]), (904, 1, [])]
    table = spark.createDataFrame([(*r, "own") for r in rows], ROWS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = expected_rows(rows, lambda i: i % 5 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "own")], ROWS)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0
