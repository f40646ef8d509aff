"""Mined negatives against scoring every pair, and the bounds that the codes give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import hard_negatives
from linkloom.llm.hard_negatives import Coder, mine_hard_negatives
from tests.compare import plan_text

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank int"


def every_pair(rows, positives=5, negatives=10):
    """The same choice from all scores, computed directly."""
    rows = {i: (np.floor(np.float64(np.float32(x)) * 256).astype(int), label) for i, x, label, *_ in rows}
    out = set()
    for anchor in (i for i in rows if i % 10 == 0):
        x, label = rows[anchor]
        scored = sorted((-int(x @ other), i, own) for i, (other, own) in rows.items() if i != anchor)
        for score, positive, _ in [one for one in scored if one[2] == label][:positives]:
            able = [one for one in scored if one[2] != label and 30 * -score <= 100 * -one[0] <= 90 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(able[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 70)) + rng.normal(size=(4, 70))[np.arange(400) % 4]
    x[200:240] = x[100]  # repeated vectors tie
    x[:20] = -x[20:40]
    x[50] = 0
    return [(i, [float(v) for v in x[i]], int(i % 4), "", 1) for i in range(400)]


def mined(spark, rows):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    result = [tuple(row) for row in found.collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    assert mined(spark, rows) == every_pair(rows)


def test_odd_rows_take_no_part(spark, rows):
    odd = [
        (1000, None, 1, "", 1), (1010, [None] * 70, 1, "", 1), (1020, [float("nan")] * 70, 1, "", 1), (None, rows[0][1], 1, "", 1),
        (1030, [float("inf")] * 70, 1, "", 1), (1040, rows[3][1], None, "", 1), (1050, [1.0], 1, "", 1), (1060, [], 1, "", 1),
    ]
    assert mined(spark, rows[:60] + odd + rows[:30]) == every_pair(rows[:60])
    assert mined(spark, odd[:5]) == set()


def test_bounds_hold_and_are_narrow():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 100)) * 99
    coder = Coder(100)
    for query in [*x[:20], np.zeros(100), np.ones(100)]:
        low, high = coder.bounds(query, *coder.encode(x))
        exact = x @ query
        assert (low <= exact).all() and (exact <= high).all()
        assert (high - low <= 0.5 * np.linalg.norm(query) * np.linalg.norm(x, axis=1) + 1e-6).all()


def test_packed_vectors_are_never_broadcast(spark):
    rows = [(i, [float(i % 7), 1.0], i % 3, None, None) for i in range(60)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert "BroadcastHashJoin" not in plan_text(found)
