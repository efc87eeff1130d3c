import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import hard_negatives as module
from trafficlens.llm.hard_negatives import Heaps, hard_negatives, product

SCHEMA = "vec_id long, label int, vector array<long>"


def brute(rows, positives=5, negatives=3):
    out = []
    for a, (anchor, own, vector) in enumerate(rows):
        if anchor % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label == own) for n, (i, label, v) in enumerate(rows)
                        if n != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            close = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(33, 70, 41), (128, 64, 99), (1, 200, 3), (65, 65, 65)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2 ** 28, 2 ** 28, shape[:2]), draw.integers(-2 ** 28, 2 ** 28, shape[1:])
    assert (product(a, b) == a @ b).all()


def test_heaps_of_tiles_merge_to_the_heap_of_the_whole():
    draw = np.random.default_rng(2)
    scores, allowed = draw.integers(-9, 9, (4, 60)), draw.random((4, 60)) < .7
    low, high = np.array([[-5, 0]] * 4), np.array([[3, 8]] * 4)
    whole, parts = Heaps(low, high, 3), Heaps(low, high, 3)
    whole.add(scores, allowed, np.arange(60))
    for start in (40, 0, 20):
        parts.add(scores[:, start:start + 20], allowed[:, start:start + 20], np.arange(start, start + 20))
    assert (whole.ids == parts.ids).all() and (whole.scores == parts.scores).all()


@pytest.mark.parametrize("labels", [1, 4, 400])
def test_matches_brute_force_over_many_tiles(spark, monkeypatch, labels):
    monkeypatch.setattr(module, "CANDIDATES", 90)
    monkeypatch.setattr(module, "ANCHORS", 3)
    draw = np.random.default_rng(labels)
    # A third of the rows share one label, and small numbers make ties.
    rows = [(i, 0 if i % 3 == 0 else int(draw.integers(labels)), draw.integers(-3, 4, 4 if i % 5 else 6).tolist()) for i in range(600)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == brute(rows)


def test_odd_rows(spark):
    rows = [(50, 1, [4, 4]), (50, 1, [4, 4]), (3, 1, [2, 2]), (4, 2, [3, 3]), (4, 2, [3, 3]), (100, 7, [1, 1]), (5, 2, [-1, 9])]
    odd = [(6, None, [4, 4]), (7, 2, None), (None, 2, [3, 3]), (8, 2, []), (150, 1, [])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], f"{SCHEMA}, dim int, anchor string")
    found = hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == brute(rows) != []


def test_scores_beyond_64_bits_are_refused(spark):
    rows = [(0, 1, [2 ** 40]), (1, 1, [2 ** 40])]
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_tiles_of_anchors_are_not_broadcast(spark, monkeypatch):
    plans, store = [], module.materialize

    def stored(df, name):
        if name == "heaps":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(module, "materialize", stored)
    hard_negatives(spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(100)], SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(plans) == 2 and not any("BroadcastHashJoin" in plan for plan in plans)
