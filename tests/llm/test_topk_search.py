import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm.topk_search import best_of_group, search, usable, whole_numbers


def brute(rows, k):
    out = []
    for q, v in rows:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [2, 3000])
def test_matches_brute_force_with_ties(spark, spread):
    draw = np.random.default_rng(spread)
    rows = [(i, draw.integers(-spread, spread, 5 if i % 7 else 3).tolist()) for i in range(700)]
    table = spark.createDataFrame([*rows, rows[3], (None, [1] * 5)], "vec_id long, vector array<long>")
    found = search(table, F.col("vec_id") % 100 == 0, k=10).collect()
    assert sorted(map(tuple, found)) == brute(rows, 10)


def test_fewer_candidates_than_k_and_large_numbers(spark):
    rows = [(0, [2 ** 31, 1]), (1, [2 ** 30, 3]), (100, [5, 2 ** 29])]
    found = search(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == brute(rows, 10)


def test_blocks_beyond_the_bound_are_skipped_without_loss():
    draw = np.random.default_rng(1)
    vectors = np.sort(draw.integers(-50, 50, (4000, 4)), axis=0)  # sorted: blocks differ, so bounds bite
    query, ids = draw.integers(-50, 50, (6, 4)), np.arange(4000)
    q, i, s = best_of_group(query, np.arange(-6, 0), vectors, ids, 10)
    for n in range(6):
        scores = vectors @ query[n]
        want = np.lexsort((ids, -scores))[:10]
        assert sorted(zip(-s[q == n - 6], i[q == n - 6])) == sorted(zip(-scores[want], want))


def test_vectors_with_missing_parts_are_unusable(spark):
    rows = [(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([-0.5, 2.0],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r.v for r in table.where(usable(F.col("v"))).select(whole_numbers(F.col("v")).alias("v")).collect()] == [[-512, 2048]]


def test_empty_table(spark):
    assert search(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).collect() == []


def test_blocks_of_queries_are_not_broadcast(spark):
    rows = spark.range(300).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("vector"))
    found = search(rows, F.col("vec_id") % 100 == 0)
    assert len(found.collect()) == 30
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
