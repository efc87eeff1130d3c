import random

from trafficlens.operators.ordering import cap_rows, number_rows


def rows_with_hot_copies():
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a", None, "c"]), rng.randint(0, 5), rng.choice(["x", "y"])) for _ in range(300)]
    rows += [("hot", 1, "same")] * 250  # one group of identical rows holding a large share
    return rows


def key(r):
    return tuple((v is not None, v if v is not None else 0) if not isinstance(v, str) else (True, v)
                 if v is not None else (False, "") for v in r)


def test_number_rows_matches_a_sorted_enumeration(spark):
    rows = rows_with_hot_copies()
    df = spark.createDataFrame(rows, "k string, n int, t string")
    got = sorted((r.recno, r.k, r.n, r.t) for r in number_rows(df, ["k"], chunk_rows=16).collect())
    ordered = sorted(rows, key=key)
    want = [(i + 1,) + r for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_number_rows_with_limit_keeps_the_first_rows(spark):
    rows = rows_with_hot_copies()
    df = spark.createDataFrame(rows, "k string, n int, t string")
    got = number_rows(df, ["k"], limit=120, chunk_rows=16).collect()
    assert sorted(r.recno for r in got) == list(range(1, 121))


def test_numbered_rows_are_not_shuffled_after_they_are_stored(spark):
    df = spark.createDataFrame(rows_with_hot_copies(), "k string, n int, t string")
    plan = number_rows(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the ranges' sizes


def test_cap_rows_is_a_stable_sub_multiset(spark):
    rows = rows_with_hot_copies()
    df = spark.createDataFrame(rows, "k string, n int, t string")
    a = sorted(map(tuple, cap_rows(df, 200).collect()), key=key)
    b = sorted(map(tuple, cap_rows(df, 200).collect()), key=key)
    assert len(a) == 200 and a == b
    pool = list(rows)
    for r in a:
        pool.remove(r)
    assert len(cap_rows(df, 10_000).collect()) == len(rows)
