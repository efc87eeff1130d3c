import random
import re

from pyspark.sql import functions as F

from trafficlens.operators.matching import longest_prefix_join, prefix_join, prefix_unmatched
from trafficlens.plans.setup import prepare, read_inputs

CAT_SCHEMA = "imeitac string, m2m_or_human string"
FACT_SCHEMA = "imsi string, imei string"


def brute_force(facts, catalog, lengths=(8, 7, 6)):
    tacs = {t for t, _ in catalog}
    out, unmatched = [], []
    for imsi, imei in facts:
        for n in lengths:
            p = imei[:n]
            if p in tacs:
                out += [(imsi, imei, t, lab, f"{n}C_MATCH") for t, lab in catalog if t == p]
                break
        else:
            unmatched.append((imsi, imei))
    return sorted(out), sorted(unmatched)


def run(spark, facts, catalog, **options):
    f = spark.createDataFrame(facts, FACT_SCHEMA)
    c = spark.createDataFrame(catalog, CAT_SCHEMA)
    m = longest_prefix_join(f, c, **options).select("imsi", "imei", "imeitac", "m2m_or_human", "imei_match")
    u = prefix_unmatched(f, c, **options)
    return sorted(tuple(r) for r in m.collect()), sorted(tuple(r) for r in u.collect())


def test_longest_prefix_cases(spark):
    catalog = [("35693803", "Human"), ("3569380", "M2M"), ("356938", "M2M"),
               ("356938", "Human/M2M"),  # repeated TAC with another label: fan-out
               ("123456", "Human")]
    facts = [("1", "356938035643809"), ("2", "356938099999999"), ("3", "356938199999999"),
             ("4", "123456"),          # a 6-character IMEI equal to a TAC is tagged by the first tier
             ("5", "999999999999999"), ("6", "356938035643809"), ("7", " 35693803564380")]
    got, un = run(spark, facts, catalog)
    want, want_un = brute_force(facts, catalog)
    assert got == want and un == want_un
    assert ("4", "123456", "123456", "Human", "8C_MATCH") in got


def test_matched_plus_unmatched_is_every_session_with_unique_tacs(spark):
    rng = random.Random(7)
    tacs = sorted({"".join(rng.choice("0123") for _ in range(rng.choice([6, 7, 8]))) for _ in range(80)})
    catalog = [(t, rng.choice(["Human", "M2M"])) for t in tacs]
    facts = [(str(i), "".join(rng.choice("0123") for _ in range(rng.choice([7, 15, 16])))) for i in range(400)]
    got, un = run(spark, facts, catalog)
    want, want_un = brute_force(facts, catalog)
    assert got == want and un == want_un
    assert len(got) + len(un) == len(facts)


def test_single_tier_round(spark):
    f = spark.createDataFrame([("1", "356938035643809"), ("2", "3569380")], FACT_SCHEMA)
    c = spark.createDataFrame([("3569380", "M2M"), ("3569380", "M2M")], CAT_SCHEMA)
    rows = prefix_join(f, c, length=7).select("imsi", "imei_match").collect()
    assert sorted(tuple(r) for r in rows) == [("1", "7C_MATCH")] * 2 + [("2", "7C_MATCH")] * 2


def test_large_catalog_matches_alike_and_joins_the_sessions_once(spark):
    catalog = [("35693803", "Human"), ("3569380", "M2M"), ("356938", "M2M"), ("356938", "Human"), ("123456", "Human")]
    facts = [("1", "356938035643809"), ("2", "356938035643809"), ("2", "356938099999999"), ("3", "356938199999999"),
             ("3", "356938199999999"), ("4", "123456"), ("5", "999999999999999")]
    assert run(spark, facts, catalog, max_broadcast_rows=0) == brute_force(facts, catalog)

    f, c = spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(catalog, CAT_SCHEMA)
    joined = longest_prefix_join(f, c, max_broadcast_rows=0, keep_unmatched=True)
    assert [r.imsi for r in joined.where("imei_match IS NULL").collect()] == ["5"]
    # The tree shows each operator further right than those it feeds.
    above, joins = 10 ** 6, 0
    lines = joined._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "RDD [imsi" in line)
    for line in reversed(lines[:at + 1]):
        depth = re.search(r"\w", line).start()
        if depth < above:
            above, joins = depth, joins + line[depth:].startswith("Join")
    assert joins == 1


def test_sessions_are_distributed_before_they_carry_catalog_columns(spark, small_dir):
    plan = prepare(*read_inputs(spark, small_dir), buckets=4).sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("BroadcastHashJoin") < plan.index("REBALANCE_PARTITIONS_BY_COL")


def test_prefixes_are_not_shuffled(spark, small_dir):
    plan = prepare(*read_inputs(spark, small_dir), buckets=4).sessions._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "imei_8" in above and "imei_8" not in below
