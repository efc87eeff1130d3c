"""The subscriber register on made-up classes by date, and after a date is run again."""
from datetime import date

from trafficlens.plans.register import daily_classes, register_of, run_register
from trafficlens.schema import FEATURES
from trafficlens.sources.store import TableStore


def test_series_of_equal_classes(spark):
    day = lambda d: date(2026, 10, d)
    rows = [("1", 1, "M2M", "catalog"), ("1", 2, "M2M", "catalog"), ("1", 5, "M2M", "catalog"), ("1", 6, "M2M", "model"),
            ("1", 9, "M2M", "catalog"), ("2", 3, "Human", "model")]
    classes = spark.createDataFrame([(day(d), s, c, o) for s, d, c, o in rows],
                                    "call_start_dt date, imsi string, m2m_or_human string, source string")
    assert {tuple(r) for r in register_of(classes).collect()} == {
        ("1", "M2M", "catalog", day(1), day(5), 3), ("1", "M2M", "model", day(6), day(8), 1),
        ("1", "M2M", "catalog", day(9), None, 1), ("2", "Human", "model", day(3), None, 1)}


def test_running_the_latest_date_again_changes_nothing(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    whole = sorted(map(str, run_register(spark, small_dir, store).collect()))
    latest = str(store.read_partitions("classes_by_date").selectExpr("max(call_start_dt)").first()[0])
    assert sorted(map(str, run_register(spark, small_dir, store, [latest]).collect())) == whole


def test_only_distinct_labels_are_sorted(spark):
    schema = "call_start_dt date, imsi string, m2m_or_human string, " + ", ".join(f"{f} string" for f in FEATURES)
    rows = spark.createDataFrame([], schema)
    model = spark.createDataFrame([], "token string, category string, prob double, prior double, log_absent double")
    plan = daily_classes(rows, rows, model)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [next(line for line in plan[i + 1:] if "Aggregate(" in line) for i, line in enumerate(plan) if "partial_min(m2m_or_human" in line]
    assert below and all(" HashAggregate(" in line for line in below)
