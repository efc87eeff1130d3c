"""Catalog deliveries read from files, and traffic matched again after them; all catalog lines are made up."""
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from trafficlens.operators.prepare import sessions as shaped
from trafficlens.plans.rematch import changed_matches, rematch_after_catalog_delivery, touched_devices
from trafficlens.plans.setup import SESSIONS, prepare, read_inputs
from trafficlens.schema import CATALOG_COLUMNS, MATCHED_COLUMNS
from trafficlens.sources.delimited import load_delimited, read_lines
from trafficlens.sources.store import TableStore

WIDE = ";".join(CATALOG_COLUMNS)


def line(tac, label):
    return f"{tac};Name;Maker;;;;;;;;;{label};"


def test_lines_of_a_file_in_many_blocks_are_numbered(spark, tmp_path):
    lines = [f"row {i} " + "x" * (i % 97) for i in range(5000)]
    (tmp_path / "f.csv").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_lines(spark, str(tmp_path / "f.csv"))
        assert spark.read.text(str(tmp_path / "f.csv")).rdd.getNumPartitions() > 5
        assert [(r.line_no, r.line) for r in found.orderBy("line_no").collect()] == [*enumerate(lines, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_delivery_file(spark, tmp_path):
    long = "a;" * 100_001
    text = [WIDE, line("11111111", "M2M") + "\r", "junk", f'22222222;"{long}";' + ";" * 10, "", line("33333333", "Human")]
    (tmp_path / "f.csv").write_text("\n".join(text), newline="")
    loaded, rejected = load_delimited(spark, str(tmp_path / "f.csv"))
    assert {r.imeitac: r.marketingname for r in loaded.collect()} == {"11111111": "Name", "22222222": long, "33333333": "Name"}
    assert sorted(map(tuple, rejected.collect())) == [(3, "junk"), (5, "")]


def test_only_devices_with_a_delivered_prefix_are_touched(spark):
    devices = spark.createDataFrame([("12345678901",), ("1234567",), ("12345699",), ("9",), ("9",)], "imei string")
    touched = lambda *tacs: sorted(r.imei for r in touched_devices(devices, spark.createDataFrame([(t,) for t in tacs], "imeitac string")).collect())
    assert touched("1234567") == ["1234567", "12345678901"]
    assert touched("123456", "9", None) == ["1234567", "12345678901", "12345699", "9"]
    assert touched("12345") == []


def test_delivery_gives_the_sessions_of_a_full_rematch(spark, small_dir, tmp_path):
    catalog, feeds = read_inputs(spark, small_dir)
    sessions = prepare(catalog, feeds)
    devices = shaped(feeds).groupBy("imei").agg(F.count("*").alias("sessions"))
    known = [r.imeitac for r in sessions.matched.select("imeitac").distinct().orderBy("imeitac").limit(3).collect()]
    unknown = sessions.unmatched.select("imei_8").distinct().orderBy("imei_8").first().imei_8
    # One model gets another label, one loses its label, one its text alone, and one becomes known.
    text = [WIDE, line(known[0], "New M2M"), line(known[1], ""), line(known[2], "Human"), line(unknown, "M2M")]
    (tmp_path / "delivery.csv").write_text("\n".join(text))
    found = rematch_after_catalog_delivery(spark, small_dir, str(tmp_path / "delivery.csv"))
    changes = {r.imei[:8]: r for r in found.collect()}
    assert changes[unknown].old_imeitac is None and changes[unknown].new_labels == ["M2M"]

    store = TableStore.for_job(spark, "catalog_rematch")
    merged = store.read("staged_catalog")
    whole = prepare(merged, feeds).sessions
    assertDataFrameEqual(store.read_files(SESSIONS).select(*MATCHED_COLUMNS), whole)
    assertDataFrameEqual(changed_matches(devices, catalog, merged), found)
    assert changed_matches(devices, merged, merged).isEmpty()  # the same delivery again
