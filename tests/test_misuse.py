"""Shared devices and moved machine SIMs on small rows made up for the tests."""
import random
from datetime import datetime, timedelta

from trafficlens.plans.misuse import machine_sims_in_phones, shared_device_groups

START = datetime(2026, 10, 1)


def test_groups_of_shared_devices_match_brute_force(spark):
    draw = random.Random(1)
    rows = [(f"9{draw.randrange(300):04d}", f"{draw.randrange(400):014d}{draw.randrange(10)}") for _ in range(420)]
    chain = [(f"8{i:03d}", f"7{i + j:013d}0") for i in range(60) for j in (0, 1)]  # each shares with the next one only
    odd = [(None, "1" * 15), ("5", None), ("5", ""), ("x1", chain[0][1]), ("6", chain[0][1][:14]), ("7\n", chain[0][1])]
    rows += chain + odd + chain[:5]

    real = {(s, d[:14]) for s, d in rows if s and d and s.isdecimal() and d.isdecimal() and len(d) in (15, 16)}
    group = {s: s for s, _ in real}
    for device in {d for _, d in real}:
        joined = {group[s] for s, d in real if d == device}
        group = {s: min(joined) if g in joined else g for s, g in group.items()}
    want = set()
    for s, g in group.items():
        members = {x for x in group if group[x] == g}
        if len(members) > 1:
            want.add((s, g, len(members), len({d for x, d in real if x in members})))
    found = shared_device_groups(spark.createDataFrame(rows, "imsi string, imei string")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_shared_device_gives_no_groups(spark):
    rows = spark.createDataFrame([("1", "1" * 15), ("2", "2" * 15)], "imsi string, imei string")
    assert shared_device_groups(rows).count() == shared_device_groups(rows.limit(0)).count() == 0


def test_each_series_in_phones_follows_a_machine(spark):
    machine, phone, other, unknown = "1" * 15, "2" * 15, "3" * 15, "4" * 15
    used = {"10": [phone, machine, machine, phone, unknown, other, phone, machine, phone], "11": [phone, phone], "12": [machine],
            "x": [machine, phone]}
    records = [(imsi, imei, "4G", 100 * len(imsi) + i if imsi == "10" else 900 + i, START + timedelta(hours=i // 2))
               for imsi, devices in used.items() for i, imei in enumerate(devices)]
    random.Random(2).shuffle(records)
    found = machine_sims_in_phones(
        spark.createDataFrame(records, "imsi string, imei string, product string, xdr_id long, call_start_ts timestamp"),
        spark.createDataFrame([(machine, True), (phone, False), (other, False)], "imei string, machine boolean")).collect()
    hours = lambda h: START + timedelta(hours=h)
    plain = sorted((r.imsi, r.xdr_id, r.from_imei, r.to_imei, r.started_at.replace(tzinfo=None), r.last_at.replace(tzinfo=None), r.sessions)
                   for r in found)
    assert plain == [("10", 203, machine, phone, hours(1), hours(3), 3), ("10", 208, machine, phone, hours(4), hours(4), 1)]
