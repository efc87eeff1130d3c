from pyspark.sql import functions as F

from trafficlens.functions import clean_token, fixed_width, key_prefix, numeric_remainder, raw_token, resolve_label


def test_fixed_width_cuts_then_strips_trailing_spaces(spark):
    rows = [("meter fw 2  ",), ("  lead",), ("x" * 36,), ("",), (None,), ("Ünïcödé " * 4,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(fixed_width("v")).collect()]
    assert got == ["meter fw 2", "  lead", "x" * 20, "", None, ("Ünïcödé " * 4)[:20].rstrip(" ")]


def test_fixed_width_renders_integers_in_decimal(spark):
    df = spark.createDataFrame([(443,), (None,), (12345678901234567,)], "v bigint")
    assert [r[0] for r in df.select(fixed_width("v")).collect()] == ["443", None, "12345678901234567"]


def test_prefixes_of_short_empty_and_spaced_ids(spark):
    df = spark.createDataFrame([("356938035643809",), ("1234567",), ("",), (None,), (" 35693803",)], "imei string")
    got = df.select(key_prefix("imei", 8), key_prefix("imei", 6)).collect()
    assert [tuple(r) for r in got] == [("35693803", "356938"), ("1234567", "123456"), ("", ""),
                                       (None, None), (" 3569380", " 35693")]


def test_tokens(spark):
    df = spark.createDataFrame(
        [("gi_proto_info_ua", "Browser 1 (Mobile; T"), ("gi_proto_info_ua_content", "application/jsonl"),
         ("gi_xdr_protocol_id", "443"), ("gi_xdr_url_host", None), ("gi_xdr_dest_ip", ""),
         ("gi_proto_info_ua", " lead space")], "a string, v string")
    got = df.select(clean_token("a", "v"), raw_token("a", "v")).collect()
    assert [tuple(r) for r in got] == [
        ("gi_proto_info_ua-Browser_1 (Mobile; T", "gi_proto_info_ua-Browser 1 (Mobile; T"),
        ("gi_proto_info_ua_content-application/jso", "gi_proto_info_ua_content-application/jsonl"),
        ("gi_xdr_protocol_id-443", "gi_xdr_protocol_id-443"),
        (None, None),
        ("gi_xdr_dest_ip-", "gi_xdr_dest_ip-"),
        ("gi_proto_info_ua-_lead space", "gi_proto_info_ua- lead space"),
    ]


def test_numeric_remainder(spark):
    rows = [("206010000000005",), ("206010000000001",), (" 20 ",), ("20601-UNKNOWN",), ("",), (None,),
            ("9" * 60 + "5",), ("+5",)]
    df = spark.createDataFrame(rows, "imsi string")
    got = [r[0] for r in df.select(numeric_remainder("imsi", 5)).collect()]
    assert got == [0, 1, 0, None, None, None, 0, None]
    got3 = [r[0] for r in df.select(numeric_remainder("imsi", 3)).collect()]
    assert got3[:3] == [206010000000005 % 3, 206010000000001 % 3, 20 % 3]


def test_resolve_label_examples(spark):
    rows = [("Human", "M2M"), ("Human/M2M", "M2M"), ("human", "M2M"), (None, "Human"), ("unknown", ""),
            ("", None), (" M2M", "Human")]
    df = spark.createDataFrame(rows, "m2m_or_human2 string, m2m_or_human1 string")
    got = [r[0] for r in df.select(resolve_label()).collect()]
    assert got == ["Human", "Human/M2M", "M2M", "Human", "", None, " M2M"]


def test_a_number_before_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("123\n",), ("12",), (" 7 ",), ("1a",)], "imsi string")
    assert [r[0] for r in df.select(numeric_remainder("imsi")).collect()] == [None, 2, 2, None]


def test_session_builder_keeps_existing_settings(spark):
    from trafficlens.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == "13"
    spark.conf.set("spark.sql.shuffle.partitions", before)
