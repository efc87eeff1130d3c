from trafficlens.sources.delimited import load_delimited_lines

HEADER = "imeitac;marketingname;manufacturer;band;brand;model;os;nfc_enabled;bluetooth_enabled;wlan_enabled;device_type;m2m_or_human2;m2m_or_human1"


def test_loaded_and_rejected_lines(spark):
    lines = [
        (1, HEADER),
        (2, "11111111;Kite 1;Maker;B3;Brand;K-1;OS;Y;N;;Phone;Human;M2M"),
        (3, '22222222;"Yara 2; Pro";Maker;B3;Brand;Y-2;OS;;;N;Router;M2M;M2M'),
        (4, '33333333;"";Maker;B3;Brand;R-3;OS;Y;Y;Y;Handheld;Human;Human'),
        (5, "44444444;Sable 4;Maker;B3;Brand;S-4;OS;Y;;;Phone;;Human\r"),
        (6, ""),
        (7, "#### export truncated ####"),
        (8, "55555555;Extra;Maker;B3;Brand;E-5;OS;N;Y;Y;Phone;Human;Human;extra"),
        (9, "66666666;Short;Maker;B3;Brand;S-6;OS;N;N;"),
        (10, ' 77777777;Ünï "x";Maker;B3;Brand;U-7;OS;N;N;N;Phone; M2M;Human '),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    loaded, rejected = load_delimited_lines(df)
    got = {r.imeitac: r for r in loaded.collect()}
    assert sorted(got) == [" 77777777", "11111111", "22222222", "33333333", "44444444"]
    assert got["22222222"].marketingname == "Yara 2; Pro"
    assert got["33333333"].marketingname is None
    assert got["44444444"].m2m_or_human1 == "Human" and got["44444444"].m2m_or_human2 is None
    assert got["11111111"].wlan_enabled is None
    assert got[" 77777777"].marketingname == 'Ünï "x"' and got[" 77777777"].m2m_or_human1 == "Human "
    assert sorted(r.line_no for r in rejected.collect()) == [6, 7, 8, 9]
    # Reading fewer columns does not change which lines load.
    assert loaded.select("imeitac").count() == 5


def test_lines_that_only_look_well_formed(spark):
    """Made-up lines: stray quotes, very many quotes or separators, a missing line."""
    rest = ";Maker;B3;Brand;K-1;OS;Y;N;;Phone;Human;M2M"
    lines = [(1, HEADER), (2, '1;Tab 10" Pro' + rest), (3, "2;" + '"' * 100_000 + rest), (4, '"' * 99_999),
             (5, ";" * 150_000), (6, None), (7, '3;"say ""hi"""' + rest), (8, "4;back\\slash" + rest)]
    loaded, rejected = load_delimited_lines(spark.createDataFrame(lines, "line_no long, line string"))
    got = {r.imeitac: r.marketingname for r in loaded.collect()}
    assert got["1"] == 'Tab 10" Pro' and got["3"] == 'say "hi"' and got["4"] == "back\\slash"
    assert set(got) == {"1", "2", "3", "4"}
    assert sorted(r.line_no for r in rejected.collect()) == [4, 5, 6]
