"""The forest must tell secrets from names it never saw. All credentials here are made up for the test."""
import random
import string

from trafficlens.llm.secret_scan import candidates, scan, train


def made_up(n, seed):
    """Texts with one candidate each: random keys, or names built of ordinary words and a year."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        if secret := i % 2:
            value = "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(20, 40))) + "7"
            before = draw.choice(["api_key = ", "token: ", "the password=\""])
        else:
            value = "-".join(draw.choices(["release", "report", "sample", "backup", "image"], k=3)) + f"-{draw.randint(1990, 2030)}"
            before = draw.choice(["see the ", "stored as ", "open "])
        rows.append((i, f"some words and {before}{value} here", value, secret))
    return rows


def test_held_out_findings(spark):
    table = lambda rows: spark.createDataFrame([(i, t, "web") for i, t, _, _ in rows], "doc_id long, text string, source string")
    known, unseen = made_up(400, 1), made_up(200, 2)
    found = candidates(table(known))
    assert {(r.doc_id, r.value) for r in found.collect()} == {(i, v) for i, _, v, _ in known}
    model = train(found.selectExpr("path", "before", "value", "doc_id % 2 AS secret"))
    odd = table([(900, None, "", 0), (901, "", "", 0), (None, "words alone " * 20_000, "", 0)])
    hits = {(r.doc_id, r.value) for r in scan(table(unseen).unionByName(odd), model).collect()}
    secrets = {(i, v) for i, _, v, y in unseen if y}
    assert len(hits & secrets) >= 0.95 * len(secrets) and len(hits - secrets) <= 2
    assert scan(table([]), model).collect() == []


def test_every_way_to_write_a_secret_gives_a_candidate(spark):
    long = "aB3" * 100
    rows = [("password=Xk29vLq8Zt41", "Xk29vLq8Zt41", "password="), ("get /?token=ab12cd34ef56&x=1", "ab12cd34ef56", "get /?token="),
            ("SERVICE_ACCESS_KEY=Qm7Rt5Yp9Lw2==", "Qm7Rt5Yp9Lw2==", "SERVICE_ACCESS_KEY="), (f"key: {long}", long, "key: "),
            ('token="Qm7Rt5Yp9Lw2==" ', "Qm7Rt5Yp9Lw2==", 'token="'), ("secret = 'qWeRtZuIoPaSdF'", "qWeRtZuIoPaSdF", "secret = '")]
    docs = spark.createDataFrame([(i, t, "web") for i, (t, _, _) in enumerate(rows)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.value, r.before) for r in candidates(docs).collect()}
    assert found >= {(i, v, b) for i, (_, v, b) in enumerate(rows)}
