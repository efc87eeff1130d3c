"""Pseudonyms keep their format and link equal values. All personal data here is made up for the test."""
import re
from datetime import date

from pyspark.sql import functions as F

from trafficlens.llm.pseudonyms import permuted_digits, without_personal_data


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, replaced int")
    return [(r.text, r.replaced) for r in without_personal_data(rows, "k").orderBy("doc_id").collect()]


def test_formats_survive_and_equal_values_stay_linked(spark):
    card, day = "4111 1111 1111 1111", "2021-02-28"
    (a, n), (b, _), (c, _) = replaced(spark, [f"pay {card} on {day}!", f"{day}, {card}", "on 2021-03-01"])
    new_card, new_day = re.fullmatch(r"pay (\d{4} \d{4} \d{4} \d{4}) on (\d{4}-\d\d-\d\d)!", a).groups()
    assert n == 2 and luhn(new_card) and new_card != card and date.fromisoformat(new_day) != date(2021, 2, 28)
    assert b == f"{new_day}, {new_card}" and c != f"on {new_day}"


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    for (text, n), (before, after) in zip(replaced(spark, [f"{card} 12/27", f"card {card} 123", f"12 {card}"]),
                                          [("", " 12/27"), ("card ", " 123"), ("12 ", "")]):
        new = text[len(before):len(text) - len(after)]
        assert n == 1 and text == before + new + after and luhn(new) and new != card and len(new) == len(card)


def test_cards_after_longer_numbers_words_and_other_cards(spark):
    card = "4111 1111 1111 1111"
    texts = [f"1234 {card}", f"no.{card}", "visa-4111111111111111", f"{card} {card} 5500-0000-0000-0004", "7 " * 20_000 + "x"]
    found = replaced(spark, texts)
    assert [n for _, n in found] == [1, 1, 1, 1, found[4][1]]
    new = found[0][0][5:]
    assert luhn(new) and new != card and found[0][0][:5] == "1234 " and found[1][0] == f"no.{new}"
    assert found[2][0] == "visa-" + new.replace(" ", "")
    first, second, third = found[3][0][:19], found[3][0][20:39], found[3][0][40:]
    assert first == second == new and luhn(third) and third != "5500-0000-0000-0004"


def test_accounts_local_numbers_and_written_dates(spark):
    texts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "555-123-4567", "123-45-6789", "12/03/1985", "12/25/1985",
             "31.12.1999", "DE88 3704 0044 0532 0130 00", "45/45/1985"]
    found = replaced(spark, texts)
    assert [n for _, n in found] == [1] * 7 + [0] * 2
    for (new, _), old in zip(found, texts):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    for new, _ in found[:2]:
        compact = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def test_addresses_phones_and_mail(spark):
    (text, n), = replaced(spark, ["10.20.30.40 +49 170 1234567 anna.b@example.org"])
    ip, phone, mail = re.fullmatch(r"(\S+) (\+.+) (\S+)", text).groups()
    assert n == 3 and all(int(o) < 256 for o in ip.split(".")) and ip.count(".") == 3
    assert re.fullmatch(r"\+\d\d \d{3} \d{7}", phone) and re.fullmatch(r"[a-p]+@example\.org", mail)


def test_what_fails_its_check_and_odd_rows_stay(spark):
    texts = ["4111 1111 1111 1112", "2021-02-30", "300.1.1.1", "", None, "plain words", "a 1 " * 50_000]
    assert replaced(spark, texts) == [(t, 0) for t in texts]
    assert without_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []


def test_digits_are_permuted(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    found = {r[0] for r in numbers.select(permuted_digits(F.col("d"), "k")).collect()}
    assert found == {f"{i:03d}" for i in range(1000)}
