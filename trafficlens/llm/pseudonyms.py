"""Format-preserving pseudonyms for personal data in texts, with DataFrame functions alone.

Card and bank account numbers (with right check digits), phone and social security numbers, IPv4
addresses and dates are permuted by a keyed Feistel network within their own format: a card number
becomes another valid card number, a date another date. Equal values get equal pseudonyms in every
document, so records stay linked, and different values stay different (except that dates written
month first may meet those written day first). Numbers that fail their check are no personal data and stay.
In e-mail addresses the name before the @ is replaced by keyed letters.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.tables import read_table

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
# All numbers in a row that only single spaces or hyphens part, if they have as many digits as a card.
CARD = r"(?<!\w)(?<!\d[.,])(?=\d(?:[ -]?\d){12})\d++(?!\w)(?:[ -]\d++(?!\w|\.\d))*+"
CARD_DIGITS = (13, 19)
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
LOCAL = r"(?<![\w.-])\d{3}-(?:\d{3}|\d{2})-\d{4}(?![\w-])"  # phone and social security numbers
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
PHONE = r"(?<![\w.])\+\d{1,3}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4}(?!\w)|(?<![\w.])\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
WRITTEN_DATE = r"(?<![\w/.-])\d{2}([/.])\d{2}\1\d{4}(?![\w/-])"
ANY = "|".join((EMAIL, ACCOUNT, PHONE, LOCAL, ADDRESS, DATE, WRITTEN_DATE, CARD))
KEY_SETTING = "trafficlens.pseudonyms.key"

ROUNDS = 8
ERA_DAYS = 36_500  # a date moves within its own era of so many days: 250 times 146


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def keyed(key: str, *parts: Column) -> Column:
    """A keyed hash as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: Column) -> Column:
    """Permute the pairs (x, y) with x below ``left_size`` and y below ``right_size``."""
    def turn(pair: Column, r: Column) -> Column:
        noise = F.conv(F.substring(keyed(key, kind, r, pair["y"]), 1, 15), 16, 10).cast("long")
        return F.struct(pair["y"].alias("x"),
                        F.pmod(pair["x"] + noise, F.when(r % 2 == 0, left_size).otherwise(right_size)).alias("y"))

    start = F.struct(left.cast("long").alias("x"), right.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda places: F.pow(F.lit(10.0), places).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half),
                   key, n)
    parts = lambda p: F.concat(F.lpad(p["x"].cast("string"), half, F.lit("0")),
                               F.lpad(p["y"].cast("string"), n - half, F.lit("0")))
    return once(pair, parts)


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled."""
    def value(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(F.floor(d * 2 / 10) + d * 2 % 10).cast("long")

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0).cast("long"), lambda s, i: s + value(i))


def reformat(pattern: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``pattern``."""
    def place(state: Column, c: Column) -> Column:
        digit = c.rlike("^[0-9]$")
        return F.struct((state["n"] + digit.cast("int")).alias("n"), F.concat(
            state["s"], F.when(digit, F.substring(digits, state["n"] + 1, F.lit(1))).otherwise(c)).alias("s"))

    return F.aggregate(F.split(pattern, ""), F.struct(F.lit(0).alias("n"), F.lit("").alias("s")), place)["s"]


def card_pseudonym(value: Column, key: str) -> Column:
    """``value`` with every card number in it replaced.

    A card number is a run of whole numbers with a right check digit. From the left, each number that
    can begin one does, with the longest such run.
    """
    shortest, longest = CARD_DIGITS

    def card(text: Column) -> Column:
        digits = F.regexp_replace(text, "[^0-9]", "")
        payload = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return reformat(text, once(payload, lambda p: F.concat(
            p, F.pmod(-luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string"))))

    def longest_from(groups: Column, i: Column) -> Column:
        """How many numbers from the i-th on form the longest card number, or null."""
        def is_card(n: Column) -> Column:
            return once(F.regexp_replace(F.array_join(F.slice(groups, i, n), ""), "[^0-9]", ""), lambda d: (
                F.length(d).between(shortest, longest) & (luhn_sum(d) % 10 == 0)))

        return F.array_max(F.filter(F.sequence(F.lit(1), F.least(F.lit(longest), F.size(groups) - i + 1)), is_card))

    def replaced(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def take(n: Column) -> Column:
                text = F.array_join(F.slice(groups, i, n), "")
                return F.when(n.isNull(), F.struct((i + 1).alias("next"), F.concat(state["parts"], F.array(F.get(groups, i - 1))).alias("parts"))
                              ).otherwise(F.struct((i + n).alias("next"), F.concat(state["parts"], F.array(card(text))).alias("parts")))

            return F.when(i < state["next"], state).otherwise(once(longest_from(groups, i), take))

        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("parts"))
        return F.array_join(F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step)["parts"], "")

    return once(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), replaced)


def account_pseudonym(value: Column, key: str) -> Column:
    """Another bank account number of the same country with right check digits; ``value`` if its own are wrong."""
    def remainder(text: Column) -> Column:
        def add(r: Column, c: Column) -> Column:
            number = F.conv(c, 36, 10).cast("int")  # A is 10, Z is 35
            return (r * F.when(number > 9, 100).otherwise(10) + number) % 97

        return F.aggregate(F.split(text, ""), F.lit(0), add)

    def renumbered(compact: Column) -> Column:
        country, account = F.substring(compact, 1, 2), F.substring(compact, F.lit(5), F.length(compact))
        digits = F.regexp_replace(account, "[^0-9]", "")
        new = lambda d: F.concat(F.lpad((98 - remainder(F.concat(reformat(account, d), country, F.lit("00")))).cast("string"), 2, "0"), d)
        valid = (F.length(digits) > 1) & (remainder(F.concat(account, F.substring(compact, 1, 4))) == 1)
        return F.when(valid, reformat(value, once(permuted_digits(digits, key), new))).otherwise(value)

    return once(F.regexp_replace(value, " ", ""), renumbered)


def date_pseudonym(value: Column, pattern: str, key: str) -> Column:
    """Another date of the same era in the same pattern; null if ``value`` is no such date."""
    first = F.lit("1900-01-01").cast("date")

    def moved(day: Column) -> Column:
        inside = F.pmod(day, F.lit(ERA_DAYS))
        pair = feistel(F.floor(inside / 146), inside % 146, F.lit(250), F.lit(146), key, F.lit("date"))
        return once(pair, lambda p: F.date_format(F.date_add(first, (day - inside + p["x"] * 146 + p["y"]).cast("int")), pattern))

    return once(F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first), moved)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`ANY`; the match itself if it fails its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key,
                   F.lit("address"))
    address = once(pair, lambda p: F.concat_ws(".", *[x.cast("int").cast("string") for x in (
        F.floor(p["x"] / 256), p["x"] % 256, F.floor(p["y"] / 256), p["y"] % 256)]))
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.substring(keyed(key, F.lower(name)), F.lit(1), F.greatest(F.length(name), F.lit(8))),
                          "0123456789", "ghijklmnop")
    return (F.when(value.contains("@"), F.concat(letters, F.lit("@"), F.substring_index(value, "@", -1)))
            .when(value.rlike(rf"^(?:{ADDRESS})$"), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
            .when(value.rlike(rf"^(?:{DATE})$"), F.coalesce(date_pseudonym(value, "yyyy-MM-dd", key), value))
            .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), F.coalesce(
                date_pseudonym(value, "dd/MM/yyyy", key), date_pseudonym(value, "MM/dd/yyyy", key), value))
            .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), F.coalesce(date_pseudonym(value, "dd.MM.yyyy", key), value))
            .when(value.rlike("^[A-Z]"), account_pseudonym(value, key))
            .when(value.rlike(rf"^[+(]|^(?:{LOCAL})$"), reformat(value, permuted_digits(digits, key)))
            .otherwise(card_pseudonym(value, key)))


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the pseudonymised ``text`` and how many values were ``replaced``.

    ``key`` decides the pseudonyms; keep it secret where they must not be reversed. Null texts stay
    null with nothing replaced. Repeated rows and null ids come back as they are; an empty table
    gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    def replaced(found: Column) -> Column:
        def join(new: Column) -> Column:
            gap = lambda text, i: F.concat(F.when(i == 0, F.lit("")).otherwise(F.get(new, i - 1)), text)
            changed = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.get(found, i) != F.get(new, i))
            return F.struct(F.array_join(F.transform(F.split("text", ANY, -1), gap), "").alias("text"),
                            F.size(changed).cast("long").alias("replaced"))

        return F.when(F.size(found) > 0, once(F.transform(found, lambda value: pseudonym(value, key)), join)).otherwise(
            F.struct(F.col("text"), F.lit(0).cast("long").alias("replaced")))

    result = once(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ANY), F.lit(0)), replaced)
    return docs.select("doc_id", F.inline(F.array(result)))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The session setting ``trafficlens.pseudonyms.key`` holds the key. Without it each call draws its own,
    so that nobody can reverse the pseudonyms, and values stay linked within the call's result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return without_personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), key)
