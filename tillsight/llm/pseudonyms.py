"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is read as digits of mixed bases (decimal digits, letters, address
bytes, the day within a 400-year calendar cycle) and sent through a keyed
Feistel network: each round shifts one half by a digest of the other. That is a
permutation of all values of the format, so equal values stay equal in every
document, different ones stay different, and only the key's owner can go back.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_documents

#: Session setting with the secret key. A session without one gets a random key, so its pseudonyms link within that session only.
KEY_SETTING = "spark.tillsight.pseudonymKey"
ROUNDS = 8

#: What may be personal, as patterns; numbers must also pass their own validity test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4})(?!\w|[/.-]\d)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
#: A run of digit groups that may hold cards beside other numbers; it ends before a value of another kind.
PATTERNS["card"] = rf"(?<![\w.-])\d(?:(?! (?:{PATTERNS['address']}|{PATTERNS['date']}|{PATTERNS['social']}))[ -]?\d){{12,400}}(?![\w-])"
#: A card number as it is printed, within such a run.
_PRINTED_CARD = r"^[ -]?(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})$"
#: Every text with a value of any pattern has this.
_MAY_HOLD = r"@|\+\d|\d[\d./() -]{6}"
_ANY = "|".join(PATTERNS.values())
_DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d{2}\.": "dd.MM.yyyy"}
#: A phone number's country code, with the trunk zero that some write behind it. Codes have one, two or three digits.
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
#: Digits of the longest phone number.
_LONGEST_PHONE = 15
#: Areas, groups and serial numbers that a social security number can have, all counted from 1; area 666 is never given out.
_SOCIAL = (898, 99, 9999)
#: Days of 400 calendar years, as a product of two bases.
_CYCLE = (189, 773)
_CYCLE_START = "1800-01-01"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def permute(values: Column, bases: Column, key: str, kind: str) -> Column:
    """Feistel network over an array of digits with their bases, a digest of one half shifting the other."""
    half = F.floor(F.size(values) / 2).cast("int")

    def shift(digits: Column, turn: Column) -> Column:
        other = F.when(turn % 2 == 0, F.slice(digits, half + 1, F.size(digits))).otherwise(F.slice(digits, F.lit(1), half))
        seen = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), F.array_join(other.cast("array<string>"), ","))

        def one(digit: Column, i: Column) -> Column:
            digest = F.conv(F.substring(F.sha2(F.concat_ws("|", seen, i.cast("string")), 256), 1, 12), 16, 10).cast("long")
            return F.when((i < half) == (turn % 2 == 0), F.pmod(digit + digest, F.get(bases, i)).cast("int")).otherwise(digit)

        return F.transform(digits, one)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, shift)


def _permute_text(text: Column, key: str, kind: str) -> Column:
    """Permute the letters and digits of a text among themselves; case and all other characters stay in place.

    The value is what remains without separators and case, so two spellings of one number stay linked.
    """
    chars = F.split(F.regexp_replace(F.lower(text), "[^0-9a-z]", ""), "")
    is_digit = lambda c: c.rlike("[0-9]")
    values = F.transform(chars, lambda c: F.when(is_digit(c), F.ascii(c) - 48).otherwise(F.ascii(c) - 97))
    bases = F.transform(chars, lambda c: F.when(is_digit(c), 10).otherwise(26))
    shifted = F.array_join(F.zip_with(permute(values, bases, key, kind), bases, lambda v, base: F.char(v + F.when(base == 10, 48).otherwise(97))), "")

    # Walk the original characters, taking the next permuted one for each letter or digit.
    start = F.struct(F.lit("").alias("out"), shifted.alias("left"))

    def place(state: Column, c: Column) -> Column:
        used = c.rlike("[0-9A-Za-z]")
        mine = F.substring(state["left"], 1, 1)
        return F.struct(
            F.concat(state["out"], F.when(~used, c).when(c.rlike("[A-Z]"), F.upper(mine)).otherwise(mine)).alias("out"),
            F.when(used, F.substr(state["left"], F.lit(2))).otherwise(state["left"]).alias("left"))

    return F.aggregate(F.split(text, ""), start, place, lambda state: state["out"])


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right, every second doubled with its digits added; ``doubled`` is the first such position."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == doubled, (F.ascii(c) - 48) * 2).otherwise(F.ascii(c) - 48))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))


def _card(number: Column, key: str) -> Column:
    """A card number with a valid check digit gets another such number; any other number is not one and stays."""
    digits = lambda text: F.regexp_replace(text, "[^0-9]", "")
    body = _permute_text(F.regexp_extract(number, r"(?s)^(.*)\d$", 1), key, "card")
    other = _named(body, lambda text: F.concat(text, F.pmod(-_luhn_sum(digits(text), 0), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits(number), 1) % 10 == 0, other).otherwise(number)


def _cards(run: Column, key: str) -> Column:
    """The run as one card number, or else with each card number that its digit groups hold replaced."""
    digits = lambda text: F.regexp_replace(text, "[^0-9]", "")
    valid = lambda text: F.length(digits(text)).between(13, 19) & (_luhn_sum(digits(text), 1) % 10 == 0)

    def within(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            tries = F.transform(F.sequence(F.lit(5), F.lit(1)), lambda n: F.struct(n.alias("n"), F.array_join(F.slice(groups, i, n), "").alias("text")))
            fits = F.filter(tries, lambda t: (i + t["n"] <= F.size(groups) + 1) & t["text"].rlike(_PRINTED_CARD) & valid(t["text"]))
            return _named(F.get(fits, F.lit(0)), lambda card: F.when(i < state["next"], state).otherwise(F.struct(
                F.concat(state["out"], F.when(card.isNull(), F.get(groups, i - 1)).otherwise(_card(card["text"], key))).alias("out"),
                (i + F.coalesce(card["n"], F.lit(1))).alias("next"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), step, lambda state: state["out"])

    return F.when(valid(run), _card(run, key)).otherwise(_named(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), F.lit(0)), within))


def _address(address: Column, key: str) -> Column:
    octets = F.split(address, r"\.").cast("array<int>")
    other = F.array_join(permute(octets, F.array_repeat(F.lit(256), 4), key, "address").cast("array<string>"), ".")
    return F.when(F.forall(octets, lambda octet: octet < 256), other).otherwise(address)


def _date(date: Column, key: str) -> Column:
    """A valid date within the cycle gets another valid date, written in the same way."""
    result = date
    for start, written in _DATE_FORMATS.items():
        day = F.datediff(F.try_to_date(date, written), F.lit(_CYCLE_START).cast("date"))
        digits = permute(F.array(F.floor(day / _CYCLE[1]).cast("int"), F.pmod(day, F.lit(_CYCLE[1]))), F.array(*map(F.lit, _CYCLE)), key, "date")
        other = _named(digits, lambda d: d[0] * _CYCLE[1] + d[1])
        in_cycle = day.between(0, _CYCLE[0] * _CYCLE[1] - 1)
        result = F.when(date.rlike(start) & in_cycle, F.date_format(F.date_add(F.lit(_CYCLE_START).cast("date"), other), written)).otherwise(result)
    return result


def _phone(phone: Column, key: str) -> Column:
    """Another number of the same country. Only its digits count, so one number has one pseudonym however it is written."""
    parts = lambda group: F.regexp_extract(phone, f"^({_COUNTRY})?(.*)$", group)
    other = F.concat(parts(1), _permute_text(parts(2), key, "phone"))
    return F.when(F.length(F.regexp_replace(phone, "[^0-9]", "")) <= _LONGEST_PHONE, other).otherwise(phone)


def _social(number: Column, key: str) -> Column:
    """A social security number that can exist gets another such number; any other is not one and stays."""
    area, group, serial = (F.split(number, "-")[i].cast("int") for i in range(3))
    digits = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    other = _named(permute(digits, F.array(*map(F.lit, _SOCIAL)), key, "social"), lambda d: F.format_string(
        "%03d-%02d-%04d", d[0] + F.when(d[0] >= 665, 2).otherwise(1), d[1] + 1, d[2] + 1))
    return F.when(valid, other).otherwise(number)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value itself if it proves invalid."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    parts = lambda pattern, group: F.regexp_extract(value, pattern, group)
    email = r"^(.*)(\.[A-Za-z]+)$"
    return (
        F.when(value.contains("@"), F.concat(_permute_text(parts(email, 1), key, "email"), parts(email, 2)))
        .when(is_a("address"), _address(value, key))
        .when(is_a("date"), _date(value, key))
        .when(is_a("phone"), _phone(value, key))
        .when(is_a("social"), _social(value, key))
        .otherwise(_cards(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` beside it.

    Null texts stay null. Repeated rows stay repeated, with equal pseudonyms. An input column named ``n_replaced`` is replaced.
    """
    pattern = F.lit(_ANY)
    may_hold = F.col("text").rlike(_MAY_HOLD)
    found = F.when(may_hold, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    others = F.transform("_found", lambda value: pseudonym(value, key))
    text = F.array_join(F.zip_with(F.split("text", _ANY, -1), "_others", lambda kept, other: F.concat(kept, F.coalesce(other, F.lit("")))), "")
    return (
        docs.withColumn("_found", found)
        .withColumn("_others", F.when(F.size("_found") > 0, others))
        .withColumn("n_replaced", F.when(F.size("_found") > 0, F.size(F.filter(F.zip_with("_found", "_others", lambda a, b: a != b), lambda changed: changed)))
                    .otherwise(0).cast("long"))
        .withColumn("text", F.when(F.col("n_replaced") > 0, text).otherwise(F.col("text")))
        .drop("_found", "_others")
    )


def session_key(spark: SparkSession) -> str:
    """The key that the session names, or a random one that it keeps from then on."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonymise(read_documents(spark, tables_dir).select("doc_id", "text"), session_key(spark))
