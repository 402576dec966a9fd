"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, network addresses, dates and mail addresses are
found by pattern and checked (check digits, calendar, value ranges). Each value
is then moved to another one of its format by a keyed Feistel network, a
permutation: equal values get equal pseudonyms in all documents, different
values different ones. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import read_table

ROUNDS = 8
MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)"
DATE = r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d|\.\d)"
CARD = r"(?<![\d+.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
# Country codes of phone numbers: those of one and two digits, all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Moves after which a month-first date has met a day above 12, but for one in 10**15.
DATE_MOVES = 38
ANY = "|".join((MAIL, ADDRESS, PHONE, DATE, CARD))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_column`` and their number in
    ``replaced`` (a column of that name is replaced).

    Separators stay where they are. Numbers that fail their check and impossible
    dates stay unchanged, as do null and empty texts (0 replaced). The same
    ``key`` gives the same pseudonyms in every run.
    """
    text = F.col(text_column).cast("string")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    gaps = F.split(text, ANY, -1)
    # Most texts hold nothing to replace: one quick search spares them the rest.
    marked = docs.withColumn("_found", F.when(text.rlike("[0-9@]"), found))
    marked = marked.withColumn("_new", F.transform("_found", lambda value: _pseudonym(value, key)))
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("_new", i), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return (
        marked.withColumn("replaced", F.when(F.size("_found") > 0, changed).otherwise(0))
        .withColumn(text_column, F.when(F.size("_found") > 0, joined).otherwise(text))
        .drop("_found", "_new")
    )


def _pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.startswith("+"), _phone(value, digits, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(_check_sum(digits) % 10 == 0, _card(value, digits, key))
        .otherwise(value)
    )


def _permute(text: Column, base: int, domain: str, key: str) -> Column:
    """Move a string of digits to the given base to another of its length.

    Each round adds a keyed hash of one half to the other, so the rounds can be
    undone one by one and no two strings meet.
    """
    size = F.length(text)
    left, right = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")

    def limit(length: Column) -> Column:
        return F.pow(F.lit(float(base)), length).cast("long")

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, base, 10).try_cast("long"), F.lit(0).cast("long"))

    def written(part: Column, length: Column) -> Column:
        return F.lpad(F.lower(F.conv(part.cast("string"), 10, base)), length, "0")

    def swap(state: Column, i: Column) -> Column:
        secret = F.sha2(F.concat_ws("|", F.lit(key), F.lit(domain), size, i, state["b"]), 256)
        step = F.conv(F.substring(secret, 1, 15), 16, 10).cast("long")
        modulus = F.when(i % 2 == 0, limit(left)).otherwise(limit(right))
        return F.struct(state["b"].alias("a"), ((state["a"] + step % modulus) % modulus).alias("b"))

    start = F.struct(number(F.substr(text, F.lit(1), left)).alias("a"), number(F.substr(text, left + 1)).alias("b"))
    end = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, swap)
    return F.concat(F.when(left > 0, written(end["a"], left)).otherwise(""), written(end["b"], right))


def _refill(value: Column, kind: str, new: Column) -> Column:
    """``value`` with its characters of one kind replaced, in order, by ``new``."""

    def step(done: Column, character: Column) -> Column:
        next_one = F.substr(new, F.length(F.regexp_replace(done, "[^A-Za-z0-9]", "")) + 1, F.lit(1))
        return F.concat(done, F.when(character.rlike(kind), next_one).otherwise(character))

    return F.aggregate(F.split(value, ""), F.lit(""), step)


def _mail(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    plain = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    parts = F.transform(F.regexp_extract_all(plain, F.lit(".{1,22}"), F.lit(0)), lambda p: _permute(p, 36, "mail", key))
    return F.concat(_refill(name, "[A-Za-z0-9]", F.array_join(parts, "")), F.lit("@"), F.substring_index(value, "@", -1))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    packed = F.array_join(F.transform(octets, lambda o: F.lpad(F.hex(o), 2, "0")), "")
    moved = _permute(packed, 16, "address", key)
    new = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substr(moved, i * 2 + 1, F.lit(2)), 16, 10))
    return F.when(F.forall(octets, lambda o: o <= 255), F.array_join(new, ".")).otherwise(value)


def _phone(value: Column, digits: Column, key: str) -> Column:
    """The digits behind the country code are moved, however they are spaced."""
    country = F.regexp_extract(digits, COUNTRY, 0)
    rest = F.substr(digits, F.length(country) + 1)
    new = F.concat(country, _permute(rest, 10, "phone", key))
    return F.when(F.length(digits).between(8, 15), _refill(value, "[0-9]", new)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day of the same span of 65,536 days (about 179 years).

    Dates with slashes are read day first where that gives a day. The others
    move on until their day is above 12 again, so that the two kinds never meet.
    """
    day_first = F.regexp_replace(value, r"^(\d\d)[./](\d\d)[./](\d{4})$", "$3-$2-$1").try_cast("date")
    month_first = F.regexp_replace(value, r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2").try_cast("date")
    date = F.coalesce(day_first, month_first)
    days = F.datediff(date, F.lit("1900-01-01").cast("date"))
    span = F.floor(days / 65536).cast("int") * 65536

    def day(offset: Column) -> Column:
        return F.date_add(F.lit("1900-01-01").cast("date"), span + F.conv(offset, 16, 10).cast("int"))

    def move(offset: Column) -> Column:
        return _permute(offset, 16, "date", key)

    offset = move(F.lpad(F.hex(F.pmod(days, F.lit(65536))), 4, "0"))
    further = F.aggregate(
        F.sequence(F.lit(1), F.lit(DATE_MOVES)), offset, lambda at, _: F.when(F.dayofmonth(day(at)) > 12, at).otherwise(move(at))
    )
    moved = day(F.when(day_first.isNull(), further).otherwise(offset))
    written = (
        F.when(value.contains("-"), F.date_format(moved, "yyyy-MM-dd"))
        .when(value.contains("."), F.date_format(moved, "dd.MM.yyyy"))
        .when(day_first.isNotNull(), F.date_format(moved, "dd/MM/yyyy"))
        .otherwise(F.date_format(moved, "MM/dd/yyyy"))
    )
    return F.coalesce(written, value)


def _check_sum(digits: Column) -> Column:
    """The Luhn sum: from the right, every second digit counts twice."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.try_cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v % 10 + F.floor(v / 10).cast("int"))


def _card(value: Column, digits: Column, key: str) -> Column:
    """All digits but the last are moved; the last is their new check digit."""
    new = _permute(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, "card", key)
    check = F.pmod(-_check_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")
    return _refill(value, "[0-9]", F.concat(new, check))


def private_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts."""
    return pseudonymise(read_table(spark, data_dir, "documents"), key)
