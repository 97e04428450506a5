"""Keyed pseudonyms for personal data that keep each value's format.

Card numbers, phone and social security numbers, IP addresses, e-mail
addresses, dates and credentials are found by pattern, validated, and replaced
by another value of the same format.  The replacement is a keyed permutation (a Feistel
network: halves of the value take turns in shifting each other), so equal
values stay equal in all documents, different ones stay different, and only
the key leads back.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

#: A credential: 16 or more hexadecimal digits, or a value named as one.
SECRET = r"\b(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{16,}\b|(?<=(?i:password|passwd|secret|api_key|token)[=:])[^\s\"']{6,}"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
#: A date with the year last; the day or the month comes first.
LOCAL_DATE = r"(?<![\d./-])(?:0?[1-9]|[12]\d|3[01])([./-])(?:0?[1-9]|[12]\d|3[01])\SEP(?:19|20)\d\d(?!\d|[./-]\d)"
LOCAL_DATE = "|".join(LOCAL_DATE.replace("([./-])", sep).replace(r"\SEP", sep) for sep in (r"\.", "/", "-"))
#: Card numbers in their usual groups, so that a number beside them does not join in.  Three digits after four groups
#: of four can belong to the card or not; the check sum tells.
GROUPED = "(?:" + "|".join(rf"\d{{4}}(?:{sep}\d{{4}}){{3}}(?:{sep}\d{{3}}(?![\d/]))?|\d{{4}}{sep}\d{{6}}{sep}\d{{4,5}}|\d{{6}}{sep}\d{{13}}"
                           for sep in " -") + r"|\d{13,19})(?!\d)"
ISSUED = rf"(?=[3-6]|2[2-7]){GROUPED}"
CARD = rf"(?<!\d)(?<!\d-)(?:{ISSUED}|(?!\d{{1,6}}[ -]{ISSUED}){GROUPED})"
#: Card numbers in any other groups.
LOOSE_CARD = rf"(?<![\d-])\d(?:(?![ -]{ISSUED})[ -]?\d){{12,18}}(?![\d-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{8,15}(?!\d)"
#: Phone numbers in the groups of other countries: with a country code, whose length of number is fixed for some, or
#: with a leading zero, or nine digits as in Spain.
ABROAD = "|".join((
    r"(?<![\w+])(?:\+|00)(?:3[34]|1)(?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?!\d)",
    r"(?<![\w+])(?:\+|00)44(?:[ .-]?\(0\))?(?:[ .-]?\d){10}(?!\d)",
    rf"(?<![\w+])(?:\+|00[1-9])(?=(?:[ ./()-]{{0,2}}\d){{8}})\d{{1,3}}(?:[ .-]?\(\d{{1,5}}\))?"
    rf"(?:[ ./-]?(?!{LOCAL_DATE}|(?:19|20)\d\d-)\d{{1,12}}+(?![/:]\d)){{1,5}}",
    r"(?<![\w+.-])(?<!\d )0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\d)",
    r"(?<![\w+.-])(?<!\d )(?:\(0\d{1,4}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{3}[ -]\d\d[ -]\d\d|\d{5,8})(?!\d)",
    r"(?<![\w+.,-])(?<!\d )[6-9]\d\d(?:(?: \d\d){3}|(?:-\d\d){3}|(?: \d{3}){2}|(?:-\d{3}){2})(?![\d,]| \d)",
))
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Most characters start no number, so one look ahead spares them all the formats of numbers.
ANY = f"{EMAIL}|(?=[0-9(+])(?:{'|'.join((IP, DATE, LOCAL_DATE, SOCIAL, CARD, PHONE, ABROAD, LOOSE_CARD))})|{SECRET}"

#: Days that a date can become: from 1900-01-01, a product of two equal factors.
FIRST_DAY, DAY_FACTOR = "1900-01-01", 270


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a single copy of ``value`` in the plan, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shifted(text: Column, digest: Column) -> Column:
    """Move each digit and letter within its own kind, by an amount that ``digest`` gives its place."""

    def move(character: Column, place: Column) -> Column:
        amount = F.conv(F.substring(digest, (place * 3 % 61 + 1).cast("int"), F.lit(4)), 16, 10).cast("long")
        code = F.ascii(character)
        within = lambda low, size: F.chr((code - low + amount) % size + low)
        return (F.when(character.rlike("^[0-9]$"), within(48, 10)).when(character.rlike("^[a-z]$"), within(97, 26))
                .when(character.rlike("^[A-Z]$"), within(65, 26)).otherwise(character))

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def _permuted(text: Column, key: str, label: str) -> Column:
    """Permute the strings of one format: each kind of character stays in its place."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"),
                     F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(halves: Column, step: Column) -> Column:
        other = F.when(step % 2 == 0, halves["b"]).otherwise(halves["a"])
        digest = F.sha2(F.concat(F.lit(f"{key}|{label}|"), step.cast("string"), F.lit("|"), other), 256)
        return F.struct(F.when(step % 2 == 0, _shifted(halves["a"], digest)).otherwise(halves["a"]).alias("a"),
                        F.when(step % 2 == 1, _shifted(halves["b"], digest)).otherwise(halves["b"]).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: F.concat(h["a"], h["b"]))


def _number(value: Column, factor: int, key: str, label: str) -> Column:
    """Permute the whole numbers below ``factor`` squared."""

    def turn(pair: Column, step: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{key}|{label}|"), step.cast("string"), F.lit("|"), pair["b"].cast("string")), 256)
        moved = (pair["a"] + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")) % factor
        return F.struct(pair["b"].alias("a"), moved.alias("b"))

    start = F.struct(F.floor(value / factor).alias("a"), (value % factor).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda p: p["a"] * factor + p["b"])


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; valid numbers give a multiple of 10."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    places = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x)


def _refilled(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``shape``."""
    step = lambda state, c: F.struct(
        F.concat(state["out"], F.when(c.rlike("^[0-9]$"), F.substring(digits, state["at"], F.lit(1))).otherwise(c)).alias("out"),
        (state["at"] + F.when(c.rlike("^[0-9]$"), 1).otherwise(0)).alias("at"))
    return F.aggregate(F.filter(F.split(shape, ""), lambda c: c != ""),
                       F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda state: state["out"])


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")
    return _refilled(value, F.concat(body, check))


def _checked_card(value: Column, key: str) -> Column:
    """A card number with a valid check sum, and perhaps three digits behind it, or the value as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    behind = value.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$") & (luhn_sum(F.substring(digits, 1, 16)) % 10 == 0)
    return (F.when(behind, F.concat(_card(F.substring(value, 1, 19), key), F.substring(value, 20, 4)))
            .when(luhn_sum(digits) % 10 == 0, _card(value, key)).otherwise(value))


def _abroad(value: Column, key: str) -> Column:
    """Permute a phone number behind its country code or leading zero."""
    code = F.regexp_extract(value, r"^(?:(?:\+|00)(?:[17]|[2-689]\d)|\(?0)?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refilled(rest, _permuted(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    number = F.aggregate(part, F.lit(0).cast("long"), lambda total, p: total * 256 + p.cast("long"))
    moved = _number(number, 65536, key, "ip")
    return F.concat_ws(".", *(F.floor(moved / 256 ** i) % 256 for i in (3, 2, 1, 0)))


def _day(value: Column) -> Column:
    """Days from the first one to a date, NULL outside the days that can be permuted."""
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    return F.when((day >= 0) & (day < DAY_FACTOR ** 2), day)


def _moved(day: Column, key: str) -> Column:
    return _number(day, DAY_FACTOR, key, "date")


def _as_date(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _date(value: Column, key: str) -> Column:
    return F.coalesce(_as_date(_moved(_day(value), key)).cast("string"), value)


def _local_date(value: Column, key: str) -> Column:
    """Permute a date with the year last.

    The day comes first where both readings are possible.  Dates that can only
    have the month first move on until they come to another such date, so no
    two dates get the same replacement.
    """
    part = F.split(value, "[./-]")
    month_first = part[1].cast("int") > 12
    two = lambda text: F.lpad(text, 2, "0")
    day = _day(F.concat_ws("-", part[2], two(F.when(month_first, part[0]).otherwise(part[1])),
                           two(F.when(month_first, part[1]).otherwise(part[0]))))
    again = lambda moved, _: F.when(month_first & (F.dayofmonth(_as_date(moved)) <= 12), _moved(moved, key)).otherwise(moved)
    moved = _once(day, lambda d: F.aggregate(F.sequence(F.lit(1), F.lit(60)), _moved(d, key), again))
    padded = value.rlike(r"^\d\d.\d\d.")
    mark = F.regexp_extract(value, "[./-]", 0)
    numbers = lambda d: F.array(*(F.when(padded, two(n.cast("string"))).otherwise(n.cast("string"))
                                  for n in (F.dayofmonth(d), F.month(d))), F.year(d).cast("string"))
    written = _once(_as_date(moved), lambda d: F.when(d.isNotNull(), numbers(d)))
    return F.coalesce(_once(written, lambda w: F.when(month_first, F.concat(w[1], mark, w[0], mark, w[2]))
                            .otherwise(F.concat(w[0], mark, w[1], mark, w[2]))), value)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one found value; what fails its validation stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(whole(EMAIL), _permuted(value, key, "email"))
            .when(whole(IP), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(LOCAL_DATE), _local_date(value, key))
            .when(whole(CARD), _checked_card(value, key))
            .when(whole(SOCIAL) | whole(PHONE), _refilled(value, _permuted(digits, key, "number")))
            .when(whole(ABROAD), _abroad(value, key))
            .when(whole(LOOSE_CARD), _checked_card(value, key))
            .otherwise(_permuted(value, key, "secret")))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, plus ``replaced_values``.

    All rows and columns stay; a NULL text stays NULL with no replaced values.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), 0)
    changed = docs.withColumn("_found", F.when(F.col("text").rlike("[0-9@=:]"), found))
    renewed = F.transform("_found", lambda value: pseudonym(value, key))
    text = F.array_join(F.flatten(F.zip_with(F.split("text", ANY, -1), renewed,
                                             lambda part, value: F.array(part, F.coalesce(value, F.lit(""))))), "")
    changed = changed.withColumn("_text", F.when(F.size("_found") > 0, text).otherwise(F.col("text")))
    count = F.when(F.col("_text") != F.col("text"), F.size("_found")).otherwise(0)
    return (changed.withColumn("replaced_values", count).withColumn("text", F.col("_text")).drop("_found", "_text"))
