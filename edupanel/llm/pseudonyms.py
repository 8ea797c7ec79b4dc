"""Replace personal data by keyed pseudonyms of the same format.

Numbers and dates that pass validation run through a Feistel network over
their own domain: card numbers keep their length, grouping and a right check
digit, telephone and social security numbers their punctuation, network
addresses four octets and dates their notation.  The permutation is one to one, so equal values stay
linked across documents, different values stay apart, and nobody without the
key can undo it.  The name part of a mail address, which has no fixed domain,
becomes a keyed digest.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.staging import free_name
from edupanel.sources.tables import read_table

KEY_SETTING = "spark.edupanel.pseudonym.key"

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Country codes of telephone numbers, and a digit with what may stand before it.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
_NEXT = r"(?:[ .()/-]{0,2}\d)"
_PHONES = (
    r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}",
    # International: numbers of fixed length first, so that a number that follows is left out.
    rf"(?:\+|00(?=[1-9]\d{{0,2}}[ (-]))(?:1{_NEXT}{{10}}|3[34]{_NEXT}{{9}}|44(?: ?\(0\))?{_NEXT}{{10}}|{_COUNTRY}(?: ?\(0\))?{_NEXT}{{6,11}})",
    # National: ten digits in three groups, or groups after a leading zero.
    r"(?:1[ .-])?(?:\([2-9]\d{2}\) ?\d{3}[ .]\d{4}|[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4})",
    r"0[1-9](?:[ .-]\d{2}){4}",
    r"0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4}",
)
PHONE = rf"(?<![A-Za-z0-9+])(?:{_PHONES[0]}(?![A-Za-z0-9])|(?<!\d[./-])(?:{'|'.join(_PHONES[1:])})(?![A-Za-z0-9]|[./-]\d))"
# What stays of a telephone number: its country code and a zero or one dialled before it.
_DIALLED = rf"^(?:[^(]*(?=\(\d{{3}}\) ?\d{{3}}[ .-]\d{{4}}$)|(?:\+|00){_COUNTRY}(?: ?\(0\))?|1[ .-]|0)"
SOCIAL = r"(?<![A-Za-z0-9]|\d-)(?!000|666)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![A-Za-z0-9]|-\d)"
ADDRESS = r"(?<![A-Za-z0-9.])\d{1,3}(?:\.\d{1,3}){3}(?![A-Za-z0-9]|\.\d)"
DATE = r"(?<![A-Za-z0-9/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?=T\d{2}|(?![A-Za-z0-9]|[/-]\d))"
# Unbroken numbers and the usual groups come first, so that a number beside
# the card number is left out; other groupings follow.
_CARDS = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?![A-Za-z0-9])"
CARD = rf"(?<![A-Za-z0-9])(?:{_CARDS}|(?!(?:\d{{1,12}}[ -]){{1,6}}{_CARDS})\d(?:[ -]?\d){{12,18}}(?![A-Za-z0-9]))"
# The look at the first character spares letters the attempts at every number.
ANY = rf"{MAIL}|(?=[0-9+(])(?:{'|'.join((PHONE, ADDRESS, DATE, SOCIAL, CARD))})"

ROUNDS = 8
# Dates are permuted within the 400 years from 1800 on: 189 * 773 days.
FIRST_DAY, LAST_DAY = "1800-01-01", "2199-12-31"
_DAY_PARTS = (189, 773)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(a: Column, b: Column, size_a: Column, size_b: Column, key: str) -> Column:
    """Keyed permutation of the pairs with 0 <= a < size_a and 0 <= b < size_b."""

    def mix(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), size_a, size_b, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        left = F.struct(((s["a"] + mix(i, s["b"])) % size_a).alias("a"), s["b"].alias("b"))
        right = F.struct(s["a"].alias("a"), ((s["b"] + mix(i, s["a"])) % size_b).alias("b"))
        return F.when(i % 2 == 0, left).otherwise(right)

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """A digit string of 2 to 18 digits as another of the same length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    halves = feistel(F.substr(digits, F.lit(1), left).cast("long"), F.substr(digits, left + 1, right).cast("long"), power(left), power(right), key)
    return _let(halves, lambda h: F.concat(F.lpad(h["a"].cast("string"), left, F.lit("0")), F.lpad(h["b"].cast("string"), right, F.lit("0"))))


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order and all else in place."""

    def at(p: Column) -> Column:
        char = F.substr(text, p, F.lit(1))
        return F.when(char.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), p))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")


def _luhn_sum(digits: Column, first_weight: int) -> Column:
    """Luhn sum from the right; every second digit is doubled, the rightmost
    one too where ``first_weight`` is 2."""

    def weighed(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when((i + first_weight) % 2 == 1, 1).otherwise(2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda s, d: s + d)


def _card(text: Column, key: str) -> Column:
    """A card number; the last group stays where the digits before it are a valid one by themselves."""
    card = F.regexp_extract(text, r"^(.*)[ -]\d+$", 1)
    rest = F.substr(text, F.length(card) + 1, F.length(text))
    return F.coalesce(F.when(F.length(_digits(card)) >= 13, F.concat(_whole_card(card, key), rest)), _whole_card(text, key))


def _whole_card(text: Column, key: str) -> Column:
    def renew(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        checked = _let(_permuted_digits(payload, key), lambda p: F.concat(p, F.pmod(-_luhn_sum(p, 2), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _let(checked, lambda d: _refilled(text, d)))

    return _let(_digits(text), renew)


def _phone(text: Column, key: str) -> Column:
    """The digits from the area code on are permuted; a country code stays."""
    code = F.regexp_extract(text, _DIALLED, 0)
    number = F.substr(text, F.length(code) + 1, F.length(text))
    return F.concat(code, _let(_permuted_digits(_digits(number), key), lambda d: _refilled(number, d)))


def _address(text: Column, key: str) -> Column:
    def renew(o: Column) -> Column:
        size = F.lit(65536)
        pair = feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], size, size, key)
        octets = _let(pair, lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))
        return F.when(F.forall(o, lambda x: x < 256), octets)

    return _let(F.transform(F.split(text, r"\."), lambda x: x.cast("int")), renew)


def _date(text: Column, key: str) -> Column:
    """A date with slashes is read day first, and month first where that is no date."""
    day_first = F.try_to_date(text, "dd/MM/yyyy")
    day = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), day_first, F.try_to_date(text, "MM/dd/yyyy"))

    def renew(d: Column) -> Column:
        n, (size_a, size_b) = F.datediff(d, F.lit(FIRST_DAY).cast("date")), _DAY_PARTS
        pair = feistel(F.floor(n / size_b), n % size_b, F.lit(size_a), F.lit(size_b), key)
        moved = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * size_b + p["b"]).cast("int")))
        return F.when(d.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")), F.date_format(moved, "yyyy-MM-dd"))

    iso = _let(day, renew)

    def written(t: Column) -> Column:
        year, month, day_of_month = (F.substr(t, F.lit(at), F.lit(n)) for at, n in ((1, 4), (6, 2), (9, 2)))
        slashed = F.when(day_first.isNotNull(), F.concat_ws("/", day_of_month, month, year)).otherwise(F.concat_ws("/", month, day_of_month, year))
        return F.when(t.isNotNull(), F.when(text.contains("/"), slashed).otherwise(t))

    return _let(iso, written)


def _mail(text: Column, key: str) -> Column:
    return F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(text)), 256), 1, 16), F.lit("@example.invalid"))


def pseudonym(text: Column, key: str) -> Column:
    """Pseudonym of one matched string; null where it fails validation."""
    return (
        F.when(text.contains("@"), _mail(text, key))
        .when(text.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _address(text, key))
        .when(text.rlike(r"^(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})$"), _date(text, key))
        .when(text.rlike(r"^\d{3}-\d{2}-\d{4}$"), _let(_permuted_digits(_digits(text), key), lambda d: _refilled(text, d)))
        .when(text.rlike(f"^(?:{PHONE})$"), _phone(text, key))
        .otherwise(_card(text, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, plus ``n_replaced``.

    Strings that look like a number or date but fail validation stay as they
    are.  A null text stays null with 0 replacements; rows are independent of
    each other, so repeated rows get equal results.  All other columns stay.
    """
    kept = [c for c in docs.columns if c != "n_replaced"]
    found, new = free_name(docs, "found"), free_name(docs, "new")
    matched = docs.select(*kept, F.regexp_extract_all(text_col, F.lit(f"(?:{ANY})"), F.lit(0)).alias(found))
    renamed = matched.withColumn(new, F.transform(found, lambda m: pseudonym(m, key)))
    parts = F.split(F.col(text_col), ANY, -1)
    filled = F.zip_with(found, new, lambda old, name: F.coalesce(name, old))
    whole = F.array_join(F.zip_with(parts, filled, lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")
    text = F.when(F.size(found) > 0, whole).otherwise(F.col(text_col))
    count = F.coalesce(F.size(F.filter(new, lambda m: m.isNotNull())), F.lit(0)).cast("long")
    return renamed.select(*(text.alias(c) if c == text_col else F.col(c) for c in kept), F.when(F.col(text_col).isNull(), 0).otherwise(count).alias("n_replaced"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms.  The secret ``key`` comes from the setting
    ``spark.edupanel.pseudonym.key`` unless given; without one the job fails,
    since anyone could undo pseudonyms made with a known key."""
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret key")
    return pseudonymize(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
