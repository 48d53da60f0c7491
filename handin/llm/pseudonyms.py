"""Replace private values in texts by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses and dates are validated,
read as numbers and permuted by a keyed Feistel network whose range is exactly that of
the format: a card number becomes another number of its length with a right check digit,
a date another date, written the same way. Being a permutation, it never maps two values
of a format to one, and equal values stay equal in every document, so records remain
linked, also between the ways to write a phone number or a date. Without the key it
cannot be undone. E-mail names and secrets are replaced by keyed digests.

Values that look alike but are not valid, such as a number with a wrong check digit, stay
as they are. So do dates whose month is not named in English, and local phone numbers
without brackets, a leading zero, or hyphens or dots between their parts. Of 03/04/2024 the
first number is taken as the day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import read_documents, source_columns

ROUNDS = 8

MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS) + ")"

#: A group of an IPv6 address.
_GROUP = "[0-9A-Fa-f]{1,4}"

#: What may be private, by kind; of two kinds that fit, the first counts. Java regular
#: expressions without capturing groups.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}_-]+(?:\.[\p{L}\p{N}_-]+){1,10}",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "access key": r"(?<![0-9A-Za-z])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36}|AIza[0-9A-Za-z_-]{35}"
    r"|xox[abprs]-[0-9A-Za-z-]{10,100}|sk-[0-9A-Za-z_-]{20,200})(?![0-9A-Za-z])",
    "phone": r"(?<![\d+])\+(?:\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\d(?:[ .()-]{0,3}\d){7,14})(?!\d)",
    "ipv6": rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|{_GROUP}(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![\w:])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?:(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
    r"|(?<![\d./-])(?:\d{4}/\d{2}/\d{2}|\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4})(?![\d/-])"
    rf"|(?<!\w)(?:\d{{1,2}} {_MONTH}|{_MONTH} \d{{1,2}},) \d{{4}}(?!\w))",
    "social security": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "local phone": r"(?:(?<![\w+(])\(\d{2,5}\)[ -]?\d{3,4}(?:[ .-]?\d{2,4}){1,2}"
    r"|(?<![\w+./-])(?:\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}|0[1-9](?:[ .-]\d{2}){4}|0\d{1,4}[ /-]\d{3,4} ?\d{3,4}))(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![0-9A-Za-z])",
}

#: What an access key starts with; it stays, as it only names the service.
KEY_PREFIX = "^(?:AKIA|ASIA|AIza|gh._|xox.-|sk-)"

#: International country codes at the start of a phone number: one, two or three digits.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Dates are permuted within spans of 200 times 365 days, counted from this one in both
#: directions. Those before the year 101 or after 9893 stay.
FIRST_DATE, YEARS, DAYS = "1900-01-01", 200, 365


def _keyed(key: str, *parts: Column) -> Column:
    """Hexadecimal digest of the parts under the key, hashed twice so that it cannot be extended."""
    inner = F.sha2(F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def permute(number: Column, high: Column, low: Column, key: str, kind: str | Column) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``, another one for each ``kind``.

    The number is split into a digit of base ``high`` and one of base ``low``; each
    round adds to one of them a digest of the other.
    """

    def shifted(value: Column, other: Column, i: Column, size: Column) -> Column:
        digest = F.conv(F.substring(_keyed(key, F.lit(kind), i, size, other), 1, 14), 16, 10).cast("long")
        return F.pmod(value + F.pmod(digest, size), size)

    def step(pair: Column, i: Column) -> Column:
        left, right = pair["left"], pair["right"]
        return F.when(
            i % 2 == 0, F.struct(shifted(left, right, i, high).alias("left"), right.alias("right"))
        ).otherwise(F.struct(left.alias("left"), shifted(right, left, i, low).alias("right")))

    start = F.struct(F.call_function("div", number, low).alias("left"), F.pmod(number, low).alias("right"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda pair: pair["left"] * low + pair["right"]
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str | Column) -> Column:
    """Another string of as many digits, at most 18."""
    n = F.char_length(digits)
    power = lambda e: F.pow(F.lit(10.0), e).cast("long")
    half = F.floor(n / 2)
    return F.lpad(permute(digits.cast("long"), power(n - half), power(half), key, kind).cast("string"), n, F.lit("0"))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, all other characters kept."""
    step = lambda s, c: F.when(
        c.between("0", "9"),
        F.struct(F.concat(s["text"], F.substring(digits, s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at")),
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at")))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: s["text"])


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), F.lit(0))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permuted_digits(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key, "card")
    with_check = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
        lambda number: F.call_function("luhn_check", number),
    )
    return F.when(F.call_function("luhn_check", digits), _refilled(value, F.element_at(with_check, 1)))


def _account(value: Column, key: str) -> Column:
    """An international bank account number: country and letters stay, the check digits are made anew."""

    def remainder(text: Column) -> Column:
        code = lambda c: F.ascii(c) - F.when(c <= "9", 48).otherwise(55)
        step = lambda r, c: (r * F.when(c <= "9", 10).otherwise(100) + code(c)) % 97
        return F.aggregate(_characters(text), F.lit(0), step)

    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, own = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.char_length(plain))
    digits = _digits(own)
    # Up to 30 digits do not fit in one number, so each half is permuted under the other.
    half = F.floor(F.char_length(digits) / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.char_length(digits))
    under = lambda digits, other: _permuted_digits(digits, key, F.concat(F.lit("account:"), other))
    hidden = _with(under(left, right), lambda new: F.concat(new, under(right, new)))
    check = lambda new: 98 - remainder(F.concat(_refilled(own, new), country, F.lit("00")))
    full = _with(hidden, lambda new: F.concat(F.lpad(check(new).cast("string"), 2, "0"), new))
    valid = (remainder(F.concat(own, F.substring(plain, 1, 4))) == 1) & (F.char_length(digits) >= 2)
    return F.when(valid, _refilled(value, full))


def _phone(value: Column, key: str) -> Column:
    """A phone number with the same country code, or the same leading zero if it has none."""
    digits = _digits(value)
    start = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY_CODE, 0)).otherwise(
        F.regexp_extract(digits, "^0?", 0)
    )
    rest = F.substring(digits, F.char_length(start) + 1, F.char_length(digits))
    return _refilled(value, F.concat(start, _permuted_digits(rest, key, "phone")))


def _social_security(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial number 0001 to 9999."""
    part = lambda at, n: F.substring(value, at, n).cast("long")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    groups = F.lit(99 * 9999).cast("long")
    number = (area - F.when(area > 666, 2).otherwise(1)) * groups + (group - 1) * 9999 + serial - 1
    moved = permute(number, F.lit(898).cast("long"), groups, key, "social security")

    def text(new: Column) -> Column:
        place = F.call_function("div", new, groups)
        group = F.call_function("div", F.pmod(new, groups), F.lit(9999)) + 1
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1), group, new % 9999 + 1)

    return F.when(valid, _with(moved, text))


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    side = F.lit(1 << 16).cast("long")
    hidden = F.lpad(F.hex(permute(number, side, side, key, "ip")), 8, "0")
    text = lambda new: F.concat_ws(".", *(F.conv(F.substring(new, i, 2), 16, 10) for i in (1, 3, 5, 7)))
    return F.when(F.forall(octets, lambda o: o < 256), _with(hidden, text))


def _ipv6(value: Column, key: str) -> Column:
    """Each quarter is permuted under those before it, so addresses of one network stay in one."""
    sides = F.transform(F.split(value, "::"), lambda s: F.filter(F.split(s, ":"), lambda g: g != ""))
    left, right = F.get(sides, 0), F.coalesce(F.get(sides, 1), F.array().cast("array<string>"))
    missing = 8 - F.size(left) - F.size(right)
    groups = F.concat(left, F.array_repeat(F.lit("0"), missing), right)
    digits = F.lower(F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))
    side = F.lit(1 << 16).cast("long")

    def quarter(i: Column) -> Column:
        number = F.conv(F.substring(digits, 8 * i + 1, F.lit(8)), 16, 10).cast("long")
        before = F.concat(F.lit("ipv6:"), F.substring(digits, F.lit(1), 8 * i))
        return F.lpad(F.lower(F.hex(permute(number, side, side, key, before))), 8, "0")

    quarters = F.transform(F.sequence(F.lit(0), F.lit(3)), quarter)
    hidden = F.regexp_extract_all(F.array_join(quarters, ""), F.lit(".{4}"), F.lit(0))
    short = F.transform(hidden, lambda g: F.regexp_replace(g, "^0{1,3}", ""))
    return F.when(missing >= F.when(value.contains("::"), 1).otherwise(0), F.array_join(short, ":"))


def _date(value: Column, key: str) -> Column:
    """Another date, with the parts in the same order and written alike."""
    numbers = F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0))
    a, b, c = (F.get(numbers, i) for i in range(3))
    name = F.regexp_extract(value, "[A-Za-z]+", 0)
    named = F.array_position(F.array(*(F.lit(m[:3]) for m in MONTHS)), F.substring(name, 1, 3)).cast("string")
    date = lambda *parts: F.concat_ws("-", *parts).try_cast("date")
    year_first, day_first = value.rlike(r"^\d{4}"), date(c, b, a).isNotNull()
    read = (
        F.when(year_first, date(a, b, c))
        .when(name != "", date(b, named, a))
        .otherwise(F.coalesce(date(c, b, a), date(c, a, b)))
    )

    first, span = F.lit(FIRST_DATE).cast("date"), YEARS * DAYS
    day = F.datediff(read, first).cast("long")
    moved = permute(F.pmod(day, F.lit(span)), F.lit(YEARS).cast("long"), F.lit(DAYS).cast("long"), key, "date")
    new = F.date_add(first, (day - F.pmod(day, F.lit(span)) + moved).cast("int"))

    def text(new: Column) -> Column:
        mark, written = F.regexp_extract(value, r"\D", 0), lambda pattern: F.date_format(new, pattern)
        joined = lambda *parts: F.concat(parts[0], mark, parts[1], mark, parts[2])
        padded = F.char_length(value) == 10
        day_text = F.when(padded, written("dd")).otherwise(written("d"))
        month_text = F.when(padded, written("MM")).otherwise(written("M"))
        full_name = F.element_at(F.array(*(F.lit(m) for m in MONTHS)), F.month(new))
        short = (F.char_length(name) == 3) & (name != "May")
        new_name = F.when(short, F.substring(full_name, 1, 3)).otherwise(full_name)
        return (
            F.when(year_first, joined(written("yyyy"), written("MM"), written("dd")))
            .when((name != "") & value.rlike(r"^\d"), F.concat_ws(" ", written("d"), new_name, written("yyyy")))
            .when(name != "", F.concat(new_name, F.lit(" "), written("d"), F.lit(", "), written("yyyy")))
            .when(day_first, joined(day_text, month_text, written("yyyy")))
            .otherwise(joined(month_text, day_text, written("yyyy")))
        )

    return F.when(day.between(-9 * span, 40 * span - 1), _with(new, text))


def _access_key(value: Column, key: str) -> Column:
    """The same prefix, then for every letter and digit another of its kind."""
    start = F.regexp_extract(value, KEY_PREFIX, 0)

    def other(c: Column, i: Column) -> Column:
        number = F.conv(F.substring(_keyed(key, F.lit("access key"), i, value), 1, 8), 16, 10).cast("long")
        among = lambda low, n: F.char(F.pmod(number, F.lit(n)) + ord(low))
        return (
            F.when(c.between("0", "9"), among("0", 10))
            .when(c.between("A", "Z"), among("A", 26))
            .when(c.between("a", "z"), among("a", 26))
            .otherwise(c)
        )

    rest = _characters(F.substring(value, F.char_length(start) + 1, F.char_length(value)))
    return F.concat(start, F.array_join(F.transform(rest, other), ""))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a string that one of ``PATTERNS`` matched; the string itself if it is not valid."""
    name = F.substring(_keyed(key, F.lit("email"), F.lower(value)), 1, 16)
    secret = F.substring(
        F.concat(_keyed(key, F.lit("secret"), value), _keyed(key, F.lit("more"), value)), F.lit(1), F.char_length(value)
    )
    phone = _phone(value, key)
    given = {
        "email": F.concat(name, F.lit("@example.com")),
        "account": _account(value, key),
        "access key": _access_key(value, key),
        "phone": phone,
        "ipv6": _ipv6(value, key),
        "ip": _ip(value, key),
        "date": _date(value, key),
        "social security": _social_security(value, key),
        "local phone": phone,
        "secret": secret,
        "card": _card(value, key),
    }
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return F.coalesce(*(F.when(is_a(kind), given[kind]) for kind in PATTERNS), value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with private values replaced, and ``n_replaced``, how many.

    An earlier column ``n_replaced`` is replaced. A null text stays null, an empty one
    empty. The same key gives the same pseudonyms in every run.
    """
    pattern = "|".join(PATTERNS.values())
    text = F.col("text")
    # Splitting at the matches gives one more part than there are matches.
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")).select(
        "doc",
        "text",
        F.when(text.rlike(r"[0-9@]"), F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))).alias("found"),
    )
    rows = rows.select("doc", "text", "found", F.transform("found", lambda v: pseudonym(v, key)).alias("given"))
    parts = F.arrays_zip(F.split("text", pattern).alias("between"), F.concat("given", F.array(F.lit(""))).alias("given"))
    joined = F.array_join(F.transform(parts, lambda p: F.concat(p["between"], p["given"])), "")
    changed = F.size(F.filter(F.zip_with("found", "given", lambda a, b: a != b), lambda x: x))
    return rows.select(
        *source_columns(docs, text_col, "n_replaced"),
        F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias(text_col),
        F.when(F.size("found") > 0, changed).otherwise(0).cast("long").alias("n_replaced"),
    )


def pseudonym_report(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Every document with its private values replaced."""
    return pseudonymize(read_documents(spark, data_dir).select("doc_id", "text"), key)
