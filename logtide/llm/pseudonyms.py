"""Replace personal data in texts by format-preserving pseudonyms, with SQL functions only.

Every value found is run through a keyed Feistel network that permutes the
values of its own format: digits stay digits, letters stay letters of the same
case, addresses stay valid addresses, dates stay dates, and a card number with
a right check digit gets another one with a right check digit.  Equal values
get equal pseudonyms, so they stay linked across documents, and different
values never meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "[12][0-9]{3}"
_NAME = "(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?(?:ember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
_NUMERIC = "|".join(rf"(?:{_DAY}{mark}{_MONTH}|{_MONTH}{mark}{_DAY}){mark}{_YEAR}" for mark in ("/", "-", r"\."))
#: What counts as personal data, in the order in which overlapping kinds win.  Domain names have at most 127 parts
#: of 63 characters; without that bound, a long run of dots would overflow the matcher's stack.
KINDS = {
    "email": r"(?<![A-Za-z0-9_+.-])[A-Za-z0-9_+-]++(?:\.[A-Za-z0-9_+-]++)*+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,63}",
    "secret": r"(?<![A-Za-z0-9])(?i:(?:token|secret|password|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_-]{16,})",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "other date": rf"(?<![A-Za-z0-9./-])(?:{_NUMERIC}|{_DAY}(?:st|nd|rd|th)?\.? (?:of )?{_NAME}\.?,? {_YEAR}|{_NAME}\.? {_DAY}(?:st|nd|rd|th)?,? {_YEAR})(?![A-Za-z0-9/-]|\.[0-9])",
    "national phone": r"(?<![A-Za-z0-9+.(/-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|(?=(?:[ ()/-]{0,2}[0-9]){9})\(?0[0-9]{1,4}\)?[ /-]{1,2}[0-9]{3,8}(?:[ -][0-9]{2,5}){0,3})(?![A-Za-z0-9]|[.-][0-9])",
    "number": r"(?<![A-Za-z0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{13,19})(?![A-Za-z0-9])",
}
ROUNDS = 8


def _draw(key: str, number: Column, other: Column, at: Column | int = 0) -> Column:
    """A keyed pseudo-random number below 65,536 from a round's number and the other half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), other.cast("string")), 256)
    return F.conv(F.substring(digest, F.lit(1) + 4 * (F.lit(at) % 16), F.lit(4)), 16, 10).cast("int")


def _feistel(left: Column, right: Column, change) -> Column:
    """Struct of both halves after all rounds; ``change`` alters one half by what it draws from the other."""
    start = F.struct(left.alias("l"), right.alias("r"))

    def turn(halves: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, change(halves["l"], halves["r"], i)).otherwise(halves["l"]).alias("l"),
            F.when(odd, halves["r"]).otherwise(change(halves["r"], halves["l"], i)).alias("r"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_text(value: Column, key: str) -> Column:
    """ASCII digits and letters permuted within their kind; other characters stay."""

    def change(half: Column, other: Column, i: Column) -> Column:
        def shift(at: Column) -> Column:
            letter = F.substring(half, at, F.lit(1))
            code, by = F.ascii(letter), _draw(key, i * 1000 + F.floor(at / 16), other, at)
            moved = lambda first, size: F.char(F.lit(first) + (code - first + by) % size)
            return F.when(letter.rlike("^[0-9]$"), moved(48, 10)).when(letter.rlike("^[a-z]$"), moved(97, 26)).when(letter.rlike("^[A-Z]$"), moved(65, 26)).otherwise(letter)

        return F.when(F.length(half) == 0, half).otherwise(F.concat_ws("", F.transform(F.sequence(F.lit(1), F.greatest(F.length(half), F.lit(1))), shift)))

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), change)
    return F.concat(halves["l"], halves["r"])


def permute_number(value: Column, bits: int, key: str) -> Column:
    """Numbers of twice ``bits`` bits, permuted."""
    low = (1 << bits) - 1
    halves = _feistel(F.shiftright(value, bits), value.bitwiseAND(F.lit(low)), lambda half, other, i: half.bitwiseXOR(_draw(key, i, other).cast("long").bitwiseAND(F.lit(low))))
    return F.shiftleft(halves["l"], bits) + halves["r"]


def check_sum(value: Column) -> Column:
    """Luhn sum modulo 10 of the digits in ``value``; 0 for a right check digit."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(F.floor(digit * 2 / 10).cast("int") + digit * 2 % 10)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _number(value: Column, key: str) -> Column:
    """The last digit keeps the check sum, so right card numbers stay right and no two numbers meet."""
    kept = permute_text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    return F.concat(kept, F.pmod(check_sum(value) - check_sum(F.concat(kept, F.lit("0"))), F.lit(10)).cast("string"))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    moved = permute_number(reduce(lambda a, i: a * 256 + parts[i].cast("long"), range(4), F.lit(0).cast("long")), 16, key)
    return F.concat_ws(".", *(F.shiftright(moved, 24 - 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in range(4)))


def _date(value: Column, key: str) -> Column:
    """Days are permuted within spans of 65,536 days, one of which starts in 1900.  A day that isn't in the calendar is no date and stays."""
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(value.try_cast("date"), first).cast("long")
    span = F.floor(day / 65536)
    moved = F.date_add(first, (span * 65536 + permute_number(day - span * 65536, 8, key)).cast("int"))
    return F.coalesce(F.date_format(moved, "yyyy-MM-dd"), value)


def _other_date(value: Column, key: str) -> Column:
    """Dates with the day or the month first, or with the month's English name, in the order and with the marks they had.

    Where both orders make a date, the day is read first.  A date that only
    makes sense with the month first is moved on until that is so again,
    which keeps it apart from all others.
    """
    numbers, name = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.regexp_extract(value, _NAME, 0)
    named, one, two = name != "", F.element_at(numbers, 1), F.try_element_at(numbers, F.lit(2))
    month_first = ~named & (two.cast("int") > 12)
    by_name = F.ceil(F.instr(F.lit("janfebmaraprmayjunjulaugsepoctnovdec"), F.lower(F.substring(name, 1, 3))) / 3).cast("string")
    month = F.when(named, by_name).when(month_first, one).otherwise(two)
    day = F.when(month_first, two).otherwise(one)
    plain = F.concat_ws("-", F.element_at(numbers, -1), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    again = lambda at, _: F.when(month_first & (F.substring(at, 9, 2) <= "12"), _date(at, key)).otherwise(at)
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), _date(plain, key), again).try_cast("date")
    short = F.length(name).between(3, 4) & ~F.lower(name).isin("may", "june", "july")
    words = F.when(short, F.date_format(moved, "MMM")).otherwise(F.date_format(moved, "MMMM"))
    written = F.regexp_replace(F.regexp_replace(value, F.lit(_NAME), words), F.lit("(?<![0-9])[0-9]{1,2}(?:st|nd|rd|th)?(?![0-9])"), F.date_format(moved, "d"))
    written = F.regexp_replace(written, F.lit("[0-9]{4}"), F.date_format(moved, "yyyy"))
    mark, padded = F.regexp_extract(value, "[^0-9]", 0), (F.length(one) == 2) & (F.length(two) == 2)
    parts = [F.when(padded, F.date_format(moved, x * 2)).otherwise(F.date_format(moved, x)) for x in "dM"]
    ordered = F.when(month_first, F.concat_ws("/", *parts[::-1])).otherwise(F.concat_ws("/", *parts))
    return F.coalesce(F.when(named, written).otherwise(F.concat(F.replace(ordered, F.lit("/"), mark), mark, F.date_format(moved, "yyyy"))), value)


def _after(value: Column, start: str, key: str) -> Column:
    """Everything after the part that matches ``start`` is permuted."""
    kept = F.regexp_extract(value, start, 0)
    return F.concat(kept, permute_text(F.substring(value, F.length(kept) + 1, F.length(value)), key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``KINDS``."""
    is_kind = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    domain = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    return (
        F.when(is_kind("email"), F.concat(permute_text(F.substring(value, F.lit(1), F.length(value) - F.length(domain)), key), domain))
        .when(is_kind("secret"), _after(value, r"^[^=:]*[=:]\s*[\"']?", key))
        .when(is_kind("address"), _address(value, key))
        .when(is_kind("phone"), _after(value, r"^\+[0-9]{1,3}?(?=[ .(-]|[0-9]{7,}$)", key))
        .when(is_kind("date"), _date(value, key))
        .when(is_kind("other date"), _other_date(value, key))
        .when(is_kind("national phone"), permute_text(value, key))
        .when(is_personal(value), _number(value, key))
        .otherwise(value)
    )


def is_personal(value: Column) -> Column:
    """False for long numbers with a wrong check digit: they are times, order numbers or the like, not cards."""
    return ~value.rlike(r"^[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}$") | (check_sum(value) == 0)


def pseudonymize(text: Column, key: str) -> Column:
    """Struct of ``text`` with every personal value replaced, and ``n_found``, their number.

    The rest of the text is unchanged.  Null stays null with none found.
    """
    # Back references count groups, and only the last kind has one.
    pattern = "|".join(f"(?:{p})" for p in KINDS.values())
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    replaced = F.zip_with(found, F.slice(pieces, 2, F.size(found)), lambda value, after: F.concat(pseudonym(value, key), after))
    merged = F.concat(F.element_at(pieces, 1), F.concat_ws("", replaced))
    changed = F.struct(F.when(F.size(found) > 0, merged).otherwise(text).alias("text"), F.size(F.filter(found, is_personal)).cast("long").alias("n_found"))
    # Every kind has one of these characters, and most texts have none, which a single look tells.
    return F.when(text.rlike("[0-9@=:]"), changed).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_found")))
