"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A value that passes its kind's validation is taken apart into bounded numbers, those are permuted
under a secret, and the result is put back between the value's own separators. Equal values so get
equal pseudonyms in every document, however they are spaced, and different values never share
one. No table of values is kept and nothing is shuffled; whoever has the secret can undo it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    char,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    datediff,
    explode,
    floor,
    format_string,
    isnotnull,
    length,
    lit,
    month,
    printf,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    year,
)

from presslake.llm.expressions import bind_once, matches, replace_matches, total
from presslake.llm.feistel import FeistelCipher, field

_DIGIT = "[0-9]"
_LETTER_OR_DIGIT = "[0-9A-Za-z]"
_HEX = "[0-9A-Fa-f]"
# A number must not be part of a longer word, or of a longer number with points.
_NUMBER_BOUNDARY_TEMPLATE = r"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{})(?![0-9A-Za-z]|\.[0-9])"

# The days of the years 1900 to 2099, whose number is the product of these two.
_MIN_DATE = date(1900, 1, 1)
_ERAS, _DAYS_PER_ERA = 17, 4297


@dataclass(frozen=True)
class PiiKind:
    """A kind of personal data. ``pseudonym`` gives null for a match that fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def pseudonymise(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """All rows and columns, with the personal data in ``text`` replaced and listed by kind.

    ``pii_kinds`` names the kind of each replaced value in order; a column of that name is
    replaced. A text keeps its length. Look-alikes that fail validation, such as a card number
    with a wrong check digit or the 30th of February, stay. ``inverse`` restores the originals.

    Each row is treated on its own, whatever its id, its length or its repeats. A null text stays
    null and an empty one empty, both without kinds. An empty table gives an empty result.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    cipher = FeistelCipher(secret, inverse)
    text = col("row.text")
    any_kind = "|".join(kind.pattern for kind in PII_KINDS)

    def replacement(value: Column) -> Column:
        outcomes = (
            when(
                value.rlike(f"^(?:{kind.pattern})$"),
                struct(
                    lit(kind.name).alias("kind"),
                    kind.pseudonym(value, cipher).alias("new"),
                ),
            )
            for kind in PII_KINDS
        )
        return bind_once(
            coalesce(*outcomes), lambda outcome: outcome.withField("old", value)
        )

    # Every kind has a digit or an at sign, and most texts have neither.
    candidates = when(text.rlike("[0-9@]"), matches(text, any_kind)).otherwise(array())
    rows = docs.drop("pii_kinds").select(struct("*").alias("row"))
    # A generator keeps the optimizer from copying the search into every expression that uses it.
    searched = rows.select(
        "row", explode(array(transform(candidates, replacement))).alias("found")
    )
    values = transform("found", lambda each: coalesce(each["new"], each["old"]))
    changed = when(
        size("found") > 0, replace_matches(text, any_kind, values)
    ).otherwise(text)
    valid = F.filter("found", lambda each: isnotnull(each["new"]))
    return searched.withColumn("row", col("row").withField("text", changed)).select(
        "row.*", valid["kind"].alias("pii_kinds")
    )


def _extract_numbers(value: Column, pattern: str = _DIGIT) -> Column:
    return matches(value, pattern).cast("array<bigint>")


def _to_string_array(numbers: Column) -> Column:
    return numbers.cast("array<string>")


def _encrypt_preserving_classes(
    text: Column,
    cipher: FeistelCipher,
    tweak: str,
    classes: Sequence[str] = ("0-9", "A-Z", "a-z"),
) -> Column:
    """The text with each character of one of some ranges replaced by one of the same range."""
    pattern = f"[{''.join(classes)}]"
    ranges = [(ord(first), ord(last)) for first, _, last in classes]

    def character_field(character: Column) -> Column:
        code = F.ascii(character)
        return coalesce(
            *[when(code.between(a, b), field(code, a, b - a + 1)) for a, b in ranges]
        )

    codes = cipher.permuted(transform(matches(text, pattern), character_field), tweak)
    return replace_matches(text, pattern, transform(codes, lambda code: char(code)))


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """The mailbox changes and the domain stays."""
    mailbox = _encrypt_preserving_classes(
        substring_index(value, "@", 1), cipher, "email"
    )
    return concat(mailbox, lit("@"), substring_index(value, "@", -1))


def _luhn_remainder(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(transform(reverse(digits), weighted)) % 10


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first two digits, which tell the network, stay. The check digit is made anew."""

    def renumbered(digits: Column) -> Column:
        account = transform(
            F.slice(digits, 3, size(digits) - 3), lambda d: field(d, 0, 10)
        )
        checked = bind_once(
            concat(F.slice(digits, 1, 2), cipher.permuted(account, "card")),
            lambda body: array_append(
                body, (10 - _luhn_remainder(array_append(body, 0))) % 10
            ),
        )
        return when(
            _luhn_remainder(digits) == 0,
            replace_matches(value, _DIGIT, _to_string_array(checked)),
        )

    return bind_once(_extract_numbers(value), renumbered)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def extended(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    characters = matches(concat(account, country, lit("00")), _LETTER_OR_DIGIT)
    return format_string("%02d", 98 - aggregate(characters, lit(0), extended))


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """The country stays, and the check digits are made anew."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    renamed = bind_once(
        _encrypt_preserving_classes(account, cipher, "iban"),
        lambda new: concat(country, _iban_check_digits(country, new), new),
    )
    return when(substring(value, 3, 2) == _iban_check_digits(country, account), renamed)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The country code stays. An area code or exchange that began with 2 to 9 still does."""

    def digit_field(digit: Column, place: Column) -> Column:
        return (
            when(~place.isin(0, 3), field(digit, 0, 10))
            .when(digit < 2, field(digit, 0, 2))
            .otherwise(field(digit, 2, 8))
        )

    country = regexp_extract(value, r"^(?:\+(?:[17]|[0-9]{3}(?![0-9])|[0-9]{1,2}))?", 0)
    national = substr(value, length(country) + 1)
    digits = cipher.permuted(
        transform(_extract_numbers(national), digit_field), "phone"
    )
    return concat(country, replace_matches(national, _DIGIT, _to_string_array(digits)))


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""

    def octet_field(octet: Column) -> Column:
        return (
            when(octet < 10, field(octet, 0, 10))
            .when(octet < 100, field(octet, 10, 90))
            .otherwise(field(octet, 100, 156))
        )

    octets = _extract_numbers(value, "[0-9]+")
    moved = cipher.permuted(transform(octets, octet_field), "ip_address")
    return when(array_max(octets) <= 255, array_join(_to_string_array(moved), "."))


def _pseudonymise_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """The first group and all zeros stay, so the long and short spellings remain one address."""
    rest = _encrypt_preserving_classes(
        substr(value, lit(5)), cipher, "ipv6", ("1-9", "A-F", "a-f")
    )
    return concat(substring(value, 1, 4), rest)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 001 to 899 without 666, and no part is zero."""
    parts = _extract_numbers(value, "[0-9]+")
    area, group, serial = parts[0], parts[1], parts[2]
    gapless = area - (area > 666).cast("int")
    fields = array(field(gapless, 1, 898), field(group, 1, 99), field(serial, 1, 9999))
    renumbered = bind_once(
        cipher.permuted(fields, "ssn"),
        lambda new: format_string(
            "%03d-%02d-%04d", new[0] + (new[0] >= 666).cast("int"), new[1], new[2]
        ),
    )
    return when((array_min(parts) > 0) & (area != 666) & (area < 900), renumbered)


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """A day becomes another in the same layout: year-month-day, day.month.year, month/day/year."""

    def by_layout(dashes: Column, points: Column, slashes: Column) -> Column:
        other = when(value.contains("."), points).otherwise(slashes)
        return when(value.contains("-"), dashes).otherwise(other)

    def moved(day: Column) -> Column:
        number = datediff(day, lit(_MIN_DATE))
        era = floor(number / _DAYS_PER_ERA)
        within = number % _DAYS_PER_ERA
        fields = array(field(era, 0, _ERAS), field(within, 0, _DAYS_PER_ERA))
        return when(isnotnull(day), bind_once(cipher.permuted(fields, "date"), spelled))

    def spelled(new: Column) -> Column:
        day = date_add(lit(_MIN_DATE), (new[0] * _DAYS_PER_ERA + new[1]).cast("int"))
        layout = by_layout(
            "%1$d-%2$02d-%3$02d", "%3$02d.%2$02d.%1$d", "%2$02d/%3$02d/%1$d"
        )
        return printf(layout, year(day), month(day), F.day(day))

    iso = by_layout(
        value,
        regexp_replace(value, r"(..)\.(..)\.(....)", "$3-$2-$1"),
        regexp_replace(value, "(..)/(..)/(....)", "$3-$1-$2"),
    )
    return bind_once(iso.try_cast("date"), moved)


_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:0|[1-9]\d{0,2})"

# The countries whose IBANs end on a full group of four, by their groups after the check digits.
# Their length alone tells the last group from a year or a word in capitals that follows it.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_PATTERNS = [
    *(
        rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{groups}}}"
        for groups, codes in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)",
]
# No card begins with 20, so a year before one is not taken for its first group.
_CARD_PATTERNS = [
    r"\d{16}",
    r"[2-6]\d{12,18}",
    r"(?!20)[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
]
# A global or local address that is too long, and has too many digits, to be a slice or a name.
_IPV6_PATTERN = (
    rf"(?:[23]{_HEX}{{3}}|[Ff][C-Ec-e]{_HEX}{{2}})(?=[0-9A-Fa-f:]{{7}})(?=[A-Fa-f:]{{0,34}}\d)"
    rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
)

# Where two kinds match at the same place, the first is taken.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    PiiKind(
        "iban",
        _NUMBER_BOUNDARY_TEMPLATE.format("|".join(_IBAN_PATTERNS)),
        _pseudonymise_iban,
    ),
    PiiKind(
        "date",
        _NUMBER_BOUNDARY_TEMPLATE.format(
            rf"{_YEAR}-\d\d-\d\d|\d\d(?:\.\d\d\.|/\d\d/){_YEAR}"
        )
        + rf"|(?<![0-9A-Za-z]){_YEAR}-\d\d-\d\d(?=T\d)",
        _pseudonymise_date,
    ),
    PiiKind(
        "ssn", _NUMBER_BOUNDARY_TEMPLATE.format(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn
    ),
    PiiKind(
        "ip_address",
        _NUMBER_BOUNDARY_TEMPLATE.format(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymise_ipv4,
    ),
    PiiKind(
        "ipv6_address",
        _NUMBER_BOUNDARY_TEMPLATE.format(_IPV6_PATTERN),
        _pseudonymise_ipv6,
    ),
    PiiKind(
        "card",
        _NUMBER_BOUNDARY_TEMPLATE.format("|".join(_CARD_PATTERNS)),
        _pseudonymise_card,
    ),
    PiiKind(
        "phone",
        _NUMBER_BOUNDARY_TEMPLATE.format(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+1(?:[ .-]?\d){10}"
            r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}"
        ),
        _pseudonymise_phone,
    ),
)
