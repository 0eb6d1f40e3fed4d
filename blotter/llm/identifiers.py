"""Detection, validation and format-preserving pseudonymisation for each type of personal identifier (PII).

A pseudonym is a valid value of the same type and length, with punctuation in the same positions.
Punctuation does not affect the mapping, so differently formatted copies of a number still match.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.expressions import bind, json_literal
from blotter.llm.feistel import FeistelCipher

# Characters are substituted within their own alphabet. A letter has the same index in upper and lower case.
_DIGITS = (string.digits,)
_HEX_PRESERVING_ALPHABETS = (
    *_DIGITS,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_ALPHANUMERIC = (*_DIGITS, string.ascii_lowercase, string.ascii_uppercase)
_NON_ASCII_ALPHABETS = (
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_TEXT_ALPHABETS = (
    *_ALPHANUMERIC,
    *_NON_ASCII_ALPHABETS,
    *(letters.replace("ß", "ẞ").upper() for letters in _NON_ASCII_ALPHABETS),
)

# The listed country calling codes have one or two digits; all others have three.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# Date formats keyed by regex. The 73,049 days from 1900 to 2099 factor as 17 * 4,297.
_DATE_FORMATS = {
    r"(?:19|20)\d\d-\d\d-\d\d": "yyyy-MM-dd",
    r"(?:19|20)\d\d/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/(?:19|20)\d\d": "MM/dd/yyyy",
    r"\d\d\.\d\d\.(?:19|20)\d\d": "dd.MM.yyyy",
}
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# Minimum value and number of values for one-, two- and three-digit octets.
_LEAST_OCTETS = [0, 10, 100]
_OCTET_COUNTS = [10, 90, 156]
# A social security number has an area from 1 to 899 but never 666, a group from 1 to 99 and a serial from 1 to 9999.
_UNUSED_AREA, _SSN_RADICES = 666, [898, 99, 9999]
# Marks the start of a credential: an assignment to a sensitive name, or a cloud access key prefix.
_SECRET_LABEL = (
    r"""(?:(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?|AKIA)"""
)
# Numbers and emails after a label are left to their own identifier types. Unlabelled secrets must be long hex strings.
_LABELLED_SECRET = r"(?=[\d+/_-]{0,255}+[A-Za-z])[\w+/-]{8,256}+(?![\w.]{0,64}+@)"
_BARE_SECRET = "[0-9a-fA-F]{32,256}+"
_END_BOUNDARY = r"(?![\p{L}\p{N}])"


@dataclass(frozen=True)
class IdentifierType:
    """A type of identifier. `pseudonym` is only applied to values that fully match `pattern` and pass `is_valid`."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _permute_characters(
    text: Column, alphabets: Sequence[str], cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute the characters found in `alphabets` as one symbol sequence, leaving all others unchanged."""
    charset = "".join(alphabets)
    alphabet_starts = accumulate(map(len, alphabets), initial=1)
    offsets = json_literal(
        [
            0,
            *(
                start
                for start, letters in zip(alphabet_starts, alphabets)
                for _ in letters
            ),
        ],
        "array<int>",
    )
    radices = json_literal(
        [0, *(len(letters) for letters in alphabets for _ in letters)], "array<int>"
    )

    def permute_codes(codes: Column) -> Column:
        symbols = F.transform(codes, lambda code: code - offsets[code])
        permuted = cipher.permute(
            symbols, F.transform(codes, lambda code: radices[code]), tweak
        )
        return F.zip_with(
            codes,
            permuted,
            lambda code, symbol: F.substring(F.lit(charset), offsets[code] + symbol, 1),
        )

    def replace_characters(value: Column) -> Column:
        characters = F.regexp_extract_all(value, F.lit(f"[{charset}]"), 0)
        codes = F.transform(
            characters, lambda character: F.position(character, F.lit(charset))
        )
        return interleave(F.split(value, f"[{charset}]"), bind(codes, permute_codes))

    return bind(text, replace_characters)


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate alternating elements of `segments` and `replacements` into one string."""
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _luhn_remainder(number: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.reverse(_extract_digits(number))
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the leading industry digit and recomputing the check digit."""
    middle_digits = _permute_characters(
        F.substring(value, 2, F.length(value) - 2), _DIGITS, cipher, "card"
    )

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
                "string"
            ),
        )

    return bind(F.concat(F.substring(value, 1, 1), middle_digits), append_check_digit)


def _iban_remainder(prefix: Column, account: Column) -> Column:
    characters = F.regexp_extract_all(F.concat(account, prefix), F.lit(r"\w"), 0)
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_valid_iban(value: Column) -> Column:
    check_digits = F.substring(value, 3, 2)
    return check_digits.between("02", "98") & (
        _iban_remainder(F.substring(value, 1, 4), F.substr(value, F.lit(5))) == 1
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = F.substring(value, 1, 2)

    def add_prefix(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00")), account)
        return F.format_string("%s%02d%s", country, check_digits, account)

    return bind(
        _permute_characters(F.substr(value, F.lit(5)), _ALPHANUMERIC, cipher, "iban"),
        add_prefix,
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise only the national number, so it maps consistently with or without a country code."""
    national_number = _permute_characters(
        F.regexp_replace(value, f"^{_CALLING_CODE}", ""), _DIGITS, cipher, "phone"
    )
    return F.concat(F.regexp_extract(value, f"^{_CALLING_CODE}", 0), national_number)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    symbols = F.array(
        area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return bind(cipher.permute(symbols, F.lit(_SSN_RADICES), "ssn"), format_ssn)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.cast("int") <= 255) & ~octet.rlike(r"^0\d"),
    )


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")

    def get_by_length(lookup: list[int], octet: Column) -> Column:
        return F.lit(lookup)[F.length(octet) - 1]

    symbols = F.transform(
        octets, lambda octet: octet.cast("int") - get_by_length(_LEAST_OCTETS, octet)
    )
    permuted = cipher.permute(
        symbols,
        F.transform(octets, lambda octet: get_by_length(_OCTET_COUNTS, octet)),
        "ipv4",
    )
    new_octets = F.zip_with(
        octets,
        permuted,
        lambda octet, symbol: symbol + get_by_length(_LEAST_OCTETS, octet),
    )
    return F.array_join(new_octets.cast("array<string>"), ".")


def _match_date_format(value: Column, build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *[
            F.when(value.rlike(pattern), build_expr(fmt))
            for pattern, fmt in _DATE_FORMATS.items()
        ]
    )


def _parse_date(value: Column) -> Column:
    """Parse a date, returning null if it is not a valid calendar date."""

    def to_iso_format(fmt: str) -> Column:
        parts = [
            F.substring(value, fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        return F.concat_ws("-", *parts)

    return _match_date_format(value, to_iso_format).try_cast("date")


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    day_offset = F.datediff(_parse_date(value), F.lit(_FIRST_DAY))
    low_radix = _DAY_RADICES[1]
    symbols = bind(
        day_offset, lambda days: F.array(F.floor(days / low_radix), days % low_radix)
    )

    def format_date(permuted: Column) -> Column:
        new_date = F.date_add(F.lit(_FIRST_DAY), permuted[0] * low_radix + permuted[1])
        parts = F.year(new_date), F.month(new_date), F.day(new_date)
        return _match_date_format(
            value, lambda fmt: F.format_string(_to_printf_format(fmt), *parts)
        )

    return bind(cipher.permute(symbols, F.lit(_DAY_RADICES), "date"), format_date)


def _to_printf_format(fmt: str) -> str:
    return fmt.replace("yyyy", "%1$04d").replace("dd", "%3$02d").replace("MM", "%2$02d")


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving only the top-level domain."""
    prefix = _permute_characters(
        F.regexp_replace(value, r"\.[^.]+$", ""), _TEXT_ALPHABETS, cipher, "email"
    )
    return F.concat_ws(".", prefix, F.substring_index(value, ".", -1))


def _is_secret(value: Column) -> Column:
    """Check for an AWS access key id, or a mix of digits and letters that rules out plain words and numbers."""
    secret = F.regexp_replace(value, f"^{_SECRET_LABEL}", "")
    return value.rlike(r"^AKIA[A-Z\d]{16}$") | (
        secret.rlike(r"\d") & secret.rlike("[A-Za-z]")
    )


def _pseudonymise_secret(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a secret, preserving any label. Hexadecimal secrets remain hexadecimal."""
    secret = _permute_characters(
        F.regexp_replace(value, f"^{_SECRET_LABEL}", ""),
        _HEX_PRESERVING_ALPHABETS,
        cipher,
        "secret",
    )
    return F.concat(F.regexp_extract(value, f"^{_SECRET_LABEL}", 0), secret)


# If several patterns match at the same position, the first one listed takes precedence.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
        + _END_BOUNDARY,
        _pseudonymise_email,
    ),
    IdentifierType(
        "secret",
        f"(?:{_SECRET_LABEL}{_LABELLED_SECRET}|{_BARE_SECRET}){_END_BOUNDARY}",
        _pseudonymise_secret,
        _is_secret,
    ),
    IdentifierType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
        + _END_BOUNDARY,
        _pseudonymise_iban,
        _is_valid_iban,
    ),
    IdentifierType(
        "card",
        r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        + _END_BOUNDARY,
        _pseudonymise_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    IdentifierType(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)" + _END_BOUNDARY,
        _pseudonymise_ipv4,
        _is_valid_ipv4,
    ),
    IdentifierType(
        "ssn",
        r"\d{3}-\d\d-\d{4}" + _END_BOUNDARY,
        _pseudonymise_ssn,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    IdentifierType(
        "date",
        f"(?:{'|'.join(_DATE_FORMATS)})(?!\\d)",
        _pseudonymise_date,
        lambda value: _parse_date(value).isNotNull(),
    ),
    IdentifierType(
        "phone",
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})" + _END_BOUNDARY,
        _pseudonymise_phone,
        lambda value: F.size(_extract_digits(value)).between(8, 15),
    ),
)
