"""Detection, validation and pseudonymization rules for each supported PII format.

A format's `rewrite` ranks a value among all valid values of the same shape, permutes the rank,
and renders the result in the original layout. It returns None for an invalid value.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

# Maps (number, domain size, tweak) to a permuted number in the same domain.
Permute = Callable[[int, int, str], int]

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = "January February March April May June July August September October November December".split()
# Valid IPv4 octet values, keyed by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10000))
NATIONAL_DIGITS = 10
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")


@dataclass(frozen=True)
class PiiFormat:
    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Permute], str | None]


def _permute_parts(
    parts: Sequence, domains: Sequence[Sequence], permute: Permute, tweak: str
) -> list:
    """Permute `parts` as the digits of a mixed-radix number, each with its own domain."""
    rank = 0
    for part, domain in zip(parts, domains, strict=True):
        rank = rank * len(domain) + domain.index(part)
    rank = permute(rank, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, digit = divmod(rank, len(domain))
        permuted.append(domain[digit])
    return permuted[::-1]


def _fold_case(character: str) -> str:
    """Lowercase a character only if the conversion is reversible."""
    lowercase = character.lower()
    return (
        lowercase
        if len(lowercase) == 1 and lowercase.upper() == character
        else character
    )


@cache
def _alphabet(character: str) -> str:
    """Return the case-folded characters of the same category and 128-code-point block: for ASCII, 0-9 or a-z."""

    def classify(char: str) -> tuple[str, bool]:
        return (
            unicodedata.category(char),
            char.upper() != char and _fold_case(char.upper()) == char,
        )

    block_start = ord(character) // 128 * 128
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char
        for char in block_chars
        if _fold_case(char) == char and classify(char) == classify(character)
    )


def _permute_characters(characters: str, permute: Permute, tweak: str) -> str:
    """Permute a string, mapping digits to digits and letters to letters of the same alphabet."""
    return "".join(
        _permute_parts(characters, list(map(_alphabet, characters)), permute, tweak)
    )


def _strip_formatting(value: str) -> str:
    return "".join(map(_fold_case, _LETTER_OR_DIGIT.findall(value)))


def _restore_formatting(characters: str, template: str) -> str:
    """Apply the separators and letter case of `template` to `characters`, reversing `_strip_formatting`."""
    char_iter = iter(characters)
    return _LETTER_OR_DIGIT.sub(
        lambda match: (
            next(char_iter)
            if _fold_case(match[0]) == match[0]
            else next(char_iter).upper()
        ),
        template,
    )


def _pseudonymize_email(match: re.Match, permute: Permute) -> str:
    prefix, tld = match[0].rsplit(".", 1)
    return f"{_restore_formatting(_permute_characters(_strip_formatting(prefix), permute, 'email'), prefix)}.{tld}"


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - idx % 2) for idx, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    digits = _strip_formatting(match[0])
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(
        digits[1:-1], permute, f"card {digits[0]}"
    )
    return _restore_formatting(payload + _luhn_check_digit(payload), match[0])


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(match: re.Match, permute: Permute) -> str | None:
    iban = _strip_formatting(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permute, f"iban {country}")
    return _restore_formatting(
        country + _iban_check_digits(country, account) + account, match[0]
    )


def _pseudonymize_phone(match: re.Match, permute: Permute) -> str | None:
    """Pseudonymize only the last ten digits, so a number maps consistently with or without its country code."""
    digits = _strip_formatting(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - NATIONAL_DIGITS, int(match[0].startswith("+")))
    return _restore_formatting(
        digits[:prefix_len]
        + _permute_characters(digits[prefix_len:], permute, "phone"),
        match[0],
    )


def _pseudonymize_ssn(match: re.Match, permute: Permute) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if any(part not in domain for part, domain in zip(parts, SSN_PARTS, strict=True)):
        return None
    return "{:03}-{:02}-{:04}".format(*_permute_parts(parts, SSN_PARTS, permute, "ssn"))


def _pseudonymize_ipv4(match: re.Match, permute: Permute) -> str | None:
    parts = match[0].split(".")
    if any(int(part) not in OCTETS[len(part)] for part in parts):
        return None
    octets = _permute_parts(
        [int(part) for part in parts],
        [OCTETS[len(part)] for part in parts],
        permute,
        "ipv4",
    )
    return ".".join(map(str, octets))


def _build_date_format(layout: str, least_day: int = 1) -> PiiFormat:
    """Build a format for dates from 1900 to 2099. All layouts share one permutation, so dates map consistently."""
    field_patterns = {
        "yyyy": r"(?P<year>\d{4})",
        "mm": r"(?P<month>\d\d)",
        "month": f"(?P<month>{'|'.join(MONTHS)})",
        "dd": r"(?P<day>\d\d)",
        "d": r"(?P<day>\d\d?)",
    }

    def pseudonymize_date(match: re.Match, permute: Permute) -> str | None:
        month = (
            int(match["month"])
            if match["month"].isdigit()
            else MONTHS.index(match["month"]) + 1
        )
        try:
            dt = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            return None
        if dt.day < least_day or not FIRST_DAY <= dt.toordinal() <= LAST_DAY:
            return None
        while True:
            dt = date.fromordinal(
                FIRST_DAY
                + permute(dt.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
            )
            if dt.day >= least_day:
                break
        return layout.format(
            yyyy=dt.year,
            mm=f"{dt:%m}",
            month=MONTHS[dt.month - 1],
            dd=f"{dt:%d}",
            d=dt.day,
        )

    return PiiFormat(
        "date",
        _compile_with_boundaries(
            layout.replace(".", r"\.").format(**field_patterns), r"T\d"
        ),
        pseudonymize_date,
    )


def _compile_with_boundaries(pattern: str, allowed_suffix: str = "$") -> re.Pattern:
    """Compile a pattern so that it cannot match inside a longer word, decimal number or dotted version."""
    return re.compile(
        rf"(?<![^\W_])(?<!\d\.)(?:{pattern})(?:(?![^\W_]|\.\d)|(?={allowed_suffix}))",
        re.ASCII,
    )


_EMAIL = r"(?<![\w%+-])[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_CARD = r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE = (
    r"\+[1-9](?:\d{7,14}|\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,5})"
)

# When matches overlap, the earlier format takes precedence.
FORMATS = (
    PiiFormat("email", re.compile(_EMAIL), _pseudonymize_email),
    PiiFormat("iban", _compile_with_boundaries(_IBAN), _pseudonymize_iban),
    PiiFormat("card", _compile_with_boundaries(rf"(?<!\+){_CARD}"), _pseudonymize_card),
    PiiFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    _build_date_format("{yyyy}-{mm}-{dd}"),
    _build_date_format("{dd}.{mm}.{yyyy}"),
    _build_date_format("{mm}/{dd}/{yyyy}"),
    # dd/mm is distinguishable from mm/dd only from day 13 onwards, and the pseudonym must parse the same way.
    _build_date_format("{dd}/{mm}/{yyyy}", least_day=13),
    _build_date_format("{month} {d}, {yyyy}"),
    _build_date_format("{d} {month} {yyyy}"),
    PiiFormat(
        "phone", _compile_with_boundaries(_NORTH_AMERICAN_PHONE), _pseudonymize_phone
    ),
    PiiFormat(
        "phone", _compile_with_boundaries(_INTERNATIONAL_PHONE), _pseudonymize_phone
    ),
)
