"""PII types, with their detection patterns, validation rules and format-preserving pseudonymization."""

from __future__ import annotations

import functools
import ipaddress
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from itertools import batched, chain
from typing import NamedTuple

# Maps a value's index and the domain size of its format to the index of its pseudonym.
PermuteFn = Callable[[int, int], int]

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_YEAR = "(?:19|20)[0-9]{2}"
_NUMBER = "[0-9]{1,2}"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_MONTH_NAMES = "|".join([*_MONTHS, "Sept", *(name[:3] for name in _MONTHS)])
_MONTH = f"(?:{_MONTH_NAMES}|{_MONTH_NAMES.upper()})"
# These formats are month-first or day-first depending on the locale.
_AMBIGUOUS_DATE_PATTERN = f"{_NUMBER}/{_NUMBER}/{_YEAR}|{_NUMBER}-{_NUMBER}-{_YEAR}"
_HEX = "[0-9A-Fa-f]"
# Thai, Lao, kana, Han and Hangul, where words can be adjacent to a value with no whitespace in between.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3000-\u30ff\u3400-\u9fff\uac00-\ud7ff"
_WORD_CHAR = rf"[^\W{_UNSPACED_SCRIPT_RANGES}]"
_EMAIL_LOCAL_PART = rf"(?:{_WORD_CHAR}(?:{_WORD_CHAR}|[.%+-]){{0,63}}+|(?:(?=\w)[{_UNSPACED_SCRIPT_RANGES}]){{1,16}}+)"
# Key suffixes that indicate a credential assignment, as in DB_PASSWORD=... or "accessToken": ...
_CREDENTIAL_ASSIGNMENT = r"""(?i:password|passwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key)["']? *+[=:] *+"""
# "secret" and "token" are also ordinary words, so treat them as prose when followed by a colon and a plain word.
_NOT_PROSE_LOOKAHEAD = (
    r"""(?!(?<!\w)(?i:secret|token): ++["']?[^\W\d_]{1,15}+[^\w\s]*+(?!\S))"""
)
# Longer values are permuted in blocks of this many alphanumeric characters.
_BLOCK_SIZE = 256
# Valid IPv4 octet values, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _permute_mixed_radix(
    values: Sequence, alphabets: Sequence[Sequence], move: PermuteFn
) -> list:
    """Encode the values as a mixed-radix integer with one alphabet per position, permute it, and decode the result."""
    index = 0
    for value, alphabet in zip(values, alphabets):
        index = index * len(alphabet) + alphabet.index(value)
    index = move(index, math.prod(map(len, alphabets)))
    decoded = []
    for alphabet in reversed(alphabets):
        index, digit = divmod(index, len(alphabet))
        decoded.append(alphabet[digit])
    return decoded[::-1]


@functools.cache
def _get_alphabet(character: str) -> str:
    """Return all characters with the same Unicode category in the character's block of 128 code points.

    For ASCII alphanumerics, these are the digits, the lowercase letters or the uppercase letters.
    """
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(other) == category
    )


def _strip_non_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _fill_template(template: str, characters: Iterable[str]) -> str:
    """Replace the template's alphanumeric characters with ``characters``, in order."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in template
    )


def _pseudonymize_characters(value: str, move: PermuteFn) -> str:
    blocks = (
        _permute_mixed_radix(block, list(map(_get_alphabet, block)), move)
        for block in batched(_strip_non_alphanumeric(value), _BLOCK_SIZE)
    )
    return _fill_template(value, chain.from_iterable(blocks))


def _pseudonymize_credential(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize a credential, or return None if it has no alphanumerics (e.g. it is masked with asterisks)."""
    return (
        _pseudonymize_characters(value, move)
        if _strip_non_alphanumeric(value)
        else None
    )


def _pseudonymize_email(value: str, move: PermuteFn) -> str:
    name, _, tld = value.rpartition(".")
    return f"{_pseudonymize_characters(name, move)}.{tld}"


def _luhn_digit(digits: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def _pseudonymize_card(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network.

    After a leading 2, issuers use only 2 to 7 as the second digit.
    """
    digits = _strip_non_alphanumeric(value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    alphabets = [digits[0], "234567" if digits[0] == "2" else string.digits] + [
        string.digits
    ] * (len(digits) - 3)
    payload = "".join(_permute_mixed_radix(digits[:-1], alphabets, move))
    return _fill_template(value, payload + _luhn_digit(payload))


def _pseudonymize_iban(value: str, move: PermuteFn) -> str | None:
    def build_iban(account: str) -> str:
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{value[:2]}00")
        )
        return f"{value[:2]}{98 - number % 97:02d}{account}"

    stripped = _strip_non_alphanumeric(value)
    return (
        _fill_template(value, build_iban(_pseudonymize_characters(stripped[4:], move)))
        if build_iban(stripped[4:]) == stripped
        else None
    )


def _pseudonymize_ssn(value: str, move: PermuteFn) -> str | None:
    parts = list(map(int, value.split("-")))
    if not all(part in valid for part, valid in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*_permute_mixed_radix(parts, _SSN_PARTS, move))


def _pseudonymize_ipv4(value: str, move: PermuteFn) -> str | None:
    octets, valid_ranges = zip(
        *[(int(part), _OCTETS[len(part)]) for part in value.split(".")]
    )
    if not all(octet in valid for octet, valid in zip(octets, valid_ranges)):
        return None
    return ".".join(map(str, _permute_mixed_radix(octets, valid_ranges, move)))


def _pseudonymize_hex(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize a hex address, or return None if it has only letters and is therefore more likely ordinary text."""
    stripped = _strip_non_alphanumeric(value)
    alphabets = [
        string.digits if digit.isdigit() else _get_alphabet(digit)[:6]
        for digit in stripped
    ]
    return (
        None
        if stripped.isalpha()
        else _fill_template(value, _permute_mixed_radix(stripped, alphabets, move))
    )


def _pseudonymize_ipv6(value: str, move: PermuteFn) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _pseudonymize_hex(value, move)


def _permute_date(day: date, earliest_in_month: int, move: PermuteFn) -> date:
    while True:
        day = date.fromordinal(
            _FIRST_DAY + move(day.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1)
        )
        if day.day >= earliest_in_month:
            return day


def _pseudonymize_date(
    order: str, earliest_in_month: int, value: str, move: PermuteFn
) -> str | None:
    """Pseudonymize a date whose fields appear in the given ``order``, preserving its format.

    A date maps to the same pseudonym in every format that can represent that pseudonym.
    """
    tokens = re.split(r"( of |\W+)", value)
    fields = dict(zip(order.split(), tokens[::2]))
    month = fields["month"].title()
    day = fields["day"].rstrip(string.ascii_lowercase)
    month_number = (
        int(month)
        if month.isdigit()
        else [name[:3] for name in _MONTHS].index(month[:3]) + 1
    )
    try:
        original = date(int(fields["year"]), month_number, int(day))
    except ValueError:
        return None
    if original.day < earliest_in_month:
        return None
    permuted = _permute_date(original, earliest_in_month, move)

    if month.isdigit():
        n_digits = min(len(month), len(day))
        formatted = {"month": str(permuted.month).zfill(n_digits)}
    else:
        n_digits = 2 if day.startswith("0") else 1
        name = _MONTHS[permuted.month - 1][: None if month in _MONTHS else 3]
        formatted = {"month": name.upper() if fields["month"].isupper() else name}
    suffix = "" if day == fields["day"] else _ordinal_suffix(permuted.day)
    formatted |= {
        "day": str(permuted.day).zfill(n_digits) + suffix,
        "year": str(permuted.year),
    }
    tokens[::2] = [formatted[field] for field in fields]
    return "".join(tokens)


def _ordinal_suffix(day: int) -> str:
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _pseudonymize_nanp_phone(value: str, move: PermuteFn) -> str:
    """Pseudonymize a NANP number, preserving whether its area code and exchange are valid (start with 2 to 9)."""
    digits = _strip_non_alphanumeric(value)
    alphabets = [string.digits] * 10
    for position in (0, 3):
        alphabets[position] = (
            string.digits[2:] if digits[position] >= "2" else string.digits[:2]
        )
    return _fill_template(value, _permute_mixed_radix(digits, alphabets, move))


class PiiType(NamedTuple):
    """A PII detection and replacement rule.

    Text matching the ``value`` regex is replaced where it follows the ``prefix`` regex. ``pseudonym`` returns the
    replacement, or None if the value fails validation.
    """

    name: str
    prefix: str
    value: str
    pseudonym: Callable[[str, PermuteFn], str | None]
    begins_word: bool = True


def _make_date_pii_type(
    order: str, *patterns: str, earliest_in_month: int = 1
) -> PiiType:
    return PiiType(
        "date",
        "",
        "|".join(patterns),
        functools.partial(_pseudonymize_date, order, earliest_in_month),
    )


# If several types are valid at the same position, the first takes precedence. Every quantifier is bounded or
# possessive, so searching takes linear time.
PII_TYPES = (
    PiiType(
        "email",
        "",
        _EMAIL_LOCAL_PART + r"@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType("credential", "AKIA", r"[A-Z0-9]{16}", _pseudonymize_characters),
    PiiType(
        "credential",
        rf"""(?=[PSTApsta]){_NOT_PROSE_LOOKAHEAD}{_CREDENTIAL_ASSIGNMENT}["']?""",
        r"""(?<=")[^"\n]{6,}+(?=")|(?<=')[^'\n]{6,}+(?=')|[^\s"']{6,}+""",
        _pseudonymize_credential,
        begins_word=False,
    ),
    PiiType(
        "iban",
        "",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        "",
        r"(?:2[2-7]|[3-6][0-9])[0-9]{2}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _pseudonymize_card,
    ),
    PiiType("ssn", "", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    _make_date_pii_type(
        "year month day",
        *(separator.join([_YEAR, _NUMBER, _NUMBER]) for separator in ("-", "/", r"\.")),
    ),
    _make_date_pii_type(
        "day month year",
        rf"{_NUMBER}\.{_NUMBER}\.{_YEAR}",
        f"{_DAY}(?: of |[ -]){_MONTH}[.,]?[ -]{_YEAR}",
    ),
    _make_date_pii_type(
        "month day year", _AMBIGUOUS_DATE_PATTERN, rf"{_MONTH}\.? {_DAY},? {_YEAR}"
    ),
    # These dates are recognizably day-first only if the day exceeds 12, so the pseudonym's day must exceed 12 too.
    _make_date_pii_type(
        "day month year", _AMBIGUOUS_DATE_PATTERN, earliest_in_month=13
    ),
    PiiType("ip_address", "", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymize_ipv4),
    PiiType(
        "ip_address",
        "",
        f"(?:{_HEX}{{1,4}}::?){{2,7}}{_HEX}{{1,4}}",
        _pseudonymize_ipv6,
    ),
    PiiType(
        "mac_address",
        "",
        f"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
        _pseudonymize_hex,
    ),
    PiiType(
        "phone",
        r"\+1[ .-]?",
        r"(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
        _pseudonymize_nanp_phone,
    ),
    PiiType(
        "phone",
        "",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymize_nanp_phone,
    ),
    PiiType(
        "phone",
        "",
        r"[2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4}",
        _pseudonymize_nanp_phone,
    ),
    PiiType(
        "phone",
        r"\+[2-9][ .-]?[0-9](?: ?\(0\))?",
        r"(?:[ .-]?[0-9]){7,12}|[0-9]? ?\([0-9]{2,4}\)(?:[ .-]?[0-9]){5,9}",
        _pseudonymize_characters,
    ),
)
# Every PII value or its prefix contains a match for this pattern.
PII_PREFILTER_PATTERN = r"[0-9@=:]|AKIA"

# A value must not be part of a longer word or dotted number, but the time part of an ISO timestamp may follow it.
_START = rf"(?<!{_WORD_CHAR})(?<![0-9]\.)"
_END = rf"(?:(?!{_WORD_CHAR}|\.[0-9])|(?=T[0-9]{{2}}:))"
_PATTERNS = [
    re.compile(f"{pii_type.prefix}({pii_type.value}){_END}") for pii_type in PII_TYPES
]
_WITHIN_WORD, _BEGINNING_WORD = (
    "|".join(
        f"{pii_type.prefix}(?:{pii_type.value})"
        for pii_type in PII_TYPES
        if pii_type.begins_word == begins_word
    )
    for begins_word in (False, True)
)
_ANY_PII_PATTERN = re.compile(f"(?:{_START}(?:{_BEGINNING_WORD})|{_WITHIN_WORD}){_END}")


class PiiMatch(NamedTuple):
    kind: PiiType
    start: int
    end: int


def find_pii(text: str) -> Iterator[PiiMatch]:
    """Yield valid PII matches from left to right. An invalid candidate does not mask an overlapping valid match."""
    position = 0
    while candidate := _ANY_PII_PATTERN.search(text, position):
        position = candidate.start() + 1
        if match := _match_pii_at(text, candidate.start()):
            yield match
            position = match.end


def _match_pii_at(text: str, start: int) -> PiiMatch | None:
    """Return the first valid PII match at ``start``, or None.

    A match of space-separated groups can overrun into the next word, so it is retried without its trailing groups.
    """
    for pii_type, pattern in zip(PII_TYPES, _PATTERNS):
        limit = len(text)
        while limit > start and (match := pattern.match(text, start, limit)):
            if pii_type.pseudonym(match[1], lambda index, _: index):
                return PiiMatch(pii_type, *match.span(1))
            limit = text.rfind(" ", start, match.end())
    return None
