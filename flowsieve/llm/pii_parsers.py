"""Parsers that expand an anchor, such as an at-sign or a keyword, into a validated span.

Each parser takes an ASCII version of the text, the start and end offsets of its anchor, and
``floor``, the end offset of its previous candidate. It scans only the characters around the anchor,
never to the left of ``floor``, and returns a candidate (valid or invalid) or ``None``.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from itertools import product
from typing import NamedTuple


class Candidate(NamedTuple):
    """A span that matches the expected format. If it is invalid, the entire span is skipped."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], Candidate | None]


class Detector(NamedTuple):
    """A kind of PII, the lowercase anchors that may indicate it, and the parser to apply.

    A ``fallback`` detector's match is reported only if it is not contained in another match.
    """

    kind: str
    anchors: Iterable[str]
    parse: Parser
    fallback: bool = False


_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.I
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_LAYOUT = re.compile(
    r"[3-6][0-9]{3}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})"
)
_PHONE_BEFORE_SPACE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=\.? )")
_USER_AND_PASSWORD = re.compile(r"[^\s:/@]*+:[^\s/@]++(?=@)")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_IBAN_CHARACTERS = r"(?: ?[A-Z0-9])"
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z.'?-]*|[0-9]+[a-z]{2})){1,4}\Z"
)
_KEYWORD_SEPARATOR = r"""(?: (?:number|no\.?|nr\.?))?["']?[ :=#]{1,4}["']?"""
# Colons also appear in prose, so a value after a colon must be quoted or contain a digit.
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s0-9]{0,64}[0-9]))"""

# IBAN length by country code, for a subset of common countries.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
}
_IBAN_LENGTHS |= {"IT": 27, "LU": 20, "NL": 18, "PL": 28, "PT": 25, "SE": 24}


def _extend_left(text: str, start: int, floor: int, allowed_chars: str) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    local_start = _extend_left(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = local_start < start and _DOMAIN.match(text, end)
    return Candidate(local_start, domain.end()) if domain else None


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _extend_left(text, local_end, floor, _EMAIL_LOCAL_CHARS)
    domain = local_start < local_end and _OBFUSCATED_DOMAIN.match(text, end)
    return Candidate(local_start, domain.end()) if domain else None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if match := _DOTTED_QUAD.match(
        text, _extend_left(text, start, floor, string.digits)
    ):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        return Candidate(
            *match.span(),
            all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
        )
    return None


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _HEX_GROUPS.match(
        text, _extend_left(text, start, floor, string.hexdigits + ":")
    )
    if sum(map(bool, match[0].split(":"))) < 3 or not _has_word_boundaries(
        text, *match.span()
    ):
        return Candidate(*match.span(), False)
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return Candidate(*match.span(), False)
    return Candidate(*match.span())


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _DIGIT_GROUPS.match(text, start)
    return Candidate(*match.span(), _is_card_number(match[0]))


def _parse_adjoining_card(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = _CARD_LAYOUT.match(text, start)
    is_card = (
        match
        and _has_word_boundaries(text, *match.span())
        and _is_card_number(match[0])
    )
    return Candidate(*match.span()) if is_card else None


def _parse_adjoining_phone(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = _PHONE_BEFORE_SPACE.match(text, start)
    return match and Candidate(*match.span())


def _parse_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    match = _INTERNATIONAL_NUMBER.match(text, start)
    return match and Candidate(*match.span(), 9 <= len(_extract_digits(match[0])) <= 15)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    credentials = _USER_AND_PASSWORD.match(text, end)
    return credentials and Candidate(*credentials.span())


def _parse_iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    length = _IBAN_LENGTHS.get(text[start : start + 2])
    match = length and re.compile(f"{_IBAN_CHARACTERS}{{{length}}}").match(text, start)
    if not match or not _has_word_boundaries(text, *match.span()):
        return None
    iban = match[0].replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return Candidate(*match.span(), int(digits) % 97 == 1)


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    if text[end : end + 1].isalnum() or not text[start + 1].isupper():
        return None
    match = _HOUSE_AND_STREET.search(text, max(floor, start - 80), start)
    return match and Candidate(match.start(), end)


def _make_keyword_parser(separator_pattern: str, value_pattern: str) -> Parser:
    """Build a parser for the value that follows a keyword."""
    regex = re.compile(f"(?i:{separator_pattern})({value_pattern})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        match = not text[start - 1 : start].isalpha() and regex.match(text, end)
        return Candidate(*match.span(1)) if match else None

    return parse


def _make_prefix_parser(pattern: str) -> Parser:
    """Build a parser for an access key whose prefix is the anchor."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        match = regex.match(text, start)
        return match and Candidate(
            *match.span(), _has_word_boundaries(text, *match.span())
        )

    return parse


def _string_product(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


_DIGIT_PAIRS = _string_product(string.digits, ["", " ", "-"], string.digits)

# Detectors for PII that can be identified by format alone.
BASE_DETECTORS = (
    Detector("email", ["@"], _parse_email),
    Detector("ip", _string_product(string.digits, ".", string.digits), _parse_ipv4),
    Detector("card", _DIGIT_PAIRS, _parse_card),
    Detector("phone", _string_product("+", string.digits), _parse_phone),
)

DETECTORS = (
    *BASE_DETECTORS,
    # A card or phone number adjacent to another number fails the checks above but is still PII.
    Detector("adjoining_card", _DIGIT_PAIRS, _parse_adjoining_card, fallback=True),
    Detector(
        "adjoining_phone",
        _string_product("+", string.digits),
        _parse_adjoining_phone,
        fallback=True,
    ),
    Detector("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    Detector("ipv6", _string_product(string.hexdigits[:16], ":"), _parse_ipv6),
    Detector("url_credentials", ["://"], _parse_url_credentials),
    Detector(
        "iban",
        _string_product(map(str.lower, _IBAN_LENGTHS), string.digits),
        _parse_iban,
    ),
    Detector(
        "street_address",
        _string_product(
            " ",
            ["street", "avenue", "road", "boulevard", "lane", "drive", "st.", "ave."],
        ),
        _parse_street_address,
    ),
    Detector(
        "account",
        ["account", "acct", "routing", "passport"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR, r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19}"
        ),
    ),
    Detector(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR,
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
        ),
    ),
    Detector(
        "local_phone",
        ["phone", "telephone", "tel", "tel.", "mobile", "fax"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR, r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"
        ),
    ),
    Detector(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "secret_key",
            "access_key",
        ],
        _make_keyword_parser(_ASSIGNMENT, r"""[^\s"',;]{6,}+"""),
    ),
    Detector(
        "access_key",
        ["akia", "asia", "ghp_", "xoxb-", "xoxp-"],
        _make_prefix_parser(
            r"A[KS]IA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|xox[bp]-[A-Za-z0-9-]{10,}+"
        ),
    ),
)
