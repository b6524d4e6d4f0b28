"""Parsers that expand an anchor match into a span of personally identifiable information (PII).

Each takes the text, the anchor's start and end offsets, and `floor`, the lowest offset the span may
start at. It returns `(start, end, is_valid)` for the span, or None if the format does not match.
"""

import ipaddress
import string

ParseResult = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_EMAIL_LOCAL_CHARS = _LETTERS | _DIGITS | set("._%+-")
_HOST_LABEL_CHARS = _LETTERS | _DIGITS | set("-")
_USERINFO_CHARS = _EMAIL_LOCAL_CHARS | set(":~!$&*=")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IBAN_CHARS = _DIGITS | set(string.ascii_uppercase)
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_KEYWORD_SEPARATORS = frozenset(" :#.=")
_MAX_IPV6_LENGTH = 39
_MAX_IBAN_LENGTH = 34
_MAX_STREET_WORDS = 3


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, `@`, and a domain with at least two labels."""
    span_start = _skip_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    span_end, labels = _scan_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        (span_start, span_end, True) if span_start < start and len(labels) > 1 else None
    )


def ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a dotted IPv4 address; valid if no octet exceeds 255."""
    span_start = _skip_backward(text, start, _DIGITS, floor)
    span_end, octets = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return (
        span_start,
        span_end,
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number, allowing single spaces or hyphens between digits.

    It is valid if it has 13 to 19 digits and passes the Luhn check.
    """
    span_end, groups = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    if not 13 <= len(digits) <= 19:
        return start, span_end, False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return start, span_end, (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a `+`-prefixed phone number with optional punctuation; valid with 9 to 15 digits."""
    span_end, num_digits = _scan_phone_digits(text, start + 1)
    return start, span_end, 9 <= num_digits <= 15


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number with no country code after a keyword; valid with 7 to 15 digits."""
    span_start = _find_value_start(text, end)
    span_end, num_digits = _scan_phone_digits(text, span_start)
    return span_start, span_end, _is_word_start(text, start) and 7 <= num_digits <= 15


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account number after a keyword; valid with 6 to 20 digits."""
    span_start = _find_value_start(text, end)
    span_end, groups = _scan_groups(text, span_start, _DIGITS, "-")
    return (
        span_start,
        span_end,
        _is_word_start(text, start) and 6 <= sum(map(len, groups)) <= 20,
    )


def ssn(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a US Social Security number after a keyword; valid if it could have been issued."""
    span_start = _find_value_start(text, end)
    span_end, groups = _scan_groups(text, span_start, _DIGITS, " -", most=3)
    if list(map(len, groups)) != [3, 2, 4]:
        return None
    return (
        span_start,
        span_end,
        all(map(int, groups)) and groups[0] != "666" and groups[0] < "900",
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest uppercase IBAN after a keyword that passes the mod-97 checksum."""
    span_start = _find_value_start(text, end)
    _, groups = _scan_groups(text, span_start, _IBAN_CHARS, " ", most=9)
    for num_groups in range(len(groups), 0, -1):
        candidate = "".join(groups[:num_groups])
        if 15 <= len(candidate) <= _MAX_IBAN_LENGTH and candidate[:2].isalpha():
            digits = "".join(
                str(int(char, 36)) for char in candidate[4:] + candidate[:4]
            )
            if int(digits) % 97 == 1:
                return span_start, span_start + len(candidate) + num_groups - 1, True
    return None


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the credentials (username and password) between a URL's scheme and host."""
    span_end = _skip_forward(text, end, _USERINFO_CHARS)
    return (
        (end, span_end, True)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a compressed IPv6 address with at least three groups around its `::`."""
    span_start = _skip_backward(text, start, _IPV6_CHARS, floor)
    span_end = _skip_forward(text, end, _IPV6_CHARS)
    if (
        span_end - span_start > _MAX_IPV6_LENGTH
        or sum(map(bool, text[span_start:span_end].split(":"))) < 3
    ):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_start, span_end, False
    return (
        span_start,
        span_end,
        _is_word_start(text, span_start)
        and not text[span_end : span_end + 1].isalnum(),
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and up to three capitalised words before a street suffix."""
    for _ in range(_MAX_STREET_WORDS):
        word_start = _skip_backward(text, start, _LETTERS, floor)
        if (
            word_start == floor
            or not text[word_start].isupper()
            or text[word_start - 1] != " "
        ):
            return None
        start = word_start - 1
        span_start = _skip_backward(text, start, _DIGITS, floor)
        if span_start < start:
            has_word_boundaries = (
                _is_word_start(text, span_start) and not text[end : end + 1].isalpha()
            )
            return span_start, end, has_word_boundaries and start - span_start <= 5
    return None


def _skip_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _skip_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, list[str]]:
    """Scan up to `most` groups of `allowed` characters delimited by single separators.

    Return the end offset and the groups.
    """
    groups, span_end = [], pos
    while (
        len(groups) != most and (group_end := _skip_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        span_end, pos = group_end, group_end + 1
        if span_end == len(text) or text[span_end] not in separators:
            break
    return span_end, groups


def _scan_phone_digits(text: str, pos: int) -> tuple[int, int]:
    """Return the exclusive end offset and digit count of the phone number at `pos`."""
    number = text[pos : _skip_forward(text, pos, _PHONE_CHARS)].rstrip(" ().-")
    return pos + len(number), sum(char in _DIGITS for char in number)


def _find_value_start(text: str, pos: int) -> int:
    pos = _skip_forward(text, pos, _KEYWORD_SEPARATORS)
    for filler in ("number", "no", "is"):
        if text[pos : pos + len(filler)].lower() == filler:
            pos = _skip_forward(text, pos + len(filler), _KEYWORD_SEPARATORS)
    return pos


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()
