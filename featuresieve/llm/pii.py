"""Detect and redact personally identifiable information (PII) using anchor-based matching.

A single Aho-Corasick scan of each text finds the anchors: at-signs, digits, URI schemes and
keywords. A small parser for each kind of PII then expands its anchor in both directions and
validates the candidate. No regex scans the whole text, so runtime is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from featuresieve.llm.batches import make_text_udf
from featuresieve.llm.columns import text_or_empty

# Base kinds are detected by format alone; the rest need a keyword or additional checks.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "card_in_run",
    "phone_in_run",
    "short_card",
    "accented_email",
    "masked_email",
    "ipv6",
    "mac",
    "login",
    "contact",
    "local_phone",
    "iban",
    "account",
    "ssn",
    "secret",
    "street",
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``spans`` column with the kind, start and end of every PII match in the full text.

    Spans are sorted in ``KINDS`` order, then by start. Spans of the same kind never overlap: the
    leftmost candidate takes precedence and consumes its characters even if it fails validation.
    Spans of different kinds may overlap. Null or empty text has no spans. Duplicate rows are
    preserved, empty input returns no rows, and an existing ``spans`` column is overwritten.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) for text in texts.to_pylist()], pa.list_(_SPAN_TYPE)
        )

    spans_udf = make_text_udf(
        docs.sparkSession,
        find_batch_spans,
        "array<struct<kind:string,start:long,end:long>>",
    )
    return docs.withColumn("spans", spans_udf(text_or_empty(text_column)))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null text becomes an empty
    string. All rows are preserved, and other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text) for text in texts.to_pylist()], pa.string())

    redact_udf = make_text_udf(docs.sparkSession, redact_batch, "string")
    return docs.withColumn(text_column, redact_udf(text_or_empty(text_column)))


def find_spans(text: str) -> list[Span]:
    spans = []
    consumed_until = dict.fromkeys(_ANCHORS, 0)
    for last_index, (anchor_length, parsers) in _build_automaton().iter(text):
        start = last_index + 1 - anchor_length
        for parser in parsers:
            if start >= consumed_until[parser] and (
                result := parser(text, start, last_index + 1, consumed_until[parser])
            ):
                consumed_until[parser], valid_spans = result
                spans += valid_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def redact(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


# A parser takes the text, the anchor's start and end, and the lowest offset a match may start at
# (``floor``). It returns the candidate's end offset and valid spans, or None without a candidate.
ParseResult = tuple[int, list[Span]] | None
Parser = Callable[[str, int, int, int], ParseResult]

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# Non-ASCII Latin letters and combining diacritical marks.
_ACCENTED_CHARS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x250))))
_ACCENTED_CHARS += "".join(map(chr, range(0x300, 0x370)))
_ACCENTED_DOMAIN_RE = re.compile(
    rf"[A-Za-z0-9{_ACCENTED_CHARS}-]++(?:\.[A-Za-z0-9{_ACCENTED_CHARS}-]+)++"
)
_MASKED_DOMAIN_RE = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)++", re.I
)
_DIGITS_RE = re.compile(r"[0-9]+")
_IPV4_RE = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
# Card number formats: contiguous digits, groups of four starting with an issuer prefix, or 4-6-5.
_FORMATTED_CARD_RE = re.compile(
    r"""(?<![0-9]) (?= ( [0-9]{16,19}
        | (?:2[2-7]|[3-6][0-9])[0-9]{2} ([ -]) [0-9]{4} \2 [0-9]{4} \2 [0-9]{4}
        | (?P<short> 3[47][0-9]{2} [ -]? [0-9]{6} [ -]? [0-9]{5} ) ) (?![0-9]) )""",
    re.VERBOSE,
)
_HEX_GROUPS_RE = re.compile(r"[0-9A-Fa-f:]++(?:(?:\.[0-9]++){3})?")
_MAC_RE = re.compile(r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}")
_IBAN_RE = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STREET_PREFIX_RE = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]{0,20}){1,4}\Z"
)
_STREET_LOOKBACK_CHARS = 100
_KEYWORD_SUFFIX_PATTERN = r"(?i: ?(?:number|no\.?|nr\.?))?(?i: is)? ?[:#=]? ?"


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_run_start(text, start, floor, _MAILBOX_CHARS)
    if span_start < start and (domain := _DOMAIN_RE.match(text, end)):
        return domain.end(), [Span("email", span_start, domain.end())]
    return None


def _parse_accented_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address with accents, which ``_parse_email`` would truncate or miss."""
    span_start = _find_run_start(text, start, floor, _MAILBOX_CHARS + _ACCENTED_CHARS)
    if span_start == start or not (domain := _ACCENTED_DOMAIN_RE.match(text, end)):
        return None
    span_end = domain.end()
    return span_end, (
        []
        if text[span_start:span_end].isascii()
        else [Span("accented_email", span_start, span_end)]
    )


def _parse_masked_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    mailbox_end = _find_run_start(text, start, floor, " ")
    span_start = _find_run_start(text, mailbox_end, floor, _MAILBOX_CHARS)
    if span_start < mailbox_end and (domain := _MASKED_DOMAIN_RE.match(text, end)):
        return domain.end(), [Span("masked_email", span_start, domain.end())]
    return None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    if not (
        match := _IPV4_RE.match(
            text, _find_run_start(text, start, floor, string.digits)
        )
    ):
        return None
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return match.end(), [Span("ip", *match.span())] if is_valid else []


def _parse_hex_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 or MAC address. A preceding label, such as ``src:``, may end in hex digits."""
    match = _HEX_GROUPS_RE.match(
        text, _find_run_start(text, start, floor, string.hexdigits)
    )
    span_start, span_end = match.span()
    if text[span_start - 1 : span_start].isalnum() or (
        span_start == start and not match[0].startswith("::")
    ):
        span_start = end
    if match[0].endswith(":") and not match[0].endswith("::"):
        span_end -= 1
    value = "" if text[span_end : span_end + 1].isalnum() else text[span_start:span_end]
    if _MAC_RE.fullmatch(value):
        return match.end(), [Span("mac", span_start, span_end)]
    return match.end(), [Span("ipv6", span_start, span_end)] if _is_ipv6(value) else []


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse card numbers from a run of digits.

    An adjacent number, such as an expiry date, becomes part of the same run, so a run that fails
    validation is searched for embedded card numbers.
    """
    if not (digit_run := _DIGIT_GROUPS_RE.match(text, start)):
        return None
    if _make_digit_count_validator(16, 19)(digit_run[0]) and _passes_luhn(digit_run[0]):
        return digit_run.end(), [Span("card", *digit_run.span())]
    spans = []
    for card in _FORMATTED_CARD_RE.finditer(text, *digit_run.span()):
        if _passes_luhn(card[1]):
            # Merge overlapping matches, since either could be the actual card number.
            span_start = (
                spans.pop().start
                if spans and spans[-1].end > card.start()
                else card.start()
            )
            spans.append(
                Span(
                    "short_card" if card["short"] else "card_in_run",
                    span_start,
                    card.end(1),
                )
            )
    return digit_run.end(), spans


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN anchored at the second letter of its country code.

    A following word can look like another group, so trailing groups are dropped until it is valid.
    """
    prefix = text[max(0, start - 5) : start - 1]
    if not start or (prefix[-1:].isalnum() and prefix.upper() != "IBAN"):
        return None
    candidate = match[0] if (match := _IBAN_RE.match(text, start - 1)) else ""
    while candidate and not _is_iban(candidate):
        candidate = candidate.rpartition(" ")[0]
    span_end = start - 1 + len(candidate)
    return (span_end, [Span("iban", start - 1, span_end)]) if candidate else None


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number, taking the longest valid prefix if it is too long."""
    if not (match := _PHONE_RE.match(text, start)):
        return None
    groups = list(_DIGITS_RE.finditer(text, *match.span()))
    cumulative_lengths = accumulate(len(group[0]) for group in groups)
    valid_ends = [
        group.end() for group, n in zip(groups, cumulative_lengths) if 8 <= n <= 15
    ]
    kind = "phone" if match.end() in valid_ends else "phone_in_run"
    return match.end(), [Span(kind, start, valid_ends[-1])] if valid_ends else []


def _parse_street(text: str, start: int, end: int, floor: int) -> ParseResult:
    prefix_match = _STREET_PREFIX_RE.search(
        text, max(floor, start - _STREET_LOOKBACK_CHARS), start
    )
    if prefix_match and not text[end : end + 1].isalpha():
        return end, [Span("street", prefix_match.start(), end)]
    return None


def _make_keyword_parser(
    kind: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` after a keyword and extracts its only capture group.

    Keywords that are the suffix of a longer word are ignored.
    """
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if (start and text[start - 1 : start + 1].isalpha()) or not (
            match := regex.match(text, end)
        ):
            return None
        return match.end(), [Span(kind, *match.span(1))] if is_valid(match[1]) else []

    return parse


def _find_run_start(text: str, position: int, floor: int, chars: str) -> int:
    while position > floor and text[position - 1] in chars:
        position -= 1
    return position


def _passes_luhn(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ipv6(value: str) -> bool:
    """Check for a valid IPv6 address that is IPv4-mapped or has at least three groups.

    A value with fewer groups is more likely a slice or a scoped name in source code.
    """
    try:
        address = ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(address.ipv4_mapped) or len(value.replace(":", " ").split()) >= 3


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return len(iban) >= 15 and number % 97 == 1


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(str.isdigit, value)) <= max_digits


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for keyword in keywords
        for variant in (keyword, keyword.upper(), keyword.capitalize(), keyword.title())
    }


_parse_login = _make_keyword_parser("login", r"([^\s/:@]{1,64}:[^\s/@]{1,256})@")
_parse_contact = _make_keyword_parser(
    "contact", r"(\+?[0-9][0-9().-]{5,24}[0-9]|[\w.+-]{1,64}(?:@|%40)[\w.-]*\w)"
)
_parse_local_phone = _make_keyword_parser(
    "local_phone",
    rf"\.?{_KEYWORD_SUFFIX_PATTERN}(\(?[0-9][ ()./0-9-]{{5,22}}[0-9])\b",
    _make_digit_count_validator(7, 15),
)
_parse_account = _make_keyword_parser(
    "account",
    rf"{_KEYWORD_SUFFIX_PATTERN}([0-9](?:[ -]?[0-9])++)",
    _make_digit_count_validator(6, 20),
)
_parse_ssn = _make_keyword_parser(
    "ssn", rf"{_KEYWORD_SUFFIX_PATTERN}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})\b", _is_ssn
)
_parse_secret = _make_keyword_parser(
    "secret",
    r"""["']? ?[:=] ?["']?([^\s"']{8,})""",
    lambda value: not value.rstrip(string.punctuation).isalpha(),
)

# Maps each parser to the anchors that trigger it.
_ANCHORS: dict[Parser, Iterable[str]] = {
    _parse_email: ["@"],
    _parse_ipv4: [f"{digit}." for digit in string.digits],
    _parse_card: string.digits,
    _parse_phone: ["+"],
    _parse_accented_email: ["@"],
    _parse_masked_email: _case_variants("[at]", "(at)"),
    _parse_hex_address: [":"],
    _parse_login: ["://"],
    _parse_contact: _case_variants("mailto:", "sip:", "sms:", "tel:"),
    _parse_local_phone: _case_variants("fax", "mobile", "phone", "tel", "telephone"),
    _parse_iban: [
        letter + digit for letter in string.ascii_uppercase for digit in string.digits
    ],
    _parse_account: _case_variants("account", "acct", "compte", "cuenta", "konto"),
    _parse_ssn: _case_variants("social security", "ssn"),
    _parse_secret: _case_variants(
        "access_key", "api_key", "apikey", "password", "secret", "token"
    ),
    _parse_street: [
        " Ave",
        " Avenue",
        " Boulevard",
        " Drive",
        " Lane",
        " Rd",
        " Road",
        " Street",
    ],
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _ANCHORS.items():
        for anchor in anchors:
            _, existing_parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_parsers, parser)))
    automaton.make_automaton()
    return automaton
