"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresieve.llm.pii import (
    BASE_KINDS,
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)
from featuresieve.llm.queries import personal_data_spans
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_text,
    sha256,
    read_document_texts,
)
from tests.support import make_df

CARD_NUMBER = "4111111111111111"


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    weighted = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@..+-_ ()a1\u00e9\U0001f600",
    "b.c",
    "x@y.z",
    "256",
    "007",
    "1.2.3",
    "+1 555",
    CARD_NUMBER,
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_full_regex_scan(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jo [at] example [dot] org now", "write to [MASKED_EMAIL] now"),
        ("ftp://jo:pw@localhost/x", "ftp://[LOGIN]@localhost/x"),
        (
            "mailto:jo%40example.org, tel:555-010-9999",
            "mailto:[CONTACT], tel:[CONTACT]",
        ),
        ("Phone: (555) 010-9999.", "Phone: [LOCAL_PHONE]."),
        ("IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN [IBAN] please"),
        ("Account no. 12-345678 is shut", "Account no. [ACCOUNT] is shut"),
        ("my SSN is 123-45-6789", "my SSN is [SSN]"),
        ('API_TOKEN = "abc123def456"', 'API_TOKEN = "[SECRET]"'),
        ("at 221B Long Mill Road, upstairs", "at [STREET], upstairs"),
        (f"10.0.0.1 {CARD_NUMBER} 2024", "[IP] [CARD_IN_RUN] 2024"),
        (f"+1 (555) 010-9999 {CARD_NUMBER}", "[PHONE_IN_RUN] [CARD_IN_RUN]"),
        ("jo@10.0.0.1 wrote", "[EMAIL] wrote"),
        ("card 4111 1111 1111 1111 12/27", "card [CARD_IN_RUN] 12/27"),
        (
            "2024 4111-1111-1111-1111 5500-0000-0000-0004",
            "2024 [CARD_IN_RUN] [CARD_IN_RUN]",
        ),
        ("3782 822463 10005 or 378282246310005", "[SHORT_CARD] or [SHORT_CARD]"),
        ("an jos\u00e9.garc\u00eda@example.org.", "an [ACCENTED_EMAIL]."),
        ("rene\u0301@b\u00fccher.example", "[ACCENTED_EMAIL]"),
        ("from [2001:db8::8a2e:370:7334]:443", "from [[IPV6]]:443"),
        ("src:2001:db8:0:0:0:0:2:1: refused", "src:[IPV6]: refused"),
        ("::ffff:192.0.2.1 and 2001:db8:1::.", "[IPV6] and [IPV6]."),
        ("mac:00:00:5E:00:53:AF is up", "mac:[MAC] is up"),
        ("GB82WEST12345698765432, IBANGB82WEST12345698765432", "[IBAN], IBAN[IBAN]"),
        ("pay BE68 5390 0754 7034 EUR 5", "pay [IBAN] EUR 5"),
    ],
)
def test_redacts_pii_detected_by_format_or_context(text, expected):
    assert redact(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3, host 1.2.3.256, order 4111111111111112",
        "IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456",
        "the hotel 1234567 has an account of 12 nights and a token: something",
        "down the Road at https://example.org:8080/a",
        "at 12:30:45, std::vector, a[1::2], ace::add::bad(), 1:2:3:4:5:6:7:8:9 and : or ::",
        " ".join(map(str, range(1990, 2030))),
        "A4 paper, part XGB82WEST12345698765432",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1 ",
        "a",
        "token=",
        "(at)",
        "://",
        "a:",
        "AB12 ",
        "4111 ",
        "\xe9@",
    ],
)
def test_redacts_pii_after_long_run_of_anchors(unit):
    assert redact(unit * 30_000 + "\n jo@example.org").endswith("\n [EMAIL]")


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    long_text = make_random_text(1, 200_000) + " \U0001f600 jo@example.org"
    rows = [(None, text, 7) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    docs_df = make_df(spark, rows, f"{DOCS_SCHEMA}, spans int")
    actual_spans = sorted(
        list(map(tuple, row.spans)) for row in find_personal_data(docs_df).collect()
    )
    assert (
        actual_spans
        == [[]] * len(EDGE_CASE_TEXTS)
        + [[("email", len(long_text) - 14, len(long_text))]] * 2
    )
    expected = [
        (None, (text or "").replace("jo@example.org", "[EMAIL]"), 7)
        for _, text, _ in rows
    ]
    assert sorted(map(tuple, redact_personal_data(docs_df).collect())) == sorted(
        expected
    )
    assert find_personal_data(docs_df.filter("doc_id = 1")).collect() == []


def test_job_returns_spans_for_every_document(spark, sample_data):
    texts = read_document_texts(sample_data)
    rows = personal_data_spans(spark, sample_data).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
