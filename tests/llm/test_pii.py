"""Test PII detection against reference regexes. All addresses and numbers here are fictitious."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.pii import RECOGNIZERS, find_pii, redact_pii
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"a_@.-+() 0",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "x@y.z",
    "4111 111111111111",
    "+491234567",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(values) <= 19
        and sum(value - 9 * (value > 9) for value in values) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def spans(text):
    return [span for recognizer in RECOGNIZERS for span in recognizer.spans(text)]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert [
        span[:3] for span in spans(text) if span.kind in REFERENCE_DETECTORS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", 0.8)]),
        ("IBAN DE89370400440532013000", [("iban", 1.0)]),
        ("IBAN DE88370400440532013000", []),
        ("4111-1111-1111-1111", [("card", 0.7)]),
        ("Visa 4111-1111-1111-1111", [("card", 1.0)]),
        ("Visa 4111-1111-1111-1112", []),
        ("since version 1.2.3.4", [("ip", 0.3)]),
        ("server 2001:db8::7, not std::abc or 12:30:45", [("ipv6", 0.9)]),
        ("SSN 078-05-1120 or 000-05-1120", [("ssn", 0.8)]),
        ("invoice 078-05-1120", []),
        ("call (202) 555-0143", [("national_phone", 0.8)]),
        ("+1 (202) 555-0143", [("phone", 0.6)]),
        ("123456780", []),
        ("routing 123456780", [("routing_number", 0.6)]),
    ],
)
def test_checksum_validation_and_context_scoring(text, expected):
    assert [(span.kind, span.score) for span in spans(text)] == expected


@pytest.mark.parametrize("unit", ["1", "a", "1 ", "1.", "a@", "+1", "a:", "AB12 "])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    spans(f"@ + : - 0 {unit * 100_000}")
    assert time.process_time() - start_time < 10


def test_spans_use_code_point_offsets_and_are_empty_for_edge_cases(spark):
    result_df = find_pii(
        documents(spark, [(1, "😀 a@b.example"), *make_edge_case_rows()])
    )
    expected = [
        (1, [("email", 2, 13, 0.8)]),
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
    ]
    assert_same_rows(result_df.select("doc_id", "spans"), expected)
    assert find_pii(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_skips_low_scores(spark):
    texts = ["é a@10.0.0.1, +49 30 1234567.", "version 1.2.3.4", None]
    redacted_df = redact_pii(documents(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_same_rows(redacted_df, enumerate(["é [EMAIL], [PHONE].", texts[1], ""]))


def test_query_counts_and_digests_match_reference_spans(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        reference_spans = find_reference_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in reference_spans)
        counts = [
            sum(span[0] == kind for span in reference_spans)
            for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.personal_data(spark, sample_dir).drop("scores"), expected)
