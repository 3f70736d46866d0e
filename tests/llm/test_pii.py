"""Tests for PII detection against reference regexes. All addresses, numbers and keys are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import pii, queries
from tests.helpers import row_multiset, values
from tests.llm.texts import collect_by_id, make_documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        match kind:
            case "ip":
                return all(int(octet) <= 255 for octet in candidate.split("."))
            case "card":
                return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
            case "phone":
                return 9 <= len(digits) <= 15
        return True

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


FUZZ_FRAGMENTS = [
    *"@.-_+ (😀a0",
    "a@b.c",
    "1.2.3",
    "256",
    "4111 1111 1111 1111",
    "+49 30 1234",
]
FUZZ_FRAGMENTS += [" version "]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns_in_any_context(text):
    actual = [
        span[:3] for span in pii.find_spans(text) if span.kind in queries.BASE_KINDS
    ]
    assert actual == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("pay DE89 3704 0044 0532 0130 00 now", "pay [IBAN] now"),
        ("ES91 2100 0418 4502 0005 1332 BIC", "[IBAN] BIC"),
        ("BE68 5390 0754 7034 NL91ABNA0417164300 250 EUR", "[IBAN] [IBAN] 250 EUR"),
        ("pay DE88 3704 0044 0532 0130 00 now", None),
        ("4111-1111-1111-1111 or 4111-1111-1111-1112", "[CARD] or 4111-1111-1111-1112"),
        ("her SSN is 219-09-9999", "her SSN is [SSN]"),
        ("ticket 219-09-9999", None),
        ("call (555) 010-4477", "call [NATIONAL_NUMBER]"),
        ("call +1 (555) 010-4477", "call [PHONE]"),
        ("lot 555 010 4477", None),
        ('token = "0123456789abcdef0123456789"', 'token = "[SECRET]"'),
        ("commit 0123456789abcdef0123456789", None),
        ("from 2001:db8::7334 at 12:30:45", "from [IPV6] at 12:30:45"),
        ("192.0.2.1@example.org", "[EMAIL]"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, masked):
    assert pii.mask_spans(text, pii.find_spans(text)) == (masked or text)


def test_context_raises_or_lowers_score():
    scores = [
        pii.find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.5, 0.75, 1.0]


def test_handles_edge_case_rows_and_quadratic_backtracking_inputs(spark):
    long_text = f"{'a' * 500_000} {'1' * 500_000}.1.1.1 {'x@' * 100_000} me@example.org"
    rows = [(1, None), (2, ""), *[(3, "😀 a@b.c")] * 2, (None, "plain"), (4, long_text)]
    docs_df = make_documents(spark, rows)
    starts_df = pii.find_pii(docs_df).selectExpr("doc_id", "string(spans.start)")
    expected = (
        (1, "[]"),
        (2, "[]"),
        (3, "[2]"),
        (3, "[2]"),
        (None, "[]"),
        (4, "[1200009]"),
    )
    assert values(starts_df) == row_multiset(*expected)

    masked_df = pii.mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    short_docs_df = masked_df.filter("doc_id IS DISTINCT FROM 4")
    assert values(short_docs_df, "text") == row_multiset(
        None, "", "😀 [EMAIL]", "😀 [EMAIL]", "plain"
    )
    assert pii.find_pii(make_documents(spark, {})).isEmpty()


def test_query_matches_reference_spans_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_by_id(queries.pii_spans(spark, data_dir))
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        spans = find_reference_spans(doc.text or "")
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc.doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert actual[doc.doc_id].spans.startswith(serialized)
