"""Test PII detection and masking. All addresses, numbers and accounts are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from ledgermart.llm import plans
from ledgermart.llm.pii import find_personal_data, mask_personal_data
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    PYTHON_OPERATOR_PATTERN,
    collect_sorted_by_id,
    create_documents_df,
    read_sample_rows,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def compute_reference_spans(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *m.span()) for kind, m in matches if REFERENCE_RULES[kind][1](m[0])),
        key=lambda span: span[1],
    )


def collect_pii_spans(spark, texts, **options):
    return [
        row.spans
        for row in collect_sorted_by_id(
            find_personal_data(create_documents_df(spark, texts), **options)
        )
    ]


def test_spans_match_regex_reference_on_random_texts(spark):
    fragments = [
        CARD_NUMBER,
        "4242424242424242",
        "a@b.c",
        "1.2.3.4",
        "255.0255.0.1",
        "+1 (555) 010-0000",
        "256",
    ]
    fragments += ["00", "0000 0000", *"@.+- ()_17aé😀\n"] * 2
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [compute_reference_spans(text) for text in texts]


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        CARD_NUMBER: [("card", 0.8)],
        f"my VISA is {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the tracking code": [("card", 0.6)],
        f"visa{' ' * 50}{CARD_NUMBER} cardigan": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32 or Konto DE89370400440532013000": [
            ("iban", 1.0),
            ("iban", 1.0),
        ],
        "GB82WEST12345698765433": [],
        "Social Security number 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "SSN 000-45-6789": [],
        "Téléphone (555) 010-0000": [("local_phone", 0.65)],
        "call +1 (555) 010-0000": [("phone", 1.0)],
        "555-010-0000": [],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())
    assert collect_pii_spans(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "a.", "1.", "a@", "+1"])
def test_detects_pii_after_long_repeated_prefix_without_stack_overflow(spark, piece):
    text = piece * 200_000 + "! x@example.org"
    assert collect_pii_spans(spark, [text])[0][-1][:3] == (
        "email",
        len(text) - 13,
        len(text),
    )


def test_masking_handles_edge_cases(spark):
    rows = [
        *[(1, f"😀 x@example.org, {CARD_NUMBER}.")] * 2,
        (None, "10.0.0.1@example.org!"),
        (2, None),
        (3, ""),
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS spans"
    )
    masked_df = mask_personal_data(find_personal_data(documents_df)).drop("spans")
    assert_same_rows(
        masked_df,
        [*[(1, "😀 <EMAIL>, <CARD>.")] * 2, (None, "<EMAIL><IP>!"), (2, None), (3, "")],
    )
    assert find_personal_data(documents_df.limit(0)).count() == 0


def test_spans_match_reference_on_sample_data(spark, data_root):
    expected = []
    for document in read_sample_rows(f"{data_root}/sf0.01", "documents"):
        spans = compute_reference_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                document["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = plans.personal_data(spark, f"{data_root}/sf0.01")
    assert_same_rows(result_df.drop("scores"), expected)
    assert any(row[-1] for row in expected)
    assert not PYTHON_OPERATOR_PATTERN.search(
        get_query_plan(result_df)
    ) and "Exchange" not in get_query_plan(result_df)
