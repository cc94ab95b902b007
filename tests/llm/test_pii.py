"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from goalcast.llm.pii import default_span_model, detect_pii, redact_pii
from goalcast.llm.pii_examples import generate_synthetic_examples
from goalcast.llm.pii_model import calibrate_threshold
from goalcast.llm.queries import personal_data_spans
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    read_sample_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
EDGE_CASE_TEXTS = [
    "😀 é a@b.example_c@d.example x@y@z.example.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000000000000000000001.2.3.4 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111111111111112, 4111111111111111 4111111111111111",
    "+1 (202) 555-0100 and +1 23 and +4111111111111111@example.com",
    "7" * 20_000,
    " é".join(f"n{i}@example.org" for i in range(1_500)),
]


def reference_findings(doc_id, text):
    spans_by_type = {
        pii_type: [
            f"{pii_type}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    }
    digest = hashlib.sha256(
        ",".join(sum(spans_by_type.values(), [])).encode()
    ).hexdigest()
    return {
        "doc_id": doc_id,
        **{f"n_{pii_type}": len(spans) for pii_type, spans in spans_by_type.items()},
        "base_sha256": digest,
    }


@pytest.fixture
def model(spark):
    return default_span_model(spark)


def test_strict_spans_match_regex_reference(spark, tmp_path):
    rows = (
        read_sample_documents()
        + edge_case_documents()
        + list(enumerate(EDGE_CASE_TEXTS, 1_000))
    )
    spans_df = personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(spans_df.drop("spans"), [reference_findings(*row) for row in rows])


def test_model_redacts_non_strict_spans_and_ignores_lookalikes(spark, model):
    expected = {
        "call (202) 555-0100 today": "call [PHONE] today",
        "😀 write to kim [at] example [dot] org.": "😀 write to [EMAIL].",
        "client 2001:db8:85a3::8a2e left": "client [IP] left",
        "my card 3782 822463 10005 expired": "my card [CARD] expired",
        "﻿é 10.0.0.1﻿, +1 (202) 555-0100; a@example.com": "﻿é [IP]﻿, [PHONE]; [EMAIL]",
    }
    unchanged = [
        "order 1234567890123456 shipped",
        "on 2021-03-14, at 12:30:45",
        "pi is 3.141592653",
        "",
        None,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, enumerate([*expected, *unchanged]))
    )
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected.values(),
        *unchanged,
    ]


def test_classifies_obfuscated_email_by_context_regardless_of_other_text(spark, model):
    expected = {
        "write to kim at example.com": "write to [EMAIL]",
        "write to kim at example.com before 5": "write to [EMAIL] before 5",
        "visit shops at example.com": "visit shops at example.com",
    }
    redacted_df = redact_pii(create_documents_df(spark, enumerate(expected)), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_detects_unseen_examples_with_high_recall_and_few_false_positives(spark, model):
    examples_df = generate_synthetic_examples(spark, 1_000, seed=1).withColumn(
        "personal", F.size("spans") > 0
    )
    non_strict_df = detect_pii(examples_df, model).filter(
        ~F.array_contains("spans.strict", True)
    )
    detection_rates = dict(
        non_strict_df.groupBy("personal")
        .agg(F.avg((F.size("spans") > 0).cast("int")))
        .collect()
    )
    assert detection_rates[True] > 0.97 and detection_rates[False] < 0.1


def test_threshold_calibration_weighs_false_negatives_against_false_positives():
    labeled_scores = [(0.1, 0), (0.3, 1), (0.5, 0), (0.6, 0), (0.8, 1)]
    assert calibrate_threshold(labeled_scores, miss_cost=3) == pytest.approx(0.2)
    assert calibrate_threshold(labeled_scores, miss_cost=1) == pytest.approx(0.7)
    assert calibrate_threshold([], miss_cost=3) == 0.5


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        personal_data_spans(spark, write_corpus(tmp_path, documents=[])).collect() == []
    )
