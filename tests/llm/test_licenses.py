import re

import pytest

from goalcast.llm.license_templates import TEMPLATES, Template
from goalcast.llm.licenses import KeyPhrase, build_rare_word_index, scan_licenses
from goalcast.llm.queries import license_findings
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

MENTIONS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_mentions(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for phrase, label in MENTIONS.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_mentions_match_brute_force_reference(spark, tmp_path):
    texts = [
        "MIT license",
        "nc cc by",
        "UNDER\nthe_MIT(license) cc-by-nc",
        "under a MIT license",
        "cc by nc " * 3_000,
    ]
    rows = [*read_sample_documents(), *edge_case_documents(), *enumerate(texts, 1_000)]
    findings = license_findings(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    assert_same_rows(
        findings.drop_columns(["labels", "score"]),
        [reference_mentions(*row) for row in rows],
    )
    for row in findings.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_detects_each_embedded_template_without_false_positives(spark):
    rows = [
        (i, f"{random_text(i, i)} {template.wording} {random_text(30, i)}")
        for i, template in enumerate(TEMPLATES)
    ]
    findings_df = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows))
    ).select("doc_id", "labels", "score")
    assert sorted(findings_df.collect()) == [
        (i, [template.label], 1.0) for i, template in enumerate(TEMPLATES)
    ]


def test_match_requires_all_key_phrases_near_expected_offsets(spark):
    template = Template(
        "made-up", "[use this freely] as granted by the owner but [never sell it]"
    )
    texts = [
        f"use this freely {random_text(gap, 1)} never sell it" for gap in (6, 22, 40)
    ] + ["use this freely as granted"]
    findings_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), [template]
    ).select("doc_id", "labels", "score")
    assert sorted(findings_df.collect()) == [
        (0, ["made-up"], 0.5),
        (1, ["made-up"], 0.5),
        (2, [], 0.0),
        (3, [], 0.0),
    ]


def test_indexes_phrase_by_its_rarest_words():
    phrase = KeyPhrase(0, 0, ("under", "the", "mit", "license"))
    postings = build_rare_word_index([phrase], {"the": 9, "under": 5, "mit": 1})
    assert postings == {
        "license": [{"phrase": 0, "offset": 3}],
        "mit": [{"phrase": 0, "offset": 2}],
    }


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_documents_df(spark, []), [Template("made-up", "nothing is marked")]
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert license_findings(spark, write_corpus(tmp_path, documents=[])).collect() == []
