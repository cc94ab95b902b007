import hashlib
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from goalcast.llm.collection_bwt import build_bwt
from goalcast.llm.queries import repeated_passages
from goalcast.llm.repeats import remove_repeats
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_repeat_removal(rows, length):
    """Yield (doc_id, original bytes, removed spans, kept bytes) for each row."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield doc_id, data, tuple(
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ), kept_bytes


@given(
    st.lists(st.text("ab\0é", max_size=8).map(str.encode), min_size=1, max_size=6),
    st.booleans(),
)
@settings(deadline=None, database=None)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, use_disk):
    suffixes = sorted(
        (string[i:], string_id, i)
        for string_id, string in enumerate(strings)
        for i in range(len(string) + 1)
    )
    symbols, lcp_array = build_bwt(
        strings, str(tmp_path_factory.getbasetemp()) if use_disk else None
    )
    assert symbols.tolist() == [
        strings[string_id][i - 1] + 1 if i else 0 for _, string_id, i in suffixes
    ]
    assert lcp_array.tolist() == [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


def test_repeated_passages_match_brute_force_reference(spark, tmp_path):
    base_text = random_text(300, 1).replace("é", "e")
    texts = [
        *[f"{delimiter}{base_text[:400]}{delimiter}" for delimiter in "éè"],
        *[f"{delimiter}{base_text[500:899]}{delimiter}" for delimiter in "12"],
        f"{random_text(90, 2)} twice in one text {random_text(90, 2)}",
        "x" * 400,
        "y" * 401,
        "start" + "ab" * 2_000 + "end",
    ]
    rows = [
        *read_sample_documents(),
        *edge_case_documents(50_000),
        *enumerate(texts, 1_000),
        (2_000, random_text(50_000, -6)[9:]),
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, data, spans, kept_bytes in reference_repeat_removal(rows, 400)
    ]
    assert_same_rows(
        repeated_passages(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_resplits_skewed_anchors_without_missing_repeats(spark):
    rows = [
        (
            i,
            f"{random_text(15, 10 + i)} {random_text(12, 1)} {random_text(15, 100 + i)}",
        )
        for i in range(40)
    ]
    rows += rows[:1] * 3 + [(50, "ab" * 200)]
    actual = remove_repeats(
        with_clashing_columns(create_documents_df(spark, rows)),
        length=50,
        max_anchor_segments=3,
    ).collect()
    expected = Counter(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_repeat_removal(rows, 50)
    )
    assert (
        Counter(
            (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
            for row in actual
        )
        == expected
    )
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace")
        and row["a.b"] == "mine"
        for row in actual
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        repeated_passages(spark, write_corpus(tmp_path, documents=[])).collect() == []
    )
