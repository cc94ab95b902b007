import hashlib
import re
from collections import Counter, defaultdict

import pytest

from goalcast.llm.corpus import SCHEMAS
from goalcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from goalcast.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from goalcast.sources.tables import create_small_df
from tests.llm.corpora import (
    ascii_lower,
    run_corpus_sql,
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir

BENCHMARK_ITEMS = [
    (2, random_text(14, 1)),
    (10, random_text(12, 1)),
    (10, random_text(12, 1)),
    (3, "Two, words"),
    (4, "ONE"),
    (5, "..."),
    (6, None),
    (None, random_text(30, 700)),
]
CONTAMINATED_DOCUMENTS = [
    *[
        (
            prefix_words,
            f"{random_text(prefix_words, 5)} {random_text(14, 1)} {random_text(9, 6)}",
        )
        for prefix_words in (0, 246, 250, 256)
    ],
    (1, random_text(9, 1)),
    (2, "two\nWORDS! and two"),
]


def reference_overlap(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for i in range(max(len(tokenize(text)) - 9, 1)):
            ngram_index[tokenize(text)[i : i + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in ngram_index:
                    matched_positions.update(range(start, end))
                    matched_item_ids.update(ngram_index[words[start:end]] - {None})
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "n_items": len(matched_item_ids),
            "items_sha256": hashlib.sha256(
                ",".join(sorted(map(str, matched_item_ids))).encode()
            ).hexdigest(),
            "contaminated": bool(matched_positions),
        }


def test_overlap_matches_reference_sql_on_sample_corpus(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        benchmark_overlap(spark, folder), run_corpus_sql(folder, BENCHMARK_OVERLAP_SQL)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (CONTAMINATED_DOCUMENTS + edge_case_documents(), BENCHMARK_ITEMS),
        (CONTAMINATED_DOCUMENTS, []),
        ([], BENCHMARK_ITEMS),
    ],
)
def test_overlap_matches_brute_force_on_edge_cases_and_empty_tables(
    spark, tmp_path, rows, items
):
    folder = write_corpus(tmp_path, documents=rows, benchmark=items)
    assert_same_rows(benchmark_overlap(spark, folder), reference_overlap(rows, items))


def test_non_broadcast_result_matches_broadcast_result(spark):
    docs = create_documents_df(spark, CONTAMINATED_DOCUMENTS)
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    assert_same_rows(
        find_contamination(docs, benchmark, max_broadcast_bytes=0),
        find_contamination(docs, benchmark),
    )


def test_removes_contaminated_spans_or_documents_and_preserves_clean_documents(spark):
    clean_rows = [(1, "Nothing, here."), (1, None), (None, "")]
    contaminated_rows = [
        (1, f"- Keep, {random_text(14, 1)}. And two words; this"),
        (None, "one"),
        (None, "one"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark = create_small_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    filtered_docs = drop_contaminated(docs, benchmark)
    scrubbed_docs = remove_contaminated_spans(docs, benchmark)
    assert filtered_docs.columns == scrubbed_docs.columns == docs.columns
    assert Counter(row[:2] for row in filtered_docs.collect()) == Counter(clean_rows)
    assert Counter(row[:2] for row in scrubbed_docs.collect()) == Counter(
        [*clean_rows, (1, "- Keep, And this"), *[(None, "")] * 2]
    )
