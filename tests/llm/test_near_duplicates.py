import itertools
import random
import re
from collections import Counter

import pytest

from goalcast.llm.minhash import MinHashConfig
from goalcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from goalcast.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from tests.llm.corpora import (
    ascii_lower,
    run_corpus_sql,
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir


def reference_duplicate_groups(rows, threshold_percent):
    tokenized_docs = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized_docs
    ]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and labels[a] != labels[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        component_id = min(
            (
                i
                for (i, _), other_label in zip(rows, labels)
                if other_label == label and i is not None
            ),
            default=None,
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }


def edit_words(text, *positions):
    words = text.split()
    for position in positions:
        words[position % len(words)] = f"edit{position}"
    return " ".join(words)


def near_duplicate_edge_cases():
    """Return near-threshold variants (originals omitted), a transitive chain, and unrelated texts sharing a passage."""
    rng = random.Random(0)
    chain_words = random_text(400, 3).split()
    return [
        *[edit_words(random_text(100, 1), rng.randrange(10_000)) for _ in range(120)],
        *[
            edit_words(
                random_text(300, 2), *rng.sample(range(10_000), rng.randint(1, 6))
            )
            for _ in range(80)
        ],
        *[
            " ".join(chain_words[start : start + 100])
            for start in rng.sample(range(0, 300, 6), 50)
        ],
        *[
            f"{random_text(80, 4)} {random_text(rng.randint(3, 60), 1_000 + i)}"
            for i in range(120)
        ],
        *[" ".join(chain_words[:num_words]) for num_words in (20, 21, 24)],
        *["a b", "A\tB", "a b c", "É", "é"],
    ]


def test_sample_corpus_components_match_reference_sql(spark):
    corpus_dir = data_dir("sf0.01")
    assert_same_rows(
        near_duplicate_components(spark, corpus_dir),
        run_corpus_sql(corpus_dir, NEAR_DUPLICATE_COMPONENTS_SQL),
    )


@pytest.mark.parametrize("crowded", [4, 1_000])
def test_groups_match_all_pairs_reference_regardless_of_bucket_size_limit(
    spark, crowded
):
    rows = [
        *enumerate(near_duplicate_edge_cases()),
        *edge_case_documents(),
        (None, "a b"),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHashConfig(percent=85), crowded
    )
    assert_same_rows(groups_df, reference_duplicate_groups(rows, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    near_duplicates = [
        (i, edit_words(random_text(200, 1), i // 2)) for i in range(10, 40)
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, near_duplicates + edge_case_documents())
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {near_duplicates[0], *edge_case_documents()}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_pairs_at_threshold_share_lsh_key_with_few_minhashes():
    config = MinHashConfig(percent=85)
    assert config.half_keys * config.rows == 48
    match_counts = []
    for seed in range(300):
        words = random_text(104, seed).encode().split()
        full_sketch, prefix_sketch = (
            config.sketch(config.shingle_hashes(b" ".join(words[:n])))
            for n in (104, 89)
        )
        match_counts.append((full_sketch == prefix_sketch).sum())
    assert min(match_counts) >= 2 and sum(match_counts) / 300 / 16 == pytest.approx(
        0.85**3, abs=0.03
    )
