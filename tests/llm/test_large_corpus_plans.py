"""Force small corpora through the shuffle joins used when a corpus has too many IDs to broadcast."""

from collections import Counter

import pytest

from goalcast.llm.corpus import SCHEMAS
from goalcast.llm.decontamination import drop_contaminated
from goalcast.llm.near_duplicates import drop_near_duplicates
from goalcast.llm.packing import tokenize_and_split, pack_pieces
from goalcast.llm.repeats import remove_repeats
from goalcast.llm.sharding import assign_shards
from goalcast.operators import sizing
from goalcast.sources.tables import create_small_df
from tests.llm.corpora import create_documents_df, edge_case_documents, random_text
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_sharding import assert_balanced_and_contiguous

EDGE_CASE_DOCUMENTS = edge_case_documents(long_words=500)
DUPLICATES = [(doc_id, random_text(100, 1)) for doc_id in range(6)]
NEAR_DUPLICATES = [
    (doc_id, f"{random_text(100, 1)} ending{doc_id}") for doc_id in range(6, 9)
]


@pytest.fixture
def docs(spark, configure, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_IDS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return create_documents_df(
        spark, EDGE_CASE_DOCUMENTS + DUPLICATES + NEAR_DUPLICATES
    )


def test_keeps_one_row_per_near_duplicate_group(docs):
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        {DUPLICATES[0], *EDGE_CASE_DOCUMENTS}
    )


def test_repeat_removal_matches_brute_force_reference(docs):
    actual = Counter(
        (row.doc_id, bytes(row.kept_bytes)) for row in remove_repeats(docs).collect()
    )
    expected = reference_repeat_removal(
        EDGE_CASE_DOCUMENTS + DUPLICATES + NEAR_DUPLICATES, 400
    )
    assert actual == Counter(
        (doc_id, kept_bytes) for doc_id, _, _, kept_bytes in expected
    )


def test_drops_only_contaminated_documents(spark, docs):
    benchmark_df = create_small_df(
        spark, [(1, random_text(12, 1))], SCHEMAS["benchmark"]
    )
    assert Counter(
        map(tuple, drop_contaminated(docs, benchmark_df).collect())
    ) == Counter(EDGE_CASE_DOCUMENTS)


def test_balances_shards_and_colocates_duplicates(docs):
    assignments = assign_shards(docs, 2).collect()
    assert_balanced_and_contiguous(assignments, 2)
    assert (
        len(assignments) == docs.count()
        and len({row.shard for row in assignments if row.doc_id in dict(DUPLICATES)})
        == 1
    )


def test_packs_every_piece_once_without_gaps(docs):
    pieces_df = tokenize_and_split(docs)
    packed_rows = pack_pieces(pieces_df).collect()
    sequence_lengths = Counter()
    assert Counter(row[:4] for row in packed_rows) == Counter(
        row[:4] for row in pieces_df.collect()
    )
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
