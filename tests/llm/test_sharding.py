import itertools
import zlib
from collections import Counter, defaultdict

from goalcast.llm.queries import shard_layout
from goalcast.llm.sharding import assign_shards, compute_move_quotas, write_shards
from goalcast.sources.tables import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
    write_corpus,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_assigns_slot_to_every_row_and_colocates_duplicates(spark, tmp_path):
    rows = edge_case_documents() + [
        (i, f"text {i // 3 if i < 60 else i}") for i in range(1_000)
    ]
    assignments = shard_layout(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert_balanced_and_contiguous(assignments, 40)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(data) + 16, zlib.crc32(data)) for i, data in encoded_rows
    )
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        len(shard_ids) == 1
        for checksum, shard_ids in shards_by_checksum.items()
        if checksum
    )


def test_oversized_group_fills_a_shard_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, "same" if i % 3 == 0 else f"text {i}") for i in range(120)]
    )
    assignments = assign_shards(docs, 6, max_rounds=1).collect()
    assert_balanced_and_contiguous(assignments, 6)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        == 20
    )
    assert sorted(
        assign_shards(docs.repartition(5), 6, max_rounds=1).collect()
    ) == sorted(assignments)


def test_label_propagation_halves_edge_cut_when_all_documents_are_linked(spark):
    edges = [
        pair
        for start in range(0, 160, 10)
        for pair in itertools.combinations(range(start, start + 10), 2)
    ]
    edges_df = create_small_df(
        spark, [*edges, (None, 1), (1, 999), (2, 2)], "doc_id long, other_id long"
    )
    assignments = assign_shards(
        create_documents_df(spark, [(i, f"text {i}") for i in range(160)]),
        4,
        edges_df,
        max_rounds=4,
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    expected_random_cut = len(edges) * 3 / 4
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        < expected_random_cut / 2
    )


def test_move_quotas_allow_swaps_and_respect_shard_capacity():
    assert compute_move_quotas({(0, 1): 5, (1, 0): 2, (2, 1): 4}, rooms=[0, 1, 9]) == {
        (0, 1): 3,
        (1, 0): 2,
    }


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs = with_clashing_columns(create_documents_df(spark, edge_case_documents()))
    write_shards(docs, assign_shards(docs, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        docs.collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert shard_layout(spark, write_corpus(tmp_path, documents=[])).collect() == []
