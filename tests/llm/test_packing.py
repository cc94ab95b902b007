import math
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from goalcast.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_by_sum_of_squares,
)
from goalcast.llm.queries import sequence_layout
from goalcast.llm.tokens import DEFAULT_VOCABULARY, Encoder, ChunkCache
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_documents,
    with_clashing_columns,
    write_corpus,
)


@cache
def both_tokenizers(name=DEFAULT_VOCABULARY):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(vocabulary), Encoder(vocabulary)


def reference_token_ids(text, name=DEFAULT_VOCABULARY):
    return array(
        "I", both_tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids
    )


CHARACTERS = st.sampled_from("ast'é×ж1.,@[   \n\t\x1c\x85\xa0᠎ ́😀") | st.characters(
    codec="utf-8"
)


@given(st.lists(st.lists(CHARACTERS).map("".join), max_size=4))
@example(["a\n ", "b", "", " it's  \n\n x "])
@settings(max_examples=1_000, deadline=None, database=None)
def test_cached_chunk_encoding_matches_full_text_encoding(texts):
    token_ids = both_tokenizers()[1].encode(pa.array(["skipped", *texts])[1:])
    assert token_ids.to_pylist() == [
        reference_token_ids(text).tobytes() for text in texts
    ]


def test_full_chunk_cache_resets_without_changing_token_ids():
    encoder = Encoder(both_tokenizers()[0].to_str(), remembered_bytes=10_000)
    baseline_bytes = pa.total_allocated_bytes()
    for seed in range(100):
        text = f"{random_text(50, 0)} {random_text(50, seed)}"
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == reference_token_ids(text).tobytes()
        )
    assert pa.total_allocated_bytes() - baseline_bytes < 20_000


def test_chunk_cache_retains_entries_until_full():
    def to_binary_array(*values):
        return pa.array(values, pa.large_binary())

    chunk_cache = ChunkCache(capacity_bytes=64)
    chunk_cache.add(to_binary_array(b"a", b"bc"), to_binary_array(b"1111", b"22223333"))
    hit_mask, token_ids = chunk_cache.find(to_binary_array(b"bc", b"b", b"a"))
    assert hit_mask.to_pylist() == [True, False, True] and token_ids.filter(
        hit_mask
    ) == to_binary_array(b"22223333", b"1111")
    chunk_cache.add(to_binary_array(b"d" * 60), to_binary_array(b"4444"))
    assert chunk_cache.find(to_binary_array(b"a", b"bc"))[0].to_pylist() == [
        False,
        False,
    ]


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    text = "It's a  Test, isn't it"
    assert (
        both_tokenizers(name)[1].encode(pa.array([text]))[0].as_py()
        == reference_token_ids(text, name).tobytes()
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(free_space):
        return sum(
            count**2
            for remaining, count in Counter(free_space.values()).items()
            if remaining
        )

    lengths, free_space = random.Random(0).choices(range(1, 21), k=300), {}
    for position, (length, (bin_id, offset)) in enumerate(
        zip(lengths, pack_by_sum_of_squares(lengths, 20))
    ):
        can_open_bin = (
            len(free_space) < sum(lengths) / 20 or max(free_space.values()) < length
        )
        candidate_bins = free_space | {position: 20} if can_open_bin else free_space
        next_states = {
            candidate: free_space | {candidate: remaining - length}
            for candidate, remaining in candidate_bins.items()
            if remaining >= length
        }
        assert offset == 20 - free_space.get(bin_id, 20)
        free_space = next_states[bin_id]
        assert sum_of_squares(free_space) == min(
            map(sum_of_squares, next_states.values())
        )


def test_packs_all_tokens_into_near_minimal_sequences_without_gaps(spark, tmp_path):
    rows = [
        *read_sample_documents(),
        *edge_case_documents(),
        *[(num_words, " the" * num_words) for num_words in (1_023, 1_024, 2_047)],
    ]
    packed_rows = sequence_layout(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_token_ids(text) + array("I", [2])
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    assert Counter(row[:5] for row in packed_rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024 and len(
        sequence_lengths
    ) <= 1.02 * math.ceil(sum(sequence_lengths.values()) / 1024)


def test_multi_group_packing_round_trips_every_document(spark):
    rows = [(i, random_text(1 + i % 9, i)) for i in range(200)]
    pieces_df = tokenize_and_split(
        with_clashing_columns(create_documents_df(spark, rows)), capacity=64
    )
    tokens_by_doc = {}
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, capacity=64, group_pieces=60)
    ).collect():
        token_ids = array("I", sequence.ids)
        assert len(token_ids) <= 64
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], len(token_ids)]
        ):
            tokens_by_doc[doc_id] = token_ids[start:end]
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) + array("I", [2]) for doc_id, text in rows
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert sequence_layout(spark, write_corpus(tmp_path, documents=[])).collect() == []
