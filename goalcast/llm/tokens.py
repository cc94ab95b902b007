"""Executor-side tokenization using a `tokenizers` vocabulary file."""

import itertools
import os
import re
from collections.abc import Iterable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from goalcast.llm.batches import configure_python_workers

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_BYTES = 20 << 20
_OFFSET_MASK = np.uint64((1 << 24) - 1)
_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 32
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
_SPACED_WORD = re.compile(b" [^" + _WHITESPACE_LEAD_BYTES + b"]+")


class ChunkCache:
    """A cache of chunks interleaved with their token ids, in a fixed-size buffer that is cleared when full.

    The index is sorted. Each entry packs a chunk's hash into the high bits and its position into the low bits.
    """

    def __init__(self, capacity_bytes: int) -> None:
        self._data = np.zeros(capacity_bytes, np.uint8)
        self._bounds = np.zeros(
            min(capacity_bytes // 8 + 3, int(_OFFSET_MASK)), np.int64
        )
        self._forget()

    def find(self, chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return a cache hit mask and each chunk's token ids. The ids are undefined for cache misses."""
        entries = self._index.take(
            np.searchsorted(self._index, _hash_chunks(chunks)), mode="clip"
        )
        positions = entries & _OFFSET_MASK
        values = _to_binary_array(self._bounds[: self._count + 1], self._data)
        return pc.equal(values.take(positions), chunks), values.take(positions + 1)

    def add(self, chunks: pa.Array, ids: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(chunks)).reshape(2, -1).T.ravel()
        offsets, data = _to_offsets_and_data(
            pa.concat_arrays([chunks, ids]).take(interleaved_indices)
        )
        start = self._count
        used_bytes = self._bounds[self._count]
        if used_bytes + len(data) > len(self._data) or start + len(offsets) > len(
            self._bounds
        ):
            self._forget()
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[start : start + len(offsets)] = used_bytes + offsets
        self._count += len(interleaved_indices)
        entries = np.sort(
            _hash_chunks(chunks) | np.arange(start, self._count, 2, dtype=np.uint64)
        )
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )

    def _forget(self) -> None:
        """Clear the cache, keeping the empty chunk and its ids as a sentinel so every lookup resolves to an entry."""
        self._index, self._count = np.zeros(1, np.uint64), 2


class Encoder:
    """Encodes texts as token ids, treating special token strings as ordinary text.

    With a byte-level vocabulary, texts are split into chunks at guaranteed pre-tokenizer boundaries, and only distinct
    uncached chunks are tokenized. Most words recur, so this produces the same ids many times faster.
    The cache holds up to `remembered_bytes` of chunks and ids, and uses about as much again to index them.
    """

    def __init__(self, vocabulary: str, remembered_bytes: int = _CACHE_BYTES) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._chunked = is_byte_level and self._tokenizer.normalizer is None
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._recent = ChunkCache(remembered_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian uint32. Expects a few megabytes of non-null texts."""
        if not self._chunked or len(texts) == 0:
            return pa.array(
                [self._ids([text]).tobytes() for text in texts.to_pylist()],
                pa.large_binary(),
            )
        text_offsets, data = _to_offsets_and_data(texts.cast(pa.large_binary()))
        chunk_offsets = _chunk_bounds(text_offsets, data)
        chunks = _to_binary_array(chunk_offsets, data).dictionary_encode()
        id_offsets, ids = _to_offsets_and_data(
            self._of_distinct(chunks.dictionary).take(chunks.indices)
        )
        return _to_binary_array(
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)], ids
        )

    def _of_distinct(self, distinct_chunks: pa.Array) -> pa.Array:
        is_cached, ids = self._recent.find(distinct_chunks)
        cache_misses = distinct_chunks.filter(pc.invert(is_cached))
        if len(cache_misses) == 0:
            return ids
        new_chunks, new_ids = self._tokenized(
            cache_misses.to_numpy(zero_copy_only=False)
        )
        self._recent.add(new_chunks, new_ids)
        return pc.replace_with_mask(
            ids,
            pc.invert(is_cached),
            new_ids.take(pc.index_in(cache_misses, new_chunks)),
        )

    def _tokenized(self, chunks: Iterable[bytes]) -> tuple[pa.Array, pa.Array]:
        """Tokenize the chunks and return them, reordered, with their token ids.

        Space-prefixed words tokenize independently, so they are concatenated and then split again by token length.
        """
        words, other_chunks = [], []
        for chunk in chunks:
            (words if _SPACED_WORD.fullmatch(chunk) else other_chunks).append(chunk)
        joined_words = map(b"".join, itertools.batched(words, _WORDS_PER_TEXT))
        ids = self._ids([text.decode() for text in (*joined_words, *other_chunks)])
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum([0, *map(len, words + other_chunks)]),
            "right",
        )
        return pa.array(words + other_chunks, pa.large_binary()), _to_binary_array(
            id_offsets * ID_BYTES, ids
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids. Batches are small, as an encoding uses about 20x the memory of its ids."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = itertools.chain.from_iterable(
            map(encode, itertools.batched(texts, _TEXTS_PER_CALL))
        )
        return np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks, so only the first task has to tokenize common words."""
    return Encoder(vocabulary)


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        & ~_OFFSET_MASK
    )


def _chunk_bounds(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return chunk offsets at text boundaries and where a byte-level tokenizer always splits.

    It splits before the last space of a whitespace run, and between a letter and a non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[text_offsets - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a large binary array's zero-based offsets and data. As in `_to_binary_array`, the data isn't copied."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory."""
    configure_python_workers(spark)
    vocabulary_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocabulary_path.read_text(encoding="utf-8"))
