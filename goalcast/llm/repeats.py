"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

Repeats are found from the common prefixes of Burrows-Wheeler transforms (BWT), which tasks build column by column
(see `collection_bwt`). This requires short strings, with all occurrences of a passage in the same collection.
Each window of a text is therefore assigned an *anchor* (a minimizer), the minimum hash of its shorter substrings,
and the windows around one occurrence of an anchor form a *segment*. Identical windows have the same anchor, and
segments are partitioned into collections by anchor.

Most of that work can be skipped without changing the result. A segment with a unique anchor contains no repeats.
Duplicate segments are counted before the shuffle and added to a collection once, and only if there is another
segment to compare them with. Segments of a skewed anchor are split again using longer anchors.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.batches import configure_python_workers, slice_batches
from goalcast.llm.collection_bwt import find_repeat_starts
from goalcast.llm.corpus import join_spans, document_key, unpack_rows
from goalcast.llm.expressions import span_gaps, let, merge_spans, total_length
from goalcast.operators.sizing import broadcast_if_small, resize_and_materialize
from goalcast.sources import folders
from goalcast.sources.scratch import get_scratch_root, materialize
from goalcast.sources.tables import union_all

REPEAT_BYTES = 400
MAX_SEGMENTS_PER_ANCHOR = 4_096

# Anchor lengths as fractions of the window length. At 1.0, all segments of an anchor are duplicates of one window.
_ANCHOR_SHARES = (0.64, 0.92, 1.0)
_SEGMENTS_PER_COLLECTION = 1_500
_CHUNK_WINDOWS = 1 << 18
# A marker byte that never occurs in UTF-8, followed by a hexadecimal id.
_CODE_FORMAT = b"\xfe%05x"
_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    max_anchor_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add `removed` (maximal UTF-8 byte spans as start and exclusive end), `n_removed`, `kept_bytes` and `kept_text`.

    A byte is removed if it is part of a `length`-byte substring that also occurs at another position, in the same
    or another document. Matches are computed on the original input, and all occurrences are removed. In `kept_text`,
    partially removed characters become U+FFFD. `max_anchor_segments` limits the size of a task's collection and
    never changes the result.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and null ids pass through.
    Existing columns with the same names as the added ones are replaced.
    """
    if length < 16:
        raise ValueError("a repeat must be at least 16 bytes long")
    configure_python_workers(docs.sparkSession)
    spans_by_key = _find_repeated_spans(docs, length, max_anchor_segments).groupBy(
        "key"
    )
    spans = spans_by_key.agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    removed_spans = F.coalesce("spans", F.array())
    retained_parts = let(
        _to_binary(F.coalesce("row.text", F.lit(""))),
        lambda data: F.transform(
            span_gaps(removed_spans, F.length(data)),
            lambda gap: _slice_span(data, gap).cast("string"),
        ),
    )
    deduplicated_text = F.array_join(retained_parts, "")
    return unpack_rows(
        join_spans(docs, spans, "left"),
        removed=removed_spans,
        n_removed=total_length(removed_spans),
        kept_bytes=_to_binary(deduplicated_text),
        kept_text=F.make_valid_utf8(deduplicated_text),
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, max_anchor_segments: int
) -> DataFrame:
    """Return possibly overlapping spans (key, start, end) that together cover all repeated windows."""
    strings = docs.select(
        document_key(), F.lit(0).alias("start"), _to_binary(F.col("text")).alias("data")
    )
    strings = strings.filter(F.length("data") >= length)
    duplicates, candidates = [], []
    for fraction in _ANCHOR_SHARES:
        segments = _find_shared_anchor_segments(
            strings, length, round(fraction * length)
        )
        variants = _deduplicate_segments(segments.filter("differ"))
        singletons = variants.filter("copies = 1").select("anchor", "digest")
        duplicates.append(
            segments.join(
                broadcast_if_small(singletons, variants.count()),
                ["anchor", "digest"],
                "left_anti",
            )
        )
        is_skewed = F.col("variants") > max_anchor_segments
        unresolved = variants.filter("undecided")
        candidates.append(unresolved.filter(~is_skewed))
        if unresolved.filter(is_skewed).isEmpty():
            break
        strings = _with_segment_bytes(docs, unresolved.filter(is_skewed))
    return union_all(
        [*duplicates, _find_repeats_with_bwt(docs, union_all(candidates), length)]
    ).select("key", "start", "end")


def _find_shared_anchor_segments(
    strings: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments that share an anchor, with the anchor's segment count and whether any of them `differ`."""
    split_fn = partial(_split_into_segments, length=length, anchor_bytes=anchor_bytes)
    segments = materialize(
        strings.mapInArrow(
            split_fn,
            f"{_KEY_SCHEMA}, start int, end int, anchor long, anchor_at int, digest long",
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("segments"),
        (F.min("digest") != F.max("digest")).alias("differ"),
    )
    segment_count = segments.count()
    anchor_stats = resize_and_materialize(
        anchor_stats.filter("segments > 1"), segment_count
    )
    return resize_and_materialize(segments.join(anchor_stats, "anchor"), segment_count)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its occurrence count in `copies`.

    `variants` is the anchor's number of distinct segments, and `undecided` is true if any of them occurs only once.
    """
    segment_count = segments.count()
    deduplicated = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("key", "start", "end", "anchor_at")).alias("first"),
    )
    deduplicated = resize_and_materialize(
        deduplicated.select("anchor", "digest", "copies", "first.*"), segment_count
    )
    anchor_stats = deduplicated.groupBy("anchor").agg(
        F.count("*").alias("variants"), (F.min("copies") == 1).alias("undecided")
    )
    return materialize(
        deduplicated.join(broadcast_if_small(anchor_stats, segment_count), "anchor")
    )


def _find_repeats_with_bwt(
    docs: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Find repeated spans among the segments, using one BWT per collection of anchors.

    The cost of a BWT is quadratic in string length. Every window of a segment contains the anchor's bytes, and
    identical windows contain them at the same offset, so replacing those bytes with a short code changes no match.
    """
    replaced_length = round(_ANCHOR_SHARES[0] * length)
    scratch_dir = _mounted_shared_folder(docs.sparkSession)

    def search_collection(collection: pa.Table) -> pa.Table:
        codes, strings = {}, []
        for data, offset in zip(
            collection["data"].to_pylist(), collection["anchor_at"].to_pylist()
        ):
            code = codes.setdefault(
                data[offset : offset + replaced_length], _CODE_FORMAT % len(codes)
            )
            strings.append(data[:offset] + code + data[offset + replaced_length :])
        is_repeat_start = find_repeat_starts(
            strings, length - replaced_length + len(_CODE_FORMAT % 0), scratch_dir
        )
        row_indices, run_bounds = np.nonzero(
            np.diff(is_repeat_start, prepend=False, append=False)
        )
        starts = (collection["start"].to_numpy()[row_indices] + run_bounds).astype(
            np.int32
        )
        return pa.table(
            {
                "key": collection["key"].take(row_indices[::2]),
                "start": starts[::2],
                "end": starts[1::2] + length - 1,
            }
        )

    num_collections = segments.count() // _SEGMENTS_PER_COLLECTION + 1
    strings = _with_segment_bytes(docs, segments).withColumn(
        "collection", F.pmod("anchor", F.lit(num_collections))
    )
    grouped = strings.repartition(num_collections, "collection").groupBy("collection")
    return grouped.applyInArrow(
        search_collection, strings.selectExpr("key", "start", "start as end").schema
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    """Return the mounted scratch path, or None on an object store, where tasks can't rewrite files and use memory."""
    scratch_uri = urlsplit(folders.qualify_path(spark, get_scratch_root(spark)))
    return scratch_uri.path if scratch_uri.scheme == "file" else None


def _with_segment_bytes(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one (key, start, anchor, anchor_at, data) row per segment, even if its document has duplicate rows."""
    spans = segments.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", "anchor", "anchor_at")).alias("spans")
    )
    spans_with_data = let(
        _to_binary(F.col("row.text")),
        lambda data: F.transform(
            "spans", lambda span: span.withField("data", _slice_span(data, span))
        ),
    )
    return (
        join_spans(docs, spans, "inner")
        .select("key", F.inline(spans_with_data))
        .drop("end")
        .distinct()
    )


def _to_binary(text: Column) -> Column:
    return text.cast("binary")


def _slice_span(data: Column, span: Column) -> Column:
    return F.substring(data, span["start"] + 1, span["end"] - span["start"])


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        row_indices = []
        starts = []
        ends = []
        anchors = []
        anchor_offsets = []
        digests = []
        for row_index, (offset, data) in enumerate(
            zip(batch["start"].to_pylist(), batch["data"].to_pylist())
        ):
            for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
                chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1]
                hashes = _substring_hashes(chunk, anchor_bytes)
                window_anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
                bounds = _segment_bounds(hashes, window_anchors)
                local_starts, local_ends = bounds[:-1], bounds[1:] + length - 1
                digests += [
                    xxhash.xxh3_64_digest(chunk[a:b])
                    for a, b in zip(local_starts.tolist(), local_ends.tolist())
                ]
                row_indices += [row_index] * len(local_starts)
                starts.append(local_starts + offset + chunk_start)
                ends.append(local_ends + offset + chunk_start)
                anchors.append(window_anchors[local_starts])
                anchor_offsets.append(
                    sliding_window_view(hashes, length - anchor_bytes + 1)[
                        local_starts
                    ].argmin(axis=1)
                )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": np.concatenate(starts).astype(np.int32),
                "end": np.concatenate(ends).astype(np.int32),
                "anchor": np.concatenate(anchors).view(np.int64),
                "anchor_at": np.concatenate(anchor_offsets).astype(np.int32),
                "digest": np.frombuffer(b"".join(digests), np.int64),
            }
        )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every `length`-byte substring. Each pass combines two hashes, up to doubling the bytes they cover."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * np.uint64(0x9E3779B97F4A7C15)
        return values ^ (values >> np.uint64(29))

    hashes = mix_bits(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashed_length = 8
    while step := min(hashed_length, length - hashed_length):
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        hashed_length = hashed_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _segment_bounds(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the index of each segment's first window, followed by the total number of windows.

    A segment ends where the anchor changes or leaves the window. The anchor's first occurrence is therefore at a
    different offset in each window of a segment, so no two of them are identical, even in periodic text.
    """
    is_segment_end = (anchors[:-1] != anchors[1:]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    return np.concatenate([[0], np.flatnonzero(is_segment_end) + 1, [len(anchors)]])
