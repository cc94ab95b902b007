"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g tokens of free space. Each piece is placed to minimize the sum of
N(g)^2 (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006). This keeps many gap sizes available, so later pieces
tend to fill a sequence exactly. Packing uses only the lengths; the token ids are joined back afterwards.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from goalcast.llm.batches import slice_batches
from goalcast.llm.corpus import text_or_empty
from goalcast.llm.tokens import ID_BYTES, broadcast_vocabulary, worker_encoder
from goalcast.operators.ordering import with_running_totals
from goalcast.operators.sizing import broadcast_if_small
from goalcast.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
GROUP_PIECES = 50_000

_FALLBACK_PENALTY = 1e12
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `eod_token_id`, and split the result into pieces if it exceeds `capacity`.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, ids (little-endian uint32) and
    ids_crc32. Only a document's first piece can be shorter than `capacity`. Null text is treated as empty and yields
    only `eod_token_id`. Duplicate rows are each processed, and null doc_ids pass through. Other columns are ignored.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def split_document(doc_id: int | None, text_ids: bytes) -> Iterator[tuple]:
        ids = text_ids + eod_token_id.to_bytes(ID_BYTES, "little")
        token_count = len(ids) // ID_BYTES
        ends = range((token_count - 1) % capacity + 1, token_count + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[
                start * ID_BYTES : end * ID_BYTES
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocab_broadcast.value)
        for batch in slice_batches(batches, "text"):
            rows = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
            )
            yield pa.record_batch(
                list(zip(*(piece for row in rows for piece in split_document(*row)))),
                _PIECE_SCHEMA,
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    pieces = texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_split`. The `ids` column is optional.

    Full pieces form their own sequences and are never shuffled. The rest are ranked by length and assigned
    round-robin to groups of at most `group_pieces`, so all groups have the same length distribution. Each group is
    packed longest first, with ties broken by doc_id. Sequence ids are unique but otherwise arbitrary.
    """
    pieces = materialize(pieces.withColumn("row_no", F.monotonically_increasing_id()))
    short_pieces = pieces.where(F.col("length") < capacity)
    full_pieces = pieces.where(F.col("length") >= capacity)
    short_count = short_pieces.count()
    group_count = short_count // group_pieces + 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        first_indices, offsets = zip(
            *pack_by_sum_of_squares(group["length"].to_pylist(), capacity)
        )
        row_ids = group["row_no"]
        return pa.table(
            {
                "row_no": row_ids,
                "sequence_id": row_ids.take(list(first_indices)),
                "offset": list(offsets),
            }
        )

    lengths = short_pieces.select("length", "doc_id", "ids_crc32", "row_no")
    ranked = with_running_totals(
        lengths,
        [],
        [-F.col("length"), "doc_id", "ids_crc32", "row_no"],
        {"rank": F.lit(1)},
    )
    assigned = ranked.select(
        "row_no", "length", "rank", (F.col("rank") % group_count).alias("group")
    )
    placements = assigned.repartition(group_count, "group").groupBy("group")
    placements = materialize(
        placements.applyInArrow(
            pack_group, "row_no long, sequence_id long, offset long"
        )
    )
    standalone = full_pieces.withColumns(
        {"sequence_id": F.col("row_no"), "offset": F.lit(0).cast("long")}
    )
    return standalone.unionByName(
        short_pieces.join(broadcast_if_small(placements, short_count), "row_no")
    ).drop("row_no")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, the concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield (index of the first piece in its sequence, offset) for each piece, breaking ties by best fit.

    Opening a new sequence is a regular option until the sequence count reaches the lower bound set by the total
    length. After that, one is opened only if a piece fits nowhere else, so few sequences end up underfilled.
    """
    sequences_by_gap = defaultdict(list)
    sequences_needed = sum(lengths) / capacity
    # Change in the objective from removing or adding a sequence at each gap size. Excludes empty and full sequences.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    for index, length in enumerate(lengths):
        gap = length + int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        if gap < capacity:
            first_index = sequences_by_gap[gap].pop()
        else:
            first_index = index
            sequences_needed = sequences_needed - 1
            remove_cost[capacity] = 0 if sequences_needed > 0 else _FALLBACK_PENALTY
        if gap > length:
            sequences_by_gap[gap - length].append(first_index)
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * count if count else np.inf
                ), 2 * count + 1
        yield first_index, capacity - gap
