"""Format conversations for supervised training, with a loss mask and placeholders for attachments.

A conversation is `<s>` followed by `<|turn|>role<|content|>parts</s>` for each turn, with a newline between parts.
Control tokens inside roles and texts are escaped reversibly, so input text cannot open or close a turn.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from goalcast.llm.batches import slice_batches
from goalcast.llm.content_parts import (
    ATTACHMENT_TYPES,
    ESCAPE_POINT,
    PARTS_TYPE,
    TokenExpansionVisitor,
    PromptTextVisitor,
    escape_control_tokens,
)
from goalcast.llm.corpus import text_or_empty
from goalcast.llm.expressions import let, named_struct, prefix_scan
from goalcast.llm.tokens import ID_BYTES, Encoder, broadcast_vocabulary, worker_encoder
from goalcast.operators.ordering import detect_skewed_groups, with_running_totals

BEGIN = "<s>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 256

_CONTROLS = re.compile(r"<s>|</s>|<\|turn\|>|<\|content\|>")
_PLACEHOLDERS = re.compile(r"<\|[a-z]+_\d+\|>")
_ESCAPES = re.compile(rf"(?:{ESCAPE_POINT})\\")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    expansion: TokenExpansionVisitor = TokenExpansionVisitor(),
    segment_turns: int = SEGMENT_TURNS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Format rows of conv_id, turn, role, text and optional `parts` (see `PARTS_TYPE`) into one row per segment.

    A segment holds up to `segment_turns` turns, so it is nearly always a whole conversation; to rebuild a longer
    one, concatenate its segments in order. The output columns are conv_id, segment, formatted, loss_spans (code
    point offsets of the assistant's text parts in `formatted`), attachments (turn, placeholder, type, uri and
    tokens, in order) and n_tokens (with every placeholder expanded).

    A turn without parts is treated as a single text part. Null texts and roles are treated as empty. Turns are
    sorted by number (nulls last), then by role and content; duplicate rows remain separate turns. Rows with a null
    conv_id form one conversation. Other columns are ignored, as is a `parts` column that is not an array of structs.
    """
    rendered_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        _render_turn(turns_df, expansion).alias("turn"),
    )
    segmented_df = rendered_df.withColumn("segment", F.lit(0).cast("long"))
    is_skewed = detect_skewed_groups(rendered_df, ["conversation"], segment_turns)
    if is_skewed is not None:
        skewed_df = with_running_totals(
            rendered_df.where(is_skewed),
            ["conversation"],
            ["turn"],
            {"segment": F.lit(1)},
        )
        skewed_df = skewed_df.withColumn(
            "segment", F.floor((F.col("segment") - 1) / segment_turns)
        )
        segmented_df = segmented_df.where(~is_skewed).unionByName(skewed_df)

    grouped_df = segmented_df.groupBy("conversation", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    bos_piece = _prompt_piece(F.when(F.col("segment") == 0, BEGIN).otherwise(""))
    pieces = F.array_prepend(F.flatten("turns.pieces"), bos_piece)
    formatted_df = grouped_df.select(
        "conversation.conv_id",
        "segment",
        F.array_join(pieces["text"], "").alias("formatted"),
        let(pieces, _loss_spans).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )
    n_text_tokens = _count_text_tokens(turns_df, vocabulary)
    return formatted_df.withColumn(
        "n_tokens",
        n_text_tokens + F.aggregate("attachments.tokens", F.lit(0).cast("long"), add),
    )


def unescape_control_tokens(text: str) -> str:
    return _ESCAPES.sub("", text) if "\\" in text else text


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a formatted segment."""
    for turn in formatted.split(TURN)[1:]:
        role, _, content = turn.removesuffix(END).partition(CONTENT)
        yield unescape_control_tokens(role), unescape_control_tokens(content)


def compute_round_trip_digests(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and loss-span text in `formatted`.

    Comparing them with the source verifies that formatting is lossless. Partial digests can't be merged, so a
    conversation's segments stream through a single task, which holds only a few in memory at a time.
    """

    def digest_conversation(conv_id: int | None, rows: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            formatted_chars += len(row["formatted"])
            for role, content in parse_turns(row["formatted"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in row["loss_spans"]:
                loss_text = unescape_control_tokens(
                    row["formatted"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "formatted")
            for row in batch.to_pylist()
        )
        digests = itertools.starmap(
            digest_conversation, itertools.groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in itertools.batched(digests, 10_000):
            yield pa.record_batch(list(zip(*digest_batch)), _DIGEST_SCHEMA)

    partitioned_df = segments_df.select(
        "conv_id", "segment", "formatted", "loss_spans"
    ).repartition("conv_id")
    return partitioned_df.sortWithinPartitions("conv_id", "segment").mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _prompt_piece(text: Column, include_in_loss: Column | bool = False) -> Column:
    return named_struct(text=text, loss=F.lit(include_in_loss))


def _normalise_parts(turns_df: DataFrame) -> Column:
    """Conform a turn's parts to the `PARTS_TYPE` schema, filling missing fields with null."""
    fields = ArrayType.fromDDL(PARTS_TYPE).elementType

    def build_part(**values: Column) -> Column:
        return named_struct(
            **{
                field.name: values.get(field.name, F.lit(None)).cast(field.dataType)
                for field in fields
            }
        )

    fallback_parts = F.array(build_part(type=F.lit("text"), text=text_or_empty()))
    parts_type = (
        turns_df.schema["parts"].dataType if "parts" in turns_df.columns else None
    )
    if not (
        isinstance(parts_type, ArrayType)
        and isinstance(parts_type.elementType, StructType)
    ):
        return fallback_parts
    parts = F.transform(
        "parts",
        lambda part: build_part(
            **{name: part[name] for name in parts_type.elementType.names}
        ),
    )
    return F.when(F.size("parts") > 0, parts).otherwise(fallback_parts)


def _render_turn(turns_df: DataFrame, expansion: TokenExpansionVisitor) -> Column:
    """Render a turn as a struct of its sort keys, followed by its prompt pieces and attachments."""
    is_trained_role = F.col("role").eqNullSafe(TRAINED_ROLE)

    def is_attachment(part: Column) -> Column:
        return part["type"].isin(*ATTACHMENT_TYPES).eqNullSafe(True)

    def render_part(part: Column, position: Column) -> Column:
        separator = _prompt_piece(F.when(position > 0, "\n").otherwise(""))
        return F.array(
            separator,
            _prompt_piece(
                PromptTextVisitor(position).visit(part),
                is_trained_role & ~is_attachment(part),
            ),
        )

    def build_attachment(part: Column, position: Column) -> Column:
        placeholder = PromptTextVisitor(position).visit(part)
        n_tokens = expansion.visit(part)
        entry = named_struct(
            turn=F.col("turn"),
            placeholder=placeholder,
            type=part["type"],
            uri=part["uri"],
            tokens=n_tokens,
        )
        return F.when(is_attachment(part), entry)

    header = _prompt_piece(
        F.concat(F.lit(TURN), escape_control_tokens(F.col("role")), F.lit(CONTENT))
    )
    return let(
        _normalise_parts(turns_df),
        lambda parts: named_struct(
            unnumbered=F.col("turn").isNull(),
            number=F.col("turn"),
            role=F.coalesce("role", F.lit("")),
            pieces=F.concat(
                F.array(header),
                F.flatten(F.transform(parts, render_part)),
                F.array(_prompt_piece(F.lit(END))),
            ),
            attachments=F.array_compact(F.transform(parts, build_attachment)),
        ),
    )


def _loss_spans(pieces: Column) -> Column:
    end_offsets = prefix_scan(
        F.transform(pieces, lambda piece: F.length(piece["text"])), add
    )
    spans = F.zip_with(
        pieces,
        end_offsets,
        lambda piece, end: F.when(
            piece["loss"], named_struct(start=end - F.length(piece["text"]), end=end)
        ),
    )
    return F.array_compact(spans)


def _count_text_tokens(turns_df: DataFrame, vocabulary: str | None) -> Column:
    """Count the tokens in `formatted`, excluding placeholders. Each control token counts as one."""
    vocab_broadcast = broadcast_vocabulary(turns_df.sparkSession, vocabulary)

    def count_tokens(segments: list[str], encoder: Encoder) -> pa.Array:
        texts = []
        segment_offsets = []
        control_counts = []
        for chunks in map(_CONTROLS.split, segments):
            segment_offsets.append(len(texts))
            control_counts.append(len(chunks) - 1)
            texts += [text for chunk in chunks for text in _PLACEHOLDERS.split(chunk)]
        token_counts = (
            pc.binary_length(encoder.encode(pa.array(texts))).to_numpy() // ID_BYTES
        )
        return pa.array(
            np.add.reduceat(token_counts, segment_offsets) + control_counts, pa.int64()
        )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(vocab_broadcast.value)
        for batch in slice_batches(
            (pa.record_batch({"formatted": segments}) for segments in batches),
            "formatted",
        ):
            yield count_tokens(batch["formatted"].to_pylist(), encoder)

    return count_tokens_udf("formatted")
