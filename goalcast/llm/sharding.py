"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Documents are initially assigned round-robin. In each round, a linked document requests a move to the shard with most
of its neighbours. Requests are counted per pair of shards and converted to quotas that respect shard capacities, and
moves with the highest gain take priority. Unlinked documents then fill the remaining capacity.
"""

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalcast.llm.corpus import to_keyed_rows, document_key, unpack_rows, text_or_empty
from goalcast.llm.expressions import nested_literal
from goalcast.operators.ordering import with_running_totals
from goalcast.operators.sizing import (
    broadcast_if_small,
    resize_partitions,
    resize_and_materialize,
)
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import write_table

MAX_ROUNDS = 12
MAX_SHARDS = 1_024

Route = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Return doc_id, key, text_bytes, text_crc32, shard and slot (contiguous from 0 per shard) for each input row.

    Shard row counts differ by at most one. Identical texts are always linked; `links` (doc_id, other_id) may add
    more edges, such as hyperlinks. A group too large for one shard fills it and overflows into the others. Within a
    shard, linked documents come first. The result doesn't depend on how the input is partitioned.

    Null text has zero bytes and matches no other text. Duplicate rows each get a slot, and null ids pass through.
    Links with a null or unknown id are dropped, and a link to a duplicate id resolves to one of its rows. Other
    columns are ignored.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be from 1 to {MAX_SHARDS} shards")
    metadata = materialize(
        docs.select(
            "doc_id",
            document_key(),
            F.octet_length(text_or_empty()).cast("long").alias("text_bytes"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.unhex(F.md5("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    row_count = metadata.count()
    capacities = [
        len(range(shard, row_count, num_shards)) for shard in range(num_shards)
    ]
    nodes = resize_and_materialize(
        _with_row_index(metadata, [], [F.xxhash64("key"), "key", "row_no"], "node"),
        row_count,
    )
    labels, loads = _propagate_labels(
        resize_and_materialize(_build_edges(nodes, links), row_count),
        capacities,
        max_rounds,
    )

    is_unlinked = F.col("label") < 0
    labelled = nodes.join(
        broadcast_if_small(labels, loads.total()), "node", "left"
    ).fillna({"label": -1})
    free_slots = [capacity - loads[shard] for shard, capacity in enumerate(capacities)]
    free_slot_ends = nested_literal(
        list(itertools.accumulate(free_slots)), "array<long>"
    )
    row_index = F.col("place")
    unlinked_slot = (
        row_index
        - free_slot_ends[F.col("shard")]
        + nested_literal(capacities, "array<long>")[F.col("shard")]
    )
    return (
        _with_row_index(labelled.drop("digest", "row_no"), ["label"], ["node"], "place")
        .withColumn(
            "shard", F.size(F.filter(free_slot_ends, lambda end: end <= row_index))
        )
        .select(
            "doc_id",
            "key",
            "text_bytes",
            "text_crc32",
            F.when(is_unlinked, F.col("shard"))
            .otherwise(F.col("label"))
            .alias("shard"),
            F.when(is_unlinked, unlinked_slot).otherwise(row_index).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> DataFrame:
    """Write the documents as Parquet, partitioned by shard and sorted by slot.

    Rows with the same id and text are written as copies of one of them.
    """
    joined = (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(assignment.select("key", "shard", "slot"), "key")
    )
    sharded_docs = materialize(
        unpack_rows(joined, shard=F.col("shard"), slot=F.col("slot"))
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_docs, path, ["shard"])


def compute_move_quotas(
    move_requests: Mapping[Route, int], rooms: Sequence[int]
) -> dict[Route, int]:
    """Return the move quota per (source, target): all pairwise swaps, plus what fits the free capacity in `rooms`."""
    rooms, quotas = list(rooms), {}
    for (source, target), requested in sorted(move_requests.items()):
        swaps = min(requested, move_requests.get((target, source), 0))
        one_way_moves = min(requested - swaps, rooms[target])
        rooms[target] -= one_way_moves
        if swaps + one_way_moves:
            quotas[source, target] = swaps + one_way_moves
    return quotas


def _with_row_index(
    df: DataFrame, partition_by: list[str], order_by: list, index_col: str
) -> DataFrame:
    return with_running_totals(
        df, partition_by, order_by, {index_col: F.lit(1)}
    ).withColumn(index_col, F.col(index_col) - 1)


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build a symmetric edge list. Identical texts form a star, so the edge count is linear in the group size."""
    hubs = nodes.groupBy("digest").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("copies")
    )
    edges = nodes.join(materialize(hubs.filter("copies > 1")), "digest").select(
        "node", "neighbour"
    )
    if links is not None:
        node_lookup = materialize(
            nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
        )
        explicit_links = links.select("doc_id", "other_id").join(node_lookup, "doc_id")
        edges = edges.union(
            explicit_links.join(
                node_lookup.toDF("other_id", "neighbour"), "other_id"
            ).select("node", "neighbour")
        )
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return (
        edges.filter("node != neighbour")
        .select(F.inline(F.array(F.struct("node", "neighbour"), reverse_edge)))
        .distinct()
    )


def _propagate_labels(
    edges: DataFrame, capacities: Sequence[int], max_rounds: int
) -> tuple[DataFrame, Counter]:
    """Return the linked nodes' (node, label) and per-shard counts from the round with the smallest edge cut."""
    edge_count = edges.count()
    labels = (
        edges.select("node")
        .distinct()
        .withColumn("label", (F.col("node") % len(capacities)).cast("int"))
    )
    best_result = None
    best_cut_size = edge_count + 1
    idle_rounds = 0
    for round_no in itertools.count():
        proposals = resize_and_materialize(
            _propose_moves(
                edges, broadcast_if_small(labels, edge_count), edge_count, round_no
            ),
            edge_count,
        )
        loads, move_requests, cut_size = Counter(), {}, 0
        route_stats = resize_partitions(
            proposals.groupBy("label", "target").agg(F.count("*"), F.sum("cut")),
            edge_count,
        )
        for label, target, node_count, cut_edges in route_stats.collect():
            loads[label] += node_count
            cut_size += cut_edges
            if target is not None:
                move_requests[label, target] = node_count
        if cut_size < best_cut_size:
            best_result = (proposals.select("node", "label"), loads)
            best_cut_size = cut_size
        quotas = compute_move_quotas(
            move_requests,
            [capacity - loads[shard] for shard, capacity in enumerate(capacities)],
        )
        idle_rounds = 0 if quotas else idle_rounds + 1
        if cut_size == 0 or idle_rounds == 2 or round_no == max_rounds:
            return best_result
        labels = _apply_moves(proposals, move_requests, quotas, edge_count)


def _propose_moves(
    edges: DataFrame, labels: DataFrame, edge_count: int, round_no: int
) -> DataFrame:
    """Return each node's label and cut edge count, plus the `target` shard and `gain` of a move that reduces the cut.

    Rounds alternate between following lower-numbered and higher-numbered neighbours, so that two linked nodes
    don't just swap shards.
    """
    is_followed = (F.col("neighbour") < F.col("node")) == (round_no % 2 == 0)
    neighbour_counts = edges.join(
        labels.toDF("neighbour", "there"), "neighbour"
    ).groupBy("node", "there")
    neighbour_counts = resize_partitions(
        neighbour_counts.agg(
            F.count("*").alias("links"), F.bool_or(is_followed).alias("followed")
        ),
        edge_count,
    )
    tie_break = F.pmod(F.xxhash64("there", F.lit(round_no)), F.lit(1 << 20)) / (1 << 20)
    score = F.when(F.col("followed"), F.col("links") + tie_break)
    internal_degree = F.sum(
        F.when(F.col("there") == F.col("label"), F.col("links")).otherwise(0)
    )
    return (
        neighbour_counts.join(labels, "node")
        .groupBy("node", "label")
        .agg(
            F.max_by("there", score).alias("target"),
            (F.floor(F.max(score)) - internal_degree).alias("gain"),
            (F.sum("links") - internal_degree).alias("cut"),
        )
        .withColumn("target", F.when(F.col("gain") > 0, F.col("target")))
    )


def _apply_moves(
    proposals: DataFrame,
    move_requests: Mapping[Route, int],
    quotas: Mapping[Route, int],
    edge_count: int,
) -> DataFrame:
    """Return the labels after applying moves within quota. Rank candidates only if some route is partially granted."""
    quota_map = nested_literal(
        {f"{source}>{target}": n for (source, target), n in quotas.items()},
        "map<string, long>",
    )
    quota_lookup = proposals.sparkSession.range(1).select(
        F.explode(quota_map).alias("route", "quota")
    )
    routed = proposals.withColumn("route", F.concat("label", F.lit(">"), "target"))
    routed = routed.join(F.broadcast(quota_lookup), "route", "left")
    unchanged = routed.filter(F.col("quota").isNull())
    candidates = routed.filter(F.col("quota").isNotNull())
    if any(quota < move_requests[route] for route, quota in quotas.items()):
        candidates = _with_row_index(
            candidates, ["route"], [-F.col("gain"), "node"], "rank"
        )
        candidates = candidates.withColumn(
            "target", F.when(F.col("rank") < F.col("quota"), F.col("target"))
        )
    updated_labels = unchanged.select("node", "label").union(
        candidates.select("node", F.coalesce("target", "label"))
    )
    return resize_and_materialize(updated_labels, edge_count)
