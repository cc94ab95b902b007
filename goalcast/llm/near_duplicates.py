"""Near-duplicate detection using MinHash LSH with tensored banding.

Documents with identical shingle sets are collapsed into one *node*. Nodes with the same LSH table key, a pair of
half keys (see `minhash.MinHashConfig`), share a *bucket*. Candidate pairs within a bucket are verified against the
full shingle sets.

Buckets are never expanded into all pairs at once. Members are compared with the rest of their bucket in rounds:
first the most central member (the hub), which resolves a cluster of near-identical documents of any size, then
progressively larger batches. Pairs are skipped if they are already connected or if their set sizes or parity bitmaps
rule out a match. Large buckets that remain unresolved, such as unrelated texts sharing a passage, are re-bucketed by
their members' rarest shingles (prefix filtering). None of these optimizations introduces false negatives.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalcast.llm.batches import configure_python_workers, slice_batches
from goalcast.llm.corpus import to_keyed_rows, document_key, text_or_empty
from goalcast.llm.minhash import PARITY_WORDS, MinHashConfig, compute_parity_bitmap
from goalcast.operators.components import connected_components
from goalcast.operators.sizing import (
    broadcast_if_small,
    resize_partitions,
    resize_and_materialize,
)
from goalcast.sources.scratch import materialize

LARGE_BUCKET_THRESHOLD = 64

_ROUND_GROWTH_FACTOR = 16
_MEMBER_COLUMNS = ["bucket", "turn", "node", "n_shingles", "reach", "parity"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the group's smallest doc_id) and kept for each row of `docs`.

    Buckets larger than `large_bucket_threshold` use prefix filtering; this tunes performance, not what counts as a
    match. Null texts and texts with no words never match. Duplicate rows are each reported. Null doc_ids sort last,
    so component_id is null only if every doc_id in the group is null. Other columns are ignored.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("leader.doc_id")
    return _assign_representatives(docs, similarity, large_bucket_threshold).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Keep one row with the smallest doc_id from each group found by `find_near_duplicate_groups`.

    Rows are returned unchanged. Texts with no words are always kept.
    """
    duplicate_keys = materialize(
        _assign_representatives(docs, similarity, large_bucket_threshold)
        .filter("n_shingles > 0")
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("count > 1 or not leads")
        .drop("count")
    )
    key_count, repeated_representative_count = duplicate_keys.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    rows = to_keyed_rows(docs).join(
        broadcast_if_small(duplicate_keys, key_count), "key", "left"
    )
    deduplicated = rows.filter(F.col("leads").isNull())
    if repeated_representative_count:
        deduplicated = deduplicated.union(rows.filter("leads").dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _assign_representatives(
    docs: DataFrame, similarity: MinHashConfig, large_bucket_threshold: int
) -> DataFrame:
    """Return each document's `key` and `n_shingles`, with the smallest key in its group as `leader`."""
    configure_python_workers(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    fields = (
        "n_shingles long, set_hash binary, half_keys array<long>, parity array<long>"
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {fields}"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
    )
    doc_count = sketches.count()
    sets = sketches.filter("n_shingles > 0").groupBy("set_hash")
    sets = sets.agg(
        _min_document_key().alias("key"),
        *[F.first(c).alias(c) for c in ("n_shingles", "half_keys", "parity")],
    )
    nodes = resize_and_materialize(
        sets.withColumn("node", F.monotonically_increasing_id()), doc_count
    )

    members = resize_and_materialize(_build_lsh_buckets(nodes, similarity), doc_count)
    candidates = nodes.join(
        broadcast_if_small(members.select("node"), members.count()), "node", "left_semi"
    )
    candidates = materialize(candidates.select("key", "node"))
    candidate_count = candidates.count()
    texts = (
        texts.join(broadcast_if_small(candidates, candidate_count), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = _resolve_components(
        members, materialize(texts), candidate_count, similarity, large_bucket_threshold
    )

    labelled = _with_component_labels(candidates, components, candidate_count)
    representatives = labelled.groupBy("component").agg(
        _min_document_key().alias("leader")
    )
    assignments = labelled.join(
        broadcast_if_small(representatives, candidate_count), "component"
    ).select("node", "leader")
    set_representatives = nodes.join(
        broadcast_if_small(assignments, candidate_count), "node", "left"
    )
    set_representatives = set_representatives.select(
        "set_hash", F.coalesce("leader", "key").alias("leader")
    )
    rows = sketches.join(set_representatives, "set_hash", "left")
    return rows.select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def _min_document_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = [
            similarity.shingle_hashes(text) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_hash": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "half_keys": [similarity.sketch(hashes) for hashes in shingle_sets],
                "parity": [compute_parity_bitmap(hashes) for hashes in shingle_sets],
            }
        )


def _build_lsh_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the members and `size` of each multi-member bucket, deduplicating buckets with identical members.

    Table keys can only collide if both halves do, so keys are built from shared half keys only. Most documents
    have none, and produce one row per half key instead of one per table.
    """
    half_keys = nodes.select("node", F.explode("half_keys").alias("half"))
    shared_halves = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    per_node = half_keys.join(
        broadcast_if_small(shared_halves, shared_halves.count()), "half"
    ).groupBy("node")
    per_node = per_node.agg(
        F.collect_list("half").alias("halves"), F.sum("count").alias("centrality")
    )
    table_keys = (
        materialize(per_node.filter(F.size("halves") > 1))
        .withColumn("low", F.explode("halves"))
        .withColumn("high", F.explode("halves"))
        .filter("low < high")
        .select(F.xxhash64("low", "high").alias("bucket"), "node", "centrality")
    )
    buckets = table_keys.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.max_by("node", "centrality").alias("hub"),
    )
    buckets = materialize(
        buckets.filter("size > 1").dropDuplicates(["membership", "size"])
    )
    return (
        table_keys.join(broadcast_if_small(buckets, buckets.count()), "bucket")
        .join(nodes.select("node", "n_shingles", "parity"), "node")
        .withColumn(
            "turn",
            F.when(F.col("node") == F.col("hub"), 0).otherwise(_hashed_round_number()),
        )
        .withColumn("reach", F.floor(100 * F.col("n_shingles") / similarity.percent))
        .select(*_MEMBER_COLUMNS, "size")
    )


def _hashed_round_number() -> Column:
    return 1 + F.pmod(F.xxhash64("node"), F.col("size"))


def _build_prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Re-bucket members using prefix filtering, so that every matching pair shares at least one bucket.

    With shingles ordered by ascending frequency, the overlap of two sets is at most the number of shingles remaining
    in either from their first common shingle (`left`). This bounds `reach`, the size of the largest set a member can
    match through a given shingle, so only a set's rarest shingles can generate candidates.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            similarity.shingle_hashes(text.as_py()).view(np.int64) for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    nodes = materialize(
        members.select("node", "n_shingles", "parity").dropDuplicates(["node"])
    )
    node_texts = texts.join(
        broadcast_if_small(nodes.drop("parity"), nodes.count()), "node"
    )
    shingles = materialize(
        node_texts.select(
            "node", "n_shingles", F.explode(hash_shingles("text")).alias("bucket")
        )
    )
    frequencies = shingles.groupBy("bucket").agg(
        F.count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    )
    remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("bucket")))
        .cast("long")
    )
    prefixes = materialize(
        shingles.join(materialize(frequencies.filter("holders > 1")), "bucket")
        .withColumn("left", remaining)
        .filter(100 * F.col("left") >= similarity.percent * F.col("n_shingles"))
        .withColumn(
            "reach",
            F.floor(100 * F.col("left") / similarity.percent)
            + F.col("left")
            - F.col("n_shingles"),
        )
        .filter("reach >= smallest")
    )
    bucket_sizes = (
        prefixes.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    bucketed = prefixes.join(
        broadcast_if_small(bucket_sizes, prefixes.count()), "bucket"
    )
    return (
        bucketed.join(nodes.drop("n_shingles"), "node")
        .withColumn("turn", _hashed_round_number())
        .select(*_MEMBER_COLUMNS, "size")
    )


def _resolve_components(
    members: DataFrame,
    texts: DataFrame,
    node_count: int,
    similarity: MinHashConfig,
    large_bucket_threshold: int,
) -> DataFrame:
    """Return the connected components (see `connected_components`) of all matching pairs within buckets."""
    hub_pairs = _generate_candidate_pairs(
        members, members.filter("turn = 0"), "node", similarity
    )
    components = connected_components(
        _verify_pairs(hub_pairs, texts, node_count, similarity)
    )
    members = _get_unresolved_members(
        members.filter("turn > 0"), components, node_count
    )
    is_large_bucket = F.col("size") > large_bucket_threshold
    if not members.filter(is_large_bucket).isEmpty():
        rebucketed = _build_prefix_filter_buckets(
            members.filter(is_large_bucket), texts, similarity
        )
        small_buckets = members.filter(~is_large_bucket).select(*rebucketed.columns)
        members = _get_unresolved_members(
            resize_and_materialize(rebucketed.union(small_buckets), node_count),
            components,
            node_count,
        )
    round_cutoff = large_bucket_threshold
    while not members.isEmpty():
        outside_main = F.col("component") != F.col("main")
        pivots = members.filter(F.col("turn") <= round_cutoff)
        pairs = _generate_candidate_pairs(
            members.filter(outside_main), pivots, "component", similarity
        ).union(
            _generate_candidate_pairs(
                members.filter(~outside_main),
                pivots.filter(outside_main),
                "component",
                similarity,
            )
        )
        edges = _verify_pairs(pairs, texts, node_count, similarity)
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        members = members.filter(F.col("turn") > round_cutoff)
        if not members.isEmpty():
            members = _get_unresolved_members(members, components, node_count)
        round_cutoff *= _ROUND_GROWTH_FACTOR
    return components


def _with_component_labels(
    df: DataFrame, components: DataFrame, node_count: int
) -> DataFrame:
    joined = df.join(broadcast_if_small(components, node_count), "node", "left")
    return joined.withColumn("component", F.coalesce("other", "node")).drop("other")


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, node_count: int
) -> DataFrame:
    """Return the members of buckets that still span multiple components, with the largest component as `main`."""
    labelled = _with_component_labels(
        members.select(*_MEMBER_COLUMNS, "size"), components, node_count
    )
    unresolved = (
        resize_partitions(labelled.groupBy("bucket", "component").count(), node_count)
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("main"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return resize_and_materialize(
        labelled.join(
            resize_and_materialize(unresolved.drop("components"), node_count), "bucket"
        ),
        node_count,
    )


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, group_col: str, similarity: MinHashConfig
) -> DataFrame:
    """Return (node, other) pairs of members and pivots that share a bucket and differ in `group_col`.

    Pairs whose set sizes or parity bitmaps rule out a match are pruned.
    """

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        bitmap = [
            F.col("parity")[word].alias(f"parity{word}") for word in range(PARITY_WORDS)
        ]
        group = F.col(group_col).alias("group")
        return df.select("bucket", "node", "n_shingles", "reach", group, *bitmap).alias(
            alias
        )

    hamming_distance = sum(
        F.expr(f"bit_count(a.parity{word} ^ b.parity{word})")
        for word in range(PARITY_WORDS)
    )
    max_scaled_distance = (100 - similarity.percent) * F.expr(
        "a.n_shingles + b.n_shingles"
    )
    return (
        prepare_join_side(members, "a")
        .join(prepare_join_side(pivots, "b"), "bucket")
        .filter(
            "a.group != b.group and a.n_shingles <= b.reach and b.n_shingles <= a.reach"
        )
        .filter((100 + similarity.percent) * hamming_distance <= max_scaled_distance)
        .select(
            F.least("a.node", "b.node").alias("node"),
            F.greatest("a.node", "b.node").alias("other"),
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, node_count: int, similarity: MinHashConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(left_texts, right_texts)
        )
        return pa.array([similarity.linked(*pair) for pair in set_pairs], pa.bool_())

    endpoints = resize_and_materialize(pairs.distinct(), node_count).withColumn(
        "end", F.explode(F.array("node", "other"))
    )
    # Group texts by pair rather than by node to avoid skew: a hub's pairs are spread across all tasks.
    pair_texts = (
        texts.toDF("end", "text")
        .join(broadcast_if_small(endpoints, endpoints.count()), "end")
        .groupBy("node", "other")
    )
    pair_texts = pair_texts.agg(F.collect_list("text").alias("texts"))
    return materialize(
        pair_texts.filter(is_similar(F.col("texts")[0], F.col("texts")[1])).select(
            "node", "other"
        )
    )
