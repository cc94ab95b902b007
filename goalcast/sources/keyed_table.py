"""A Parquet table supporting upserts and deletes whose cost scales with the change set, not the table size."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalcast.session import is_local
from goalcast.sources import folders, versions
from goalcast.sources.tables import create_small_df

BUCKETS_SETTING = "spark.goalcast.tableBuckets"
LOCAL_BUCKETS = 8
CLUSTER_BUCKETS = 1_024

_SNAPSHOT = "snapshot"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed on `bucket_by` (a subset of `keys`; all by default).

    Each bucket consists of a snapshot and the deltas from later merges. A merge writes only changed rows, a lookup
    reads only the buckets of its keys, and a bucket that reaches `max_merges` deltas is independently compacted into
    a new snapshot. Each version's manifest lists every bucket's folders. The bucket count is read from
    `BUCKETS_SETTING` when the table is created and is fixed from then on.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    max_merges: int = 16

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return bool(versions.list_published(self.spark, self.location))

    def has_merged(self, tag: str) -> bool:
        return versions.has_tag(self.spark, self.location, tag)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version, pruned to the buckets of `near`'s rows if given. Later merges don't affect it."""
        manifest = self._manifest()
        buckets = [
            bucket for bucket, layers in enumerate(manifest) if any(layers.values())
        ]
        if near is not None and buckets:
            buckets = [
                bucket
                for (bucket,) in near.select(self._bucket(len(manifest)))
                .distinct()
                .collect()
            ]
        return self._read(manifest, buckets)

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID."""
        return self._bucket(len(self._manifest()))

    def bucket_count(self) -> int:
        return len(self._manifest())

    def replace(self, df: DataFrame, prepartitioned: bool = False) -> None:
        """Overwrite the table with `df` (one row per key). Skip the shuffle if it is `prepartitioned` by bucket."""
        self._snapshot(df, range(len(self._manifest())), prepartitioned)

    def merge(
        self, changes: DataFrame, tag: str = "merge", report: DataFrame | None = None
    ) -> None:
        """Upsert `changes` (one row per key). A row whose optional `deleted` column is true deletes its key.

        If given, `report` is published atomically with the merge, as the `report` table in the version's folder.
        """
        deleted = F.col("deleted") if "deleted" in changes.columns else F.lit(False)
        with self._next_version(tag) as (version, manifest):
            delta = changes.select(
                *self.columns, deleted.alias("deleted"), F.lit(version).alias("layer")
            )
            for bucket in self._write(delta, version, len(manifest)):
                manifest[bucket]["merges"].append(version)
            if report is not None:
                report.write.parquet(f"{self.location}/{version}/report")
        if to_compact := [
            bucket
            for bucket, layers in enumerate(manifest)
            if len(layers["merges"]) >= self.max_merges
        ]:
            self._snapshot(self._read(manifest, to_compact), to_compact)

    def _snapshot(
        self, df: DataFrame, buckets: Iterable[int], prepartitioned: bool = False
    ) -> None:
        with self._next_version(_SNAPSHOT) as (version, manifest):
            written_buckets = self._write(
                df.select(*self.columns), version, len(manifest), prepartitioned
            )
            for bucket in buckets:
                manifest[bucket] = {
                    _SNAPSHOT: [version] if bucket in written_buckets else [],
                    "merges": [],
                }

    @contextmanager
    def _next_version(self, tag: str) -> Iterator[tuple[str, list[dict]]]:
        """Yield a new version's name and a manifest to update, then publish the version with that manifest."""
        manifest = self._manifest()
        with versions.publishing(self.spark, self.location, tag) as folder:
            yield folder.rpartition("/")[2], manifest
            folders.write_json(self.spark, f"{folder}/{_MANIFEST}", manifest)

    def _manifest(self) -> list[dict]:
        if published := versions.list_published(self.spark, self.location):
            return folders.read_json(self.spark, f"{published[-1].folder}/{_MANIFEST}")
        default = (
            LOCAL_BUCKETS if is_local(self.spark.sparkContext) else CLUSTER_BUCKETS
        )
        return [
            {_SNAPSHOT: [], "merges": []}
            for _ in range(int(self.spark.conf.get(BUCKETS_SETTING, str(default))))
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*(self.bucket_by or self.keys)), F.lit(num_buckets)
        ).alias("bucket")

    def _write(
        self,
        df: DataFrame,
        version: str,
        num_buckets: int,
        prepartitioned: bool = False,
    ) -> set[int]:
        """Write `df` to a version, partitioned by bucket, and return the IDs of the buckets that received rows."""
        path = f"{self.location}/{version}/rows"
        df = df.select("*", self._bucket(num_buckets))
        (df if prepartitioned else df.hint("rebalance", "bucket")).write.partitionBy(
            "bucket"
        ).parquet(path)
        partition_dirs = [
            entry
            for entry in folders.list_folder(self.spark, path)
            if entry.startswith("bucket=")
        ]
        return {int(entry.removeprefix("bucket=")) for entry in partition_dirs}

    def _read(self, manifest: list[dict], buckets: list[int]) -> DataFrame:
        snapshot_paths, delta_paths = (
            [
                f"{self.location}/{version}/rows/bucket={bucket}"
                for bucket in buckets
                for version in manifest[bucket][kind]
            ]
            for kind in (_SNAPSHOT, "merges")
        )
        snapshot = create_small_df(self.spark, [], self.schema)
        if snapshot_paths:
            snapshot = self.spark.read.schema(self.schema).parquet(*snapshot_paths)
        if not delta_paths:
            return snapshot
        changes = self.spark.read.schema(
            f"{self.schema}, deleted boolean, layer string"
        ).parquet(*delta_paths)
        if any(len(manifest[bucket]["merges"]) > 1 for bucket in buckets):
            latest_change = F.max_by(F.struct(*self.columns, "deleted"), "layer")
            changes = (
                changes.groupBy(*self.keys)
                .agg(latest_change.alias("last"))
                .select("last.*")
            )
        unchanged = snapshot.join(
            changes,
            [snapshot[key].eqNullSafe(changes[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged.union(changes.filter(~F.col("deleted")).select(*self.columns))
