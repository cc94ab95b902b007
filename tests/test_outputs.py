"""Tests for versioned outputs, keyed tables and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from goalcast.sources import scratch, versions
from goalcast.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from goalcast.sources.tables import create_small_df


def test_publishes_only_completed_runs_and_preserves_existing_files(spark, tmp_path):
    location = str(tmp_path)
    (tmp_path / "notes.txt").write_text("someone else's file")
    with pytest.raises(FileNotFoundError):
        versions.get_latest(spark, location)
    with versions.publishing(spark, location) as first_dir:
        assert versions.list_published(spark, location) == []
    with pytest.raises(InterruptedError), versions.publishing(
        spark, location, "batch1"
    ) as interrupted_dir:
        raise InterruptedError
    assert versions.get_latest(
        spark, location
    ).folder == first_dir and not versions.has_tag(spark, location, "batch1")
    with versions.publishing(spark, location, "batch1") as retry_dir:
        assert retry_dir != interrupted_dir
    assert versions.get_latest(spark, location) == (3, "batch1", retry_dir)
    assert Path(first_dir).is_dir() and (tmp_path / "notes.txt").exists()


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, season int, value int", ("key",), max_merges=3
    )
    assert not table.exists() and table.read().isEmpty()
    rng, expected = random.Random(6), {}
    for batch_id in range(5):
        keys = rng.sample([None, *range(7)], 5)
        changes = [
            (key, rng.choice([1, 2, None]), batch_id, rng.random() < 0.3)
            for key in keys
        ]
        table.merge(
            create_small_df(spark, changes, f"{table.schema}, deleted boolean"),
            f"batch{batch_id}",
        )
        expected |= {
            key: None if deleted else (key, season, value)
            for key, season, value, deleted in changes
        }
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
            filter(None, expected.values()), key=repr
        )
    assert "snapshot" in [
        version.tag for version in versions.list_published(spark, str(tmp_path))
    ]
    assert table.has_merged("batch0") and not table.has_merged("batch5")


def test_small_merge_reads_and_writes_only_affected_bucket(spark, configure, tmp_path):
    def get_buckets(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value bigint", ("key",), max_merges=2
    )
    table.replace(spark.range(200).selectExpr("id AS key", "id AS value"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    configure({BUCKETS_SETTING: 3})
    for value in (-1, -2, -3):
        change_df = create_small_df(spark, [(7, value)], table.schema)
        table.merge(change_df)
    (affected_bucket,) = get_buckets(set(tmp_path.rglob("*.parquet")) - initial_files)
    assert (
        get_buckets(table.read(near=change_df).inputFiles()) == {affected_bucket}
        and len(get_buckets(initial_files)) == 8
    )
    assert dict(table.read().collect()) == {
        key: -3 if key == 7 else key for key in range(200)
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
