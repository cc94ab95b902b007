"""Tests for the jobs that repair results, refresh features, index fixtures and promote models."""

from datetime import timedelta

import pytest

from goalcast.operators.vocabulary import UnseenDivisionError
from goalcast.plans import promote
from goalcast.plans.encode import index_fixtures
from goalcast.plans.results import clean_results, repair_results
from goalcast.queries import training
from goalcast.sources import versions
from tests.odd_rows import NOON, result, update
from tests.support import data_dir, write_rows
from tests.test_training import assert_beats_baseline


def test_repair_normalizes_names_deduplicates_and_quarantines_rejected_rows(
    spark, tmp_path
):
    rows = [
        result(1, 1, "alpha ", "Beta", 2, 0, received_at=NOON + timedelta(hours=1)),
        result(2, 1, "Alpha", "Beta", 1, 0),
        result(3, 1, "Beta", "Alpha", 0, 0),
        result(4, 2, "Alpha", "ALPHA", 1, 1),
        result(5, 3, " ", "Beta", 1, 1),
    ]
    output_path = str(tmp_path / "repaired")
    repaired_df = repair_results(
        spark,
        write_rows(tmp_path / "raw.parquet", "match_results", rows * 2),
        output_path,
    )
    actual_df = repaired_df.select("match_id", "home_team", "respelled", "entry_count")
    assert sorted(actual_df.collect()) == [(1, "Alpha", True, 2), (3, "Beta", False, 1)]
    version_dir = versions.get_latest(spark, output_path).folder
    reasons_df = spark.read.parquet(f"{version_dir}/quarantine").select(
        "match_id", "reason"
    )
    assert dict(reasons_df.collect()) == {
        2: "superseded",
        4: "bad_teams",
        5: "bad_teams",
    }
    cleaned_df = clean_results(
        spark, f"{version_dir}/results.parquet", str(tmp_path / "cleaned")
    )
    assert [row.status for row in cleaned_df.collect()] == ["played"] * 2


def test_unseen_division_fails_batch_before_writing_output(spark, tmp_path):
    rows = [
        result(n, 1, "A", "B", division=division)
        for n, division in enumerate(["VR3", "vr3", "VR3 "])
    ]
    fixtures_path = write_rows(tmp_path / "all.parquet", "upcoming_fixtures", rows)
    model_dir = data_dir("sf0.001")
    with pytest.raises(UnseenDivisionError, match="'VR3 '"):
        index_fixtures(spark, fixtures_path, model_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    valid_fixtures_path = write_rows(
        tmp_path / "seen.parquet", "upcoming_fixtures", rows[:1]
    )
    assert (
        index_fixtures(
            spark, valid_fixtures_path, model_dir, str(tmp_path / "out")
        ).count()
        == 1
    )


def test_challenger_beats_baseline_and_is_promoted_only_if_better_than_stored_model(
    spark,
):
    rows = training.promote_model(spark, data_dir("sf0.01")).toPandas()
    assert_beats_baseline(rows.new_rmse, rows.baseline_rmse)
    assert list(rows.replaced) == [(rows.new_rmse < rows.stored_rmse).all()] * 2
    assert list(rows.live_rmse) == pytest.approx(
        list(rows.new_rmse.where(rows.replaced, rows.stored_rmse))
    )
