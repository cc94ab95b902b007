"""Tests for the repair job's scan volume and edge-case handling."""

from urllib.parse import urlsplit

import pyarrow.dataset as ds

from goalcast.plans.results import repair_results
from goalcast.sources import versions
from tests.odd_rows import result, make_round_robin_matches
from tests.support import create_arrow_table, write_rows


def run_repair(spark, tmp_path, rows: list[dict]) -> tuple[list, list]:
    """Run the repair job and return the repaired and quarantined rows."""
    output_dir = str(tmp_path / "repaired")
    repaired_df = repair_results(
        spark, write_rows(tmp_path / "raw.parquet", "match_results", rows), output_dir
    )
    quarantine_df = spark.read.parquet(
        f"{versions.get_latest(spark, output_dir).folder}/quarantine"
    )
    assert quarantine_df.columns == [
        *create_arrow_table("match_results", []).column_names,
        "respelled",
        "reason",
    ]
    selected_df = repaired_df.select(
        "match_id", "home_team", "respelled", "entry_count"
    )
    return selected_df.orderBy("match_id", "home_team").collect(), sorted(
        quarantine_df.select("match_id", "reason").collect()
    )


def test_clean_results_are_not_copied_to_intermediate_tables(spark, scanned, tmp_path):
    rows = make_round_robin_matches(10)
    duplicate = rows[0] | {
        "match_id": len(rows),
        "home_team": rows[0]["home_team"].lower(),
    }
    repaired, quarantined = run_repair(spark, tmp_path, [*rows, rows[1], duplicate])
    assert len(repaired) == len(rows) and quarantined == [(0, "superseded")]
    large_scans = [
        source
        for source in scanned
        if ds.dataset(urlsplit(source).path).count_rows() >= len(rows)
    ]
    assert [source.rpartition("/")[2] for source in large_scans] == [
        *["raw.parquet"] * 4,
        "results.parquet",
    ]


def test_handles_null_keys_duplicate_ids_and_spelling_variants(spark, tmp_path):
    # The misspelt names and the invalid date are synthetic test data.
    rows = [
        result(1, 1, "ΑΡΗΣ Β", "Beta", 1, 0),
        result(2, 2, "ΑΡΗΣ Β", "Beta", 1, 0),
        *[result(3, 1, "\tαρης  β\r\n", "Beta", 2, 0)] * 5,
        result(4, 3, "αρης β", "Beta", 1, 0) | {"match_id": None},
        result(5, 4, "Gamma", "BETA", 1, 0),
        result(5, 5, "Delta", "beta", 1, 0),
        result(6, 6, "Beta ", "Gamma", 1, 0),
        result(6, 6, " Beta", "Gamma", 1, 0),
        result(7, 1, "Beta", "Gamma", 1, 0, division=None),
        result(8, 1, "beta", "Gamma", 1, 0, division=None),
        result(9, 1, "Beta", "Gamma", 1, 0, division=None, received_at=None),
        result(10, 1, None, "Beta", 1, 0),
        result(11, 1, "", "Beta", 1, 0),
        result(12, 2, "ΑΡΗΣ Β", "Beta", None, 0),
        *[result(13, 1, "Gamma", "Beta", 1, 0, match_date="31/02/20")] * 2,
        result(14, 2, "ΑΡΗΣΒ", "Beta", 1, 0),
    ]
    repaired, quarantined = run_repair(spark, tmp_path, rows)
    assert repaired == [
        (None, "ΑΡΗΣ Β", True, 1),
        (2, "ΑΡΗΣ Β", False, 1),
        (3, "ΑΡΗΣ Β", True, 2),
        (5, "Delta", True, 1),
        (5, "Gamma", True, 1),
        (6, "Beta", True, 1),
        (7, "Beta", False, 2),
        (8, "beta", False, 1),
        (14, "ΑΡΗΣΒ", False, 1),
    ]
    assert quarantined == [
        (1, "superseded"),
        (9, "superseded"),
        (10, "bad_teams"),
        (11, "bad_teams"),
        (12, "bad_goals"),
        (13, "bad_date"),
    ]


def test_empty_input_produces_empty_tables(spark, tmp_path):
    assert run_repair(spark, tmp_path, []) == ([], [])
