"""Tests that the repair job shuffles full rows only for records that may need repair."""

from goalcast.plans.results import repair_results
from tests.odd_rows import make_round_robin_matches
from tests.support import write_rows


def test_clean_results_shuffle_few_bytes_per_match(spark, shuffled, tmp_path):
    rows = make_round_robin_matches(10)
    duplicate = rows[0] | {
        "match_id": len(rows),
        "home_team": rows[0]["home_team"].lower(),
    }
    results_path = write_rows(
        tmp_path / "raw.parquet", "match_results", [*rows, rows[1], duplicate]
    )
    repaired = repair_results(spark, results_path, str(tmp_path / "repaired")).collect()
    assert sorted(row.match_id for row in repaired) == list(range(1, len(rows) + 1))
    assert [
        row.match_id for row in repaired if row.respelled or row.entry_count != 1
    ] == [duplicate["match_id"]]
    assert sum(shuffled) / len(rows) < 300
