"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalcast.sources.tables import SCHEMAS, table_path


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are set to null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(input_dir, table_name)).to_pylist()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `input_dir` and return the result."""
    with duckdb.connect() as connection:
        for table_name in [*SCHEMAS, "file_revisions"]:
            if os.path.exists(table_path(input_dir, table_name)):
                connection.read_parquet(table_path(input_dir, table_name)).create_view(
                    table_name
                )
        return pa.table(connection.sql(sql))


def _to_records(rows: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def _sort_key(row: Mapping) -> tuple:
    non_float_values = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6f}" for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def _values_match(column_name: str, actual, expected) -> bool:
    if column_name == "response":
        return json.loads(actual) == json.loads(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring row order, floating-point rounding error and JSON response formatting."""
    actual = sorted(_to_records(actual), key=_sort_key)
    expected = sorted(_to_records(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(name, actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(result: DataFrame | pa.Table, input_dir: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
