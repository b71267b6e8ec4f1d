"""Helpers for comparing results regardless of row order and for inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pedalcast.schemas import DATA_FOLDER_SCHEMAS

# These columns are copied or rounded deterministically, so they must match exactly. Sums and means get a tolerance.
EXACT_COLUMNS = {
    "duration",
    "average_duration",
    "median_duration",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in DATA_FOLDER_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in result.select(*columns or ["*"]).collect())


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(result: DataFrame) -> int:
    """Run the query and return the number of rows scanned. The plan must have a single scan and no shuffle."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_shuffled_or_sorted_columns(result: DataFrame) -> set[str]:
    """Return the input columns of all Exchange and Sort nodes in the physical plan."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput.*", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    def sort_key(row: Sequence[Any]) -> list:
        return [
            (0, 0) if value is None else (2, 0) if value != value else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_table_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual.column_names, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(column: str, found: Any, wanted: Any) -> bool:
    if not (isinstance(found, float) and isinstance(wanted, float)):
        return found == wanted
    tolerance = 0 if column in EXACT_COLUMNS else 1e-9
    both_nan = math.isnan(found) and math.isnan(wanted)
    return both_nan or math.isclose(found, wanted, rel_tol=tolerance, abs_tol=tolerance)
