"""Helpers for querying Parquet tables with DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.schemas import TABLE_SCHEMAS

Result = DataFrame | pa.Table


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(tables_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(tables_dir, statement).to_pandas()


def _to_arrow(result: Result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error does not change the row order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [value is None for value in row],
            [round(v, 5) for v in row if isinstance(v, float)],
        )

    return sorted(rows, key=sort_key)


def to_sorted_tuples(result: Result) -> list[tuple]:
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    )


def assert_rows_equal(
    result: Result, expected: Iterable[tuple], tolerance: float = 1e-7
) -> None:
    actual_rows = to_sorted_tuples(result)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            matches = (
                (
                    math.isclose(x, y, rel_tol=tolerance, abs_tol=1e-9)
                    if type(x) is type(y) is float
                    else x == y
                )
                for x, y in zip(actual_row, expected_row, strict=True)
            )
            assert all(matches), f"found {actual_row}, expected {expected_row}"


def assert_results_equal(
    result: Result, expected: Result, tolerance: float = 1e-7
) -> None:
    """Assert that both results have the same column names, types and rows."""
    result = _to_arrow(result)
    expected = _to_arrow(expected)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(result, to_sorted_tuples(expected), tolerance)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__) -> None:
    raise SimulatedCrash("stopped by the test")
