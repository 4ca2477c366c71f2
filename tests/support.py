"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.definitions import get_job_sql
from driftline.schemas import SCHEMAS
from driftline.sources.files import create_marker

_COMMITS_LEFT: dict[Path, int] = {}


@contextmanager
def stopped_before_commit(store_dir: str, table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to a table, then fail the next between writing its data and its commit marker."""
    table_path = Path(store_dir, table)
    _COMMITS_LEFT[table_path] = after
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _COMMITS_LEFT[table_path]


def create_marker_unless_stopped(spark: SparkSession, location: str) -> None:
    """Replace ``create_marker`` in all tests so that concurrent threads can each inject a failure into their own job."""
    table_path = Path(location).parents[1]
    if table_path in _COMMITS_LEFT:
        if not _COMMITS_LEFT[table_path]:
            raise RuntimeError("stopped by the test")
        _COMMITS_LEFT[table_path] -= 1
    create_marker(spark, location)


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool and return the completed futures, keyed by case.

    Small jobs spend most of their time waiting on query planning, so they parallelize well.
    """
    with ThreadPoolExecutor(7) as pool:
        return {case: pool.submit(func, case) for case in cases}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(
    data_dir: Path, file_name: str = "part-0", **tables: Iterable[Sequence]
) -> str:
    """Write one Parquet file per named table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, name),
            data_dir / f"{name}.parquet" / f"{file_name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def run_reference_query(job: Callable, data_dir: str) -> list[tuple]:
    """Run a job's reference SQL in DuckDB and return the rows."""
    return collect_rows(run_sql(get_job_sql(job), data_dir))


def read_parquet_rows(directory: str) -> list[tuple]:
    """Read the rows of all Parquet files under ``directory``, in file path order."""
    return [
        row
        for path in sorted(Path(directory).rglob("*.parquet"))
        for row in collect_rows(pq.ParquetFile(path).read())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_column(df: DataFrame, column: str, order_by: str = "opentime") -> list:
    return [value for (value,) in collect_rows(df.orderBy(order_by).select(column))]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples have the same rows, in any order.

    Duplicate counts must match, and floats are compared within ``tolerance``.
    """
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [value for value in row if value is not None and not isinstance(value, float)]
    )
    return non_float_key, [
        -math.inf if value is None else value
        for value in row
        if value is None or isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    are_numbers = isinstance(actual, float) and isinstance(expected, (int, float))
    return are_numbers and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
