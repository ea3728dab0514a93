"""Helpers shared by the tests."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coursemart.definitions import build_sql_definition
from coursemart.operators.joins import HOT_KEY_ROWS_SETTING

# Treat even tiny keys as hot, and stop AQE from coalescing the partitions they are split into.
LOW_HOT_KEY_THRESHOLD_CONF = {
    HOT_KEY_ROWS_SETTING: 6,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def evaluate(spark: SparkSession, column_func, inputs) -> dict:
    """Apply a column function to each input string and return an input-to-result mapping."""
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    result: Column = column_func(col("text"))
    return dict(df.select("text", result).collect())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def fail_first_calls(func: Callable, times: int = 1) -> Callable:
    """Wrap ``func`` so the first ``times`` calls raise ``SimulatedCrash`` without invoking it."""
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) < times:
            raise SimulatedCrash
        return func(*args, **kwargs)

    return wrapper


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``data_dir``."""
    return (
        connect_duckdb(data_dir).sql(build_sql_definition(query_name)).to_arrow_table()
    )


def assert_matches_reference(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that the columns, types and rows match the reference query; return the row count."""
    expected = run_reference_query(query_name, data_dir)
    assert_same_table(actual_df.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order. Doubles use a tolerance, as summation order can vary."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
