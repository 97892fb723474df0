"""Test helpers for creating small DataFrames and comparing results row by row."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegain.plans.catalog import load_reference_sql
from ridegain.sources.warehouse import SCHEMAS


def create_df(spark, schema, data):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, values, strict=True)) for values in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def rows(result, *order_by):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        table.to_pylist(),
        key=lambda row: _sort_key([row[column] for column in order_by]),
    )


def collect_sorted_tuples(result, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = [tuple(row[column] for column in columns or row) for row in rows(result)]
    return sorted(records, key=_sort_key)


def connect_duckdb(data_dir, as_of_date=None):
    """Open a DuckDB connection with a view per source table, excluding rows loaded after `as_of_date`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table, columns in SCHEMAS.items():
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        condition = (
            f"ds <= '{as_of_date}'" if as_of_date and "ds" in columns else "true"
        )
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{files}' WHERE {condition}"
        )
    return connection


def run_reference_sql(name, data_dir, as_of_date=None):
    """Run a query's reference SQL in DuckDB and return an Arrow table."""
    return (
        connect_duckdb(data_dir, as_of_date)
        .sql(load_reference_sql(name))
        .to_arrow_table()
    )


def assert_results_equal(result, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for row, expected_row in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns), strict=True
    ):
        assert all(
            _is_close(row[column], expected_row[column]) for column in row
        ), f"{row} != {expected_row}"


@contextmanager
def session_options(spark, options):
    """Temporarily override Spark session options, restoring them on exit."""
    original_options = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


def disable_broadcast_joins(spark):
    """Disable automatic broadcast joins, since full-scale lookup tables are too large to broadcast."""
    return session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def _sort_key(values):
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in values
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
