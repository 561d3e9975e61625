"""Helpers for converting rows between Python, Parquet, Spark and DuckDB, and comparing them.

Rows are represented as dicts, with timestamps as naive UTC datetimes.
"""

import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdflow.schemas import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1)


def to_nanos(time):
    return (time - EPOCH) // timedelta(microseconds=1) * 1000


def from_nanos(nanos):
    return EPOCH + timedelta(microseconds=nanos // 1000)


def floor_time(time, **interval):
    return time - (time - EPOCH) % timedelta(**interval)


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def frame(spark, schema, rows):
    """Create a DataFrame from the rows. ``schema`` is a table name or a DDL schema string."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_tables(tables_dir, rows_by_table):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), name),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@cache
def load(tables_dir, name):
    return collect_rows(pq.read_table(f"{tables_dir}/{name}.parquet"))


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, values)) for values in result.fetchall()]


def collect_rows(table):
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return [
        {name: _strip_timezone(value) for name, value in row.items()} for row in rows
    ]


def assert_rows_equal(actual, expected):
    """Assert rows match on the columns of ``actual``, ignoring order, with a float tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    expected = [{name: row[name] for name in actual[0]} for row in expected]
    for row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert all(
            _values_equal(row[name], expected_row[name]) for name in row
        ), f"\n{row} instead of\n{expected_row}"


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _order(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.4e}" for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
