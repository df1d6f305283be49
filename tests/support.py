"""Test helpers for comparing results and inspecting query plans."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattledger.runtime import create_local_df


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def records(data_dir: str, sql: str) -> list[dict]:
    """Run a query in DuckDB and return its rows as dictionaries."""
    relation = connect_duckdb(data_dir).sql(sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def create_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame, padding rows shorter than the schema with nulls."""
    column_names = create_local_df(spark, [], schema).columns
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    mismatches = [
        pair for pair in zip(unexpected, missing) if not all(map(_close, *pair))
    ]
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert list(map(_normalize_type_name, dict(result_df.dtypes).values())) == list(
        map(_normalize_type_name, expected.types)
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Set Spark session configs for a `with` block and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def _normalize_type_name(data_type) -> str:
    name = str(data_type).lower()
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> list:
    exact_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_first
    ]
