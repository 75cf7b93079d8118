"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelhouse.definitions import get_definition_sql
from funnelhouse.operators.relational import derive
from funnelhouse.sources.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `folder`."""
    db = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return db


def _sort_key(row: tuple) -> tuple:
    exact = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return exact, tuple(
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    )


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-8."""
    left, right = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for a, b in zip(left, right, strict=True):
        assert len(a) == len(b) and all(
            map(_same_value, a, b)
        ), f"\n{a}\ninstead of\n{b}"


def assert_matches_sql(df: DataFrame, db: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    schema = db.execute(f"DESCRIBE {sql}").fetchall()
    types = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]
    assert df.dtypes == types, [(a, b) for a, b in zip(df.dtypes, types) if a != b]
    assert_same_rows(df.collect(), db.execute(sql).fetchall())


def mask_unspecified_values(df: DataFrame) -> DataFrame:
    """Mask values the SQL definitions leave unspecified: type names and surrogate ID suffixes."""
    if "source_event_id" in df.columns:
        df = derive(
            df, event_id="IF(source_event_id IS NULL, left(event_id, 4), event_id)"
        )
    return df.drop("data_type", "inferred_type")


def assert_matches_definition(df: DataFrame, folder: str, name: str) -> None:
    """Assert that the DataFrame matches the named SQL definition run on the tables in `folder`."""
    assert_matches_sql(
        mask_unspecified_values(df), connect(folder), get_definition_sql(name)
    )
