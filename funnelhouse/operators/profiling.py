"""Exact column profiling for arbitrary tables.

Columns are unpivoted and counted by value, so the work is distributed across the cluster even for
narrow tables, and frequent values are partially aggregated before the shuffle.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from funnelhouse.functions.logic import column, literal, value_if
from funnelhouse.functions.numbers import finite_or_null, rounded_percent
from funnelhouse.operators.distributions import describe
from funnelhouse.operators.joins import join_rollups, densify
from funnelhouse.operators.ordering import with_group_totals
from funnelhouse.operators.relational import (
    derive,
    literal_table,
    reusable,
    stack,
    summarise,
)
from funnelhouse.operators.reshape import melt

_CATALOGUE_SCHEMA = {
    "_column": "int",
    "table_name": "string",
    "column_name": "string",
    "column_no": "int",
    "data_type": "string",
}


class _ValueCounts(NamedTuple):
    """Value counts for many columns, keyed by an integer column ID that is cheap to shuffle.

    `counts` has one value column (slot) per data type, so no cast can merge distinct values.
    """

    catalogue: DataFrame
    counts: DataFrame
    slots: dict[DataType, str]


def _count_values(
    tables: Mapping[str, DataFrame], weight: str | None = None
) -> _ValueCounts:
    types = dict.fromkeys(f.dataType for df in tables.values() for f in df.schema)
    slots = {data_type: f"_slot{index}" for index, data_type in enumerate(types)}
    typed_nulls = {
        data_type: f"CAST(NULL AS {data_type.simpleString()})" for data_type in types
    }
    entries, unpivoted = [], []
    for table, df in tables.items():
        rows = []
        for position, field in enumerate((f for f in df.schema if f.name != weight), 1):
            slot_exprs = typed_nulls | {field.dataType: column(field.name)}
            rows.append(", ".join([str(len(entries)), *slot_exprs.values()]))
            entries.append(
                (
                    len(entries),
                    table,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                )
            )
        unpivoted.append(
            df.selectExpr(
                f"stack({len(rows)}, {', '.join(rows)}) AS (_column, {', '.join(slots.values())})",
                f"{column(weight) if weight else 1} AS _rows",
            )
        )
    counts = summarise(
        stack(unpivoted), ["_column", *slots.values()], _rows="sum(_rows)"
    )
    return _ValueCounts(
        literal_table(counts.sparkSession, _CATALOGUE_SCHEMA, entries), counts, slots
    )


def _profile(values: _ValueCounts) -> DataFrame:
    is_null = " AND ".join(f"{slot} IS NULL" for slot in values.slots.values())
    string_casts = ", ".join(f"string({slot})" for slot in values.slots.values())
    stats = summarise(
        values.counts,
        ["_column"],
        row_count="sum(_rows)",
        null_count=f"sum({value_if(is_null, '_rows')})",
        distinct_count=f"count_if(NOT ({is_null}))",
        char_count=f"sum(_rows * length(coalesce({string_casts})))",
    )
    return densify(values.catalogue, stats, ["_column"])


def profile_columns(
    tables: Mapping[str, DataFrame], weight: str | None = None
) -> DataFrame:
    """Return one profile row per table_name and column_name, including for empty tables.

    Reports column_no, data_type, row_count, null_count, distinct_count and char_count (the total
    length of the values as strings). If `weight` is given, rows are weighted by that column.
    """
    return _profile(_count_values(tables, weight)).drop("_column")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return (
        derive(df, **{c: finite_or_null(column(c)) for c in float_cols})
        if float_cols
        else df
    )


def _count_duplicate_rows(table: str, df: DataFrame) -> DataFrame:
    return summarise(df, df.columns, _copies="count(*)").selectExpr(
        f"{literal(table)} AS table_name",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, duplicate-row, null and distinct counts and numeric statistics per column.

    NaN and infinite values count as null; empty strings don't.
    """
    values = _count_values(
        {table: nullify_non_finite(df) for table, df in tables.items()}
    )
    values = values._replace(counts=reusable(values.counts))
    casts = [
        f"double({s})"
        for dtype, s in values.slots.items()
        if isinstance(dtype, NumericType)
    ]
    numeric_expr = f"coalesce({', '.join([*casts, 'NULL'])})"
    summaries = describe(values.counts, ["_column"], numeric_expr, weight="_rows")
    duplicates = stack(_count_duplicate_rows(table, df) for table, df in tables.items())
    counts = join_rollups(_profile(values), [duplicates], ["table_name"]).selectExpr(
        "_column",
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "duplicate_rows",
        "null_count",
        "distinct_count",
    )
    return join_rollups(counts, [summaries], ["_column"]).drop("_column", "value_count")


def value_counts(dfs: Iterable[DataFrame], weight: str | None = None) -> DataFrame:
    """Return the frequency and percentage of all rows for each non-null value in every column.

    If a DataFrame has the `weight` column, its rows are weighted by that column.
    """

    def unpivot(df: DataFrame) -> DataFrame:
        string_exprs = {
            name: f"string({column(name)})" for name in df.columns if name != weight
        }
        return melt(df, "_name", "_text", string_exprs).selectExpr(
            "_name AS column_name",
            "_text AS category",
            f"{column(weight) if weight in df.columns else 1} AS n",
        )

    counts = summarise(
        stack(map(unpivot, dfs)), ["column_name", "category"], row_count="sum(n)"
    )
    with_totals = with_group_totals(counts, ["column_name"], all_rows="sum(row_count)")
    shares = derive(with_totals, share_pct=rounded_percent("row_count", "all_rows"))
    return shares.filter("category IS NOT NULL").drop("all_rows")


def preview(df: DataFrame, rows: int = 3) -> DataFrame:
    """Return the first rows sorted by all columns, so the result is independent of partitioning."""
    return df.orderBy(*map(column, df.columns)).limit(rows)
