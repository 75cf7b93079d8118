"""Pivoting, unpivoting and single-pass aggregation over multiple slicing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import Value, column, literal, fill_null
from funnelhouse.operators.relational import summarise

ALL = "all"
UNKNOWN = "Unknown"
SLICE_COLUMNS = ("slice_by", "slice_value")


def melt(
    df: DataFrame, label_col: str, value_col: str, exprs: Mapping[Value, str]
) -> DataFrame:
    """Unpivot labelled expressions into `label_col` and `value_col`, keeping all input columns."""
    pairs = ", ".join(f"{literal(label)}, {sql}" for label, sql in exprs.items())
    return df.selectExpr(
        "*", f"stack({len(exprs)}, {pairs}) AS ({label_col}, {value_col})"
    )


def explode_slices(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each row into one row per `by` column.

    `slice_by` holds the column name and `slice_value` its value as a string, with 'Unknown' for
    null. Include `ALL` in `by` for a slice covering the entire DataFrame.
    """
    values = {
        name: (
            literal(ALL)
            if name == ALL
            else fill_null(f"string({column(name)})", UNKNOWN)
        )
        for name in by
    }
    return melt(df, *SLICE_COLUMNS, values)


def summarise_slices(
    df: DataFrame, by: Sequence[str], extra_keys: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Aggregate the measures for every slice, additionally grouping by `extra_keys`."""
    return summarise(explode_slices(df, by), [*SLICE_COLUMNS, *extra_keys], **measures)


def unpivot_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Unpivot attribute columns into `attribute` and `segment`, dropping null values."""
    values = {name: f"string({column(name)})" for name in attributes}
    return melt(df, "attribute", "segment", values).filter("segment IS NOT NULL")


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into `metric` and `value`, dropping null values."""
    values = {name: f"double({column(name)})" for name in metrics}
    return melt(df, "metric", "value", values).filter("value IS NOT NULL")


def crosstab(
    df: DataFrame, by: Sequence[str], pivot_col: str, values: Sequence[Value]
) -> DataFrame:
    """Pivot row counts on `pivot_col`, with one zero-filled column for each of `values`."""
    counts = {
        str(value): f"count_if({column(pivot_col)} <=> {literal(value)})"
        for value in values
    }
    return summarise(df, by, **counts)
