"""Helpers for common DataFrame operations that take Spark SQL expression strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.logic import Value, column, literals
from funnelhouse.session import checkpoint


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions see the original value of a replaced column."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def summarise(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the `by` columns and aggregate, returning a single row if `by` is empty."""
    agg_exprs = [F.expr(f"{sql} AS {column(name)}") for name, sql in measures.items()]
    return df.groupBy(*map(column, by)).agg(*agg_exprs)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scalar(df: DataFrame, aggregate: str) -> Column:
    """Return a global aggregate of `df` as a scalar subquery for use in other DataFrames."""
    return df.selectExpr(aggregate).scalar()


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame of constant rows, inlined in the query plan."""
    values = [f"({literals(row)})" for row in rows]
    select_list = ", ".join(
        f"CAST(col{position} AS {data_type}) AS {column(name)}"
        for position, (name, data_type) in enumerate(schema.items(), 1)
    )
    if not values:
        return literal_table(spark, schema, [[None] * len(schema)]).filter("false")
    return spark.sql(f"SELECT {select_list} FROM VALUES {', '.join(values)}")


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold.

    The estimate is based on file sizes and doesn't trigger a job. It ignores reductions from
    filters and grouping, and treats an unknown size as large. Spark estimates a join as the
    product of its sides, but this library's joins don't fan out, so the total input size is also
    an upper bound.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().analyzed()
    if _estimated_bytes(plan) <= threshold:
        return True
    leaves = plan.collectLeaves()
    return (
        sum(_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))
        <= threshold
    )


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def reusable(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, unless it is small enough to recompute cheaply."""
    return df if fits_one_task(df) else checkpoint(df)
