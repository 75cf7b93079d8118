"""Repartitioning for partitioned writes, avoiding both small files and skewed tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import column
from funnelhouse.operators.joins import find_hot_keys
from funnelhouse.operators.relational import derive, fits_one_task

ROWS_PER_FILE = 2_000_000


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Co-locate rows with the same key, including null keys, in a single shuffle.

    Keys with more than `ROWS_PER_FILE` rows are salted into buckets of about that size. The salt
    is a row hash, so it is deterministic across task retries. Adaptive query execution may still
    coalesce or split partitions, but isn't needed to balance them. Hot-key detection reads only
    the columns the keys derive from. If computing `rows` requires a shuffle, pass `sized_by`: a
    cheaper DataFrame with a similar key distribution.
    """
    if fits_one_task(rows):
        return rows.hint("rebalance", *keys)
    key_hash, row_hash = (
        f"xxhash64({', '.join(map(column, c))})" for c in (keys, rows.columns)
    )
    sizing_df = rows if sized_by is None else sized_by
    hot_keys = F.broadcast(
        find_hot_keys(sizing_df, key_hash, rows_per_salt=ROWS_PER_FILE)
    )
    joined = derive(rows, _key_hash=key_hash).join(hot_keys, "_key_hash", "left")
    input_cols = [column(name) for name in rows.columns]
    salted = joined.selectExpr(
        *input_cols, f"int(coalesce(pmod({row_hash}, _salts), 0)) AS _salt"
    )
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return salted.hint("rebalance", *keys, "_salt").drop("_salt")
    return salted.repartition(*map(column, keys), "_salt").drop("_salt")
