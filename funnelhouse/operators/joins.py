"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import column, flag, literal
from funnelhouse.operators.relational import derive, fits_one_task, summarise

ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536

# Caps the size of the broadcast hot-key list. Any key past the cap holds less than 1/100,000 of
# the rows and is still joined in full, just without salting.
MAX_HOT_KEYS = 100_000

MAX_BROADCAST_KEYS = 1_000_000


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether stored or checkpointed keys can be broadcast, based on size or row count."""
    return fits_one_task(keys) or keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to `keys` if `can_broadcast` allows it."""
    return F.broadcast(keys) if can_broadcast(keys) else keys


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
    weight: str = "1",
    row_id: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join `rows` to a dimension with at most one row per join key. Null keys never match.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, with hot
    keys salted across several tasks and their dimension rows replicated once per salt.

    `how` is left, inner, left_semi or left_anti. Hot keys are detected on `sized_by` if given: a
    cheaper DataFrame with a similar key distribution, such as the raw source table of `rows`.
    Each of its rows counts as `weight` rows. Pass an ID column as `row_id` to salt hot keys
    evenly; without it, a key is only split as far as the input partitions it already spans.
    `distinct` requires `row_id` and drops exact duplicate rows in the same shuffle.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if distinct and row_id is None:
        raise ValueError("copies only meet if rows are spread by their id")
    if fits_one_task(dimension):
        return (rows.distinct() if distinct else rows).join(
            F.broadcast(dimension), list(keys), how
        )

    key_hash = f"xxhash64({', '.join(map(column, keys))})"
    hot_keys = F.broadcast(
        find_hot_keys(rows if sized_by is None else sized_by, key_hash, weight)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = derive(df, _key_hash=key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return derive(with_salt_counts, _salt=salt_expr).drop("_key_hash", "_salts")

    # Salting by input partition also distributes exact duplicates. A retried task rereads the
    # same partition, so the salts are deterministic regardless of row order.
    salt_source = "0" if distinct else "spark_partition_id()"
    if row_id:
        salt_source = f"xxhash64({column(row_id)}, {salt_source})"
    salted_rows = add_salt(
        rows, f"CAST(pmod({salt_source}, coalesce(_salts, 1)) AS INT)"
    )
    if distinct:
        salted_rows = salted_rows.repartition(*map(column, keys), "_salt").distinct()
    replicated_dim = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    rows: DataFrame, key_hash: str, weight: str = "1", rows_per_salt: int | None = None
) -> DataFrame:
    """Return the `_key_hash` and salt count (`_salts`) of each key too large for one task."""
    threshold = rows_per_salt or ROWS_PER_SALT
    counts = summarise(
        derive(rows, _key_hash=key_hash), ["_key_hash"], n=f"sum({weight})"
    )
    hot_keys = counts.filter(f"n > {threshold:d}").orderBy(F.desc("n"), "_key_hash")
    return hot_keys.limit(MAX_HOT_KEYS).selectExpr(
        "_key_hash",
        f"CAST(least(ceil(n / {threshold:d}), {MAX_SALTS}) AS INT) AS _salts",
    )


def flag_unmapped(
    rows: DataFrame, parent: DataFrame, key: str, name: str, row_id: str | None = None
) -> DataFrame:
    """Add a flag that is 1 where the key is null or has no match in `parent`."""
    joined = lookup(
        rows, parent.selectExpr(column(key), "true AS _known"), [key], row_id=row_id
    )
    return derive(joined, **{name: flag("_known IS NULL")}).drop("_known")


def remap_unmapped(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    default_key: str,
    row_id: str | None = None,
) -> DataFrame:
    """Replace keys that are null or have no match in `parent` with `default_key`."""
    flagged = flag_unmapped(rows, parent, key, "_unmapped", row_id)
    remap_expr = f"IF(_unmapped = 1, {literal(default_key)}, {column(key)})"
    return derive(flagged, **{key: remap_expr}).selectExpr(*map(column, rows.columns))


def join_rollups(
    spine: DataFrame, rollups: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join per-key aggregates to a spine. Unique keys on every side rule out skew."""
    for rollup in rollups:
        spine = spine.join(rollup, list(keys), "left")
    return spine


def densify(domain: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `counts` to `domain`, filling missing counts with zero."""
    zero_filled = {
        name: f"coalesce({column(name)}, 0)"
        for name in counts.columns
        if name not in keys
    }
    return derive(join_rollups(domain, [counts], keys), **zero_filled)


def daily_sums_in_window(
    actions: DataFrame, starts: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Sum the remaining columns of `actions` by key and `day`, within each key's date window.

    `starts` has one row per key. The window runs from `start_date` to `days` later, inclusive.
    If `starts` can be broadcast, rows outside the window are filtered out before the shuffle.
    Otherwise aggregation runs first, limiting each key to one row per day of history in the join.
    """
    group_cols = [*keys, "day"]
    sums = {
        name: f"sum({column(name)})"
        for name in actions.columns
        if name not in group_cols
    }

    def filter_to_window(rows: DataFrame, start_dates: DataFrame) -> DataFrame:
        in_window = f"datediff(day, start_date) BETWEEN 0 AND {days:d}"
        return rows.join(start_dates, list(keys)).filter(in_window).drop("start_date")

    if fits_one_task(starts):
        return summarise(
            filter_to_window(actions, F.broadcast(starts)), group_cols, **sums
        )
    return filter_to_window(summarise(actions, group_cols, **sums), starts)


def full_outer_join(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the full outer join of DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, key, "full"), dfs)
