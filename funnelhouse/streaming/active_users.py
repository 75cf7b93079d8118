"""Exact active user counts per account and period, from a stream of staged events.

An exact distinct count with no watermark must track which users have been counted. That state is
kept in a Parquet table rather than the state store, so it can grow without limit. It holds one bit
per user and week. A micro-batch reads only the bitset words covering the weeks it affects, and
shuffles only its own users' rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import (
    iso_week_label,
    week_start_from_number,
    week_number,
)
from funnelhouse.functions.logic import all_not_null, is_in
from funnelhouse.operators.bitsets import (
    BITS,
    WORD,
    pack_bitsets,
    union_bitsets,
    unpack_bitsets,
)
from funnelhouse.operators.joins import can_broadcast
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.store import Store
from funnelhouse.streaming.arrivals import merge_micro_batches
from funnelhouse.warehouse.activation import ACTIVE_USER_DAYS
from funnelhouse.warehouse.events import (
    IS_NON_LOGIN,
    normalise_events,
    filter_non_test_events,
)

WEEKLY_TABLE = "live_weekly_active_users"
ROLLING_TABLE = "live_rolling_active_users"

_USER_KEYS = ["account_id", "user_id"]
_WEEK_START = week_start_from_number("week_no")


def _attributable_events(arrivals: DataFrame) -> DataFrame:
    cleaned = normalise_events(filter_non_test_events(arrivals))
    return cleaned.filter(all_not_null([*_USER_KEYS, "event_date"]))


def _count_users(
    events: DataFrame, week_col: str, store: Store, name: str
) -> DataFrame:
    """Incrementally update `active_users` per account and week_no, and return the stored counts.

    Each week is identified by its start date (Monday) in the column named by `week_col`.
    """
    count_keys = {"account_id": "string", week_col: "date"}
    state_keys = {"account_id": "string", "user_id": "string", WORD: "bigint"}
    bitset_fields = {"counted_weeks": "bigint", "gained_weeks": "bigint"}
    counts_table = KeyedTable(
        store, name, [*count_keys], count_keys | {"active_users": "bigint"}, [week_col]
    )
    state_table = KeyedTable(
        store, f"{name}_counted", [*state_keys], state_keys | bitset_fields, [WORD]
    )

    def merge_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        incoming = pack_bitsets(micro_batch, _USER_KEYS, "week_no")
        prior_state = state_table.history(before=micro_batch_id)
        prior_counts = counts_table.history(before=micro_batch_id)
        if state_table.version() is not None:
            incoming = checkpoint(incoming)
            # One row per calendar week.
            affected_weeks = unpack_bitsets(
                union_bitsets(incoming, []).selectExpr("*", f"{WORD} AS word"),
                "week_no",
            )
            week_rows = affected_weeks.selectExpr(
                "word", f"{_WEEK_START} AS day"
            ).collect()
            prior_state = prior_state.filter(
                is_in(WORD, {week.word for week in week_rows})
            )
            prior_counts = prior_counts.filter(
                is_in(week_col, [week.day for week in week_rows])
            )
            # A micro-batch too large to broadcast covers much of those weeks' data anyway.
            if can_broadcast(incoming):
                prior_state = prior_state.join(
                    F.broadcast(incoming), [*state_keys], "left_semi"
                )
                prior_counts = prior_counts.join(
                    F.broadcast(incoming), "account_id", "left_semi"
                )
        prior_bits = "coalesce(bit_or(counted_weeks), 0)"
        merged_state = summarise(
            stack([prior_state, incoming]),
            [*state_keys],
            gained_weeks=f"bit_or({BITS}) & ~{prior_bits}",
            counted_weeks=f"bit_or({BITS}) | {prior_bits}",
        )
        state_updates = state_table.merge(
            merged_state.filter("gained_weeks <> 0"), micro_batch_id
        )
        new_user_weeks = derive(
            unpack_bitsets(state_updates, "week_no", "gained_weeks"),
            **{week_col: _WEEK_START},
        )
        # Counts only increase, so the maximum stored for a key is its current value.
        totals = summarise(
            stack([prior_counts, new_user_weeks]),
            [*count_keys],
            gained="count(user_id)",
            is_new="count(active_users) = 0",
            active_users="coalesce(max(active_users), 0) + count(user_id)",
        )
        counts_table.merge(totals.filter("gained > 0"), micro_batch_id, is_new="is_new")

    merge_micro_batches(
        events.select(*_USER_KEYS, "week_no"), counts_table, merge_batch
    )
    return counts_table.read()


def weekly_active_users(arrivals: DataFrame, store: Store) -> DataFrame:
    """Update the count of users with a non-login event, per account and ISO week."""
    non_login_events = _attributable_events(arrivals).filter(IS_NON_LOGIN)
    by_week = derive(non_login_events, week_no=week_number("event_date"))
    return _count_users(by_week, "week_start", store, WEEKLY_TABLE).selectExpr(
        "account_id",
        f"{iso_week_label('week_start')} AS iso_week",
        "week_start",
        "active_users",
    )


def rolling_active_users(
    arrivals: DataFrame, store: Store, days: int = ACTIVE_USER_DAYS
) -> DataFrame:
    """Update per-account counts of users active on each Monday or in the preceding `days` days."""
    with_week_range = derive(
        _attributable_events(arrivals),
        first_week=week_number("date_add(event_date, 6)"),
        last_week=week_number(f"date_add(event_date, {days:d})"),
    )
    weeks_sql = ", ".join(f"first_week + {offset}" for offset in range(days // 7 + 1))
    by_week = derive(with_week_range, week_no=f"explode(array({weeks_sql}))").filter(
        "week_no <= last_week"
    )
    return _count_users(by_week, "report_date", store, ROLLING_TABLE)
