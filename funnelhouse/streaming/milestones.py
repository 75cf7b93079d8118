"""First and last events per account and per applicant, as streaming aggregations.

They reuse the batch tables' aggregations. The state is one small row per key and never expires.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.onboarding.journeys import last_outcome
from funnelhouse.onboarding.steps import USER_KEY
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.store import Store
from funnelhouse.streaming.arrivals import merge_micro_batches
from funnelhouse.warehouse.activation import ACCOUNT_KEY, event_milestones
from funnelhouse.warehouse.events import normalise_events, filter_non_test_events

MILESTONE_TABLE = "live_account_milestones"
OUTCOME_TABLE = "live_onboarding_outcomes"


def _upsert_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    store: Store,
    name: str,
    state_partitions: int | None,
) -> DataFrame:
    table = KeyedTable(store, name, keys, dict(aggregate.dtypes))
    merge_micro_batches(aggregate, table, table.merge, state_partitions)
    return table.read()


def account_milestones(
    arrivals: DataFrame, store: Store, state_partitions: int | None = None
) -> DataFrame:
    """Update each account's first and last key events and feature usage flags."""
    milestones = event_milestones(normalise_events(filter_non_test_events(arrivals)))
    return _upsert_aggregate(
        milestones, ACCOUNT_KEY, store, MILESTONE_TABLE, state_partitions
    )


def onboarding_outcomes(
    arrivals: DataFrame, store: Store, state_partitions: int | None = None
) -> DataFrame:
    """Update each applicant's latest event. A lower id never replaces a higher one."""
    return _upsert_aggregate(
        last_outcome(arrivals), USER_KEY, store, OUTCOME_TABLE, state_partitions
    )
