"""The warehouse data model: its tables and the dependencies between them."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import literal
from funnelhouse.sources.tables import Source, Tables, open_tables
from funnelhouse.warehouse import activation, cleaning, events, rates, star
from funnelhouse.warehouse.spellings import ALIAS_TABLE, with_aliases
from funnelhouse.warehouse.vocabulary import TYPE_BY_SPELLING, Spellings

# The default as-of timestamp is fixed so that results never depend on the wall clock.
DEFAULT_AS_OF = datetime(2026, 5, 20, 3)


@dataclass(frozen=True)
class Warehouse:
    """Lazy views over the staging tables for a given as-of timestamp.

    Nothing is persisted, and each view opens only the tables it needs. Reports use the cheapest
    view that has their columns; the jobs in `funnelhouse.plans` materialise the full tables. If
    `tables` contains the clean events or event fact table, they are read instead of recomputed.
    """

    tables: Tables
    as_of: datetime = DEFAULT_AS_OF

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
    ) -> Self:
        """Create a warehouse from an input folder or a mapping of table names to DataFrames."""
        return cls(open_tables(spark, source), as_of)

    @cached_property
    def clean_geography(self) -> DataFrame:
        return cleaning.clean_geography(self.tables["stage_geography"])

    @cached_property
    def current_accounts(self) -> DataFrame:
        """Normalised accounts, before validation against the geography table."""
        snapshot = cleaning.current_snapshot(
            self.tables["stage_accounts"], "account_id"
        )
        return cleaning.normalise_accounts(snapshot, self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        """The account dimension without the columns joined from the geography table."""
        return star.account_profiles(self.current_accounts, self.as_of)

    @cached_property
    def clean_accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.current_accounts, self.clean_geography)

    @cached_property
    def dim_account(self) -> DataFrame:
        return star.dim_account(self.current_accounts, self.clean_geography, self.as_of)

    @cached_property
    def users(self) -> DataFrame:
        """Normalised users, before account ID validation."""
        snapshot = cleaning.current_snapshot(self.tables["stage_users"], "user_id")
        return cleaning.normalise_users(snapshot, self.as_of)

    @cached_property
    def clean_users(self) -> DataFrame:
        return cleaning.clean_users(self.users, self.current_accounts)

    @cached_property
    def dim_user(self) -> DataFrame:
        return star.dim_user(self.users, self.dim_account)

    @cached_property
    def deals(self) -> DataFrame:
        """Normalised deals, before EUR conversion and account ID validation."""
        snapshot = cleaning.current_snapshot(self.tables["stage_deals"], "deal_id")
        return cleaning.normalise_deals(snapshot, self.as_of)

    @cached_property
    def priced_deals(self) -> DataFrame:
        return rates.convert_deals_to_eur(self.deals, self.tables["currency_rates"])

    @cached_property
    def clean_deals(self) -> DataFrame:
        rate_history = self.tables["currency_rates"]
        return cleaning.clean_deals(self.deals, rate_history, self.current_accounts)

    @cached_property
    def dated_deals(self) -> DataFrame:
        """Deal fact rows with full timestamps but without EUR amounts."""
        return star.dated_deals(self.deals)

    @cached_property
    def fact_deals(self) -> DataFrame:
        return star.fact_deals(self.priced_deals)

    @cached_property
    def spellings(self) -> Spellings:
        """The built-in event name mapping, extended with the alias table if present."""
        if ALIAS_TABLE in self.tables:
            return with_aliases(TYPE_BY_SPELLING, self.tables[ALIAS_TABLE])
        return TYPE_BY_SPELLING

    @cached_property
    def events(self) -> DataFrame:
        """Clean events, without deduplication or surrogate ID generation. Requires no shuffle."""
        if "clean_product_events" in self.tables:
            return self.tables["clean_product_events"]
        non_test = events.filter_non_test_events(self.tables["stage_product_events"])
        return events.normalise_events(non_test, self.spellings)

    def events_since(self, start_date: date) -> DataFrame:
        """Return `events` on or after `start_date`. The filter is pushed down to the scan."""
        if "clean_product_events" in self.tables:
            return self.events.filter(f"event_date >= {literal(start_date)}")
        recent = events.filter_staged_since(
            self.tables["stage_product_events"], start_date
        )
        return events.normalise_events(
            events.filter_non_test_events(recent), self.spellings
        )

    @cached_property
    def fact_product_events(self) -> DataFrame:
        if "fact_product_events" in self.tables:
            return self.tables["fact_product_events"]
        return events.fact_product_events(
            self.tables["stage_product_events"], self.spellings
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Event facts pruned to the user, account, event type and time columns."""
        return self.activity_through("event_date")

    def activity_through(self, last_column: str) -> DataFrame:
        """Return event facts with at least the staged columns up to `last_column`."""
        if "fact_product_events" in self.tables:
            return events.stored_activity(self.tables["fact_product_events"])
        stage = self.tables["stage_product_events"]
        return events.event_activity(stage, last_column, self.spellings)

    @cached_property
    def account_health(self) -> DataFrame:
        """The activation fact table without geography, seat counts or EUR amounts."""
        return activation.account_health(
            self.accounts, self.activity, self.dated_deals, self.as_of
        )

    @cached_property
    def fact_account_activation(self) -> DataFrame:
        return activation.fact_account_activation(
            self.dim_account, self.users, self.fact_deals, self.activity, self.as_of
        )

    @cached_property
    def flagged_tables(self) -> dict[str, DataFrame]:
        """The clean snapshot tables that have data quality flags, keyed by table name."""
        return {
            "clean_accounts": self.clean_accounts,
            "clean_users": self.clean_users,
            "clean_deals": self.clean_deals,
        }
