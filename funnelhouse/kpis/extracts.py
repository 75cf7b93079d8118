"""Pre-aggregated extracts used to compute the dashboard KPIs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import (
    month_label,
    month_start,
    rounded_hours,
    week_number,
)
from funnelhouse.functions.logic import all_not_null, flag, is_in, value_if, fill_null
from funnelhouse.kpis import engagement, growth, trials
from funnelhouse.kpis.dashboard import SLICERS
from funnelhouse.kpis.deals import (
    IS_DECIDED,
    SECONDS_TO_CLOSE,
    WON_AMOUNT,
    deal_stage_conversion,
)
from funnelhouse.kpis.health import churn_risk_ranking
from funnelhouse.operators.bitsets import (
    BITS,
    WORD,
    bit_mask,
    pack_bitsets,
    union_bitsets,
    unpack_bitsets,
)
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.relational import derive, reusable, scalar, summarise
from funnelhouse.operators.reshape import UNKNOWN
from funnelhouse.warehouse.activation import (
    ACCOUNT_KEY,
    ACTIVATION_DAYS,
    activated_within_condition,
    aggregate_by_account,
)
from funnelhouse.warehouse.events import IS_NON_LOGIN
from funnelhouse.warehouse.model import Warehouse
from funnelhouse.warehouse.quality import quality_monitor
from funnelhouse.warehouse.star import IS_ACTIVE_ACCOUNT, dim_geography, with_attributes
from funnelhouse.warehouse.usage import ALL_EVENTS, CORE_EVENTS
from funnelhouse.warehouse.vocabulary import FEATURE_FLAGS, LOGIN, UNMAPPED

_TRACKED_EVENT_NAMES = (LOGIN, *FEATURE_FLAGS)


def _fill_null_slicers(extract: str, rows: DataFrame) -> DataFrame:
    string_columns = [
        name for name in SLICERS[extract] if (name, "string") in rows.dtypes
    ]
    return derive(rows, **{name: fill_null(name, UNKNOWN) for name in string_columns})


def _aggregate_by_slicers(extract: str, rows: DataFrame, /, **aggs: str) -> DataFrame:
    return summarise(_fill_null_slicers(extract, rows), SLICERS[extract], **aggs)


def _unpack_dates(bitsets: DataFrame, bits_column: str = BITS) -> DataFrame:
    return derive(
        unpack_bitsets(bitsets, "day", bits_column),
        event_date="date_from_unix_date(int(day))",
    )


def usage_per_user(events: DataFrame, today: date) -> DataFrame:
    """Aggregate cleaned events into the per-user usage the extracts need, in a single scan.

    Each account and user has one row per 64 days, with bitsets for days with any event and days
    with non-login events (`work_days`). Only untracked event names (`other_name`) add more rows.
    """
    event_name = fill_null("event_name_canonical", UNMAPPED.name)
    epoch_day = "unix_date(event_date)"
    return pack_bitsets(
        derive(
            events,
            other_name=value_if(
                f"NOT {is_in(event_name, _TRACKED_EVENT_NAMES)}", event_name
            ),
        ),
        ["account_id", "user_id", "other_name"],
        epoch_day,
        work_days=f"bit_or({value_if(IS_NON_LOGIN, bit_mask(epoch_day))})",
        first_core_event_at=trials.FIRST_CORE_EVENT,
        **trials.step_completion_aggs(_TRACKED_EVENT_NAMES),
        **engagement.feature_usage_aggs(today),
        **engagement.ADMIN_ACTIVITY_AGGS,
    )


@dataclass(frozen=True)
class Extracts:
    """Builds the dashboard extracts, with one method per entry in `SLICERS`.

    Several extracts share inputs, which should be checkpointed or materialised: account health
    with seat counts, the large star schema tables, `usage_per_user` and `event_checks` by raw name.
    No extract scans the event log directly. Each KPI uses the same rows as its standalone report.
    """

    warehouse: Warehouse
    health: DataFrame
    account_rows: DataFrame
    user_rows: DataFrame
    deal_rows: DataFrame
    event_rows: DataFrame
    usage_rows: DataFrame
    checked_events: DataFrame
    load_log: DataFrame

    def _sliceable(
        self, extract: str, table: str, rows: DataFrame, but: str = ""
    ) -> DataFrame:
        """Join the extract's slicer columns, except `but`, from the table's parent dimensions."""
        star = {
            # Deals and events derive their region from their own country, not the account's.
            "dim_account": self.account_rows.drop("region", "sales_region", "market"),
            "dim_geography": dim_geography(self.warehouse.clean_geography),
            "dim_user": self.user_rows,
        }
        slicers = [name for name in SLICERS[extract] if name != but]
        return with_attributes(star | {table: rows}, table, slicers)

    def accounts(self) -> DataFrame:
        is_started, is_converted = trials.trial_outcome_conditions(self.warehouse.as_of)
        tracked_feature_count = " + ".join(
            flag(f"bool_or(took_{name})") for name in FEATURE_FLAGS
        )
        usage = aggregate_by_account(
            self.usage_rows,
            first_core_event_at="min(first_core_event_at)",
            features=f"{tracked_feature_count} + count(DISTINCT other_name)",
            **{
                name: f"bool_or({name})"
                for name in (*trials.step_completion_aggs(), *FEATURE_FLAGS)
            },
        )
        return _aggregate_by_slicers(
            "accounts",
            join_rollups(self.health.drop("first_core_event_at"), [usage], ACCOUNT_KEY),
            accounts="count(*)",
            active=f"count_if({IS_ACTIVE_ACCOUNT})",
            multi_feature=f"count_if(features >= {engagement.MULTI_FEATURE_COUNT})",
            trials=f"count_if({trials.HAS_TRIAL})",
            trials_activated=f"count_if({activated_within_condition(ACTIVATION_DAYS)})",
            trials_started=f"count_if({is_started})",
            trials_converted=f"count_if({is_converted})",
            **{
                f"trials_{step}": f"count_if({trials.HAS_TRIAL} AND took_{step})"
                for step in trials.ACTIVATION_STEPS
            },
            **{
                f"using_{feature}": f"count_if({IS_ACTIVE_ACCOUNT} AND {feature})"
                for feature in FEATURE_FLAGS
            },
        )

    def account_health(self) -> DataFrame:
        return _aggregate_by_slicers(
            "account_health",
            self.health,
            accounts="count(*)",
            score_sixths="sum(score_sixths)",
            ever_active="count(days_since_last_core_event)",
            silent_days="sum(days_since_last_core_event)",
            seats="sum(total_users_provisioned)",
            seats_in_use=f"sum({value_if('total_users_provisioned > 0', 'active_users_30d')})",
        )

    def activation_times(self) -> DataFrame:
        """Count accounts by hours to activation, rounded to 0.1 to bound the median's state."""
        first_core_events = aggregate_by_account(
            self.usage_rows, first_core_event_at="min(first_core_event_at)"
        )
        accounts = join_rollups(self.account_rows, [first_core_events], ACCOUNT_KEY)
        activated = derive(
            accounts.filter(activated_within_condition(ACTIVATION_DAYS)),
            hours_to_first_core_event=rounded_hours(
                "trial_start_date", "first_core_event_at"
            ),
        )
        return _aggregate_by_slicers("activation_times", activated, accounts="count(*)")

    def churn(self) -> DataFrame:
        month_start_accounts = growth.get_month_start_accounts(
            self.warehouse.tables["stage_accounts"]
        )
        return _aggregate_by_slicers(
            "churn",
            month_start_accounts,
            active_at_start="count(*)",
            churned="sum(has_churned)",
        )

    def growth(self) -> DataFrame:
        """Aggregate prior-month signups and the month-over-month change.

        Each account adds 1 to `change` in its signup month (unless that is the first month) and
        subtracts 1 in the following month (unless that is past the last month).
        """
        signups = derive(self.account_rows, month=month_start("account_created_at"))
        month_range = scalar(signups, "struct(min(month) AS first, max(month) AS last)")
        exploded = derive(
            signups.withColumn("span", month_range), later="explode(array(0, 1))"
        )
        in_range = exploded.filter(
            "IF(later = 0, month > span.first, month < span.last)"
        )
        return _aggregate_by_slicers(
            "growth",
            derive(in_range, cohort_month=month_label("add_months(month, later)")),
            prior_accounts="sum(later)",
            change="sum(1 - 2 * later)",
        )

    def retention(self) -> DataFrame:
        accounts = _fill_null_slicers("retention", self.account_rows)
        today = self.warehouse.as_of.date()
        by = SLICERS["retention"][2:]
        active_days = _unpack_dates(union_bitsets(self.usage_rows, ACCOUNT_KEY))
        return engagement.cohort_retention(accounts, active_days, today, by).drop(
            "retention_rate"
        )

    def churn_risk(self) -> DataFrame:
        return _fill_null_slicers("churn_risk", churn_risk_ranking(self.health))

    def deal_stages(self) -> DataFrame:
        stages = deal_stage_conversion(self.deal_rows).filter(
            "conversion_rate IS NOT NULL"
        )
        return stages.drop("conversion_rate")

    def deals(self) -> DataFrame:
        with_duration = derive(
            self.deal_rows, seconds=value_if(IS_DECIDED, SECONDS_TO_CLOSE)
        )
        return _aggregate_by_slicers(
            "deals",
            self._sliceable("deals", "fact_deals", with_duration),
            deals="count(*)",
            decided=f"count_if({IS_DECIDED})",
            won="sum(is_won)",
            won_eur=f"sum({WON_AMOUNT})",
            won_with_value=f"count({WON_AMOUNT})",
            closed="count(seconds)",
            seconds_to_close="sum(seconds)",
        )

    def open_deals(self) -> DataFrame:
        rows = self._sliceable(
            "open_deals", "fact_deals", self.deal_rows.filter("is_open = 1")
        )
        return _aggregate_by_slicers(
            "open_deals", rows, deals="count(*)", open_eur="sum(amount_eur)"
        )

    def usage(self) -> DataFrame:
        fact_slicers = [
            name for name in SLICERS["usage"] if name in self.event_rows.columns
        ]
        event_counts = summarise(
            self.event_rows, fact_slicers, events=ALL_EVENTS, core_events=CORE_EVENTS
        )
        rows = self._sliceable("usage", "fact_product_events", event_counts)
        return _aggregate_by_slicers(
            "usage", rows, events="sum(events)", core_events="sum(core_events)"
        )

    def users(self) -> DataFrame:
        activity_aggs = {
            name: f"bool_or({name})" for name in engagement.ADMIN_ACTIVITY_AGGS
        }
        user_activity = summarise(self.usage_rows, ["user_id"], **activity_aggs)
        rows = join_rollups(self.user_rows, [user_activity], ["user_id"])
        return _aggregate_by_slicers(
            "users",
            self._sliceable("users", "dim_user", rows),
            users="count(*)",
            accepted="count_if(user_status = 'active')",
            admins="count_if(is_admin = 1)",
            engaged_admins="count_if(is_admin = 1 AND (manages_deals OR automates))",
        )

    def weekly_users(self) -> DataFrame:
        user_keys = ["account_id", "user_id"]
        active_days = _unpack_dates(
            self.usage_rows.filter(all_not_null([*user_keys, "work_days"])), "work_days"
        )
        week_bitsets = reusable(
            pack_bitsets(active_days, user_keys, week_number("event_date"))
        )
        enriched = self._sliceable(
            "weekly_users", "fact_product_events", week_bitsets, but="iso_week"
        )
        return _fill_null_slicers("weekly_users", enriched).select(
            WORD, BITS, *SLICERS["weekly_users"][1:]
        )

    def quality(self) -> DataFrame:
        rates = quality_monitor(self.warehouse.flagged_tables, self.checked_events)
        return rates.drop("flagged_rate")

    def unmapped_names(self) -> DataFrame:
        unmapped = self.checked_events.filter("is_event_unmapped > 0")
        return _aggregate_by_slicers(
            "unmapped_names", unmapped, events="sum(is_event_unmapped)"
        )

    def loads(self) -> DataFrame:
        return _fill_null_slicers("loads", self.load_log)
