"""Account health and churn risk KPIs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import date_key
from funnelhouse.functions.logic import case_when, literal, value_if, fill_null
from funnelhouse.functions.numbers import percent
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.ordering import with_row_number
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.operators.reshape import ALL, UNKNOWN, summarise_slices
from funnelhouse.warehouse.activation import (
    ACCOUNT_KEY,
    ACTIVE_USER_DAYS,
    aggregate_by_account,
    with_health,
)
from funnelhouse.warehouse.events import IS_NON_LOGIN, IS_CORE, is_event
from funnelhouse.warehouse.star import IS_ACTIVE_ACCOUNT
from funnelhouse.warehouse.vocabulary import LOGIN

# Risk bands by calendar days since the last core event.
INACTIVITY_BANDS = {
    "Green": "days_since_core < 14",
    "Amber": "days_since_core <= 30",
    "Red": "days_since_core > 30",
}


def executive_summary(health: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Aggregate headline KPIs per account group. `health` must include deal values in EUR."""
    return summarise(
        health,
        by,
        account_count="count(*)",
        active_accounts=f"count_if({IS_ACTIVE_ACCOUNT})",
        churned_accounts="sum(is_churned)",
        activation_rate=percent("sum(is_activated_7d)", "count(trial_start_date)"),
        mean_engagement=f"avg({value_if(IS_ACTIVE_ACCOUNT, 'engagement_score_raw')})",
        win_rate=percent("sum(won_deals)", "sum(won_deals + lost_deals)"),
        won_eur="CAST(sum(won_eur) AS DECIMAL(28, 2))",
        open_eur="CAST(sum(open_eur) AS DECIMAL(28, 2))",
    )


def engagement_distribution(health: DataFrame, by: str = "segment") -> DataFrame:
    """Return each group's account distribution and score statistics by health band."""
    band_stats = summarise(
        derive(health, **{by: fill_null(by, UNKNOWN)}),
        [by, "health_band"],
        account_count="count(*)",
        min_score="min(engagement_score_raw)",
        mean_score="avg(engagement_score_raw)",
        # Scores run from 0 to 100 in steps of 1/6, so the exact median needs at most 601 counters.
        median_score="median(engagement_score_raw)",
        max_score="max(engagement_score_raw)",
    )
    share = percent("account_count", f"sum(account_count) OVER (PARTITION BY {by})")
    return band_stats.selectExpr(
        *band_stats.columns[:3], f"{share} AS {by}_share", *band_stats.columns[3:]
    )


def health_by_recent_use(
    health: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Count account transitions between health bands under a stricter score.

    The standard score uses all-time feature usage and the time since the last event of any type.
    The stricter score uses only the last 30 days of feature usage and the time since last login.
    """
    window_start = date_key(literal(as_of - timedelta(days=ACTIVE_USER_DAYS)))
    is_recent_usage = f"event_date_sk >= {window_start} AND {IS_NON_LOGIN}"
    recent_usage = aggregate_by_account(
        events,
        recent_features=f"count(DISTINCT {value_if(is_recent_usage, 'event_name_canonical')})",
        last_login_at=f"max({value_if(is_event(LOGIN), 'event_timestamp')})",
    )
    score_inputs = derive(
        join_rollups(health, [recent_usage], ACCOUNT_KEY),
        usual_band="health_band",
        usual_score="engagement_score_raw",
        distinct_features_used="recent_features",
        last_any_event_at="last_login_at",
    )
    return summarise(
        derive(with_health(score_inputs, as_of), recent_use_band="health_band"),
        ["usual_band", "recent_use_band"],
        account_count="count(*)",
        mean_usual_score="avg(usual_score)",
        mean_recent_use_score="avg(engagement_score_raw)",
    )


def seat_utilisation(
    accounts: DataFrame,
    by: Sequence[str] = (ALL, "segment", "acquisition_channel", "country_code"),
) -> DataFrame:
    """Return recently active users as a share of seats, for active accounts that have seats."""
    accounts_with_seats = accounts.filter(
        f"{IS_ACTIVE_ACCOUNT} AND total_users_provisioned > 0"
    )
    return summarise_slices(
        accounts_with_seats,
        by,
        account_count="count(*)",
        idle_accounts="count_if(active_users_30d = 0)",
        seats="sum(total_users_provisioned)",
        active_users="sum(active_users_30d)",
        utilisation_rate=percent(
            "sum(active_users_30d)", "sum(total_users_provisioned)"
        ),
    )


def days_since_core_activity(
    accounts: DataFrame, events: DataFrame, today: date
) -> DataFrame:
    """Return each account's calendar days since its last core `event_date`, with a risk band."""
    last_core_dates = aggregate_by_account(
        events.filter(IS_CORE), last_core_date="max(event_date)"
    )
    inactivity = derive(
        join_rollups(
            accounts.select(*ACCOUNT_KEY, "account_status"),
            [last_core_dates],
            ACCOUNT_KEY,
        ),
        days_since_core=f"datediff({literal(today)}, last_core_date)",
    )
    return derive(
        inactivity, risk_band=case_when(INACTIVITY_BANDS, otherwise="No Activity")
    )


def churn_risk_ranking(health: DataFrame) -> DataFrame:
    """Rank non-churned accounts by churn risk, overall and within each segment.

    Sorts by days since the last core event (descending, accounts with no core event first), then
    by engagement score (ascending), with the account ID as the tiebreaker.
    """
    output_columns = (
        "account_name",
        "segment",
        "days_since_last_core_event",
        "engagement_score_raw",
        "health_band",
        "activity_risk_band",
    )
    sort_keys = [
        F.desc_nulls_first("days_since_last_core_event"),
        "engagement_score_raw",
        *ACCOUNT_KEY,
    ]
    non_churned = health.filter("is_churned = 0").selectExpr(
        *ACCOUNT_KEY, *output_columns
    )
    ranked_overall = with_row_number(non_churned, [], sort_keys, "risk_rank")
    ranked = with_row_number(ranked_overall, ["segment"], ["risk_rank"], "segment_rank")
    return ranked.selectExpr(*ACCOUNT_KEY, "risk_rank", "segment_rank", *output_columns)
