"""User engagement KPIs: active users, feature adoption and retention."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import (
    iso_week_label,
    week_start_from_number,
    month_start,
    week_number,
    week_start,
)
from funnelhouse.functions.logic import all_not_null, literal, is_in, fill_null
from funnelhouse.functions.numbers import percent
from funnelhouse.operators.bitsets import pack_bitsets, union_bitsets, unpack_bitsets
from funnelhouse.operators.joins import join_rollups, densify
from funnelhouse.operators.ordering import with_group_totals
from funnelhouse.operators.relational import derive, reusable, summarise
from funnelhouse.operators.reshape import (
    ALL,
    SLICE_COLUMNS,
    UNKNOWN,
    melt,
    explode_slices,
    summarise_slices,
)
from funnelhouse.warehouse.activation import ACCOUNT_KEY, aggregate_by_account
from funnelhouse.warehouse.cleaning import DORMANT, NEVER_SEEN, RECENCY_DAYS
from funnelhouse.warehouse.events import IS_NON_LOGIN, is_event
from funnelhouse.warehouse.star import IS_ACTIVE_ACCOUNT, with_attributes
from funnelhouse.warehouse.usage import ALL_EVENTS, CORE_EVENTS
from funnelhouse.warehouse.vocabulary import (
    AUTOMATION_CATEGORY,
    DEAL_CATEGORY,
    FEATURE_FLAGS,
    LOGIN,
    UNMAPPED,
)

ADOPTION_DAYS = 30
MULTI_FEATURE_COUNT = 3

# Every event name except login counts as a feature. Null names count as unmapped.
FEATURE_COUNT = f"count(DISTINCT nullif({fill_null('event_name_canonical', UNMAPPED.name)}, '{LOGIN}'))"

# Aggregate expressions over a user's events.
ADMIN_ACTIVITY_AGGS = {
    "manages_deals": f"bool_or(feature_category = '{DEAL_CATEGORY}')",
    "automates": f"bool_or(feature_category = '{AUTOMATION_CATEGORY}')",
}

# Each theta sketch retains 2^14 hashes. It is exact up to that many users, with a standard error
# of 0.8% above it. The estimate is unaffected by duplicates or input order.
SKETCH_BITS = 14


def active_weeks(events: DataFrame) -> DataFrame:
    """Return bitsets of the weeks with non-login activity for each account and user."""
    user_keys = ["account_id", "user_id"]
    non_login_events = events.filter(all_not_null([*user_keys, "event_date"])).filter(
        IS_NON_LOGIN
    )
    return reusable(
        pack_bitsets(non_login_events, user_keys, week_number("event_date"))
    )


def with_iso_week(weeks: DataFrame) -> DataFrame:
    """Replace `week_no` in unpacked `active_weeks` rows with an `iso_week` label."""
    labelled = derive(weeks, week_no=iso_week_label(week_start_from_number("week_no")))
    return labelled.withColumnRenamed("week_no", "iso_week")


def weekly_active_users(
    events: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    by: Sequence[str] = (ALL, "account_id", "segment", "country_code", "job_role"),
) -> DataFrame:
    """Return exact weekly active user counts for each slice.

    A user in multiple accounts counts once per account, but only once overall. Joins and slicing
    run on bitsets, with one row per user per 64 weeks rather than one per event or week.
    """
    star = {
        "fact_product_events": active_weeks(events),
        "dim_account": accounts,
        "dim_user": users,
    }
    enriched = with_attributes(
        star, "fact_product_events", [name for name in by if name != ALL]
    )
    user_weeks = unpack_bitsets(
        union_bitsets(explode_slices(enriched, by), [*SLICE_COLUMNS, "user_id"]),
        "week_no",
    )
    return with_iso_week(
        summarise(user_weeks, [*SLICE_COLUMNS, "week_no"], active_users="count(*)")
    )


def approx_active_users(events: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users in one scan, without shuffling user IDs."""
    non_login_events = events.filter(all_not_null(["user_id", "event_date"])).filter(
        IS_NON_LOGIN
    )
    daily = summarise(
        non_login_events,
        ["event_date"],
        n="count(*)",
        users=f"theta_sketch_agg(user_id, {SKETCH_BITS})",
    )
    grains = {
        "day": "event_date",
        "week": week_start("event_date"),
        "month": month_start("event_date"),
    }
    return summarise(
        melt(daily, "grain", "period_start", grains),
        ["grain", "period_start"],
        event_rows="sum(n)",
        active_users=f"theta_sketch_estimate(theta_union_agg(users, {SKETCH_BITS}))",
    )


def feature_usage_aggs(
    today: date, lookback_days: int = ADOPTION_DAYS
) -> dict[str, str]:
    """Build aggregate expressions that flag each feature an account used in the lookback window."""
    return {
        feature: f"bool_or({_is_recent(today, lookback_days)} AND {is_event(feature)})"
        for feature in FEATURE_FLAGS
    }


def _is_recent(today: date, lookback_days: int) -> str:
    return f"event_date >= {literal(today - timedelta(days=lookback_days))}"


def feature_adoption(
    accounts: DataFrame,
    events: DataFrame,
    today: date,
    by: Sequence[str] = ("segment", "country_code", "acquisition_channel"),
    lookback_days: int = ADOPTION_DAYS,
) -> DataFrame:
    """Return each feature's recent adoption rate among active accounts, even if it is unused."""
    usage = aggregate_by_account(
        events.filter(_is_recent(today, lookback_days)),
        **feature_usage_aggs(today, lookback_days),
    )
    counts = summarise_slices(
        join_rollups(accounts.filter(IS_ACTIVE_ACCOUNT), [usage], ACCOUNT_KEY),
        by,
        active_accounts="count(*)",
        **{name: f"count_if({name})" for name in FEATURE_FLAGS},
    )
    per_feature = melt(
        counts, "feature", "using_accounts", {name: name for name in FEATURE_FLAGS}
    )
    return per_feature.selectExpr(
        *SLICE_COLUMNS,
        "feature",
        "active_accounts",
        "using_accounts",
        f"{percent('using_accounts', 'active_accounts')} AS adoption_rate",
    )


def multi_feature_adoption(
    accounts: DataFrame,
    events: DataFrame,
    by: str = "segment",
    min_features: int = MULTI_FEATURE_COUNT,
) -> DataFrame:
    """Count accounts that ever used multiple features and compare their churn with the rest."""
    labelled = derive(
        join_rollups(
            accounts,
            [aggregate_by_account(events, features=FEATURE_COUNT)],
            ACCOUNT_KEY,
        ),
        **{by: fill_null(by, UNKNOWN)},
        is_broad=f"coalesce(features, 0) >= {min_features:d}",
    )

    def churn_rate(condition: str) -> str:
        return percent(
            f"count_if({condition} AND is_churned = 1)", f"count_if({condition})"
        )

    return summarise(
        labelled,
        [by],
        account_count="count(*)",
        multi_feature_accounts="count_if(is_broad)",
        multi_feature_rate=percent("count_if(is_broad)", "count(*)"),
        multi_feature_churn_rate=churn_rate("is_broad"),
        other_churn_rate=churn_rate("NOT is_broad"),
    )


def platform_split(
    events: DataFrame, by: Sequence[str] = ("event_year_month",)
) -> DataFrame:
    """Count events, users and accounts per platform within each `by` group (default: month)."""
    usage = summarise(
        derive(events, platform=fill_null("platform", UNKNOWN)),
        [*by, "platform"],
        event_count=ALL_EVENTS,
        core_events=CORE_EVENTS,
        user_count="count(DISTINCT user_id)",
        account_count="count(DISTINCT account_id)",
    )
    with_totals = with_group_totals(usage, by, all_events="sum(event_count)")
    return derive(with_totals, event_share=percent("event_count", "all_events")).drop(
        "all_events"
    )


def aggregate_admin_activity(events: DataFrame) -> DataFrame:
    """Return deal management and automation flags for each user with either type of event."""
    admin_events = events.filter(
        is_in("feature_category", (DEAL_CATEGORY, AUTOMATION_CATEGORY))
    )
    return summarise(
        admin_events.filter("user_id IS NOT NULL"), ["user_id"], **ADMIN_ACTIVITY_AGGS
    )


def admin_engagement(
    users: DataFrame, accounts: DataFrame, events: DataFrame, by: str = "segment"
) -> DataFrame:
    """Count administrators who manage deals or set up automation, grouped by an account column."""
    measures = {
        "admin_count": "count(*)",
        "deal_admins": "count_if(manages_deals)",
        "automation_admins": "count_if(automates)",
        "engaged_admins": "count_if(manages_deals OR automates)",
    }
    admins = join_rollups(
        users.filter("is_admin = 1"), [aggregate_admin_activity(events)], ["user_id"]
    )
    per_account = join_rollups(
        summarise(admins, ACCOUNT_KEY, **measures), [accounts], ACCOUNT_KEY
    )
    totals = summarise(
        derive(per_account, **{f"account_{by}": fill_null(by, UNKNOWN)}),
        [f"account_{by}"],
        **{name: f"sum({name})" for name in measures},
    )
    return derive(totals, engagement_rate=percent("engaged_admins", "admin_count"))


def cohort_retention(
    accounts: DataFrame, events: DataFrame, today: date, by: Sequence[str] = ()
) -> DataFrame:
    """Return the share of each cohort's accounts that are active in each week since signup.

    Event dates are packed into bitsets first, so the join reads one row per account per 64 days.
    `by` splits cohorts by account columns; each subgroup covers its cohort's full range of weeks.
    """
    signups = accounts.selectExpr(
        "account_id", "cohort_month", *by, "date(account_created_at) AS signup_date"
    ).filter(f"signup_date <= {literal(today)}")
    day_bitsets = pack_bitsets(
        events.filter(f"event_date <= {literal(today)}"),
        ACCOUNT_KEY,
        "unix_date(event_date)",
    )
    active_days = derive(
        unpack_bitsets(day_bitsets.join(signups, ACCOUNT_KEY), "day"),
        age="day - unix_date(signup_date)",
    )
    week_bitsets = pack_bitsets(
        active_days.filter("age >= 0"), [*ACCOUNT_KEY, "cohort_month", *by], "age DIV 7"
    )
    group_keys = ["cohort_month", *by, "week_no"]
    active_counts = summarise(
        unpack_bitsets(week_bitsets, "week_no"), group_keys, active_accounts="count(*)"
    )
    cohorts = summarise(
        signups,
        ["cohort_month", *by],
        cohort_size="count(*)",
        last_week=f"int(datediff({literal(today)}, min(signup_date)) DIV 7)",
    )
    if by:
        with_max_week = with_group_totals(
            cohorts, ["cohort_month"], oldest="max(last_week)"
        )
        cohorts = derive(with_max_week, last_week="oldest")
    week_spine = cohorts.selectExpr(
        "cohort_month", *by, "explode(sequence(0, last_week)) AS week_no", "cohort_size"
    )
    retention = densify(week_spine, active_counts, group_keys)
    return derive(retention, retention_rate=percent("active_accounts", "cohort_size"))


def team_acceptance_and_recency(
    users: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = (ALL, "job_role", "account_id"),
) -> DataFrame:
    """Return the invite acceptance rate and user counts by recency band for each slice.

    Invitations are not recorded, so every user is assumed to have been invited. Account slices
    exclude IDs missing from `accounts`, but their users still count in all other slices.
    """
    bands = zip(
        ("seen_0_7d", "seen_8_14d", "seen_15_30d", "dormant", "never_seen"),
        (*RECENCY_DAYS, DORMANT, NEVER_SEEN),
        strict=True,
    )
    accepted_count = "count_if(user_status = 'active')"
    metrics = summarise(
        explode_slices(users, by).filter(
            "slice_by <> 'account_id' OR account_id IS NOT NULL"
        ),
        SLICE_COLUMNS,
        user_count="count(*)",
        accepted_users=accepted_count,
        acceptance_rate=percent(accepted_count, "count(*)"),
        **{name: f"count_if(recency_band = {literal(label)})" for name, label in bands},
    )
    known_accounts = accounts.selectExpr(
        "account_id AS slice_value", "true AS is_known"
    )
    valid_slices = join_rollups(metrics, [known_accounts], ["slice_value"]).filter(
        "slice_by <> 'account_id' OR is_known"
    )
    return valid_slices.selectExpr(*metrics.columns)
