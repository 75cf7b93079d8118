"""KPI queries with default slices, computed directly from the staging tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.kpis import churn_models, deals, engagement, growth, health, trials
from funnelhouse.sources.tables import Source, open_tables
from funnelhouse.warehouse import activation, star
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse

# Accounts created on or after this date are held out from churn model training.
DEFAULT_TEST_FROM = date(2025, 7, 1)


def trial_activation_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of trial accounts that perform a core action within a week."""
    warehouse = Warehouse.read(spark, source)
    return trials.trial_activation_rate(warehouse.accounts, warehouse.events)


def time_to_first_core_action(spark: SparkSession, source: Source) -> DataFrame:
    """Return quartiles of hours to first core action for activated accounts."""
    warehouse = Warehouse.read(spark, source)
    return trials.time_to_first_core_action(warehouse.accounts, warehouse.events)


def activation_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Identify trial groups that miss the activation rate or time-to-activation targets."""
    warehouse = Warehouse.read(spark, source)
    return trials.activation_targets(warehouse.accounts, warehouse.events)


def activation_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of trial accounts that ever completed each activation step."""
    warehouse = Warehouse.read(spark, source)
    return trials.activation_funnel(warehouse.accounts, warehouse.events)


def first_touch_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return trial account activation and churn by first-touch event and platform."""
    warehouse = Warehouse.read(spark, source)
    return trials.first_touch_outcomes(warehouse.accounts, warehouse.events)


def trial_conversion(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of started trials that converted to paying accounts."""
    return trials.trial_conversion(Warehouse.read(spark, source, as_of).accounts, as_of)


def activation_window_calibration(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare conversion with and without activation by window length to test the 7-day rule."""
    warehouse = Warehouse.read(spark, source, as_of)
    return trials.activation_window_calibration(
        warehouse.accounts, warehouse.events, as_of
    )


def weekly_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count users with non-login activity in each ISO week."""
    warehouse = Warehouse.read(spark, source)
    return engagement.weekly_active_users(
        warehouse.events, warehouse.accounts, warehouse.users
    )


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly active users cheaply using theta sketches."""
    return engagement.approx_active_users(Warehouse.read(spark, source).events)


def feature_adoption(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of active accounts that used each feature in the last 30 days."""
    warehouse = Warehouse.read(spark, source, as_of)
    recent_events = warehouse.events_since(
        as_of.date() - timedelta(days=engagement.ADOPTION_DAYS)
    )
    return engagement.feature_adoption(warehouse.accounts, recent_events, as_of.date())


def multi_feature_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts that used three or more features and compare their churn with the rest."""
    warehouse = Warehouse.read(spark, source)
    return engagement.multi_feature_adoption(warehouse.accounts, warehouse.events)


def platform_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly usage by platform."""
    return engagement.platform_split(
        Warehouse.read(spark, source).activity_through("platform")
    )


def admin_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Count administrators who manage deals or set up automation, by account segment."""
    warehouse = Warehouse.read(spark, source)
    return engagement.admin_engagement(
        warehouse.users, warehouse.accounts, warehouse.events
    )


def cohort_retention(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return weekly retention rates for each signup cohort."""
    warehouse = Warehouse.read(spark, source, as_of)
    return engagement.cohort_retention(
        warehouse.accounts, warehouse.events, as_of.date()
    )


def team_acceptance_and_recency(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return invite acceptance rates and user recency bands to identify dormant teams."""
    warehouse = Warehouse.read(spark, source, as_of)
    return engagement.team_acceptance_and_recency(warehouse.users, warehouse.accounts)


def deal_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return win rate and average won deal value by deal and account attributes."""
    warehouse = Warehouse.read(spark, source)
    return deals.deal_performance(warehouse.fact_deals, warehouse.accounts)


def deal_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of days from deal creation to close."""
    warehouse = Warehouse.read(spark, source)
    return deals.deal_velocity(warehouse.dated_deals, warehouse.accounts)


def open_deal_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the EUR value of open deals at each stage."""
    warehouse = Warehouse.read(spark, source)
    return deals.open_deal_value(warehouse.fact_deals, warehouse.accounts)


def deal_stage_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of deals that advance from each stage to identify sales bottlenecks."""
    return deals.deal_stage_conversion(Warehouse.read(spark, source).dated_deals)


def revenue_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return deal value by sales region and market, with subtotals and a grand total."""
    warehouse = Warehouse.read(spark, source)
    geography = star.dim_geography(warehouse.clean_geography)
    return deals.revenue_by_region(warehouse.fact_deals, geography)


def monthly_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly account churn from the retained snapshots."""
    return growth.monthly_churn(open_tables(spark, source)["stage_accounts"])


def new_account_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return new accounts per month and month-over-month growth."""
    return growth.new_account_growth(Warehouse.read(spark, source).accounts)


def executive_summary(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise accounts, churn, activation, engagement and deal value in one row per region."""
    warehouse = Warehouse.read(spark, source, as_of)
    accounts = activation.account_health(
        warehouse.dim_account, warehouse.activity, warehouse.fact_deals, as_of
    )
    return health.executive_summary(accounts)


def engagement_distribution(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return account counts and engagement score statistics by segment and health band."""
    return health.engagement_distribution(
        Warehouse.read(spark, source, as_of).account_health
    )


def health_by_recent_use(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count health band transitions when rescoring on recent feature usage and login recency."""
    warehouse = Warehouse.read(spark, source, as_of)
    return health.health_by_recent_use(
        warehouse.account_health, warehouse.activity, as_of
    )


def seat_utilisation(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of paid seats in use and the number of accounts with no active users."""
    warehouse = Warehouse.read(spark, source, as_of)
    account_activity = activation.with_activity(
        warehouse.accounts, warehouse.activity, as_of
    )
    return health.seat_utilisation(
        activation.with_seat_counts(account_activity, warehouse.users)
    )


def days_since_core_activity(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return calendar days since each account's last core action to flag inactive accounts."""
    warehouse = Warehouse.read(spark, source, as_of)
    return health.days_since_core_activity(
        warehouse.accounts, warehouse.events, as_of.date()
    )


def churn_risk_ranking(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank non-churned accounts by churn risk to prioritise customer success outreach."""
    return health.churn_risk_ranking(
        Warehouse.read(spark, source, as_of).account_health
    )


def engagement_weight_calibration(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each engagement score component's effect on churn to reassess the equal weights."""
    accounts = Warehouse.read(spark, source, as_of).account_health
    return churn_models.engagement_weight_calibration(accounts, as_of)


def early_churn_model(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Predict each account's churn probability from its first two weeks."""
    warehouse = Warehouse.read(spark, source, as_of)
    return churn_models.early_churn_model(
        warehouse.accounts, warehouse.events, warehouse.deals, as_of.date(), test_from
    )
