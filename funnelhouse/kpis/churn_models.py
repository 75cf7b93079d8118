"""Churn models: engagement score weight calibration and churn prediction from early activity."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, flag, literal
from funnelhouse.operators.joins import join_rollups, daily_sums_in_window
from funnelhouse.operators.logistic import odds_ratios
from funnelhouse.operators.relational import stack, summarise
from funnelhouse.operators.scorecard import predict_probability
from funnelhouse.warehouse.activation import (
    ACCOUNT_KEY,
    MAX_COMPONENT_POINTS,
    SIGNUP_WINDOW_DAYS,
    SCORE_SCALE,
    engagement_score_components,
)
from funnelhouse.warehouse.events import is_event
from funnelhouse.warehouse.vocabulary import FEATURE_FLAGS

PROFILE_COLUMNS = (
    "segment",
    "acquisition_channel",
    "country_code",
    "industry",
    "employee_band",
)


def engagement_weight_calibration(
    account_health: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate the churn odds ratio of maximum versus zero points for each score component."""
    normalised_scores = {
        name: f"{scaled_points} / {MAX_COMPONENT_POINTS * SCORE_SCALE}"
        for name, scaled_points in engagement_score_components(as_of).items()
    }
    return odds_ratios(account_health, "is_churned", normalised_scores).selectExpr(
        "term", "odds_ratio", "trials AS account_count", "hits AS churned_accounts"
    )


def build_early_features(
    accounts: DataFrame,
    events: DataFrame,
    deals: DataFrame,
    days: int = SIGNUP_WINDOW_DAYS,
) -> DataFrame:
    """Aggregate account activity within `days` days of signup, omitting accounts with none."""
    activity = stack(
        [
            events.selectExpr(
                *ACCOUNT_KEY,
                "event_date AS day",
                "1 AS events",
                "is_core_event AS core_events",
                *(f"{flag(is_event(name))} AS {name}" for name in FEATURE_FLAGS),
            ),
            deals.selectExpr(*ACCOUNT_KEY, "created_date AS day", "1 AS deals"),
        ]
    )
    signups = accounts.selectExpr(
        *ACCOUNT_KEY, "date(account_created_at) AS start_date"
    )
    return summarise(
        daily_sums_in_window(activity, signups, ACCOUNT_KEY, days),
        ACCOUNT_KEY,
        **{
            name: f"sum({name})"
            for name in ("events", "core_events", *FEATURE_FLAGS, "deals")
        },
        active_days="count(events)",
        core_days="count_if(core_events > 0)",
    )


def early_churn_model(
    accounts: DataFrame,
    events: DataFrame,
    deals: DataFrame,
    today: date,
    test_from: date,
    days: int = SIGNUP_WINDOW_DAYS,
) -> DataFrame:
    """Predict the churn probability of each account that has completed its first `days` days.

    The model is trained on accounts created before `test_from`. It uses only profile and early
    behaviour features, so later accounts form a holdout set without data leakage.
    """
    split = case_when(
        {"train": f"account_created_at < {literal(test_from)}"}, otherwise="test"
    )
    eligible = accounts.filter(
        f"account_created_at < {literal(today - timedelta(days=days))}"
    )
    features = build_early_features(eligible, events, deals, days)
    log_buckets = [
        f"floor(log2(1 + coalesce({name}, 0)))"
        for name in features.drop(*ACCOUNT_KEY).columns
    ]
    examples = eligible.selectExpr(
        *ACCOUNT_KEY, f"{split} AS data_split", "is_churned", *PROFILE_COLUMNS
    )
    predictions = predict_probability(
        join_rollups(examples, [features], ACCOUNT_KEY),
        label="is_churned",
        is_training="data_split = 'train'",
        themes={"profile": PROFILE_COLUMNS, "behaviour": log_buckets},
        name="churn_probability",
    )
    return predictions.selectExpr(
        *ACCOUNT_KEY, "data_split", "is_churned", "churn_probability"
    )
