"""Onboarding models for failure risk factors and completion probability."""

from datetime import date

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, flag, literal
from funnelhouse.onboarding.comparisons import ATTRIBUTE_GROUPS, ATTRIBUTES
from funnelhouse.onboarding.steps import (
    FAILED,
    SUCCEEDED,
    TECHNICAL_STEPS,
    USER_KEY,
    filter_by_steps,
    count_events,
)
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.logistic import Strata, odds_ratios
from funnelhouse.operators.scorecard import predict_probability

# Suspected causes of failure at the technical steps.
RISK_FACTORS = {
    "weak_camera": "camera_quality_score < 5",
    "high_latency": "latency_ms > 200",
    "network_3g": "network_type = '3G'",
    "slow_upload": "upload_speed_mbps <= 5",
    "high_risk": "fraud_risk_score > 0.5",
}


def failure_odds(events: DataFrame, segments: DataFrame) -> DataFrame:
    """Estimate each risk factor's adjusted odds ratio for failure at each technical step.

    Events are pre-aggregated per user and step before the join to segments.
    """
    pass_fail_events = filter_by_steps(events, TECHNICAL_STEPS).filter(
        f"{SUCCEEDED} OR {FAILED}"
    )
    attempts = count_events(pass_fail_events, [*USER_KEY, "kyc_step"], failures=FAILED)
    estimates = odds_ratios(
        join_rollups(attempts, [segments], USER_KEY),
        hits="failures",
        factors={name: flag(condition) for name, condition in RISK_FACTORS.items()},
        trials="events",
        strata=Strata("kyc_step", TECHNICAL_STEPS),
    )
    return estimates.selectExpr(
        "kyc_step", "term", "odds_ratio", "trials_with_term AS event_count"
    )


def completion_model(
    users: DataFrame, segments: DataFrame, progress: DataFrame, test_from: date
) -> DataFrame:
    """Predict each applicant's completion probability from features available at signup.

    Users who signed up on or after `test_from` form the test set. All others are used for training.
    """
    split_expr = case_when(
        {"test": f"signup_time >= {literal(test_from)}"}, otherwise="train"
    )
    applicants = join_rollups(
        segments.join(users, USER_KEY, "left_semi"), [progress], USER_KEY
    )
    examples = applicants.selectExpr(
        *USER_KEY,
        f"{split_expr} AS data_split",
        f"{flag('has_completed')} AS completed",
        *ATTRIBUTES,
    )
    scored = predict_probability(
        examples,
        label="completed",
        is_training="data_split = 'train'",
        themes=ATTRIBUTE_GROUPS,
        name="completion_probability",
    )
    return scored.selectExpr(
        *USER_KEY, "data_split", "completed", "completion_probability"
    )
