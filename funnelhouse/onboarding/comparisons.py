"""Compare onboarding completion across applicant segments and test for statistical significance.

These functions join user progress or effort with `user_segments`, each with one row per user.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.buckets import Buckets
from funnelhouse.functions.logic import literal, is_in, value_if
from funnelhouse.functions.numbers import ratio, rounded_percent
from funnelhouse.functions.statistics import chi_square_p_value
from funnelhouse.onboarding.funnel import includes_step
from funnelhouse.onboarding.steps import STEPS, TECHNICAL_STEPS, USER_KEY
from funnelhouse.operators.distributions import describe, quantile_buckets
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.ordering import top_k, with_group_totals
from funnelhouse.operators.relational import derive, reusable, summarise
from funnelhouse.operators.reshape import ALL, unpivot_attributes, melt

ATTRIBUTE_GROUPS = {
    "profile": ("country", "age_band", "acquisition_source", "fraud_risk_bucket"),
    "device": ("device_type", "os", "camera_quality_bucket"),
    "network": ("network_type", "latency_bucket", "upload_speed_bucket"),
}
ATTRIBUTES = tuple(name for names in ATTRIBUTE_GROUPS.values() for name in names)

# Buckets used to compare drop-off rates.
CAMERA_QUALITY_BUCKETS = Buckets(
    (0, 3, 6, 10), ("low(1-3)", "mid(4-6)", "high(7-10)"), include_lowest=True
)
LATENCY_QUARTILES = ("low", "mid_low", "mid_high", "high")
UPLOAD_QUARTILES = ("slow", "mid_slow", "mid_fast", "fast")

_SEGMENT_KEYS = ["attribute", "segment"]


def completion_by_segment(
    progress: DataFrame, segments: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each segment's completion rate (all users) and approval rate (users who started).

    Network attributes exclude users who never started, as they are not meaningful for those users.
    """
    has_started = "has_completed IS NOT NULL"
    segment_users = unpivot_attributes(
        join_rollups(segments, [progress], USER_KEY), attributes
    )
    return summarise(
        segment_users.filter(
            f"{has_started} OR NOT {is_in('attribute', ATTRIBUTE_GROUPS['network'])}"
        ),
        _SEGMENT_KEYS,
        total_users="count(*)",
        started_users=f"count_if({has_started})",
        completed="count_if(has_completed)",
        completion_rate=rounded_percent("count_if(has_completed)", "count(*)"),
        approval_rate=ratio("count_if(has_completed)", f"count_if({has_started})"),
    )


def at_risk_segments(completion: DataFrame, k: int = 5) -> DataFrame:
    """Return the k `completion_by_segment` rows with the lowest completion rate, excluding `os`."""
    return top_k(
        completion.filter("attribute <> 'os'"), ["completion_rate", *_SEGMENT_KEYS], k
    )


def segment_significance(completion: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test for equal completion rates across each attribute's segments."""
    with_totals = with_group_totals(
        completion,
        ["attribute"],
        all_users="sum(total_users)",
        all_completed="sum(completed)",
    )
    # A segment's two contingency cells have the same squared residual, so they share one term.
    expected = "(total_users * (all_completed / all_users))"
    variance = f"{expected} * ((all_users - all_completed) / all_users)"
    test_statistics = summarise(
        with_totals,
        ["attribute"],
        user_count="sum(total_users)",
        degrees_of_freedom="int(count(*) - 1)",
        chi_square=value_if(
            "count(*) > 1", f"sum({ratio(f'pow(completed - {expected}, 2)', variance)})"
        ),
    )
    return derive(
        test_statistics, p_value=chi_square_p_value("chi_square", "degrees_of_freedom")
    )


def time_to_verify(
    effort: DataFrame, segments: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Aggregate the time and effort metrics from `effort_to_approval`, overall and per segment."""
    approved_users = reusable(
        join_rollups(effort, [segments.select(*USER_KEY, *attributes)], USER_KEY)
    )
    segment_users = unpivot_attributes(
        derive(approved_users, **{ALL: literal(ALL)}), [ALL, *attributes]
    )
    totals = summarise(
        segment_users,
        _SEGMENT_KEYS,
        approved_users="count(*)",
        mean_steps=ratio("sum(steps_to_approval)", "count(*)"),
        mean_sessions=ratio("sum(session_count)", "count(*)"),
        retry_rate=ratio("sum(retried_events)", "sum(steps_to_approval)"),
        mean_seconds=ratio("sum(seconds_to_verify)", "count(seconds_to_verify)"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    duration_stats = describe(
        segment_users, _SEGMENT_KEYS, "seconds_to_verify", quantiles
    )
    return join_rollups(
        totals, [duration_stats.select(*_SEGMENT_KEYS, *quantiles)], _SEGMENT_KEYS
    )


def drop_rate_by_segment(
    progress: DataFrame, equipment: DataFrame, steps: Sequence[str] = TECHNICAL_STEPS
) -> DataFrame:
    """Compute each segment's drop-off rate among users who reach a step, or 0 if none reach it."""
    users = quantile_buckets(
        reusable(
            join_rollups(
                progress.select(*USER_KEY, "reached", "last_step_no"),
                [equipment],
                USER_KEY,
            )
        ),
        latency_quartile=("latency_ms", LATENCY_QUARTILES),
        upload_quartile=("upload_speed_mbps", UPLOAD_QUARTILES),
    )
    segment_users = unpivot_attributes(
        derive(
            users, camera_bucket=CAMERA_QUALITY_BUCKETS.label("camera_quality_score")
        ),
        ("network_type", "camera_bucket", "latency_quartile", "upload_quartile"),
    )
    dropped_count = "count_if(last_step_no = step_no)"
    reached_count = f"count_if({includes_step('reached', 'step_no')})"
    return summarise(
        melt(
            segment_users,
            "kyc_step",
            "step_no",
            {step: str(STEPS.index(step) + 1) for step in steps},
        ),
        [*_SEGMENT_KEYS, "kyc_step"],
        users_reached=reached_count,
        drop_users=dropped_count,
        drop_rate=f"coalesce({ratio(dropped_count, reached_count)}, 0)",
    )
