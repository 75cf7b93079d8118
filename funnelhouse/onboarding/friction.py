"""Onboarding friction metrics: failures, errors, retries, duration and equipment quality.

All functions accept raw or enriched events. Duplicate rows do not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import literal, is_in, value_if
from funnelhouse.functions.numbers import ratio, rounded_percent
from funnelhouse.functions.statistics import correlation
from funnelhouse.onboarding.steps import (
    ABANDONED,
    DOCUMENT_STEPS,
    FAILED,
    HAS_USER,
    PROCESS_STEPS,
    STATUSES,
    STEPS,
    TECHNICAL_STEPS,
    USER_KEY,
    filter_by_steps,
    count_events,
    deduplicate_events,
    step_number,
    step_table,
)
from funnelhouse.operators.bitsets import pack_bitsets, unpack_bitsets
from funnelhouse.operators.distributions import describe
from funnelhouse.operators.joins import join_rollups, lookup
from funnelhouse.operators.ordering import running_totals, with_group_totals
from funnelhouse.operators.relational import (
    derive,
    literal_table,
    reusable,
    stack,
    summarise,
)
from funnelhouse.operators.reshape import unpivot_attributes, unpivot_metrics

TECHNICAL_FACTORS = (
    "network_type",
    "camera_quality_bucket",
    "latency_bucket",
    "upload_speed_bucket",
)
EQUIPMENT_METRICS = (
    "camera_quality_score",
    "latency_ms",
    "packet_loss",
    "upload_speed_mbps",
)

# Maps each friction type to the steps it affects and the outcome it causes.
FRICTION_TYPES = {
    "document": (DOCUMENT_STEPS, FAILED),
    "technical": (TECHNICAL_STEPS, FAILED),
    "process": (PROCESS_STEPS, ABANDONED),
}


def status_distribution(events: DataFrame) -> DataFrame:
    """Count events and users per step and status, including combinations with no events.

    A user is counted under every status they had, so the denominator for user shares is the sum of
    the user counts for the three standard statuses. Other statuses have a null user share.
    """
    group_keys = ["step_no", "status"]
    valid_events = derive(
        filter_by_steps(events).filter("status IS NOT NULL"), step_no=step_number()
    )
    user_statuses = unpack_bitsets(
        pack_bitsets(valid_events.filter(HAS_USER), ["status", *USER_KEY], "step_no"),
        "step_no",
    )
    standard_statuses = literal_table(
        events.sparkSession, {"status": "string"}, [[s] for s in STATUSES]
    )
    counts = stack(
        [
            count_events(valid_events, group_keys),
            summarise(user_statuses, group_keys, users="count(*)"),
            standard_statuses,
        ]
    )

    def sum_at_step(step_no: int, column: str) -> str:
        return f"sum(IF(step_no = {step_no}, coalesce({column}, 0), 0))"

    step_structs = ", ".join(
        f"struct({literal(step)} AS kyc_step, {step_no} AS step_no, "
        f"{sum_at_step(step_no, 'events')} AS event_count, {sum_at_step(step_no, 'users')} AS user_count)"
        for step_no, step in enumerate(STEPS, 1)
    )
    per_status = summarise(counts, ["status"], steps=f"array({step_structs})")
    step_status_counts = per_status.selectExpr("status", "inline(steps)")
    standard_user_count = value_if(is_in("status", STATUSES), "user_count")
    with_totals = with_group_totals(
        step_status_counts,
        ["step_no"],
        all_events="sum(event_count)",
        all_users=f"sum({standard_user_count})",
    )
    return with_totals.selectExpr(
        "kyc_step",
        *group_keys,
        "event_count",
        f"{ratio('event_count', 'all_events')} AS event_share",
        "user_count",
        f"{ratio(standard_user_count, 'all_users')} AS user_share",
    )


def error_codes_by_step(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Count failures per step and error code, with each code's share and rank within the step."""
    failures = filter_by_steps(events, steps).filter(
        f"{FAILED} AND error_code IS NOT NULL"
    )
    counts = count_events(failures, ["kyc_step", "error_code"])
    # Error codes can be free text, so their cardinality may approach a step's failure count.
    sort_order = [F.desc("events"), "error_code"]
    ranked = running_totals(
        counts, ["kyc_step"], sort_order, codes="1", failures="events"
    )
    return ranked.selectExpr(
        "kyc_step",
        f"{step_number()} AS step_no",
        "error_code",
        "events AS failed_events",
        f"{ratio('events', 'failures_total')} AS step_share",
        "int(codes) AS code_rank",
    )


def step_friction(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Compute duration, retry, failure and abandonment metrics per step, even with no events."""
    step_key = ["kyc_step"]
    event_columns = (*step_key, "status", "duration_seconds", "retry_count")
    per_duration = summarise(
        deduplicate_events(filter_by_steps(events, steps), *event_columns),
        [*step_key, "duration_seconds"],
        n="count(*)",
        failed=f"count_if({FAILED})",
        abandoned=f"count_if({ABANDONED})",
        retry_counts="count(retry_count)",
        retries="sum(retry_count)",
        most_retries="max(retry_count)",
        retried="count_if(retry_count > 0)",
    ).transform(reusable)
    duration_stats = describe(
        per_duration, step_key, "duration_seconds", {"median_duration": 0.5}, "n"
    )
    totals = summarise(
        per_duration,
        step_key,
        events="sum(n)",
        mean_retries=ratio("sum(retries)", "sum(retry_counts)"),
        max_retries="max(most_retries)",
        retry_rate=ratio("sum(retried)", "sum(retry_counts)"),
        fail_pct=rounded_percent("sum(failed)", "sum(n)"),
        abandon_pct=rounded_percent("sum(abandoned)", "sum(n)"),
    )
    return join_rollups(
        step_table(events.sparkSession, steps), [duration_stats, totals], step_key
    ).selectExpr(
        *step_key,
        "step_no",
        "coalesce(events, 0) AS event_count",
        "mean_value AS mean_duration",
        "median_duration",
        "mean_retries",
        "max_retries",
        "retry_rate",
        "fail_pct",
        "abandon_pct",
    )


def friction_summary(events: DataFrame) -> DataFrame:
    """Count total and affected events at each friction type's steps. The types overlap."""
    conditions, row_exprs = {}, []
    for friction_no, (friction_type, (steps, outcome)) in enumerate(
        FRICTION_TYPES.items(), 1
    ):
        conditions[f"at_{friction_type}"] = is_in("kyc_step", steps)
        conditions[f"hit_by_{friction_type}"] = (
            f"{is_in('kyc_step', steps)} AND {outcome}"
        )
        row_exprs.append(
            f"{literal(friction_type)}, {friction_no}, at_{friction_type}, hit_by_{friction_type}"
        )
    per_type = count_events(events, [], **conditions).selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) "
        "AS (friction, friction_no, event_count, affected_events)"
    )
    return derive(
        per_type, affected_pct=rounded_percent("affected_events", "event_count")
    )


def technical_friction(
    events: DataFrame, equipment: DataFrame, factors: Sequence[str] = TECHNICAL_FACTORS
) -> DataFrame:
    """Compute the failure rate on the technical steps for each value of each equipment factor."""
    per_user = count_events(
        filter_by_steps(events, TECHNICAL_STEPS), USER_KEY, failed=FAILED
    )
    return summarise(
        unpivot_attributes(per_user.join(equipment, USER_KEY), factors),
        ["attribute", "segment"],
        event_count="sum(events)",
        failed_events="sum(failed)",
        fail_pct=rounded_percent("sum(failed)", "sum(events)"),
    )


def failure_correlations(events: DataFrame, equipment: DataFrame) -> DataFrame:
    """Correlate equipment metrics and duration with failure and abandonment at each step."""
    valid_events = filter_by_steps(events).filter(is_in("status", STATUSES))
    attempts = derive(
        deduplicate_events(
            valid_events, *USER_KEY, "kyc_step", "status", "duration_seconds"
        ),
        failed=f"double({FAILED})",
        abandoned=f"double({ABANDONED})",
    )
    metrics = equipment.selectExpr(*USER_KEY, *EQUIPMENT_METRICS)
    enriched_attempts = lookup(attempts, metrics, USER_KEY, sized_by=events)
    return summarise(
        unpivot_metrics(enriched_attempts, [*EQUIPMENT_METRICS, "duration_seconds"]),
        ["kyc_step", "metric"],
        event_count="count(*)",
        fail_correlation=correlation("value", "failed"),
        abandon_correlation=correlation("value", "abandoned"),
    )
