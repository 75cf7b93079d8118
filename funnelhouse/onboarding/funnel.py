"""Funnel metrics: how many users reach, pass and drop off at each step.

`user_progress` aggregates events to one row of bitsets per user in a single shuffle. All other
metrics are derived from those rows. The funnel is unordered: users can reach a step without
reaching the previous one, so conversion may exceed 100% and losses may be negative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal, literals
from funnelhouse.functions.numbers import ratio, rounded_percent
from funnelhouse.onboarding.steps import (
    ABANDONED,
    FAILED,
    HAS_USER,
    STEPS,
    SUCCEEDED,
    USER_KEY,
    step_number,
)
from funnelhouse.operators.relational import derive, scalar, summarise

MAX_STEPS = 63

# Maps each per-user bitset to the event condition that sets a step's bit.
STEP_BITSET_CONDITIONS = {
    "reached": "true",
    "succeeded": SUCCEEDED,
    "failed": FAILED,
    "abandoned": ABANDONED,
}


def user_progress(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Return each user's `reached`, `succeeded`, `failed` and `abandoned` steps and final outcome.

    The bitsets hold one bit per step; test them with `includes_step`. last_step_no, last_failed
    and last_abandoned describe the event with the highest ID. Duplicate events have no effect.
    """
    if len(steps) > MAX_STEPS:
        raise ValueError(f"a funnel can have at most {MAX_STEPS} steps")

    def build_step_bitset(condition: str) -> str:
        return f"coalesce(bit_or(IF({condition}, shiftleft(1L, step_no - 1), 0)), 0)"

    return summarise(
        derive(events.filter(HAS_USER), step_no=step_number(steps)),
        USER_KEY,
        **{
            name: build_step_bitset(condition)
            for name, condition in STEP_BITSET_CONDITIONS.items()
        },
        last_step_no="max_by(step_no, event_id)",
        last_failed=f"max_by({FAILED}, event_id)",
        last_abandoned=f"max_by({ABANDONED}, event_id)",
        has_completed=f"max_by(step_no, event_id) <=> {len(steps)}",
    )


def includes_step(bitset: str, step_no: int | str) -> str:
    """Return a SQL predicate that checks whether a `user_progress` bitset contains the step."""
    return f"getbit({bitset}, {step_no} - 1) = 1"


def user_step_matrix(progress: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Return per-user 0/1 indicator columns reached_N and succeeded_N for every step."""
    indicator_exprs = (
        f"int({includes_step(bitset, step_no)}) AS {bitset}_{step_no}"
        for bitset in ("reached", "succeeded")
        for step_no in range(1, len(steps) + 1)
    )
    return progress.selectExpr(*USER_KEY, *indicator_exprs)


def _step_measures(step_no: int) -> dict[str, str]:
    """Build one step's aggregates over `user_progress`. Spark computes shared counts only once."""

    def count_users(bitset: str, target_step: int = step_no) -> str:
        return f"count_if({includes_step(bitset, target_step)})"

    skipped_step = f"{includes_step('reached', step_no + 1)} AND NOT {includes_step('succeeded', step_no)}"
    is_first, prev_step = step_no == 1, step_no - 1
    return {
        **{f"users_{name}": count_users(name) for name in STEP_BITSET_CONDITIONS},
        "users_at_start": count_users("reached", 1),
        "users_reaching_next": count_users("reached", step_no + 1),
        "users_skipping": f"count_if({skipped_step})",
        "users_lost": (
            "0L"
            if is_first
            else f"{count_users('reached', prev_step)} - {count_users('reached')}"
        ),
        "drop_off": (
            "0L"
            if is_first
            else f"{count_users('reached')} - {count_users('succeeded', prev_step)}"
        ),
        "drop_users": f"count_if(last_step_no = {step_no})",
    }


def funnel_counts(
    progress: DataFrame, *measure_names: str, steps: Sequence[str] = STEPS
) -> DataFrame:
    """Return the requested user counts (default: all) per step, including steps with no events."""
    step_structs = []
    for step_no, step in enumerate(steps, 1):
        measures = _step_measures(step_no)
        fields = ", ".join(
            f"{measures[name]} AS {name}" for name in measure_names or measures
        )
        step_structs.append(
            f"struct({literal(step)} AS kyc_step, {step_no} AS step_no, {fields})"
        )
    return summarise(
        progress, [], steps=f"array({', '.join(step_structs)})"
    ).selectExpr("inline(steps)")


def _with_total_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.withColumn("total_users", scalar(users, "count(*)"))


def funnel_summary(
    progress: DataFrame, users: DataFrame, steps: Sequence[str] = STEPS
) -> DataFrame:
    """Compute per-step outcome counts, losses, and rates relative to the first step and all users.

    users_lost is the decrease in users reached since the previous step. drop_off is users reached
    minus the previous step's successes, so it is positive when users advance without passing.
    """
    outcome_columns = [f"users_{name}" for name in STEP_BITSET_CONDITIONS]
    comparison_columns = ("users_at_start", "drop_off", "users_lost")
    counts = funnel_counts(progress, *outcome_columns, *comparison_columns, steps=steps)
    return _with_total_users(counts, users).selectExpr(
        "kyc_step",
        "step_no",
        *outcome_columns,
        f"{ratio('users_reached', 'users_at_start')} AS reach_rate_vs_start",
        f"{ratio('users_succeeded', 'users_reached')} AS success_rate_at_step",
        f"{rounded_percent('users_reached', 'total_users')} AS reach_rate",
        f"{rounded_percent('users_succeeded', 'total_users')} AS success_rate",
        "drop_off",
        f"{rounded_percent('drop_off', 'users_reached')} AS drop_off_rate",
        "users_lost",
    )


def step_conversion(progress: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Compute the conversion rate from passing each non-final step to reaching the next."""
    counts = funnel_counts(
        progress,
        "users_succeeded",
        "users_reaching_next",
        "users_skipping",
        steps=steps,
    )
    return counts.filter(f"step_no < {len(steps)}").selectExpr(
        "kyc_step AS from_step",
        "step_no",
        f"elt(step_no + 1, {literals(steps)}) AS to_step",
        "users_succeeded AS users_succeeded_from",
        "users_reaching_next AS users_reached_to",
        "users_skipping",
        f"{rounded_percent('users_reaching_next', 'users_succeeded')} AS conversion_rate",
    )


def drop_off_by_step(
    progress: DataFrame, users: DataFrame, steps: Sequence[str] = STEPS
) -> DataFrame:
    """Count users whose last event is at each non-final step, and rank the steps by that count."""
    counts = funnel_counts(progress, "drop_users", "users_reached", steps=steps)
    return _with_total_users(
        counts.filter(f"step_no < {len(steps)}"), users
    ).selectExpr(
        "kyc_step AS drop_step",
        "step_no",
        "drop_users",
        "users_reached",
        f"{ratio('drop_users', 'users_reached')} AS drop_rate_given_reached",
        f"{rounded_percent('drop_users', 'total_users')} AS pct_of_all_users",
        # An unpartitioned window is safe here: there is only one row per step.
        "row_number() OVER (ORDER BY drop_users DESC, step_no) AS drop_rank",
    )


def outcome_summary(progress: DataFrame, users: DataFrame) -> DataFrame:
    """Compute overall outcome counts and rates.

    Completion is based on each user's last step; failure and abandonment on their last status.
    """
    outcomes = {
        "completed": "has_completed",
        "failed": "last_failed",
        "abandoned": "last_abandoned",
    }
    counts = summarise(
        progress,
        [],
        users_with_events="count(*)",
        **{name: f"count_if({condition})" for name, condition in outcomes.items()},
    )
    return _with_total_users(counts, users).selectExpr(
        "total_users",
        *counts.columns,
        *(f"{rounded_percent(name, 'total_users')} AS {name}_pct" for name in outcomes),
        f"{ratio('completed', 'users_with_events')} AS approval_rate",
    )
