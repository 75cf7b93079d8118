"""Onboarding funnel steps, attempt statuses and shared event helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import is_in, translate
from funnelhouse.operators.bitsets import count_distinct_ids
from funnelhouse.operators.relational import literal_table

# The steps in funnel order.
STEPS = (
    "start_kyc",
    "phone_verification",
    "personal_information",
    "document_upload",
    "document_validation",
    "selfie_capture",
    "face_match",
    "address_verification",
    "manual_review",
    "kyc_approved",
)

# Steps grouped by source of friction: documents, camera and network, and form filling.
DOCUMENT_STEPS = ("document_upload", "document_validation")
TECHNICAL_STEPS = (*DOCUMENT_STEPS, "selfie_capture", "face_match")
PROCESS_STEPS = ("phone_verification", "personal_information", "address_verification")

STATUSES = ("success", "fail", "abandon")
SUCCEEDED, FAILED, ABANDONED = (f"status = '{status}'" for status in STATUSES)
IS_APPROVAL = f"kyc_step = '{STEPS[-1]}'"

USER_KEY = ["user_id"]
HAS_USER = "user_id IS NOT NULL"

# An event belongs to a session only if the user id also matches.
SESSION_KEYS = ["session_id", "user_id"]


def step_number(steps: Sequence[str] = STEPS) -> str:
    """Return a SQL expression for the 1-based position of `kyc_step`, null for an unknown step."""
    return translate("kyc_step", {step: number for number, step in enumerate(steps, 1)})


def step_table(spark: SparkSession, steps: Sequence[str] = STEPS) -> DataFrame:
    """Build a lookup table mapping each `kyc_step` to its `step_no` in the funnel."""
    rows = [(step, STEPS.index(step) + 1) for step in steps]
    return literal_table(spark, {"kyc_step": "string", "step_no": "int"}, rows)


def filter_by_steps(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Filter events to the given steps."""
    return events.filter(is_in("kyc_step", steps))


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events. Duplicates are identical rows, so only the named columns are shuffled."""
    return (events.selectExpr("event_id", *columns) if columns else events).distinct()


def count_events(
    events: DataFrame, by: Sequence[str], /, **conditions: str
) -> DataFrame:
    """Count distinct events per group, in total (as `events`) and for each condition."""
    return count_distinct_ids(events, "event_id", by, events="true", **conditions)
