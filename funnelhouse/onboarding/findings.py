"""Summary table of the key findings from the onboarding analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import literal
from funnelhouse.onboarding.comparisons import at_risk_segments
from funnelhouse.onboarding.steps import STEPS
from funnelhouse.operators.ordering import top_k
from funnelhouse.operators.relational import derive, stack


def top_drop_offs(funnel: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k `funnel_summary` rows by drop_off, excluding the first and last steps."""
    intermediate_steps = funnel.filter(f"step_no BETWEEN 2 AND {len(STEPS) - 1}")
    return top_k(intermediate_steps, [F.desc("drop_off"), "step_no"], k)


def _findings_section(name: str, df: DataFrame, /, **column_exprs: str) -> DataFrame:
    """Project `df` onto the findings schema using the given column expressions."""
    projection = {
        "section": literal(name),
        "place": "place",
        "detail": "string(NULL)",
    } | column_exprs
    return derive(df, **projection).select(
        "section", "place", "subject", "detail", "amount", "pct"
    )


def build_findings(
    outcomes: DataFrame, funnel: DataFrame, friction: DataFrame, completion: DataFrame
) -> DataFrame:
    """Combine completion, top drop-offs, friction types and at-risk segments into one table."""
    completion_section = _findings_section(
        "completion",
        outcomes,
        place="1",
        subject="'all'",
        amount="completed",
        pct="completed_pct",
    )
    drop_off_section = _findings_section(
        "drop_off",
        top_drop_offs(funnel),
        subject="kyc_step",
        amount="drop_off",
        pct="drop_off_rate",
    )
    friction_section = _findings_section(
        "friction",
        friction,
        place="friction_no",
        subject="friction",
        amount="affected_events",
        pct="affected_pct",
    )
    at_risk_section = _findings_section(
        "at_risk",
        at_risk_segments(completion),
        subject="attribute",
        detail="segment",
        amount="total_users",
        pct="completion_rate",
    )
    return stack(
        [completion_section, drop_off_section, friction_section, at_risk_section]
    )
