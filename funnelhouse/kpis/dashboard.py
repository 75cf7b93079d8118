"""Dashboard pages and their KPIs, computed from pre-aggregated extracts instead of fact tables.

Rates are non-additive, but their numerators and denominators can be rolled up. Each extract
therefore stores sums at the combined grain of its slicers, and a KPI is a formula over those sums.
Two KPIs can't be derived from sums: the median uses a count per value, and active users are stored
as one row per user with a bitset of active weeks.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import SECONDS_PER_DAY
from funnelhouse.functions.numbers import percent, ratio
from funnelhouse.kpis.engagement import with_iso_week
from funnelhouse.kpis.trials import ACTIVATION_STEPS
from funnelhouse.operators.bitsets import unpack_bitsets
from funnelhouse.operators.relational import summarise
from funnelhouse.warehouse.activation import SCORE_SCALE
from funnelhouse.warehouse.vocabulary import FEATURE_FLAGS

_GEO_COLUMNS = ("region", "sales_region", "market", "country_code")
_FIRMOGRAPHIC_COLUMNS = ("segment", "acquisition_channel", "industry")

# Maps each extract to the dimension columns its KPIs can be grouped and filtered by.
SLICERS = {
    "accounts": (
        *_GEO_COLUMNS,
        *_FIRMOGRAPHIC_COLUMNS,
        "employee_band",
        "cohort_month",
    ),
    "account_health": (
        *_GEO_COLUMNS,
        *_FIRMOGRAPHIC_COLUMNS,
        "health_band",
        "activity_risk_band",
    ),
    "activation_times": (
        "country_code",
        *_FIRMOGRAPHIC_COLUMNS,
        "hours_to_first_core_event",
    ),
    "churn": ("month_label", "country_code", *_FIRMOGRAPHIC_COLUMNS, "employee_band"),
    "growth": ("cohort_month", "country_code", *_FIRMOGRAPHIC_COLUMNS),
    "retention": ("cohort_month", "week_no", "segment", "acquisition_channel"),
    "churn_risk": (
        "account_id",
        "account_name",
        "segment",
        "health_band",
        "activity_risk_band",
    ),
    "deal_stages": ("pipeline_id", "current_stage_id", "stage_no"),
    "deals": (
        *_GEO_COLUMNS,
        *_FIRMOGRAPHIC_COLUMNS,
        "pipeline_id",
        "created_quarter",
        "source_system",
    ),
    "open_deals": (
        "country_code",
        "segment",
        "pipeline_id",
        "current_stage_id",
        "owner_user_id",
    ),
    "usage": (*_GEO_COLUMNS, "event_year_month", "feature_category", "platform"),
    "users": ("country_code", "segment", "job_role", "recency_band"),
    "weekly_users": (
        "iso_week",
        "country_code",
        "segment",
        "job_role",
        "account_id",
        "user_id",
    ),
    "quality": ("table_name", "batch_id", "check_name"),
    "unmapped_names": ("event_name_raw", "batch_id"),
    "loads": ("table_name", "batch_id", "source_file", "load_status"),
}


class Kpi(NamedTuple):
    """A KPI defined as an aggregate expression over one extract."""

    extract: str
    formula: str


def _sum_kpi(extract: str, measure: str) -> Kpi:
    return Kpi(extract, f"sum({measure})")


def _rate_kpi(extract: str, numerator: str, denominator: str) -> Kpi:
    return Kpi(extract, percent(f"sum({numerator})", f"sum({denominator})"))


def _mean_kpi(extract: str, total: str, count: str, scale: int = 1) -> Kpi:
    return Kpi(extract, ratio(f"sum({total})", f"{scale} * sum({count})"))


PAGES: dict[str, dict[str, Kpi]] = {
    "executive_summary": {
        "new_accounts": _sum_kpi("accounts", "accounts"),
        "account_growth_rate": _rate_kpi("growth", "change", "prior_accounts"),
        "active_accounts": _sum_kpi("accounts", "active"),
        "trial_conversion_rate": _rate_kpi(
            "accounts", "trials_converted", "trials_started"
        ),
        "monthly_churn_rate": _rate_kpi("churn", "churned", "active_at_start"),
    },
    "activation_funnel": {
        "trial_activation_rate": _rate_kpi("accounts", "trials_activated", "trials"),
        "median_hours_to_core_action": Kpi(
            "activation_times", "percentile(hours_to_first_core_event, 0.5, accounts)"
        ),
        **{
            f"{s}_step_rate": _rate_kpi("accounts", f"trials_{s}", "trials")
            for s in ACTIVATION_STEPS
        },
    },
    "feature_adoption": {
        "active_users": Kpi("weekly_users", "count(DISTINCT user_id)"),
        **{
            f"{f}_adoption_rate": _rate_kpi("accounts", f"using_{f}", "active")
            for f in FEATURE_FLAGS
        },
        "retention_rate": _rate_kpi("retention", "active_accounts", "cohort_size"),
        "multi_feature_rate": _rate_kpi("accounts", "multi_feature", "accounts"),
        "admin_engagement_rate": _rate_kpi("users", "engaged_admins", "admins"),
        "core_event_share": _rate_kpi("usage", "core_events", "events"),
    },
    "deals_and_revenue": {
        "win_rate": _rate_kpi("deals", "won", "decided"),
        "average_deal_value": _mean_kpi("deals", "won_eur", "won_with_value"),
        "mean_days_to_close": _mean_kpi(
            "deals", "seconds_to_close", "closed", SECONDS_PER_DAY
        ),
        "open_eur": _sum_kpi("open_deals", "open_eur"),
        "stage_conversion_rate": _rate_kpi(
            "deal_stages", "deals_advanced", "deals_reached"
        ),
    },
    "account_health": {
        "scored_accounts": _sum_kpi("account_health", "accounts"),
        "mean_engagement": _mean_kpi(
            "account_health", "score_sixths", "accounts", SCORE_SCALE
        ),
        "mean_days_since_core_event": _mean_kpi(
            "account_health", "silent_days", "ever_active"
        ),
        "seat_utilisation_rate": _rate_kpi("account_health", "seats_in_use", "seats"),
        "invite_acceptance_rate": _rate_kpi("users", "accepted", "users"),
        "churn_risk_rank": Kpi("churn_risk", "min(risk_rank)"),
    },
    "geography": {
        "won_eur": _sum_kpi("deals", "won_eur"),
        "deals": _sum_kpi("deals", "deals"),
        "events": _sum_kpi("usage", "events"),
    },
    "data_quality": {
        "flagged_rate": _rate_kpi("quality", "flagged_rows", "row_count"),
        "unmapped_events": Kpi("unmapped_names", "coalesce(sum(events), 0)"),
        "rows_loaded": Kpi("loads", "coalesce(sum(rows_loaded), 0)"),
        "rows_rejected": Kpi("loads", "coalesce(sum(rows_rejected), 0)"),
        "failed_files": Kpi("loads", "count(error_message)"),
    },
}
KPIS = {name: kpi for page in PAGES.values() for name, kpi in page.items()}


def compute_kpi(
    extracts: Mapping[str, DataFrame],
    kpi: str,
    by: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Compute a KPI, grouped and filtered by any combination of its extract's slicers."""
    extract, formula = KPIS[kpi]
    if invalid_slicers := [name for name in by if name not in SLICERS[extract]]:
        raise ValueError(f"{kpi} can't be sliced by {', '.join(invalid_slicers)}")
    df = extracts[extract]
    if "iso_week" in SLICERS[extract] and (
        "iso_week" in by or "iso_week" in where.lower()
    ):
        df = with_iso_week(unpack_bitsets(df, "week_no"))
    return summarise(df.filter(where), by, **{kpi: formula})
