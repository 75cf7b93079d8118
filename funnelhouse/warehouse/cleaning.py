"""Clean-layer transformations for the fully reloaded tables: geography, accounts, users and deals.

The `normalise_` functions apply row-level transformations to a single table. The `clean_`
functions add the columns that require joins, so reports that don't need them can skip that step.
Missing-value flags are evaluated on the raw value, before trimming.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import (
    month_key,
    descending_time_key,
    quarter_label,
    rounded_days,
    within_days,
)
from funnelhouse.functions.logic import case_when, flag, literal, fill_null
from funnelhouse.functions.text import is_missing, tidy, tidy_lower, tidy_upper
from funnelhouse.operators.dedupe import dropped_rows, first_per_key, latest_batch
from funnelhouse.operators.joins import flag_unmapped
from funnelhouse.operators.relational import derive
from funnelhouse.operators.reshape import UNKNOWN
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.warehouse.rates import convert_deals_to_eur

DEFAULT_MARKET = "UK & Ireland"
UNKNOWN_ROLE = "unknown"

# Maps each recency band to the maximum number of days since the user was last seen.
RECENCY_DAYS = {"Active (0-7d)": 7, "Recent (8-14d)": 14, "Fading (15-30d)": 30}
DORMANT = "Dormant (30d+)"
NEVER_SEEN = "Never"

_LOAD_METADATA_COLUMNS = ("batch_id", "loaded_at")
GEOGRAPHY_COLUMNS = (*FEEDS["geography"], *_LOAD_METADATA_COLUMNS)
ACCOUNT_COLUMNS = (
    *FEEDS["accounts"],
    *_LOAD_METADATA_COLUMNS,
    "is_trial_date_missing",
    "is_trial_end_missing",
    "is_industry_imputed",
    "is_country_unmapped",
    "account_age_days",
    "trial_duration_days",
)
USER_COLUMNS = (
    *FEEDS["users"],
    *_LOAD_METADATA_COLUMNS,
    "is_orphaned_user",
    "is_role_imputed",
    "is_never_seen",
    "days_since_last_seen",
    "recency_band",
    "is_account_unmapped",
)
DEAL_COLUMNS = (
    *FEEDS["deals"],
    *_LOAD_METADATA_COLUMNS,
    "amount_eur",
    "created_date",
    "closed_date",
    "created_year_month",
    "created_year",
    "created_quarter",
    "days_to_close",
    "days_since_stage_change",
    "is_amount_missing",
    "is_stage_missing",
    "is_closed",
    "is_won",
    "is_lost",
    "is_open",
    "is_account_unmapped",
    "is_currency_unmapped",
)


def _build_column_exprs(rule: Callable[[str], str], *columns: str) -> dict[str, str]:
    return {column: rule(column) for column in columns}


def deduplicate_latest(
    stage: DataFrame,
    key: str,
    partition_by: Sequence[str] = (),
    rule: Callable[[str], str] = tidy,
) -> DataFrame:
    """Return the most recently loaded row per key, dropping blank keys.

    `key` must be the table's first column. It is normalised by `rule`, and its raw value is kept
    in `key_as_sent`. If `partition_by` is given, each partition is deduplicated separately.
    Ties are broken by the raw values in ascending order, so all columns are read unless only the
    keys are used downstream.
    """
    keyed = derive(stage, key_as_sent=key, **{key: rule(key)}).filter(
        f"{key} IS NOT NULL"
    )
    return first_per_key(
        keyed, [*partition_by, key], [descending_time_key("loaded_at"), "key_as_sent"]
    )


def current_snapshot(stage: DataFrame, key: str) -> DataFrame:
    """Return the latest full load, deduplicated by key. Absent keys are treated as deleted."""
    return deduplicate_latest(latest_batch(stage.drop("source_file")), key)


def snapshot_rejects(stage: DataFrame, key: str) -> DataFrame:
    """Return the raw rows that `current_snapshot` drops from the latest load, with a reason."""
    latest = latest_batch(stage)
    deduped = derive(deduplicate_latest(latest, key), **{key: "key_as_sent"}).drop(
        "key_as_sent"
    )
    reason = case_when(
        {"missing_key": f"{tidy(key)} IS NULL"}, otherwise="duplicate_key"
    )
    return derive(dropped_rows(latest, deduped), reason=reason)


def clean_geography(
    stage: DataFrame, default_market: str = DEFAULT_MARKET
) -> DataFrame:
    """Return one row per country code across all batches, as the feed is only sent on change."""
    return derive(
        deduplicate_latest(stage, "country_code", rule=tidy_upper),
        **_build_column_exprs(
            tidy, "country_name", "region", "currency", "sales_region"
        ),
        market=fill_null(tidy("market"), default_market),
    ).selectExpr(*GEOGRAPHY_COLUMNS)


def normalise_account_text(snapshot: DataFrame) -> DataFrame:
    """Normalise account text columns and flag missing industries."""
    return derive(
        snapshot,
        **_build_column_exprs(tidy, "account_name", "city", "employee_band"),
        **_build_column_exprs(tidy_lower, "segment", "account_status"),
        country_code=tidy_upper("country_code"),
        acquisition_channel=f"replace({tidy_lower('acquisition_channel')}, '-', '_')",
        industry=fill_null(tidy("industry"), UNKNOWN),
        is_industry_imputed=flag(is_missing("industry")),
    )


def normalise_accounts(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise text and add missing-value flags, age and trial duration. Age may be negative."""
    return derive(
        normalise_account_text(snapshot),
        is_trial_date_missing=flag("trial_start_date IS NULL"),
        is_trial_end_missing=flag("trial_end_date IS NULL"),
        account_age_days=rounded_days("created_at", literal(as_of)),
        trial_duration_days=rounded_days("trial_start_date", "trial_end_date"),
    )


def clean_accounts(accounts: DataFrame, geography: DataFrame) -> DataFrame:
    """Flag normalised accounts whose country code has no match in `geography`."""
    flagged = flag_unmapped(accounts, geography, "country_code", "is_country_unmapped")
    return flagged.selectExpr(*ACCOUNT_COLUMNS)


def normalise_users(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise text and add missing-value flags and recency. Bands use unrounded elapsed time."""
    now = literal(as_of)
    bands = {
        label: within_days("last_seen_at", now, days)
        for label, days in RECENCY_DAYS.items()
    }
    return derive(
        snapshot,
        **_build_column_exprs(tidy, "account_id", "full_name", "timezone"),
        **_build_column_exprs(tidy_lower, "email", "user_status", "locale"),
        job_role=fill_null(tidy_lower("job_role"), UNKNOWN_ROLE),
        is_orphaned_user=flag(is_missing("account_id")),
        is_role_imputed=flag(is_missing("job_role")),
        is_never_seen=flag("last_seen_at IS NULL"),
        days_since_last_seen=rounded_days("last_seen_at", now),
        recency_band=case_when(
            {NEVER_SEEN: "last_seen_at IS NULL", **bands}, otherwise=DORMANT
        ),
    )


def clean_users(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag normalised users whose account ID is present but has no match in `accounts`."""
    flagged = flag_unmapped(users, accounts, "account_id", "lacks_account", "user_id")
    is_unmapped = flag("lacks_account = 1 AND is_orphaned_user = 0")
    return derive(flagged, is_account_unmapped=is_unmapped).selectExpr(*USER_COLUMNS)


def normalise_deal_text(snapshot: DataFrame) -> DataFrame:
    """Normalise deal text columns and flag missing deal stages."""
    return derive(
        snapshot,
        **_build_column_exprs(
            tidy, "account_id", "owner_user_id", "pipeline_id", "current_stage_id"
        ),
        **_build_column_exprs(tidy_lower, "status", "source_system"),
        **_build_column_exprs(tidy_upper, "currency", "country_code"),
        is_stage_missing=flag(is_missing("current_stage_id")),
    )


def normalise_deals(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise text and add dates, durations and flags.

    The won, lost and open flags are based on `status`, while `is_closed` is based on `closed_at`.
    """
    return derive(
        normalise_deal_text(snapshot),
        created_date="date(created_at)",
        closed_date="date(closed_at)",
        created_year_month=month_key("created_at"),
        created_year="year(created_at)",
        created_quarter=quarter_label("created_at"),
        days_to_close=rounded_days("created_at", "closed_at"),
        days_since_stage_change=rounded_days("last_stage_changed_at", literal(as_of)),
        is_amount_missing=flag("amount IS NULL"),
        is_closed=flag("closed_at IS NOT NULL"),
        is_won=flag("status = 'won'"),
        is_lost=flag("status = 'lost'"),
        is_open=flag("status = 'open'"),
    )


def clean_deals(deals: DataFrame, rates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add EUR amounts and unmapped-key flags to normalised deals."""
    flagged = flag_unmapped(
        deals, accounts, "account_id", "is_account_unmapped", "deal_id"
    )
    return convert_deals_to_eur(flagged, rates).selectExpr(*DEAL_COLUMNS)
