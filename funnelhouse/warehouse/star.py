"""Star schema: dimension tables, the deal fact table, and their primary and foreign keys.

Unknown-member keys replace only nulls. A code missing from its dimension is left unchanged so the
referential integrity check can detect it.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.dates import date_key, month_label
from funnelhouse.functions.logic import flag, literal, is_in, fill_null
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.keys import Relationship
from funnelhouse.operators.relational import derive, literal_table, stack
from funnelhouse.operators.reshape import UNKNOWN
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.warehouse.events import UNKNOWN_COUNTRY
from funnelhouse.warehouse.vocabulary import (
    LOGIN,
    SHORT_CATEGORIES,
    TYPE_BY_SPELLING,
    UNMAPPED,
    Spellings,
)

UNKNOWN_ACCOUNT = "UNKNOWN"
CHURNED_STATUSES = ("churned", "cancelled")
IS_ACTIVE_ACCOUNT = "account_status = 'active'"

# Primary key of each table, listed in build order.
STAR_KEYS = {
    "dim_date": "date_sk",
    "dim_event_type": "event_name_canonical",
    "dim_geography": "country_code",
    "dim_account": "account_id",
    "dim_user": "user_id",
    "fact_deals": "deal_id",
    "fact_product_events": "event_id",
    "fact_account_activation": "account_id",
}
RELATIONSHIPS = (
    Relationship("fact_product_events", "account_id", "dim_account"),
    Relationship("fact_product_events", "user_id", "dim_user"),
    Relationship("fact_product_events", "event_date_sk", "dim_date"),
    Relationship("fact_product_events", "event_name_canonical", "dim_event_type"),
    Relationship("fact_product_events", "country_code", "dim_geography"),
    Relationship("fact_deals", "account_id", "dim_account"),
    Relationship("fact_deals", "created_date_sk", "dim_date"),
    Relationship("fact_deals", "country_code", "dim_geography"),
    Relationship("fact_account_activation", "account_id", "dim_account"),
    Relationship("dim_user", "account_id", "dim_account"),
    Relationship("dim_account", "country_code", "dim_geography"),
)

_GEOGRAPHY_ATTRIBUTES = ("country_name", "region", "market", "sales_region")

DIM_ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "country_name",
    "country_code",
    "region",
    "market",
    "sales_region",
    "city",
    "industry",
    "employee_band",
    "segment",
    "acquisition_channel",
    "account_status",
    "account_created_at",
    "account_created_date_sk",
    "trial_start_date",
    "trial_end_date",
    "trial_duration_days",
    "account_age_days",
    "is_trial_date_missing",
    "is_industry_imputed",
    "is_country_unmapped",
    "is_churned",
    "is_in_trial",
    "cohort_month",
    "cohort_year",
    "cohort_quarter",
)
FACT_DEAL_COLUMNS = (
    "deal_id",
    "account_id",
    "owner_user_id",
    "country_code",
    "created_date_sk",
    "closed_date_sk",
    "pipeline_id",
    "current_stage_id",
    "status",
    "source_system",
    "amount",
    "currency",
    "amount_eur",
    "days_to_close",
    "days_since_stage_change",
    "is_won",
    "is_lost",
    "is_open",
    "is_closed",
    "is_amount_missing",
    "is_stage_missing",
    "created_year_month",
    "created_year",
    "created_quarter",
)


def dim_event_type(
    spark: SparkSession, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Build the event type dimension: one row per tracked type, plus one for unmapped events."""
    schema = {
        "event_name_canonical": "string",
        "feature_category": "string",
        "is_core_event": "int",
        "is_auth_event": "int",
        "display_label": "string",
        "sort_order": "int",
    }
    rows = [
        (
            event_type.name,
            SHORT_CATEGORIES.get(event_type.category, event_type.category),
            int(event_type.is_core),
            int(event_type.name == LOGIN),
            (
                "Unmapped Event"
                if event_type is UNMAPPED
                else event_type.name.replace("_", " ").title()
            ),
            event_type.sort_order,
        )
        for event_type in (*dict.fromkeys(spellings.values()), UNMAPPED)
    ]
    return literal_table(spark, schema, rows)


def dim_geography(geography: DataFrame) -> DataFrame:
    """Return the cleaned countries plus an unknown-member row for facts with no country."""
    schema = FEEDS["geography"]
    unknown = dict.fromkeys(schema, UNKNOWN) | {
        "country_code": UNKNOWN_COUNTRY,
        "currency": "EUR",
    }
    countries = geography.filter(f"country_code <> '{UNKNOWN_COUNTRY}'").selectExpr(
        *schema
    )
    return stack(
        [
            countries,
            literal_table(geography.sparkSession, schema, [[*unknown.values()]]),
        ]
    )


def account_profiles(accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Derive the account dimension columns that do not need the geography lookup."""
    return derive(
        accounts,
        country_code=fill_null("country_code", UNKNOWN_COUNTRY),
        account_created_at="created_at",
        account_created_date_sk=date_key("created_at"),
        is_churned=flag(is_in("account_status", CHURNED_STATUSES)),
        is_in_trial=flag(
            f"{literal(as_of)} BETWEEN trial_start_date AND trial_end_date"
        ),
        cohort_month=month_label("created_at"),
        cohort_year="year(created_at)",
        cohort_quarter="quarter(created_at)",
    )


def dim_account(
    accounts: DataFrame, geography: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per account with its geography, churn and trial flags, and signup cohort."""
    countries = geography.selectExpr(
        "country_code", *_GEOGRAPHY_ATTRIBUTES, "true AS is_listed"
    )
    enriched = derive(
        lookup(accounts, countries, ["country_code"]),
        **{name: fill_null(name, UNKNOWN) for name in _GEOGRAPHY_ATTRIBUTES},
        is_country_unmapped=flag("is_listed IS NULL"),
    )
    return account_profiles(enriched, as_of).selectExpr(*DIM_ACCOUNT_COLUMNS)


def dim_user(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per user with account dimension attributes (null if no account matches)."""
    inherited = ("segment", "acquisition_channel", "country_code", "region")
    account_attrs = accounts.selectExpr(
        "account_id", *(f"{n} AS account_{n}" for n in inherited)
    )
    return lookup(users, account_attrs, ["account_id"], row_id="user_id").selectExpr(
        "user_id",
        "account_id",
        "full_name",
        "email",
        "job_role",
        "user_status",
        "is_admin",
        "timezone",
        "locale",
        "created_at AS user_created_at",
        "last_seen_at",
        "days_since_last_seen",
        "recency_band",
        "is_orphaned_user",
        "is_never_seen",
        "is_role_imputed",
        *(f"account_{name}" for name in inherited),
    )


def dated_deals(deals: DataFrame) -> DataFrame:
    """Keep deals with a creation time, add date keys, and fill null account and country keys."""
    return derive(
        deals.filter("created_at IS NOT NULL"),
        account_id=fill_null("account_id", UNKNOWN_ACCOUNT),
        country_code=fill_null("country_code", UNKNOWN_COUNTRY),
        created_date_sk=date_key("created_date"),
        closed_date_sk=date_key("closed_date"),
    )


def fact_deals(priced_deals: DataFrame) -> DataFrame:
    """Build the deal fact table: one row per deal that has a creation time."""
    return dated_deals(priced_deals).selectExpr(*FACT_DEAL_COLUMNS)


def with_attributes(
    star: Mapping[str, DataFrame], table: str, columns: Sequence[str]
) -> DataFrame:
    """Add columns to a star schema table by joining its parent dimensions, preserving all rows.

    Each column comes from the table itself if present, otherwise from the first parent that has it.
    """
    df = star[table]
    missing = [name for name in columns if name not in df.columns]
    for child, foreign_key, parent in RELATIONSHIPS:
        if child != table or parent not in star:
            continue
        if found := [name for name in missing if name in star[parent].columns]:
            attributes = star[parent].selectExpr(
                f"{STAR_KEYS[parent]} AS {foreign_key}", *found
            )
            df = lookup(df, attributes, [foreign_key], sized_by=star[table])
            missing = [name for name in missing if name not in found]
    if missing:
        raise ValueError(f"neither {table} nor its parents have: {', '.join(missing)}")
    return df
