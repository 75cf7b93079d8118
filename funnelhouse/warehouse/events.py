"""Cleaning, key assignment and deduplication of product events.

There are three levels of processing. `normalise_events` needs a single scan and suits metrics that
duplicates can't affect. `event_activity` deduplicates events and shuffles only the columns that
reports use. `clean_product_events` and `fact_product_events` build the full tables, with IDs.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import (
    date_key,
    date_from_key,
    iso_week_label,
    month_key,
)
from funnelhouse.functions.logic import (
    case_when,
    flag,
    literal,
    is_in,
    fill_null,
    translate,
)
from funnelhouse.functions.text import is_missing, tidy, tidy_lower, tidy_upper
from funnelhouse.operators.dedupe import (
    first_per_key,
    flag_first_per_key,
    row_digest,
    with_surrogate_key,
)
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.warehouse.vocabulary import (
    AUTH_NAMES,
    LOGIN,
    TYPE_BY_SPELLING,
    UNMAPPED,
    Spellings,
)

SURROGATE_PREFIX = "SYS-"
UNKNOWN_COUNTRY = "ZZ"

# Whether a clean event is included in the fact table, or excluded as a duplicate or as undated.
FACT_STATUS = "fact_status"
KEPT = "kept"
REPEATED = "duplicate_key"
UNDATED = "missing_date"

IS_NON_TEST_EVENT = "(is_test_event IS NULL OR is_test_event = 0)"
IS_DATED = "(event_date IS NOT NULL OR event_timestamp IS NOT NULL)"
IS_CORE = "is_core_event = 1"
IS_NON_LOGIN = f"event_name_canonical IS DISTINCT FROM '{LOGIN}'"
SOURCE_ID = tidy("event_id")

_TEXT_RULES = {
    "user_id": tidy,
    "account_id": tidy,
    "deal_id": tidy,
    "platform": tidy_lower,
    "device_type": tidy_lower,
    "app_version": tidy,
    "country_code": tidy_upper,
    "source_system": tidy_lower,
}

CLEAN_EVENT_COLUMNS = (
    "event_id",
    "source_event_id",
    "event_name_raw",
    "event_name_canonical",
    "feature_category",
    "is_core_event",
    "user_id",
    "account_id",
    "deal_id",
    "event_timestamp",
    "ingested_at",
    "event_date",
    "iso_week",
    "event_year_month",
    "platform",
    "device_type",
    "app_version",
    "country_code",
    "source_system",
    "batch_id",
    "loaded_at",
    "is_anonymous_event",
    "is_account_missing",
    "is_deal_unlinked",
    "is_event_unmapped",
    "is_auth_event",
)
FACT_EVENT_COLUMNS = (
    "event_id",
    "source_event_id",
    "account_id",
    "user_id",
    "event_name_canonical",
    "event_date_sk",
    "country_code",
    "event_name_raw",
    "feature_category",
    "deal_id",
    "source_system",
    "platform",
    "device_type",
    "app_version",
    "iso_week",
    "event_year_month",
    "is_core_event",
    "is_auth_event",
    "is_anonymous_event",
    "is_account_missing",
    "is_event_unmapped",
    "event_count",
    "event_timestamp",
)


def is_event(name: str) -> str:
    """Return a SQL predicate matching events with the given canonical name."""
    return f"event_name_canonical = '{name}'"


def filter_non_test_events(stage: DataFrame) -> DataFrame:
    """Exclude test events from the staged rows."""
    return stage.filter(IS_NON_TEST_EVENT)


def filter_dated_events(stage: DataFrame) -> DataFrame:
    """Keep rows eligible for the fact table: non-test events with a date or timestamp."""
    return stage.filter(f"{IS_NON_TEST_EVENT} AND {IS_DATED}")


def filter_staged_since(stage: DataFrame, start_date: date) -> DataFrame:
    """Keep rows whose cleaned date is on or after `start_date`, allowing predicate pushdown."""
    start = literal(datetime.combine(start_date, time()))
    timestamp_fallback = f"event_date IS NULL AND event_timestamp >= {start}"
    return stage.filter(f"event_date >= {start} OR ({timestamp_fallback})")


def with_canonical_names(
    events: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Classify `event_name_raw`. Unmapped names are lowercased and are never core events."""
    raw_col = "event_name_raw"
    names = {spelling: event_type.name for spelling, event_type in spellings.items()}
    categories = {
        spelling: event_type.category for spelling, event_type in spellings.items()
    }
    core_spellings = [
        spelling for spelling, event_type in spellings.items() if event_type.is_core
    ]
    return derive(
        events,
        event_name_canonical=f"coalesce({translate(raw_col, names)}, lower({raw_col}))",
        feature_category=fill_null(translate(raw_col, categories), UNMAPPED.category),
        is_core_event=flag(is_in(raw_col, core_spellings)),
        is_event_unmapped=f"1 - {flag(is_in(raw_col, names))}",
        is_auth_event=flag(is_in(f"lower({raw_col})", AUTH_NAMES)),
    )


def event_name_mapping(
    stage: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Return each distinct non-test event name with its classification and row count."""
    names = derive(filter_non_test_events(stage), event_name_raw=tidy("event_name"))
    name_counts = summarise(names, ["event_name_raw"], event_count="count(*)")
    return with_canonical_names(name_counts, spellings).selectExpr(
        "event_name_raw",
        "event_name_canonical",
        "feature_category",
        "is_core_event",
        "is_event_unmapped",
        "event_count",
    )


def normalise_events(
    stage: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Apply row-level cleaning. A null `event_date` falls back to the date of `event_timestamp`."""
    normalised = derive(
        stage,
        **{
            name: rule(name)
            for name, rule in _TEXT_RULES.items()
            if name in stage.columns
        },
        source_event_id=SOURCE_ID,
        event_name_raw=tidy("event_name"),
        event_date="date(coalesce(event_date, event_timestamp))",
        is_anonymous_event=flag(is_missing("user_id")),
        is_account_missing=flag(is_missing("account_id")),
        is_deal_unlinked=flag(is_missing("deal_id")),
    )
    return derive(
        with_canonical_names(normalised, spellings),
        iso_week=iso_week_label("event_date"),
        event_year_month=month_key("event_date"),
    )


def key_by_source_id(stage: DataFrame) -> DataFrame:
    """Return the staged rows that have a source ID, using it as `event_key`."""
    return derive(stage, event_key=SOURCE_ID).filter("event_key IS NOT NULL")


def key_by_content(stage: DataFrame) -> DataFrame:
    """Return rows without a source ID, adding a unique, deterministic surrogate `event_key`."""
    return with_surrogate_key(
        stage.filter(f"{SOURCE_ID} IS NULL"), "event_key", SURROGATE_PREFIX
    )


def clean_keyed_events(
    keyed: DataFrame, *extra_cols: str, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Convert staged rows that have an `event_key` to the clean table schema."""
    cleaned = derive(normalise_events(keyed, spellings), event_id="event_key")
    return cleaned.selectExpr(*CLEAN_EVENT_COLUMNS, *extra_cols)


def clean_product_events(
    stage: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Clean all non-test events, keeping duplicates. Rows with a source ID aren't shuffled."""
    non_test = filter_non_test_events(stage)
    keyed = stack([key_by_source_id(non_test), key_by_content(non_test)])
    return clean_keyed_events(keyed, spellings=spellings)


def events_with_fact_status(
    stage: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Return clean events with `FACT_STATUS`, which must be computed from the raw rows."""
    non_test = filter_non_test_events(stage)
    order_by = [f"NOT {IS_DATED}", "batch_id"]
    flagged = flag_first_per_key(
        key_by_source_id(non_test), ["event_key"], order_by, "is_first"
    )
    status = case_when(
        {UNDATED: f"NOT {IS_DATED}", REPEATED: "NOT is_first"}, otherwise=KEPT
    )
    keyed = derive(stack([flagged, key_by_content(non_test)]), **{FACT_STATUS: status})
    return clean_keyed_events(keyed, FACT_STATUS, spellings=spellings)


def deduplicate_events(keyed: DataFrame) -> DataFrame:
    """Keep the earliest batch's row per `event_key`, breaking ties by ascending raw values."""
    return first_per_key(keyed, ["event_key"], ["batch_id"])


def _with_fact_keys(events: DataFrame) -> DataFrame:
    defaults = {"event_name_canonical": UNMAPPED.name, "country_code": UNKNOWN_COUNTRY}
    return derive(
        events,
        **{
            name: fill_null(name, v)
            for name, v in defaults.items()
            if name in events.columns
        },
        event_date_sk=date_key("event_date"),
    )


def to_fact_rows(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert clean events to the fact table schema. The input must be dated and deduplicated."""
    return derive(_with_fact_keys(events), event_count="1").selectExpr(
        *FACT_EVENT_COLUMNS, *extra_cols
    )


def reclassify_facts(fact: DataFrame, spellings: Spellings) -> DataFrame:
    """Reclassify event fact rows using the given event name mapping."""
    name = "event_name_canonical"
    return derive(
        with_canonical_names(fact, spellings), **{name: fill_null(name, UNMAPPED.name)}
    )


def fact_product_events(
    stage: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Build the fact table of dated events: the first row per source ID, plus rows with no ID."""
    dated = filter_dated_events(stage)
    deduped = stack(
        [deduplicate_events(key_by_source_id(dated)), key_by_content(dated)]
    )
    return to_fact_rows(clean_keyed_events(deduped, spellings=spellings))


def event_activity(
    stage: DataFrame,
    last_column: str = "event_date",
    spellings: Spellings = TYPE_BY_SPELLING,
) -> DataFrame:
    """Return event facts for aggregation: staged columns up to `last_column`, no surrogate IDs.

    Duplicates are compared in column order, so later columns can't affect the result and are
    pruned. Identical rows without an ID are collapsed into one, with their count in `event_count`.
    """
    fields = list(FEEDS["product_events"])
    required_cols = fields[
        : max(fields.index(last_column), fields.index("event_date")) + 1
    ]
    # Prefix the hash with a space so it can't collide with a trimmed source ID.
    keyed = filter_dated_events(stage).selectExpr(
        f"coalesce({SOURCE_ID}, concat(' ', {row_digest(required_cols)})) AS event_key",
        f"struct(batch_id, {', '.join(required_cols)}) AS delivery",
    )
    deduped = summarise(keyed, ["event_key"], kept="min(delivery)", copies="count(*)")
    counts = deduped.selectExpr(
        "kept.*", "IF(startswith(event_key, ' '), copies, 1) AS event_count"
    )
    return _with_fact_keys(normalise_events(counts, spellings))


def stored_activity(fact: DataFrame) -> DataFrame:
    """Add `event_date` to the stored fact table so it can be used in place of `event_activity`."""
    return derive(fact, event_date=date_from_key("event_date_sk"))
