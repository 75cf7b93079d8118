"""Warehouse data quality reports: table inventory, constraint violations and flag rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal
from funnelhouse.functions.numbers import percent
from funnelhouse.functions.text import tidy
from funnelhouse.operators.dedupe import latest_batch
from funnelhouse.operators.keys import key_violations
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.operators.reshape import melt
from funnelhouse.warehouse.events import (
    IS_DATED,
    IS_NON_TEST_EVENT,
    SOURCE_ID,
    normalise_events,
    filter_non_test_events,
)
from funnelhouse.warehouse.rates import conflicting_rates
from funnelhouse.warehouse.vocabulary import Spellings

# Data quality flags whose rates are monitored, per clean table.
MONITORED_FLAGS = {
    "clean_accounts": (
        "is_trial_date_missing",
        "is_trial_end_missing",
        "is_industry_imputed",
        "is_country_unmapped",
    ),
    "clean_users": (
        "is_orphaned_user",
        "is_role_imputed",
        "is_never_seen",
        "is_account_unmapped",
    ),
    "clean_deals": (
        "is_amount_missing",
        "is_stage_missing",
        "is_account_unmapped",
        "is_currency_unmapped",
    ),
}
EVENT_FLAGS = (
    "is_anonymous_event",
    "is_account_missing",
    "is_deal_unlinked",
    "is_event_unmapped",
)

# Cleaning removes or repairs these issues, so they must be counted on the staged events.
STAGED_EVENT_CHECKS = {
    "test_event": f"NOT {IS_NON_TEST_EVENT}",
    "event_id_missing": f"{SOURCE_ID} IS NULL",
    "event_date_missing": "event_date IS NULL",
}


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return stack(
        df.selectExpr(f"{literal(n)} AS table_name", "*") for n, df in reports.items()
    )


def _summarise_batches(stage: DataFrame) -> DataFrame:
    return summarise(
        stage,
        ["batch_id"],
        row_count="count(*)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
    )


def load_history(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per staging table and batch, with growth over the previous batch."""
    history = _union_table_reports(
        {name: _summarise_batches(stage) for name, stage in stages.items()}
    )
    with_prior_rows = derive(
        history,
        prior_rows="lag(row_count) OVER (PARTITION BY table_name ORDER BY batch_id)",
    )
    return derive(
        with_prior_rows, growth_rate=percent("row_count - prior_rows", "prior_rows")
    )


def inventory(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, column and batch counts and the latest load for each staging table.

    Empty tables are included.
    """
    return _union_table_reports(
        {
            name: summarise(
                _summarise_batches(stage),
                [],
                row_count="coalesce(sum(row_count), 0)",
                column_count=str(len(stage.columns)),
                batch_count="count(batch_id)",
                latest_batch_id="max(batch_id)",
                latest_batch_rows="coalesce(max_by(row_count, batch_id), 0)",
                first_loaded_at="min(first_loaded_at)",
                last_loaded_at="max(last_loaded_at)",
            )
            for name, stage in stages.items()
        }
    )


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys that violate unique or not-null constraints; empty if the input is valid."""

    def check_snapshot(name: str, **row_rules: str) -> DataFrame:
        key = tidy(tables[name].columns[0])
        rules = {"missing_key": f"{key} IS NULL", **row_rules}
        return key_violations(latest_batch(tables[name]), key, "duplicate_key", rules)

    events = filter_non_test_events(tables["stage_product_events"])
    return _union_table_reports(
        {
            "stage_accounts": check_snapshot("stage_accounts"),
            "stage_users": check_snapshot("stage_users"),
            "stage_deals": check_snapshot(
                "stage_deals", missing_date="created_at IS NULL"
            ),
            "stage_product_events": key_violations(
                events, SOURCE_ID, "duplicate_key", {"missing_date": f"NOT {IS_DATED}"}
            ),
            "currency_rates": conflicting_rates(tables["currency_rates"]).selectExpr(
                "'several_current_rates' AS rule_name",
                "currency_code AS key_value",
                "row_count",
            ),
        }
    )


def event_checks(
    stage: DataFrame, spellings: Spellings, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count events flagged by each check, per batch and cleaned `group_by` columns, in one scan."""
    flagged = normalise_events(derive(stage, **STAGED_EVENT_CHECKS), spellings)
    return summarise(
        flagged,
        ["batch_id", *group_by],
        staged_rows="count(*)",
        clean_rows=f"count_if({IS_NON_TEST_EVENT})",
        **{name: f"count_if({name})" for name in STAGED_EVENT_CHECKS},
        **{
            name: f"count_if({IS_NON_TEST_EVENT} AND {name} = 1)"
            for name in EVENT_FLAGS
        },
    )


def _check_rates(
    per_batch: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot per-batch counts and compute the flagged rate for each check.

    `checks` maps each count column to its table name and that table's row count column.
    """
    struct_exprs = {
        name: f"struct('{table}' AS table_name, {total_col} AS row_count, {name} AS flagged_rows)"
        for name, (table, total_col) in checks.items()
    }
    per_check = melt(per_batch, "check_name", "counts", struct_exprs).filter(
        "counts.row_count > 0"
    )
    return per_check.selectExpr(
        "counts.table_name",
        "batch_id",
        "check_name",
        "counts.row_count",
        "counts.flagged_rows",
        f"{percent('counts.flagged_rows', 'counts.row_count')} AS flagged_rate",
    )


def quality_monitor(
    clean_tables: Mapping[str, DataFrame], event_counts: DataFrame
) -> DataFrame:
    """Return the count and percentage of flagged rows per table, batch and check.

    `event_counts` is the output of `event_checks`.
    """
    reports = []
    for table, flags in MONITORED_FLAGS.items():
        counts = {name: f"count_if({name} = 1)" for name in flags}
        per_batch = summarise(
            clean_tables[table], ["batch_id"], rows="count(*)", **counts
        )
        reports.append(_check_rates(per_batch, dict.fromkeys(flags, (table, "rows"))))
    checks = dict.fromkeys(EVENT_FLAGS, ("clean_product_events", "clean_rows"))
    checks |= dict.fromkeys(
        STAGED_EVENT_CHECKS, ("stage_product_events", "staged_rows")
    )
    sums = {name: f"sum({name})" for name in ("staged_rows", "clean_rows", *checks)}
    return stack(
        [*reports, _check_rates(summarise(event_counts, ["batch_id"], **sums), checks)]
    )
