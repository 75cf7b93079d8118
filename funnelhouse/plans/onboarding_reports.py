"""Jobs that run the onboarding study and its shorter reports and write the result tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import is_in, value_if
from funnelhouse.onboarding import (
    audit,
    comparisons,
    friction,
    funnel,
    journeys,
    segments,
    sessions,
)
from funnelhouse.onboarding.findings import build_findings
from funnelhouse.operators.profiling import audit_tables, preview, profile_columns
from funnelhouse.plans.steps import output_store, run_steps, write_table, write_tables
from funnelhouse.sources.csv_files import read_inferred_csv
from funnelhouse.sources.schemas import ONBOARDING_TABLES, TEXT
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder

TIME_COLUMNS = ("signup_time", "session_start")


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = InputFolder(spark, folder)
    return {name: tables[name] for name in ONBOARDING_TABLES}


def _write_per_user_tables(
    sources: Mapping[str, DataFrame], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Write the user segment and progress tables, from which most other tables are aggregated."""
    profile_tables = (
        sources["kyc_users"],
        sources["kyc_devices"],
        sources["kyc_network"],
    )
    tables = write_tables(
        store,
        user_segments=lambda: segments.user_segments(*profile_tables),
        user_progress=lambda: funnel.user_progress(sources["kyc_events"]),
    )
    return tables["user_segments"], tables["user_progress"]


def funnel_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the full funnel study, including the source audit, and return its findings."""
    sources = _sources(spark, folder)
    store = output_store(spark, output, "funnel-study")
    events = sources["kyc_events"]
    users = sources["kyc_users"]
    user_sessions = sources["kyc_sessions"]
    user_segments, progress = _write_per_user_tables(sources, store)
    tables = write_tables(
        store,
        table_audit=lambda: audit_tables(sources),
        key_integrity=lambda: audit.key_integrity(sources),
        enriched_events=lambda: segments.enriched_events(
            events, user_sessions, user_segments
        ),
        funnel_summary=lambda: funnel.funnel_summary(progress, users),
        step_conversion=lambda: funnel.step_conversion(progress),
        last_outcome=lambda: journeys.last_outcome(events),
        outcome_summary=lambda: funnel.outcome_summary(progress, users),
        step_friction=lambda: friction.step_friction(events),
        error_codes_by_step=lambda: friction.error_codes_by_step(events),
        technical_friction=lambda: friction.technical_friction(events, user_segments),
        friction_summary=lambda: friction.friction_summary(events),
        session_durations=lambda: sessions.session_durations(user_sessions, events),
        duration_by_outcome=lambda: sessions.duration_by_outcome(user_sessions, events),
        success_by_daypart=lambda: sessions.success_by_time(user_sessions, events),
        completion_by_segment=lambda: comparisons.completion_by_segment(
            progress, user_segments
        ),
    )
    input_names = (
        "outcome_summary",
        "funnel_summary",
        "friction_summary",
        "completion_by_segment",
    )
    return write_table(
        store,
        "findings",
        lambda: build_findings(*(tables[name] for name in input_names)),
    )


def drop_off_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the funnel drop-off report and return the drop-off by step."""
    sources = _sources(spark, folder)
    store = output_store(spark, output, "drop-off-report")
    events = sources["kyc_events"]
    users = sources["kyc_users"]
    user_segments, progress = _write_per_user_tables(sources, store)
    tables = write_tables(
        store,
        column_profile=lambda: audit.column_profile(
            events, sources["kyc_sessions"], user_segments
        ),
        funnel_summary=lambda: funnel.funnel_summary(progress, users),
        drop_off_by_step=lambda: funnel.drop_off_by_step(progress, users),
        status_mix=lambda: friction.status_distribution(events),
        drop_rate_by_segment=lambda: comparisons.drop_rate_by_segment(
            progress, user_segments
        ),
        completion_by_segment=lambda: comparisons.completion_by_segment(
            progress, user_segments
        ),
    )
    return tables["drop_off_by_step"]


def table_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a three-row preview of each source and return an audit of all their columns."""
    sources = _sources(spark, folder)
    store = output_store(spark, output, "table-audit")
    write_tables(
        store,
        **{f"preview_{name}": partial(preview, df) for name, df in sources.items()},
    )
    return audit_tables(sources)


def export_and_reload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the sources as CSV, reload them with schema inference, and profile the result.

    The statistics match those of the sources, except that empty strings become null.
    """
    sources = _sources(spark, folder)
    store = output_store(spark, output, "csv-export")

    def round_trip_csv(name: str) -> DataFrame:
        store.replace_csv(name, sources[name])
        return read_inferred_csv(
            spark, store.path(name), TIME_COLUMNS, line_end="\n", exact=True
        )

    reloaded = run_steps(
        spark, {name: partial(round_trip_csv, name) for name in sources}
    )
    text_columns = [
        f"{table}.{name}"
        for table, schema in ONBOARDING_TABLES.items()
        for name, data_type in schema.items()
        if data_type == TEXT
    ]
    is_text_column = is_in("concat(table_name, '.', column_name)", text_columns)
    return profile_columns(reloaded).selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "row_count",
        "null_count",
        "distinct_count",
        f"{value_if(is_text_column, 'char_count')} AS char_count",
        "data_type AS inferred_type",
    )
