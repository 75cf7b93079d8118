"""Onboarding reports computed directly from the five `kyc_` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.onboarding import (
    audit,
    comparisons,
    distributions,
    friction,
    funnel,
    journeys,
    models,
    segments,
    sessions,
)
from funnelhouse.onboarding.steps import STATUSES, filter_by_steps, deduplicate_events
from funnelhouse.operators.reshape import crosstab
from funnelhouse.sources.tables import Source, Tables, open_tables

# Applicants who sign up on or after this date are held out from completion model training.
DEFAULT_TEST_FROM = date(2026, 4, 25)


def _progress(tables: Tables) -> DataFrame:
    return funnel.user_progress(tables["kyc_events"])


def _segments(tables: Tables) -> DataFrame:
    return segments.user_segments(
        tables["kyc_users"], tables["kyc_devices"], tables["kyc_network"]
    )


def _equipment(tables: Tables) -> DataFrame:
    return segments.equipment(tables["kyc_devices"], tables["kyc_network"])


def user_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per applicant with profile, device and network attributes and buckets."""
    return _segments(open_tables(spark, source))


def enriched_events(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each event with its step number, session timing and user segments."""
    tables = open_tables(spark, source)
    return segments.enriched_events(
        tables["kyc_events"], tables["kyc_sessions"], _segments(tables)
    )


def user_step_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the steps each user reached and passed."""
    return funnel.user_step_matrix(_progress(open_tables(spark, source)))


def funnel_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the users who reach, pass, fail and abandon each step, with rates and drop-off."""
    tables = open_tables(spark, source)
    return funnel.funnel_summary(_progress(tables), tables["kyc_users"])


def drop_off_by_step(spark: SparkSession, source: Source) -> DataFrame:
    """Compute user drop-off per step without building the full drop-off report."""
    tables = open_tables(spark, source)
    return funnel.drop_off_by_step(_progress(tables), tables["kyc_users"])


def step_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute step-to-step conversion and count the users who advance without passing."""
    return funnel.step_conversion(_progress(open_tables(spark, source)))


def outcome_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the users who completed, failed or abandoned onboarding."""
    tables = open_tables(spark, source)
    return funnel.outcome_summary(_progress(tables), tables["kyc_users"])


def skipper_journeys(spark: SparkSession, source: Source) -> DataFrame:
    """Return all events for users who reached the second step without passing the first."""
    events = open_tables(spark, source)["kyc_events"]
    return journeys.user_journeys(events, journeys.users_skipping_step(events))


def step_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count step transitions within and across sessions, including entries, retries and exits."""
    return journeys.step_transitions(open_tables(spark, source)["kyc_events"])


def last_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's last event, with an approval flag and drop step."""
    return journeys.last_outcome(open_tables(spark, source)["kyc_events"])


def last_known_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's last known step, status, error, duration and retries by session time."""
    tables = open_tables(spark, source)
    return journeys.last_known_state(tables["kyc_events"], tables["kyc_sessions"])


def effort_to_approval(spark: SparkSession, source: Source) -> DataFrame:
    """Return the steps, sessions, retries and time each user needed to reach approval."""
    return journeys.effort_to_approval(open_tables(spark, source)["kyc_events"])


def time_to_verify(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the steps, retries and time to approval, overall and per segment."""
    tables = open_tables(spark, source)
    effort = journeys.effort_to_approval(tables["kyc_events"])
    return comparisons.time_to_verify(effort, _segments(tables))


def status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the status distribution at each step, by events and by users."""
    return friction.status_distribution(open_tables(spark, source)["kyc_events"])


def status_by_retry_count(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate statuses by step and retry count to show whether retrying helps."""
    events = filter_by_steps(open_tables(spark, source)["kyc_events"]).filter(
        "retry_count IS NOT NULL"
    )
    group_keys = ["kyc_step", "retry_count"]
    return crosstab(
        deduplicate_events(events, *group_keys, "status"),
        group_keys,
        "status",
        STATUSES,
    )


def error_codes_by_step(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the failures at each step by error code."""
    return friction.error_codes_by_step(open_tables(spark, source)["kyc_events"])


def step_friction(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise duration, retries, failures and abandonment at each step."""
    return friction.step_friction(open_tables(spark, source)["kyc_events"])


def friction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare document, technical and process friction."""
    return friction.friction_summary(open_tables(spark, source)["kyc_events"])


def technical_friction(spark: SparkSession, source: Source) -> DataFrame:
    """Compute failure rates for the upload and camera steps, by network and camera."""
    tables = open_tables(spark, source)
    return friction.technical_friction(tables["kyc_events"], _equipment(tables))


def failure_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate camera, network and duration metrics with failure and abandonment per step."""
    tables = open_tables(spark, source)
    return friction.failure_correlations(tables["kyc_events"], _equipment(tables))


def failure_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate adjusted failure odds ratios for camera, network and fraud risk per technical step."""
    tables = open_tables(spark, source)
    return models.failure_odds(tables["kyc_events"], _segments(tables))


def session_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the end time and duration of each session."""
    tables = open_tables(spark, source)
    return sessions.session_durations(tables["kyc_sessions"], tables["kyc_events"])


def duration_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Compare last-session duration between users who completed and users who dropped out."""
    tables = open_tables(spark, source)
    return sessions.duration_by_outcome(tables["kyc_sessions"], tables["kyc_events"])


def success_by_daypart(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the event success rate by the daypart of the session start."""
    tables = open_tables(spark, source)
    return sessions.success_by_time(tables["kyc_sessions"], tables["kyc_events"])


def completion_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute completion and approval rates across ten profile, device and network attributes."""
    tables = open_tables(spark, source)
    return comparisons.completion_by_segment(_progress(tables), _segments(tables))


def at_risk_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five segments with the lowest completion rates."""
    return comparisons.at_risk_segments(completion_by_segment(spark, source))


def segment_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether completion rates differ significantly across each attribute's segments."""
    return comparisons.segment_significance(completion_by_segment(spark, source))


def drop_rate_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the drop-off rate at each technical step, by network and camera."""
    tables = open_tables(spark, source)
    return comparisons.drop_rate_by_segment(_progress(tables), _equipment(tables))


def completion_model(
    spark: SparkSession, source: Source, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict each applicant's completion probability from profile, device and network features."""
    tables = open_tables(spark, source)
    return models.completion_model(
        tables["kyc_users"], _segments(tables), _progress(tables), test_from
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing values in each column of the enriched events after the joins."""
    tables = open_tables(spark, source)
    return audit.column_profile(
        tables["kyc_events"], tables["kyc_sessions"], _segments(tables)
    )


def key_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity of user and session keys across the five source tables."""
    return audit.key_integrity(open_tables(spark, source))


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count categorical values for applicants, devices, networks and events."""
    return audit.category_counts(open_tables(spark, source))


def histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Build histograms of event duration and per-event network latency."""
    tables = open_tables(spark, source)
    return distributions.event_histograms(tables["kyc_events"], tables["kyc_network"])


def network_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the distributions of packet loss, upload speed and latency per network type."""
    tables = open_tables(spark, source)
    return distributions.network_distributions(
        tables["kyc_events"], tables["kyc_network"]
    )


def network_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Build histograms of packet loss, upload speed and latency per network type."""
    tables = open_tables(spark, source)
    return distributions.network_histograms(tables["kyc_events"], tables["kyc_network"])


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute low-cost approximate quartiles and upper-tail quantiles of each step's duration."""
    return distributions.approx_duration_quantiles(
        open_tables(spark, source)["kyc_events"]
    )
