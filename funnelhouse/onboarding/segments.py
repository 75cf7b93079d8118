"""Applicant segmentation by profile, device and network, and event enrichment."""

from pyspark.sql import DataFrame

from funnelhouse.functions.buckets import Buckets
from funnelhouse.functions.dates import daypart, weekday_name
from funnelhouse.onboarding.steps import (
    SESSION_KEYS,
    USER_KEY,
    deduplicate_events,
    step_number,
)
from funnelhouse.operators.dedupe import last_per_key
from funnelhouse.operators.joins import (
    ROWS_PER_SALT,
    join_rollups,
    lookup,
    full_outer_join,
)
from funnelhouse.operators.profiling import nullify_non_finite
from funnelhouse.operators.relational import derive, fits_one_task, summarise
from funnelhouse.session import checkpoint

# Maps each bucket column to its source column and bucket definition.
BUCKETS = {
    "age_band": (
        "age",
        Buckets(
            (17, 24, 34, 44, 54, 64, 120),
            ("18-24", "25-34", "35-44", "45-54", "55-64", "65+"),
        ),
    ),
    "fraud_risk_bucket": (
        "fraud_risk_score",
        Buckets((-0.01, 0.2, 0.5, 0.8, 1), ("low", "medium", "high", "very_high")),
    ),
    "camera_quality_bucket": (
        "camera_quality_score",
        Buckets((-1, 3, 6, 10), ("low", "medium", "high")),
    ),
    "latency_bucket": (
        "latency_ms",
        Buckets(
            (-1, 100, 200, 1000), ("low_latency", "medium_latency", "high_latency")
        ),
    ),
    "upload_speed_bucket": (
        "upload_speed_mbps",
        Buckets((-1, 5, 15, 1000), ("slow", "moderate", "fast")),
    ),
}

# Alternative bucket definitions: four age groups, and camera scores on a 0-100 scale.
COARSE_AGE_BANDS = Buckets(
    (0, 25, 35, 45, 100), ("18-25", "26-35", "36-45", "45+"), right_closed=False
)
CAMERA_PERCENT_BUCKETS = Buckets(
    (0, 40, 70, 100), ("Low", "Medium", "High"), right_closed=False
)

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "kyc_step",
    "step_no",
    "status",
    "duration_seconds",
    "retry_count",
    "error_code",
)
TIMING_COLUMNS = ("session_start", "time_of_day", "derived_time_of_day", "day_of_week")
SEGMENT_COLUMNS = (
    "signup_time",
    "signup_date",
    "age",
    "age_band",
    "country",
    "acquisition_source",
    "fraud_risk_score",
    "fraud_risk_bucket",
    "device_type",
    "os",
    "device_model",
    "camera_quality_score",
    "camera_quality_bucket",
    "network_type",
    "latency_ms",
    "latency_bucket",
    "packet_loss",
    "upload_speed_mbps",
    "upload_speed_bucket",
)


def _with_buckets(df: DataFrame, /, **bucket_overrides: Buckets) -> DataFrame:
    if unknown := bucket_overrides.keys() - BUCKETS.keys():
        raise ValueError(f"no such bucket column: {', '.join(sorted(unknown))}")
    label_exprs = {
        name: bucket_overrides.get(name, buckets).label(source_column)
        for name, (source_column, buckets) in BUCKETS.items()
        if source_column in df.columns
    }
    return derive(df, **label_exprs)


def highest_latency_readings(network: DataFrame) -> DataFrame:
    """Keep the highest-latency network reading per user to prevent join fan-out."""
    order = ["latency_ms", "packet_loss", "upload_speed_mbps", "network_type"]
    return last_per_key(nullify_non_finite(network), USER_KEY, order)


def equipment(devices: DataFrame, network: DataFrame) -> DataFrame:
    """Return the device and network subset of `user_segments`."""
    return _with_buckets(
        full_outer_join([devices, highest_latency_readings(network)], "user_id")
    )


def user_segments(
    users: DataFrame,
    devices: DataFrame,
    network: DataFrame,
    /,
    **bucket_overrides: Buckets,
) -> DataFrame:
    """Full outer join the three tables into one row per user and add the bucket columns.

    `bucket_overrides` replaces the default ranges of the named bucket columns.
    """
    tables = [nullify_non_finite(users), devices, highest_latency_readings(network)]
    joined = derive(full_outer_join(tables, "user_id"), signup_date="date(signup_time)")
    return _with_buckets(joined, **bucket_overrides).selectExpr(
        *USER_KEY, *SEGMENT_COLUMNS
    )


def session_timing(sessions: DataFrame) -> DataFrame:
    """Add the daypart and weekday derived from each session's start time."""
    return derive(
        sessions,
        derived_time_of_day=daypart("session_start"),
        day_of_week=weekday_name("session_start"),
    )


def enriched_events(
    events: DataFrame, sessions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Deduplicate events and add session timing and user segments, which are null if unmatched.

    Events are shuffled once. Unless both lookup tables can be broadcast, they are first joined to
    the distinct (session, user) pairs, and events are deduplicated in the join to that result.
    """
    if fits_one_task(sessions) and fits_one_task(segments):
        joined = lookup(
            lookup(deduplicate_events(events), sessions, SESSION_KEYS),
            segments,
            USER_KEY,
        )
    else:
        # A struct join key is null-safe: a pair still matches when one of its ids is null.
        join_key = f"struct({', '.join(SESSION_KEYS)})"
        count_aggs = {
            "events": "count(*)",
            "ids": "approx_count_distinct(event_id, 0.2)",
        }
        key_counts = derive(
            checkpoint(summarise(events, SESSION_KEYS, **count_aggs)), pair=join_key
        )
        # Duplicates of an event get the same salt, so deduplicate first if they would cause skew.
        if not key_counts.filter(f"events > 2 * ids + {ROWS_PER_SALT}").isEmpty():
            events = deduplicate_events(events)
        with_sessions = join_rollups(key_counts, [sessions], SESSION_KEYS)
        dimensions = lookup(
            with_sessions, segments, USER_KEY, sized_by=key_counts, row_id="session_id"
        )
        joined = lookup(
            derive(events, pair=join_key).drop(*SESSION_KEYS),
            dimensions.drop(*count_aggs, *SESSION_KEYS),
            ["pair"],
            sized_by=key_counts,
            weight="events",
            row_id="event_id",
            distinct=True,
        ).select("*", "pair.*")
    enriched = derive(session_timing(joined), step_no=step_number())
    return enriched.selectExpr(*EVENT_COLUMNS, *TIMING_COLUMNS, *SEGMENT_COLUMNS)
