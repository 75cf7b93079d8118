"""Distributions of step durations and network conditions across onboarding events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literals, translate
from funnelhouse.onboarding.segments import highest_latency_readings
from funnelhouse.onboarding.steps import USER_KEY, filter_by_steps, count_events
from funnelhouse.operators.distributions import describe, histogram
from funnelhouse.operators.relational import stack, summarise
from funnelhouse.operators.reshape import unpivot_metrics, melt

NETWORK_METRICS = ("packet_loss", "upload_speed_mbps", "latency_ms")
HISTOGRAM_BINS = {"duration_seconds": 40, "latency_ms": 50}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _event_weighted_readings(events: DataFrame, network: DataFrame) -> DataFrame:
    """Return one reading per user, weighted by their `events` count instead of repeated."""
    return count_events(events, USER_KEY).join(
        highest_latency_readings(network), USER_KEY
    )


def _network_values(events: DataFrame, network: DataFrame) -> DataFrame:
    readings = _event_weighted_readings(events, network).filter(
        "network_type IS NOT NULL"
    )
    return unpivot_metrics(readings, NETWORK_METRICS)


def event_histograms(events: DataFrame, network: DataFrame) -> DataFrame:
    """Build equal-width histograms of duration and latency, counting each event once."""
    weighted_metrics = (
        unpivot_metrics(
            count_events(events, ["duration_seconds"]), ["duration_seconds"]
        ),
        unpivot_metrics(_event_weighted_readings(events, network), ["latency_ms"]),
    )
    values = stack(df.select("metric", "value", "events") for df in weighted_metrics)
    bins = histogram(
        values, ["metric"], "value", translate("metric", HISTOGRAM_BINS), "events"
    )
    return bins.withColumnRenamed("value_count", "event_count")


def network_distributions(events: DataFrame, network: DataFrame) -> DataFrame:
    """Compute exact summary statistics per network type and metric, counting each event once."""
    values = _network_values(events, network)
    return describe(values, ["network_type", "metric"], "value", weight="events")


def network_histograms(
    events: DataFrame, network: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Build a histogram per network type and metric from the `network_distributions` inputs."""
    values = _network_values(events, network)
    counts = histogram(values, ["network_type", "metric"], "value", num_bins, "events")
    return counts.withColumnRenamed("value_count", "event_count")


def approx_duration_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate duration quantiles per step in one scan of the raw rows, including duplicates."""
    probabilities = literals(percentile / 100 for percentile in percentiles)
    step_quantiles = summarise(
        filter_by_steps(events).filter("duration_seconds IS NOT NULL"),
        ["kyc_step"],
        value_count="count(*)",
        quantiles=f"percentile_approx(duration_seconds, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = {
        percentile: f"quantiles[{index}]"
        for index, percentile in enumerate(percentiles)
    }
    return melt(
        step_quantiles, "percent_point", "duration_seconds", quantile_exprs
    ).selectExpr("kyc_step", "percent_point", "value_count", "duration_seconds")
