"""Exact quantiles, summary statistics and histograms for groups of any size.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. These
operators count each value first, then derive order statistics from the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, column, literal, value_if
from funnelhouse.operators.joins import densify, lookup
from funnelhouse.operators.ordering import running_totals
from funnelhouse.operators.relational import derive, reusable, scalar, summarise
from funnelhouse.operators.reshape import unpivot_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _value_counts(
    df: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    values = df.selectExpr(
        *map(column, by), f"double({value}) AS _value", f"{weight} AS _weight"
    )
    return summarise(
        values.filter("_value IS NOT NULL"), [*by, "_value"], _weight="sum(_weight)"
    )


def describe(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str = "1",
) -> DataFrame:
    """Compute summary statistics of each group's non-null values, omitting all-null groups.

    Returns value_count, mean_value, std_value (sample), min_value, the named quantiles and
    max_value. Quantile p is interpolated linearly at position p * (n - 1) of the sorted values.
    `weight` is each row's frequency weight and must evaluate to a positive integer.
    """
    counts = _value_counts(df, by, value, weight)
    cumulative = running_totals(
        counts, by, ["_value"], _rank="_weight", _sum="_weight * _value"
    )
    sum_of_squares = "sum(_weight * pow(_value - _sum_total / _rank_total, 2))"
    return summarise(
        cumulative,
        by,
        value_count="sum(_weight)",
        mean_value="max(_sum_total / _rank_total)",
        std_value=f"sqrt(try_divide(IF(count(*) > 1, {sum_of_squares}, 0), sum(_weight) - 1))",
        min_value="min(_value)",
        **{
            name: _interpolated_quantile(probability)
            for name, probability in quantiles.items()
        },
        max_value="max(_value)",
    )


def _interpolated_quantile(probability: float) -> str:
    position = f"({literal(float(probability))} * (_rank_total - 1))"
    lower = f"min({value_if(f'_rank > floor({position})', '_value')})"
    upper = f"min({value_if(f'_rank > ceil({position})', '_value')})"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def quantile_buckets(
    df: DataFrame, /, **buckets: tuple[str, Sequence[str]]
) -> DataFrame:
    """Add equal-frequency bucket columns, each specified as (value column, labels).

    A value gets the first label whose upper quantile it doesn't exceed, so equal values share a
    label and some labels may be unused. Null values get a null label.
    """
    upper_quantiles = {
        (value, bucket_no / len(labels))
        for value, labels in buckets.values()
        for bucket_no in range(1, len(labels) + 1)
    }
    edge_names = {
        quantile: f"edge{index}"
        for index, quantile in enumerate(sorted(upper_quantiles))
    }
    metrics = sorted({value for value, _ in upper_quantiles})
    quantiles = {edge: probability for (_, probability), edge in edge_names.items()}
    stats = describe(
        unpivot_metrics(df.select(*metrics), metrics), ["metric"], "value", quantiles
    )
    edges = ", ".join(
        f"max({value_if(f'metric = {literal(value)}', edge)}) AS {edge}"
        for (value, _), edge in edge_names.items()
    )

    def build_label_expr(value: str, labels: Sequence[str]) -> str:
        return case_when(
            {
                name: f"{column(value)} <= _edges.{edge_names[value, bucket_no / len(labels)]}"
                for bucket_no, name in enumerate(labels, 1)
            }
        )

    with_edges = df.withColumn("_edges", scalar(stats, f"struct({edges})"))
    return derive(
        with_edges, **{name: build_label_expr(*spec) for name, spec in buckets.items()}
    ).drop("_edges")


def histogram(
    df: DataFrame, by: Sequence[str], value: str, bins: int | str, weight: str = "1"
) -> DataFrame:
    """Count each group's non-null values in equal-width bins, including empty bins.

    `bins` is a number, or an expression over the `by` columns, which must not be null. Returns
    bin_no, bin_low, bin_high and value_count. Every bin but the last excludes its upper edge. If
    all values are equal, the range is widened by 0.5 on both sides.
    """
    counts = reusable(_value_counts(df, by, value, weight))
    margin = "IF(min(_value) = max(_value), 0.5D, 0D)"
    bounds = summarise(
        counts, by, _low=f"min(_value) - {margin}", _high=f"max(_value) + {margin}"
    )
    ranges = derive(bounds, _bins=str(bins), _width=f"(_high - _low) / {bins}")

    # Floating-point division can be off by one bin near an edge, so correct against the bin edges.
    estimated = derive(
        lookup(counts, ranges, by, "inner"),
        _guess="least(CAST(try_divide(_value - _low, _width) AS INT) + 1, _bins)",
    )
    binned = derive(
        estimated,
        bin_no="""CASE WHEN _value < _low + (_guess - 1) * _width THEN _guess - 1
                       WHEN _value >= _low + _guess * _width THEN least(_guess + 1, _bins)
                       ELSE _guess END""",
    )
    all_bins = derive(ranges, bin_no="explode(sequence(1, _bins))").selectExpr(
        *map(column, by),
        "bin_no",
        "_low + (bin_no - 1) * _width AS bin_low",
        "IF(bin_no = _bins, _high, _low + bin_no * _width) AS bin_high",
    )
    keys = [*by, "bin_no"]
    return densify(all_bins, summarise(binned, keys, value_count="sum(_weight)"), keys)
