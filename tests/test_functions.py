"""Edge-case tests for scalar SQL expressions."""

import csv
import io
import math
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.functions import aggregates, dates, numbers, records, statistics, text
from funnelhouse.functions.buckets import Buckets
from funnelhouse.functions.logic import literal, is_in
from funnelhouse.onboarding.comparisons import CAMERA_QUALITY_BUCKETS
from funnelhouse.onboarding.segments import (
    BUCKETS,
    CAMERA_PERCENT_BUCKETS,
    COARSE_AGE_BANDS,
)
from funnelhouse.operators.relational import literal_table

NOON = "TIMESTAMP_NTZ '2026-03-07 12:00:00'"


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in literal_table(spark, schema, rows).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.tidy("'  a b\t '"), "a b\t"),
        (text.tidy("'   '"), None),
        (text.tidy_lower("' ŁEK '"), "łek"),
        (text.is_missing("' '"), False),
        (is_in("1", []), False),
        (numbers.rounded_percent("1", "16"), Decimal("6.3")),
        (numbers.rounded_percent("-1", "16"), Decimal("-6.3")),
        (numbers.rounded_percent("201", "20000", places=2), Decimal("1.01")),
        (numbers.rounded_percent("2000000000000", "3000000000000"), Decimal("66.7")),
        (numbers.rounded_percent("1", "0"), None),
        (numbers.percent("1", "0"), None),
        (numbers.finite_or_null("double('NaN')"), None),
        (dates.iso_week_label("DATE '2024-12-30'"), "2025-01"),
        (dates.iso_week_label("DATE '2027-01-01'", "-W"), "2026-W53"),
        (dates.week_start("DATE '2026-05-24'"), date(2026, 5, 18)),
        (
            dates.week_start_from_number(dates.week_number("DATE '2026-05-24'")),
            date(2026, 5, 18),
        ),
        (
            dates.week_start_from_number(dates.week_number("DATE '1969-12-28'")),
            date(1969, 12, 22),
        ),
        (dates.date_from_key(dates.date_key("DATE '2024-02-29'")), date(2024, 2, 29)),
        (dates.rounded_days(NOON, f"({NOON} + INTERVAL 36 HOURS)"), 2),
        (dates.rounded_days(NOON, f"({NOON} - INTERVAL 12 HOURS)"), -1),
        (dates.rounded_days(NOON, f"({NOON} - INTERVAL 43199.999999 SECONDS)"), 0),
        (
            dates.rounded_hours(NOON, f"({NOON} + INTERVAL 24 HOURS 3 MINUTES)"),
            Decimal("24.1"),
        ),
        (dates.within_days(NOON, f"({NOON} + INTERVAL 7 DAYS)", 7), True),
        (
            dates.within_days(NOON, f"({NOON} + INTERVAL 7 DAYS 1 MICROSECOND)", 7),
            False,
        ),
        (dates.daypart("CAST(NULL AS TIMESTAMP_NTZ)"), None),
    ],
    ids=lambda value: repr(value)[:20],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases_in_time_zone_with_dst(spark, configure, ansi, expression, expected):
    configure("spark.sql.session.timeZone", "America/New_York")
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, expression, {"unused": "int"}, [[0]]) == [expected]


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ ${env:HOME} 100%\n",
        -0.01,
        Decimal("1.10"),
        datetime(2026, 1, 2, 3, 4, 5, 6),
        None,
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), {"unused": "int"}, [[0]]) == [value]


@pytest.mark.parametrize(
    "buckets",
    [
        *(b for _, b in BUCKETS.values()),
        CAMERA_QUALITY_BUCKETS,
        COARSE_AGE_BANDS,
        CAMERA_PERCENT_BUCKETS,
    ],
)
def test_buckets_match_pandas_cut_at_boundaries(spark, buckets):
    values = [edge + offset for edge in buckets.edges for offset in (-1e-9, 0.0, 1e-9)]
    expected = pd.cut(
        values,
        buckets.edges,
        labels=buckets.labels,
        right=buckets.right_closed,
        include_lowest=buckets.include_lowest,
    )
    labels = evaluate(
        spark, buckets.label("x"), {"x": "double"}, [[v] for v in [*values, None]]
    )
    assert labels == [None if pd.isna(label) else label for label in [*expected, None]]


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 1), ("a", "b")), ((0, 0, 1), ("a", "b"))]
)
def test_buckets_reject_wrong_label_count_or_duplicate_edges(edges, labels):
    with pytest.raises(ValueError):
        Buckets(edges, labels)


def chi_square_tail_in_closed_form(statistic: float, dof: int) -> float:
    x = statistic / 2
    powers = [k / 2 for k in range(dof % 2, dof, 2)]
    series = sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers)
    return series + (math.erfc(math.sqrt(x)) if dof % 2 else 0)


def test_chi_square_p_value_matches_closed_form(spark):
    factors = (0.01, 0.9, 1.0, 1.05, 3.84, 90.0)
    cases = [(dof * f, dof) for dof in (1, 2, 3, 10, 51, 5000) for f in factors]
    schema = {"statistic": "double", "degrees": "int"}
    p_value_expr = statistics.chi_square_p_value("statistic", "degrees")
    expected = [max(chi_square_tail_in_closed_form(*case), 1e-6) for case in cases]
    assert evaluate(spark, p_value_expr, schema, cases) == pytest.approx(
        expected, rel=1e-6
    )
    assert evaluate(spark, p_value_expr, schema, [(0.0, 3), (None, 3), (1.0, 0)]) == [
        1.0,
        None,
        None,
    ]


def test_ordered_aggregates_handle_null_keys_and_values(spark):
    rows = [(None, "a"), (1, None), (1, "c"), (1, "b"), (2, "d"), (3, None)]
    schema = {"at": "int", "v": "string"}
    assert evaluate(spark, aggregates.first_value_by("v", "at"), schema, rows) == ["b"]
    assert evaluate(spark, aggregates.first_value_by("v", "-at"), schema, rows) == [
        None
    ]
    assert evaluate(spark, aggregates.last_non_null("v", "at"), schema, rows) == ["d"]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é😀\t', max_size=5), min_size=2, max_size=5),
        min_size=20,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = [[line] for line in buffer.getvalue().splitlines()]
    assert (
        evaluate(spark, records.split_fields("line"), {"line": "string"}, lines) == rows
    )


def test_split_fields_returns_null_for_malformed_quoting_and_parses_long_fields(spark):
    # Synthetic lines; all but the last are deliberately malformed.
    lines = [
        'a"b,c',
        '"a"b,c',
        ' "a",c',
        '"a,c',
        '"a"",c',
        '"' + 'x""' * 50_000 + '",c',
    ]
    fields = evaluate(
        spark, records.split_fields("line"), {"line": "string"}, zip(lines)
    )
    assert fields == [*[None] * 5, ['x"' * 50_000, "c"]]


def test_timestamp_validation_accepts_only_valid_calendar_dates(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    days = [(2026, month, day) for month in range(14) for day in range(33)]
    days += [(year, 2, 29) for year in (0, 4, 100, 400, 1600, 1900, *range(1996, 2101))]
    fields = [["{:04}-{:02}-{:02} 23:59:59.000".format(*day)] for day in days]
    invalid_flags = evaluate(
        spark, records.is_invalid_field("f", "timestamp_ntz"), {"f": "string"}, fields
    )
    assert invalid_flags == [not is_valid_date(*day) for day in days]
