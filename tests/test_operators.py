"""Tests for the generic operators against brute-force results, on single- and multi-task plans."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelhouse.operators import (
    bitsets,
    dedupe,
    distributions,
    joins,
    ordering,
    profiling,
    reshape,
)
from funnelhouse.operators.changes import changed_rows
from funnelhouse.operators.keys import key_presence
from funnelhouse.operators.relational import derive, fits_one_task, literal_table
from tests.compare import assert_same_rows

GROUPS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture
def rng():
    return random.Random(7)


def test_derive_evaluates_expressions_against_original_columns(spark):
    df = literal_table(spark, {"a": "int", "b": "int"}, [(1, 2)])
    assert tuple(derive(df, a="b", b="a", c="a").first()) == (2, 1, 1)


def test_fits_one_task_requires_small_size_estimate(spark):
    assert fits_one_task(spark.range(1000))
    assert not fits_one_task(spark.range(10**9).where("id < 5").distinct())
    assert not fits_one_task(spark.range(10**9).join(spark.range(5), "id"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_with_skewed_and_null_keys(spark, any_size, how):
    fact = spark.range(90_000, numPartitions=6).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id % 50 END AS k",
        "id",
    )
    dimension = spark.range(0, 40, 2).selectExpr("nullif(id, 0) AS k", "id * 7 AS v")

    def collect_totals(df):
        return (
            df.groupBy(*df.drop("id").columns).agg(F.count("*"), F.sum("id")).collect()
        )

    joined = joins.lookup(fact, dimension, ["k"], how)
    assert_same_rows(
        collect_totals(joined), collect_totals(fact.join(dimension, "k", how))
    )


def test_lookup_rejects_join_that_would_duplicate_salted_dimension_rows(spark):
    with pytest.raises(ValueError):
        joins.lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_unmapped_keys_are_remapped_to_default_key(spark):
    df = literal_table(
        spark, {"n": "int", "k": "string"}, [(1, "DE"), (2, "XX"), (3, None)]
    )
    dimension = literal_table(spark, {"k": "string"}, [["DE"]])
    remapped = joins.remap_unmapped(df, dimension, "k", "ZZ")
    assert_same_rows(remapped.collect(), [(1, "DE"), (2, "ZZ"), (3, "ZZ")])


def test_first_and_last_per_key_break_ties_on_remaining_columns(spark):
    rows = [
        ("k", 1, "b"),
        ("k", 1, None),
        ("k", 2, "é"),
        ("k", 2, "z"),
        (None, None, "x"),
    ]
    df = literal_table(
        spark, {"key": "string", "at": "int", "odd name": "string"}, rows * 2
    )
    assert_same_rows(
        dedupe.first_per_key(df, ["key"], ["at"]).collect(), [rows[1], rows[4]]
    )
    assert_same_rows(
        dedupe.last_per_key(df, ["key"], ["at"]).collect(), [rows[2], rows[4]]
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(dedupe, "COPIES_PER_BLOCK", 3)
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,", "b"),
        ("a", ",b"),
        *[("x", "y")] * 10,
    ]
    schema = {"p": "string", "q": "string"}
    keyed = dedupe.with_surrogate_key(
        literal_table(spark, schema, rows), "id", "S-"
    ).collect()
    reordered = literal_table(spark, schema, rows[::-1]).repartition(3)
    assert_same_rows([row[:2] for row in keyed], rows)
    assert len({row.id for row in keyed}) == len(rows)
    assert_same_rows(dedupe.with_surrogate_key(reordered, "id", "S-").collect(), keyed)


def test_count_distinct_ids_is_exact_across_bigint_range(spark, rng):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63)]
    rows = [(rng.choice(GROUPS), rng.choice(ids)) for _ in range(900)] + [
        ("a", i) for i in ids
    ]
    df = literal_table(spark, {"g": "string", "id": "bigint"}, rows)
    counts_df = bitsets.count_distinct_ids(
        df, "id", ["g"], every="true", positive="id > 0"
    )
    ids_by_group = {group: {i for g, i in rows if g == group} for group in GROUPS}
    expected = [
        (g, len(id_set), sum(i > 0 for i in id_set))
        for g, id_set in ids_by_group.items()
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_bitset_round_trip_and_union_preserve_members(spark, rng):
    numbers = [*range(-70, 70), 2**63 - 1, -(2**63)]
    rows = [(rng.choice(GROUPS), number) for number in numbers * 2]
    packed = bitsets.pack_bitsets(
        literal_table(spark, {"g": "string", "n": "bigint"}, rows), ["g"], "n"
    )
    assert_same_rows(bitsets.unpack_bitsets(packed, "n").collect(), set(rows))
    assert_same_rows(
        bitsets.unpack_bitsets(bitsets.union_bitsets(packed, []), "n").collect(),
        zip(numbers),
    )


def test_daily_sums_are_limited_to_inclusive_window_bounds(spark, any_size):
    days = [date(2026, 1, day) for day in range(1, 6)]
    rows = [
        (key, day, 2)
        for key in ("a", "undated", "unknown", None)
        for day in [*days, None] * 2
    ]
    actions = literal_table(spark, {"k": "string", "day": "date", "n": "int"}, rows)
    start_rows = [("a", days[1]), ("undated", None), (None, days[1])]
    window_starts = literal_table(
        spark, {"k": "string", "start_date": "date"}, start_rows
    )
    sums = joins.daily_sums_in_window(actions, window_starts, ["k"], days=2)
    assert_same_rows(sums.collect(), [("a", day, 4) for day in days[1:4]])


def test_running_totals_accumulate_across_range_partitions(spark, any_size, rng):
    rows = [
        (rng.choice(GROUPS), pos, rng.randint(-3, 9))
        for pos in rng.sample(range(999), 300)
    ]
    df = literal_table(spark, {"g": "string", "at": "int", "w": "int"}, rows)
    expected = []
    for group in set(GROUPS):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    assert_same_rows(
        ordering.running_totals(df, ["g"], [F.desc("at")], s="w").collect(), expected
    )


def test_row_numbers_are_global_across_partitions(spark, in_many_tasks):
    numbered = ordering.with_row_number(spark.range(5000), [], [F.desc("id")], "n")
    assert numbered.where("n = 5000 - id").count() == 5000
    assert ordering.with_row_number(spark.range(0), [], ["id"], "n").collect() == []


def test_group_totals_treat_null_as_a_group(spark, any_size):
    df = literal_table(
        spark, {"g": "string", "n": "int"}, [("a", 1), (None, 2), (None, 3)]
    )
    totals = ordering.with_group_totals(df, ["g"], total="sum(n)")
    assert_same_rows(totals.collect(), [("a", 1, 1), (None, 2, 5), (None, 3, 5)])


def test_describe_matches_numpy_on_weighted_rows(spark, any_size, rng):
    values = [1e6 + rng.randrange(80) / 8 for _ in range(300)]
    rows = [(rng.choice(GROUPS), value, rng.randint(1, 4)) for value in values]
    edge_cases = [
        ("one", 0.1, 1),
        ("flat", 0.1, 3),
        ("none", None, 2),
        ("hot", None, 1),
    ]
    df = literal_table(
        spark, {"g": "string", "x": "double", "w": "int"}, rows + edge_cases
    )
    quantiles = {"q0": 0, "q33": 0.33, "q50": 0.5, "q100": 1}
    expected = [("one", 1, 0.1, None, *[0.1] * 6), ("flat", 3, 0.1, 0.0, *[0.1] * 6)]
    for group in set(GROUPS):
        xs = np.array([x for g, x, w in rows if g == group for _ in range(w)])
        stats = [
            xs.mean(),
            xs.std(ddof=1),
            xs.min(),
            *np.quantile(xs, [*quantiles.values()]),
        ]
        expected.append((group, len(xs), *map(float, [*stats, xs.max()])))
    assert_same_rows(
        distributions.describe(df, ["g"], "x", quantiles, "w").collect(), expected
    )


def test_quantile_buckets_match_pandas_and_keep_ties_in_same_bucket(
    spark, any_size, rng
):
    values = [float(rng.randrange(30)) for _ in range(101)]
    labels = ("a", "b", "c", "d")
    rows = [(x, 5.0) for x in values] + [(None, None)]
    df = literal_table(spark, {"x": "double", "flat": "double"}, rows)
    bucketed = distributions.quantile_buckets(
        df, quarter=("x", labels), half=("flat", ("low", "high"))
    )
    expected = [
        (x, 5.0, label, "low") for x, label in zip(values, pd.qcut(values, 4, labels))
    ]
    assert_same_rows(bucketed.collect(), [*expected, (None,) * 4])


def test_histogram_matches_numpy_at_bin_edges(spark, any_size):
    groups = {
        "tenths": [n / 10 for n in range(1, 72)],
        "flat": [3.0, 3.0],
        "apart": [-1e9, 1e9],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = literal_table(spark, {"g": "string", "x": "double"}, rows)
    expected = []
    for name, values in groups.items():
        counts, edges = (array.tolist() for array in np.histogram(values, 35))
        expected += [
            (name, n + 1, edges[n], edges[n + 1], counts[n]) for n in range(35)
        ]
    assert_same_rows(distributions.histogram(df, ["g"], "x", 35).collect(), expected)


def test_slices_and_crosstab_count_every_row(spark, rng):
    rows = [(rng.choice(GROUPS), rng.choice([1, 2])) for _ in range(50)]
    df = literal_table(spark, {"g": "string", "n": "int"}, rows)
    slice_counts = Counter(
        pair
        for g, n in rows
        for pair in [("all", "all"), ("g", g or "Unknown"), ("n", str(n))]
    )
    sliced = reshape.summarise_slices(df, [reshape.ALL, "g", "n"], rows="count(*)")
    assert_same_rows(
        sliced.collect(), [(*key, count) for key, count in slice_counts.items()]
    )
    matrix = [
        (g, rows.count((g, 1)), rows.count((g, 2)), 0) for g in {g for g, _ in rows}
    ]
    assert_same_rows(reshape.crosstab(df, ["g"], "n", [1, 2, 3]).collect(), matrix)


def test_audit_includes_empty_tables_and_preserves_bigint_precision(spark):
    ids = literal_table(
        spark, {"id": "bigint"}, [[2**60], [2**60], [2**60 + 1], [None], [None]]
    )
    audit = profiling.audit_tables(
        {"ids": ids, "empty": literal_table(spark, {"t": "string"}, [])}
    )
    counts = audit[
        "table_name", "row_count", "duplicate_rows", "null_count", "distinct_count"
    ]
    assert_same_rows(counts.collect(), [("ids", 5, 2, 2, 2), ("empty", 0, 0, 0, 0)])


def test_preview_is_independent_of_partitioning(spark):
    assert profiling.preview(spark.range(99).repartition(7)).collect() == [
        (0,),
        (1,),
        (2,),
    ]


def test_key_presence_returns_intersection_and_differences(spark):
    left = literal_table(spark, {"k": "int"}, [[1], [1], [2], [None]])
    right = literal_table(spark, {"k": "int"}, [[2], [3], [None]])
    presence = key_presence({"left": left, "right": right}, "k")
    assert_same_rows(
        presence.collect(), [(1, True, False), (2, True, True), (3, False, True)]
    )


def test_changed_rows_distinguishes_null_values_from_missing_rows(spark):
    schema = {"k": "int", "v": "string"}
    old = literal_table(spark, schema, [(1, None), (2, None), (3, "a"), (4, "a")])
    new = literal_table(spark, schema, [(1, None), (3, None), (4, "a"), (5, None)])
    changes = changed_rows(old, new, ["k"]).select("k", "change_type")
    assert_same_rows(changes.collect(), [(2, "delete"), (3, "update"), (5, "insert")])
