"""Scalability tests for query plans: skew handling, pruning and shuffle counts."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from funnelhouse.kpis import queries as kpis
from funnelhouse.onboarding import queries as onboarding
from funnelhouse.operators import dedupe, joins, layout, ordering
from funnelhouse.plans import analytics, remap
from funnelhouse.session import checkpoint, shared_folder
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import events
from funnelhouse.warehouse import queries as warehouse
from tests.compare import assert_matches_definition, assert_same_rows

ROWS = 400_000


@pytest.fixture
def skewed(spark, in_many_tasks, configure):
    """Return a skewed DataFrame in which a third of the rows are exact duplicates of one key."""
    configure("spark.sql.shuffle.partitions", "32")
    return spark.range(ROWS, numPartitions=16).selectExpr("IF(id % 3 = 0, 0, id) AS k")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df, column):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


def test_lookup_avoids_the_skew_of_a_plain_join(spark, skewed):
    dimension = spark.range(ROWS).selectExpr("id AS k", "-id AS v")
    assert largest_task_share(skewed.join(dimension, "k", "left"), "v") > 1 / 3
    assert largest_task_share(joins.lookup(skewed, dimension, ["k"]), "v") < 0.15


def test_salting_by_row_id_distributes_hot_key_from_single_partition(spark, skewed):
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "id"
    )
    dimension = spark.range(ROWS).selectExpr("id AS k", "-id AS v")
    joined = joins.lookup(df.union(df), dimension, ["k"], row_id="id", distinct=True)
    assert largest_task_share(joined, "v") < 0.15


def test_first_row_flag_and_next_value_avoid_partition_skew(spark, skewed):
    df = spark.range(ROWS).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    flagged = dedupe.flag_first_per_key(df, ["k"], ["id"], "is_first")
    with_next = ordering.with_next_value(df, ["k"], "id", "id")
    for result in (flagged, with_next):
        assert largest_task_share(checkpoint(result), "is_first") < 0.15
        assert result.filter("is_first <> (k = id)").isEmpty()
    assert with_next.filter(
        f"NOT next <=> IF(k = 0 AND id + 3 < {ROWS}, id + 3, NULL)"
    ).isEmpty()


def test_rows_with_unique_keys_are_not_shuffled(spark, in_many_tasks):
    df = spark.range(ROWS, numPartitions=4).selectExpr(
        "IF(id % 100 = 1, id - 1, id) AS k", "id", f"id DIV {ROWS // 4} AS task"
    )
    flagged = checkpoint(dedupe.flag_first_per_key(df, ["k"], ["id"], "is_first"))
    assert flagged.count() == ROWS and flagged.filter("is_first <> (k = id)").isEmpty()
    assert flagged.filter("spark_partition_id() <> task").count() < 0.03 * ROWS


@pytest.mark.parametrize("bits", [1, 256])
def test_duplicate_filter_false_positives_do_not_change_flags(
    spark, as_if_large, monkeypatch, bits
):
    monkeypatch.setattr(dedupe, "REPEAT_FILTER_BITS", bits)
    key = "CASE WHEN id < 2 THEN NULL WHEN id % 10 = 1 THEN id - 1 ELSE id END AS k"
    flagged = dedupe.flag_first_per_key(
        spark.range(1_000).selectExpr(key, "id"), ["k"], ["id"], "is_first"
    )
    expected = [(n, n % 10 != 1) for n in range(1_000)]
    assert_same_rows(flagged.select("id", "is_first").collect(), expected)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_write_splits_large_partitions_and_keeps_small_ones_in_one_file(
    spark, tmp_path, in_many_tasks, configure, monkeypatch, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.shuffle.partitions", "32")
    monkeypatch.setattr(layout, "ROWS_PER_FILE", ROWS // 40)
    month = "CASE WHEN id % 1000 = 1 THEN 2 WHEN id % 3 > 0 THEN 1 END AS month"
    df = spark.range(ROWS, numPartitions=2).selectExpr("id", month)
    written = Store(spark, tmp_path).replace("fact", df, ["month"])
    files = written.groupBy("month", F.input_file_name()).count().collect()
    assert max(file["count"] for file in files) < 0.15 * ROWS
    assert [file["count"] for file in files if file.month == 2] == [ROWS // 1000]
    assert written.count() == ROWS and df.exceptAll(written).isEmpty()


def test_remapped_fact_is_split_into_files_by_staged_monthly_row_counts(
    spark, sample, tmp_path, in_many_tasks, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 20)
    remap.remap_unknown_keys(spark, sample("0.001"), str(tmp_path))
    remapped = Store(spark, tmp_path).read(analytics.EVENT_FACT + remap.SUFFIX)
    month_stats = remapped.groupBy("event_year_month").agg(
        F.count("*").alias("rows"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )
    # Two splits may land in one task, so only months with many splits must have multiple files.
    assert month_stats.filter("rows > 100").selectExpr("min(files)").first()[0] > 2
    assert month_stats.filter("rows <= 15").selectExpr("max(files)").first()[0] == 1


def count_shuffles(df, column, capsys):
    """Count the shuffles in the query plan whose input includes the column."""
    df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", capsys.readouterr().out)
    )


def test_enriched_events_are_shuffled_once(spark, sample, as_if_large, capsys):
    enriched = onboarding.enriched_events(spark, sample("0.001"))
    assert count_shuffles(enriched, "error_code", capsys) == 1


def test_product_events_with_an_id_are_shuffled_once(
    spark, sample, as_if_large, capsys
):
    classified = events.events_with_fact_status(
        InputFolder(spark, sample("0.001"))["stage_product_events"]
    )
    assert count_shuffles(classified, "event_key", capsys) == 1


def test_skewed_event_ids_do_not_change_deduplication_results(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    classified = checkpoint(
        events.events_with_fact_status(
            InputFolder(spark, awkward)["stage_product_events"]
        )
    )
    assert_matches_definition(
        classified.drop(events.FACT_STATUS), awkward, "clean_product_events"
    )
    assert_matches_definition(
        analytics.event_fact(classified), awkward, "fact_product_events"
    )


def test_feature_adoption_pushes_down_date_filter(spark, sample, plan_of):
    plan = plan_of(kpis.feature_adoption(spark, sample("0.001")))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_date,2026-04-20", plan
    )


def test_row_numbering_avoids_partition_skew(spark, skewed):
    df = spark.range(ROWS).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    numbered = ordering.with_row_number(df, ["k"], ["id"], "n")
    assert largest_task_share(numbered, "n") < 0.15
    assert numbered.filter("n <> IF(k = 0, id / 3 + 1, 1)").isEmpty()


def test_surrogate_keys_avoid_skew_on_exact_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(dedupe, "COPIES_PER_BLOCK", 2000)
    keyed = dedupe.with_surrogate_key(
        spark.range(ROWS).selectExpr("'same' AS v"), "id", ""
    )
    assert largest_task_share(keyed, "id") < 0.25


def test_latest_batch_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(warehouse.clean_deals(spark, sample("0.001")))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(batch_id", plan)


def test_monthly_churn_reads_only_the_opening_batches(spark, sample, plan_of):
    assert "In(batch_id" in plan_of(kpis.monthly_churn(spark, sample("0.001")))


def test_activation_fact_scans_events_once_with_column_pruning(spark, sample, plan_of):
    plan = plan_of(warehouse.fact_account_activation(spark, sample("0.001")))
    [scan] = [line for line in plan.splitlines() if "stage_product_events" in line]
    assert not re.search("platform|app_version|country_code|source_file", scan)


def test_duplicate_insensitive_metrics_skip_deduplication(spark, sample, plan_of):
    for query in (
        kpis.trial_activation_rate,
        kpis.feature_adoption,
        kpis.weekly_active_users,
    ):
        assert "event_id" not in plan_of(query(spark, sample("0.001")))


def test_funnel_shuffles_events_once_without_sorting(spark, sample, plan_of):
    plan = plan_of(onboarding.funnel_summary(spark, sample("0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Sort|Window|Expand", plan)


def test_large_dimension_is_not_broadcast(spark, sample, as_if_large, plan_of):
    lines = plan_of(onboarding.enriched_events(spark, sample("0.001"))).splitlines()
    broadcast_inputs = [
        child for line, child in zip(lines, lines[1:]) if "BroadcastExchange" in line
    ]
    assert broadcast_inputs and all(
        f"limit={joins.MAX_HOT_KEYS}" in line for line in broadcast_inputs
    )


def test_checkpoints_are_written_to_the_shared_folder(spark):
    checkpoint(spark.range(10))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(shared_folder(spark)).path)
    assert any(checkpoint_dir.glob("rdd-*/part-*"))


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached RDDs to simulate losing the executor that holds them."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        kpis.churn_risk_ranking,
        warehouse.fact_product_events,
        onboarding.skipper_journeys,
    ],
)
def test_ranks_ids_and_salts_are_stable_after_executor_loss(
    spark, awkward, in_many_tasks, monkeypatch, query
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    result = query(spark, awkward)
    before = result.collect()
    simulate_executor_loss(spark)
    assert before
    assert_same_rows(result.collect(), before)


def test_active_user_plans_have_no_window_or_expand(spark, sample, plan_of):
    for query in (kpis.weekly_active_users, kpis.cohort_retention):
        assert not re.search("Window|Expand", plan_of(query(spark, sample("0.001"))))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_within_the_threshold(
    spark, as_if_large, monkeypatch, plan_of, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    joined = spark.range(99).join(
        joins.broadcast_if_small(spark.range(10)), "id", "left_semi"
    )
    assert ("Broadcast" in plan_of(joined), joined.count()) == (is_broadcast, 10)
