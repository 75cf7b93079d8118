"""Tests for the nightly run and its three layers: stored tables, failure handling and restarts."""

import re
import time
from collections import Counter
from datetime import datetime

import pytest

from funnelhouse.definitions import get_definition_sql
from funnelhouse.kpis import queries as kpis
from funnelhouse.plans import analytics, inputs, load, nightly, remap, steps, transform
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import cleaning, events, extracts, queries, star
from tests.builders import file_lines, write_folder
from tests.compare import (
    assert_matches_definition,
    assert_matches_sql,
    assert_same_rows,
    mask_unspecified_values,
)
from tests.nights import NEXT_AS_OF, fail, file_mtimes, next_run_sql

COUNTRY = "SE,Sweden,North,Baltic,SEK,East"


@pytest.fixture(scope="module")
def night(spark, awkward, tmp_path_factory):
    """Run the nightly job to completion after one load failure and one fact table failure."""
    store = Store(spark, tmp_path_factory.mktemp("night"))
    mtimes = file_mtimes(awkward)
    for module, function_name in [(extracts, "rejected_lines"), (star, "fact_deals")]:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(steps.StepFailed):
            patch.setattr(module, function_name, fail)
            nightly.nightly_warehouse_run(spark, awkward, store.root)
        assert not store.is_complete("fact_account_activation")
    health = nightly.nightly_warehouse_run(spark, awkward, store.root)
    assert file_mtimes(awkward) == mtimes
    return store, health


def test_nightly_run_returns_account_health(night, loaded_db):
    columns = ", ".join(nightly.HEALTH_COLUMNS)
    sql = f"SELECT {columns} FROM ({next_run_sql('fact_account_activation')})"
    assert_matches_sql(night[1], loaded_db, sql)


@pytest.mark.parametrize("feed", FEEDS)
def test_restarts_load_each_line_exactly_once(spark, awkward, night, loaded_db, feed):
    stage_tables = inputs.current_inputs(InputFolder(spark, awkward), night[0])
    assert_matches_sql(
        stage_tables[f"stage_{feed}"], loaded_db, f"SELECT * FROM stage_{feed}"
    )


@pytest.mark.parametrize("name", [*transform.CLEAN_TABLES, *star.STAR_KEYS])
def test_stored_tables_match_definitions(night, loaded_db, name):
    stored = night[0].read(name).drop(events.FACT_STATUS)
    if name.startswith("fact_"):
        assert {row.loaded_at for row in stored.collect()} == {NEXT_AS_OF}
        stored = stored.select(*loaded_db.sql(next_run_sql(name)).columns)
    assert_matches_sql(mask_unspecified_values(stored), loaded_db, next_run_sql(name))


@pytest.mark.parametrize(
    "report",
    [kpis.feature_adoption, kpis.platform_split, queries.period_to_date_totals],
)
def test_reports_read_stored_event_tables(spark, awkward, night, loaded_db, report):
    result = report(spark, nightly.published_tables(spark, awkward, night[0].root))
    assert any(
        "_product_events/" in path and "stage_" not in path
        for path in result.inputFiles()
    )
    assert_matches_sql(result, loaded_db, get_definition_sql(report.__name__))


def test_valid_and_quarantined_row_counts_reconcile(night):
    def count(name):
        table = night[0].read(name)
        return sum(getattr(row, "dropped_copies", 1) for row in table.collect())

    for feed in transform.SNAPSHOT_KEYS:
        assert (
            count(f"stage_{feed}") - count(f"clean_{feed}")
            == count(f"quarantine_{feed}")
            > 0
        )
    for feed in ("deals", "product_events"):
        assert (
            count(f"clean_{feed}") - count(f"fact_{feed}")
            == count(f"quarantine_fact_{feed}")
            > 0
        )


def test_run_log_records_start_end_and_failed_step_per_layer(night):
    log = night[0].read(steps.RUN_LOG).orderBy("started_at", "ended_at").collect()
    assert {entry.status for entry in log[::2]} == {"PENDING"}
    assert all(entry.elapsed_seconds > 0 for entry in log[1::2])
    assert [(entry.layer, entry.status, entry.failed_step) for entry in log[1::2]] == [
        ("load", "FAILED", "quarantine_lines"),
        ("load", "SUCCESS", None),
        ("transform", "SUCCESS", None),
        ("analytics", "FAILED", "fact_deals"),
        *((layer, "SUCCESS", None) for layer in ("load", "transform", "analytics")),
    ]


def test_star_schema_is_identical_from_views_and_stored_clean_layer(
    spark, sample, tmp_path
):
    folder, output = sample("0.001"), tmp_path / "out"
    from_views = analytics.refresh_analytics_layer(spark, folder, output)
    assert_matches_definition(from_views, folder, "star_report")
    dim_date_mtimes = file_mtimes(output / "dim_date")

    clean_report = transform.refresh_transform_layer(spark, folder, output)
    assert_matches_definition(clean_report, folder, "clean_layer_report")
    from_stored = analytics.refresh_analytics_layer(
        spark, write_folder(tmp_path / "none"), output
    )
    assert_matches_definition(from_stored, folder, "star_report")
    assert file_mtimes(output / "dim_date") == dim_date_mtimes


def test_reports_run_on_published_star_schema_without_events(spark, tmp_path):
    folder = write_folder(tmp_path / "in", stage_accounts=[{"account_id": "a"}])
    analytics.refresh_analytics_layer(spark, folder, tmp_path / "out")
    published = nightly.published_tables(spark, folder, tmp_path / "out")
    assert published[analytics.EVENT_FACT].isEmpty()
    assert (
        queries.fact_account_activation(spark, published).first().health_band == "Red"
    )


def test_clean_table_failure_skips_remaining_tables(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "clean_users", fail)
    with pytest.raises(steps.StepFailed, match="step clean_users"):
        transform.refresh_transform_layer(spark, awkward, tmp_path)
    written = list(filter(Store(spark, tmp_path).is_complete, transform.CLEAN_TABLES))
    assert written == ["clean_geography", "clean_accounts"]


def test_step_failure_cancels_concurrent_steps(spark, tmp_path):
    store = Store(spark, tmp_path)
    slow_df = spark.range(10**15).selectExpr("max(xxhash64(id)) AS top")
    step_fns = {
        "slow": lambda: store.replace("slow", slow_df),
        "bad": lambda: fail(time.sleep(1)),
    }
    with pytest.raises(steps.StepFailed, match="step bad"):
        steps.run_steps(spark, step_fns)
    assert not store.is_complete("slow")


def test_period_totals_prune_older_month_partitions(
    spark, awkward, night, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    published = nightly.published_tables(spark, awkward, night[0].root)
    queries.period_to_date_totals(spark, published).explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*event_year_month#\d+ >=", capsys.readouterr().out
    )


def test_remapped_facts_preserve_rows_and_have_no_orphan_country_keys(
    spark, awkward, night
):
    store = night[0]
    mtimes = file_mtimes(night[0].path(analytics.EVENT_FACT))
    remap.remap_unknown_keys(spark, awkward, store.root, NEXT_AS_OF)
    assert file_mtimes(store.path(analytics.EVENT_FACT)) == mtimes
    for name in ("fact_deals", analytics.EVENT_FACT):
        fact, remapped = store.read(name), store.read(name + remap.SUFFIX)
        for df, has_valid_keys in ((fact, False), (remapped, True)):
            unmatched_df = df.join(
                store.read("dim_geography"), "country_code", "left_anti"
            )
            assert unmatched_df.isEmpty() == has_valid_keys
        original_cols = [
            f"original_{c}" if f"original_{c}" in remapped.columns else c
            for c in fact.columns
        ]
        assert_same_rows(remapped.select(original_cols).collect(), fact.collect())


def test_schema_mismatch_fails_refresh_before_any_write(spark, tmp_path):
    folder = write_folder(tmp_path / "in")
    store = Store(spark, tmp_path / "out")
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/stage_users.parquet")
    with pytest.raises(steps.StepFailed, match="check_stage_users.*user_id"):
        transform.refresh_transform_layer(spark, folder, store.root)
    assert not store.is_complete("clean_geography")


@pytest.mark.parametrize("key", ["id % 2", "nullif(id, 0)"])
def test_duplicate_or_null_key_raises_key_violation(spark, tmp_path, key):
    with pytest.raises(steps.BrokenKey):
        steps.write_and_validate(
            Store(spark, tmp_path), "t", spark.range(3).selectExpr(f"{key} AS k"), "k"
        )


def test_load_is_idempotent_overwrites_corrected_batches_and_appends_new_ones(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")

    def load_and_count_by_batch(num_rows, day, file_stem="list"):
        lines = file_lines(f"geography/{file_stem}.csv", *[COUNTRY] * num_rows)
        folder = write_folder(
            tmp_path / f"{num_rows}-{day}", extract_lines=lines, stage_users=[{}]
        )
        log = load.load_extracts(spark, folder, store.root, datetime(2026, 6, day))
        assert log.select("load_status", "rows_loaded").collect() == [
            ("SUCCESS", num_rows)
        ]
        return Counter(row.batch_id for row in store.read("stage_geography").collect())

    assert load_and_count_by_batch(num_rows=2, day=1) == {2: 2}
    assert load_and_count_by_batch(num_rows=2, day=2) == {2: 2}
    assert load_and_count_by_batch(num_rows=4, day=2) == {2: 2, 3: 4}
    assert load_and_count_by_batch(num_rows=1, day=1) == {2: 1, 3: 4}
    assert load_and_count_by_batch(num_rows=5, day=2, file_stem="late") == {
        2: 1,
        3: 4,
        4: 5,
    }


def test_partially_loaded_batch_blocks_transform_and_later_loads(
    spark, tmp_path, monkeypatch
):
    folder = write_folder(
        tmp_path / "in", extract_lines=file_lines("geography/1.csv", COUNTRY)
    )
    monkeypatch.setattr(extracts, "rejected_lines", fail)
    with pytest.raises(steps.StepFailed):
        load.load_extracts(spark, folder, tmp_path / "out")
    with pytest.raises(steps.StepFailed, match="load batch 1 again"):
        transform.refresh_transform_layer(spark, folder, tmp_path / "out")
    other = write_folder(
        tmp_path / "other", extract_lines=file_lines("geography/2.csv", COUNTRY)
    )
    with pytest.raises(steps.StepFailed, match="load batch 1 again"):
        load.load_extracts(spark, other, tmp_path / "out", datetime(2026, 6, 1))
