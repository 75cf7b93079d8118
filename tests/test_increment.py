"""Tests that an incremental run, which appends events, matches or falls back to a full rebuild."""

import shutil
from pathlib import Path

import pytest

from funnelhouse.definitions import get_definition_sql
from funnelhouse.plans import (
    analytics,
    increment,
    inputs,
    load,
    nightly,
    steps,
    transform,
)
from funnelhouse.plans.increment import EVENT_TABLES
from funnelhouse.plans.load_log import LoadLog
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import star
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    mask_unspecified_values,
)
from tests.nights import fail, file_mtimes, next_run_sql


@pytest.fixture(scope="module")
def extended(spark, awkward, tmp_path_factory):
    """Return the store after an incremental run, the prior event file mtimes and the run report."""
    store = Store(spark, tmp_path_factory.mktemp("increment"))
    transform.refresh_transform_layer(spark, awkward, store.root)
    analytics.refresh_analytics_layer(spark, awkward, store.root)
    previous_mtimes = {name: file_mtimes(store.path(name)) for name in EVENT_TABLES}
    return (
        store,
        previous_mtimes,
        nightly.incremental_warehouse_run(spark, awkward, store.root).collect(),
    )


@pytest.fixture
def own_copy(spark, extended, tmp_path):
    return Store(spark, shutil.copytree(Path(extended[0].root), tmp_path / "out"))


def read_current_inputs(store, folder):
    return inputs.current_inputs(InputFolder(store.spark, folder), store)


@pytest.mark.parametrize("name", [*transform.CLEAN_TABLES, *star.STAR_KEYS])
def test_incremental_run_matches_full_rebuild(extended, loaded_db, name):
    stored_df = (
        extended[0].read(name).select(*loaded_db.sql(next_run_sql(name)).columns)
    )
    assert_matches_sql(
        mask_unspecified_values(stored_df), loaded_db, next_run_sql(name)
    )


def test_event_tables_are_append_only_and_event_fact_is_published(
    spark, awkward, extended
):
    store, previous_mtimes, _ = extended
    for name in EVENT_TABLES:
        assert previous_mtimes[name].items() < file_mtimes(store.path(name)).items()
    assert analytics.EVENT_FACT in nightly.published_tables(spark, awkward, store.root)


def test_report_compares_each_account_with_previous_run(awkward, extended, loaded_db):
    columns = "account_id, (total_event_count, health_band)"
    sql = f"SELECT {columns} FROM ({get_definition_sql('fact_account_activation')})"
    previous_by_account = dict(connect(awkward).execute(sql).fetchall())
    sql = f"SELECT account_id, count(*) FROM ({next_run_sql('first_event_deliveries')})"
    new_event_counts = dict(
        loaded_db.execute(f"{sql} WHERE batch_id = 10 GROUP BY 1").fetchall()
    )
    assert any(row.new_events for row in extended[2])
    for row in extended[2]:
        assert row.new_events == new_event_counts.get(row.account_id, 0)
        previous = previous_by_account.get(row.account_id, (None, None))
        assert (row.previous_event_count, row.previous_health_band) == previous


def test_incremental_run_is_idempotent(spark, awkward, extended, own_copy):
    counts_before = [own_copy.read(name).count() for name in EVENT_TABLES]
    rerun_report_df = nightly.incremental_warehouse_run(spark, awkward, own_copy.root)
    assert_same_rows(rerun_report_df.collect(), extended[2])
    assert (
        steps.latest_run(own_copy, analytics.LAYER, increment.LAYER).layer
        == increment.LAYER
    )
    assert [own_copy.read(name).count() for name in EVENT_TABLES] == counts_before


def test_failed_run_requires_event_table_rebuild(spark, awkward, own_copy, monkeypatch):
    monkeypatch.setattr(increment, "lookup", fail)
    with pytest.raises(steps.StepFailed, match="find_new_events"):
        nightly.nightly_warehouse_run(spark, awkward, own_copy.root, incremental=True)
    assert (
        increment.last_built_batch(read_current_inputs(own_copy, awkward), own_copy)
        is None
    )
    assert analytics.EVENT_FACT not in nightly.published_tables(
        spark, awkward, own_copy.root
    )


def test_corrected_batch_requires_rebuild_even_with_same_row_count(
    spark, awkward, own_copy
):
    input_tables = InputFolder(spark, awkward)
    corrected_df = input_tables["extract_lines"].selectExpr(
        "source_file", "line_no", "replace(line_text, 'web', 'app') AS line_text"
    )
    load.load_delivery(corrected_df, input_tables, own_copy, load.DEFAULT_LOADED_AT)
    assert {entry.batch_id for entry in LoadLog(own_copy).current().collect()} == {10}
    assert (
        increment.last_built_batch(read_current_inputs(own_copy, awkward), own_copy)
        is None
    )


def test_changed_history_or_new_warehouse_requires_rebuild(
    spark, awkward, extended, tmp_path
):
    staging_tables = read_current_inputs(extended[0], awkward)
    pruned_tables = {
        "stage_product_events": staging_tables["stage_product_events"].filter(
            "batch_id > 8"
        )
    }
    assert increment.last_built_batch(staging_tables, extended[0]) == 10
    assert increment.last_built_batch(pruned_tables, extended[0]) is None
    assert increment.last_built_batch(staging_tables, Store(spark, tmp_path)) is None
