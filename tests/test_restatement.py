"""Tests for restating an existing warehouse after adding event name aliases."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from funnelhouse.operators.relational import literal_table
from funnelhouse.plans import analytics, nightly, restatement
from funnelhouse.plans.steps import StepFailed
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import events
from funnelhouse.warehouse.model import DEFAULT_AS_OF
from funnelhouse.warehouse.spellings import ALIAS_SCHEMA, with_aliases
from funnelhouse.warehouse.vocabulary import TYPE_BY_SPELLING
from tests.builders import file_lines, write_folder
from tests.compare import assert_same_rows
from tests.nights import NEXT_AS_OF, fail, file_mtimes

TRIAL = datetime(2026, 5, 1)
DEAL = datetime(2026, 5, 2)
ALIASES = [
    ("NewDeal", "create_deal", None, None),
    ("Export", "export_report", "Reporting", 80),
]
HISTORY = [
    {"event_id": "1", "event_name": "NewDeal", "event_timestamp": datetime(2026, 3, 9)},
    {"event_id": "1", "event_name": "login", "event_timestamp": DEAL},
    {"event_id": "2", "event_name": None, "event_timestamp": DEAL},
    {"event_id": "3", "event_name": "NewDeal", "event_timestamp": None},
    *[{"event_id": None, "event_name": "Export", "event_timestamp": DEAL}] * 2,
]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("x", "nothing", None, None)], "no known event type"),
        ([(None, "login", None, None)], "no known event type"),
        ([("Login", "create_deal", None, None)], "both login and create_deal"),
        ([("x", "login", None, None), ("x", "invite_user", None, None)], "names both"),
        ([("x", "new", "A", 1), ("y", "new", "B", 1)], "defined in two ways"),
    ],
)
def test_alias_must_map_to_exactly_one_event_type(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        with_aliases(TYPE_BY_SPELLING, literal_table(spark, ALIAS_SCHEMA, rows))


def test_restatement_recovers_from_failure_and_later_runs_use_aliases(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in",
        stage_accounts=[
            {"account_id": "a", "trial_start_date": TRIAL},
            {"account_id": "idle"},
        ],
        stage_product_events=[
            {"account_id": "a", "event_name": name, "event_timestamp": DEAL}
            for name in ("NewDeal", "Export", "export", "login")
        ],
        extract_lines=file_lines(
            "product_events/1.csv", f"e,NewDeal,,a,,{DEAL}.000,,,,,,,0,"
        ),
    )
    store = Store(spark, tmp_path / "out")
    aliases = literal_table(spark, ALIAS_SCHEMA, ALIASES)
    analytics.refresh_analytics_layer(spark, folder, store.root)
    original_ids = {row.event_id for row in store.read(analytics.EVENT_FACT).collect()}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StepFailed, match="step fact_prod"
    ):
        patch.setattr(analytics, "event_fact", fail)
        restatement.extend_event_mapping(spark, folder, aliases, store.root)

    impact_df = restatement.extend_event_mapping(spark, folder, aliases, store.root)
    assert sorted(impact_df.collect()) == [
        (
            "a",
            2,
            None,
            DEAL,
            2,
            3,
            0,
            1,
            "Red",
            "Red",
            "1 — Logged In",
            "2 — Deal Created",
        ),
        (
            "idle",
            0,
            *[None] * 4,
            0,
            0,
            "Red",
            "Red",
            "0 — No Activity",
            "0 — No Activity",
        ),
    ]
    added_types = store.read("dim_event_type").filter("sort_order = 80").collect()
    assert added_types == [("export_report", "Reporting", 0, 0, "Export Report", 80)]

    nightly.nightly_warehouse_run(spark, folder, store.root)
    fact = {row.event_id: row for row in store.read(analytics.EVENT_FACT).collect()}
    assert (
        fact.keys() == original_ids | {"e"}
        and fact["e"].event_name_canonical == "create_deal"
    )


def build_warehouse(spark, tmp_path):
    folder = write_folder(tmp_path / "in", stage_product_events=HISTORY)
    store = Store(spark, tmp_path / "out")
    nightly.build_if_outdated(InputFolder(spark, folder), store, DEFAULT_AS_OF)
    return folder, store


def assert_restatement_matches_rebuild(spark, folder, store):
    aliases = literal_table(spark, ALIAS_SCHEMA, ALIASES)
    restatement.extend_event_mapping(spark, folder, aliases, store.root, NEXT_AS_OF)
    stage = InputFolder(spark, folder)["stage_product_events"]
    rebuilt = events.fact_product_events(
        stage, with_aliases(TYPE_BY_SPELLING, aliases)
    ).collect()
    fact = store.read(analytics.EVENT_FACT).select(
        *events.FACT_EVENT_COLUMNS, "loaded_at"
    )
    assert_same_rows(fact.collect(), [(*row, NEXT_AS_OF) for row in rebuilt])
    assert analytics.EVENT_FACT in nightly.published_tables(spark, folder, store.root)


def test_restating_up_to_date_fact_does_not_rewrite_event_ids(spark, tmp_path):
    folder, store = build_warehouse(spark, tmp_path)
    id_mtimes = file_mtimes(store.path(analytics.EVENT_IDS))
    assert_restatement_matches_rebuild(spark, folder, store)
    assert id_mtimes and file_mtimes(store.path(analytics.EVENT_IDS)) == id_mtimes
    footers = map(
        pq.read_metadata, [*id_mtimes, *file_mtimes(store.path(analytics.EVENT_FACT))]
    )
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_fact_is_rebuilt_when_staged_history_is_corrected(spark, tmp_path):
    _, store = build_warehouse(spark, tmp_path)
    corrected = [row | {"platform": "tablet"} for row in HISTORY]
    folder = write_folder(tmp_path / "corrected", stage_product_events=corrected)
    assert_restatement_matches_rebuild(spark, folder, store)
