"""Each stream against the batch result, through late files, replays and idle starts."""

from datetime import datetime
from pathlib import Path

import pytest

from funnelhouse.sources.seen_ids import seen_ids
from funnelhouse.sources.store import Store
from funnelhouse.streaming import active_users, events, milestones
from funnelhouse.streaming.arrivals import read_file_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import write_rows
from tests.compare import assert_matches_definition

STAGE_TABLE = "stage_product_events"
STREAMS = {
    "clean_product_events": (events.ingest_events, STAGE_TABLE),
    "fact_product_events": (events.dedupe_events, STAGE_TABLE),
    "weekly_active_users_by_account": (active_users.weekly_active_users, STAGE_TABLE),
    "rolling_active_users": (active_users.rolling_active_users, STAGE_TABLE),
    "event_milestones": (milestones.account_milestones, STAGE_TABLE),
    "kyc_last_outcome": (milestones.onboarding_outcomes, "kyc_events"),
}


def simulate_crash_before_commit(store):
    """Leave the saved progress as if the job had died just after writing its last delivery."""
    last = max(Path(store.root).glob("progress/*/commits/[0-9]*"))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_ends_like_its_batch_twin(spark, awkward, tmp_path, name):
    job, table = STREAMS[name]
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"
    rows = generate_edge_case_tables()[table]

    def catch_up():
        return job(read_file_stream(spark, inbox, table, files_per_delivery=1), store)

    inbox.mkdir()
    assert catch_up().count() == 0
    for number in (0, 1):
        write_rows(inbox / f"sender{number}" / "rows.parquet", table, rows[number::3])
    catch_up()
    simulate_crash_before_commit(store)
    write_rows(inbox / "late.parquet", table, rows[2::3])
    write_rows(inbox / "empty.parquet", table, [])
    catch_up()

    result = catch_up()
    if job.__module__ == milestones.__name__:
        assert any(Path(store.root).glob("progress/*/state/0/*/*.changelog"))
    if name == "fact_product_events":
        result = result.drop("batch_id")
    assert_matches_definition(result, awkward, name)
    if "source_event_id" in result.columns:
        surrogates = [
            row.event_id for row in result.filter("source_event_id IS NULL").collect()
        ]
        assert len(set(surrogates)) == len(surrogates) > 0


def test_an_earlier_batch_wins_whenever_it_arrives(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"
    sent = next(
        row for row in generate_edge_case_tables()[STAGE_TABLE] if row["event_date"]
    )
    kept = []
    for batch in (5, 7, 2):
        row = sent | {"event_id": "e", "is_test_event": 0, "batch_id": batch}
        write_rows(inbox / f"{batch}.parquet", STAGE_TABLE, [row])
        fact = events.dedupe_events(read_file_stream(spark, inbox, STAGE_TABLE), store)
        kept += [row.batch_id for row in fact.collect()]
    assert kept == [5, 5, 2]


def test_within_a_batch_the_least_row_as_sent_wins_although_both_clean_alike(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "out")
    inbox = tmp_path / "inbox"
    sent = {"event_id": "e", "event_date": datetime(2026, 5, 1)}
    kept = []
    for number, (user, deal) in enumerate([("u", "d2"), (" u", "d3"), ("u", "d1")]):
        write_rows(
            inbox / f"{number}.parquet",
            STAGE_TABLE,
            [sent | {"user_id": user, "deal_id": deal}],
        )
        fact = events.dedupe_events(read_file_stream(spark, inbox, STAGE_TABLE), store)
        kept += [row.deal_id for row in fact.collect()]
    assert kept == ["d2", "d3", "d3"]


def test_seen_ids_stay_in_their_buckets_and_a_few_read_only_theirs(
    spark, tmp_path, as_if_large
):
    store = Store(spark, tmp_path / "my store")
    rows = spark.range(3_000)
    with seen_ids(store, "ids", buckets=4) as ids:
        ids.add(rows.selectExpr("string(id) AS event_key", "id % 5 AS batch_id"), 0)
    with seen_ids(store, "ids", buckets=9) as ids:
        for asked, read in ((1, "1 out of 4"), (2_000, "4 out of 4")):
            keys = spark.range(asked).selectExpr("string(2 * id) AS event_key")
            found = ids.stored_batches(keys, before=1)
            expected = {str(n): n % 5 for n in range(0, min(2 * asked, 3_000), 2)}
            assert dict(found.collect()) == expected
            plan = (
                found._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("Initial Plan")[0]
            )
            assert (
                f"SelectedBucketsCount: {read}" in plan
                and "ENSURE_REQUIREMENTS" not in plan
            )
        assert ids.stored_batches(keys, before=0).isEmpty()
        ids.add(spark.sql("SELECT '2' AS event_key, 7L AS batch_id"), replace=True)
        assert ids.stored_batches(keys).collect() == [("2", 7)]
