"""Tests comparing corpus queries on the sample tables with SQL or brute-force references."""

import zlib

import duckdb
import pytest

from funnelhouse.llm import definitions, queries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.test_scale import simulate_executor_loss


@pytest.fixture
def folder(sample):
    return sample("0.001")


@pytest.fixture
def db(folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


@pytest.fixture
def rows(db):
    return db.execute("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["repeated_passages", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, folder, db, query, sql):
    assert_matches_sql(query(spark, folder), db, sql)


def test_near_duplicates(spark, folder, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force.near_duplicates(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, folder).collect(), expected)


def test_quality_verdicts_match_labels(spark, folder, db, rows):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    for doc_id, text in rows:
        n_words, *other_metrics = list(brute_force.quality_metrics(text).values())[:5]
        assert verdicts[doc_id][1:7] == (
            n_words,
            *other_metrics,
            n_words < 50 or 2 * other_metrics[-1] > n_words,
        )
    for doc_id, quality, toxic in db.execute("FROM labels").fetchall():
        if not (quality and toxic):
            assert verdicts[doc_id].kept == (
                quality == 1 and not verdicts[doc_id].base_failed
            )


def test_packing_is_within_one_percent_of_lower_bound(spark, sample):
    pieces_df = queries.packed_pieces(spark, sample("0.01"))
    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_sequences <= 1.01 * n_tokens / 2048 + 1


def test_shard_places_reports_record_sizes_and_checksums(spark, folder, rows):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [row[:3] for row in queries.shard_places(spark, folder).collect()], expected
    )


def test_archived_pages_preserve_payload_sizes(spark, folder, db):
    sizes_df = queries.archived_pages(spark, folder).select("page_id", "payload_bytes")
    assert_matches_sql(
        sizes_df, db, "SELECT page_id, strlen(html) AS payload_bytes FROM pages"
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.packed_pieces, queries.shard_places]
)
def test_results_are_unchanged_after_executor_loss(spark, folder, in_many_tasks, query):
    result_df = query(spark, folder)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
