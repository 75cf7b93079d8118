"""Tests for balanced sharding stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from funnelhouse.llm import sharding
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows

SOURCE = """
CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL WHEN id < 40 THEN string(id)
     ELSE string(id % 7 - 7) END AS source"""


@pytest.fixture
def rows(spark):
    return spark.range(2_003).selectExpr(
        "id AS doc_id", SOURCE, "'old' AS shard", "id AS rank"
    )


def test_shards_are_balanced_and_stratified_with_contiguous_slots(rows, any_size):
    sharded_df = sharding.assign_shards(rows)
    assignments = sharded_df.collect()
    assert sorted((row.doc_id, row.rank) for row in assignments) == [
        (n, n) for n in range(2_003)
    ]
    sizes = Counter(row.shard for row in assignments)
    assert set(sizes) == set(range(24)) and set(sizes.values()) == {83, 84}
    assert {(r.shard, r.slot) for r in assignments} == {
        (s, n) for s in sizes for n in range(sizes[s])
    }
    source_shard_counts = Counter((row.source, row.shard) for row in assignments)
    for source, total in Counter(row.source for row in assignments).items():
        tolerance = 2 + 0.002 * total
        assert all(
            abs(source_shard_counts[source, shard] - total / 24) < tolerance
            for shard in sizes
        )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_assignments_depend_on_seed_but_not_partitioning(rows):
    assignments = sorted(sharding.assign_shards(rows).collect())
    assert sorted(sharding.assign_shards(rows.repartition(5)).collect()) == assignments
    assert sorted(sharding.assign_shards(rows, seed=1).collect()) != assignments


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows()).selectExpr(
        "*", "string(doc_id % 2) AS source"
    )
    sharding.write_shards(docs_df, str(tmp_path / "shards"), shards=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot").collect(), docs_df.collect())
    for shard, size in enumerate([4, 4, 4, 3]):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"]
        assert slots.to_pylist() == list(range(size))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(rows, count):
    assignments = sharding.assign_shards(rows.filter(f"doc_id < {count}")).collect()
    assert len({row.shard for row in assignments}) == count and all(
        row.slot == 0 for row in assignments
    )
