"""Tests for SimHash fingerprints, pivot-based similarity search and near-duplicate grouping."""

import random

import pytest

from funnelhouse.llm import components, pivots, simhash
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text

NEAR_COPIES = [
    (n, f"{random_text(n % 3, 900)} {random_text(n + 10, n % 7)}") for n in range(60)
]
ROWS = [*NEAR_COPIES, (-5, random_text(1, 900).upper()), *edge_case_rows()]


def clustered_fingerprints() -> set[int]:
    """Return sparse fingerprint clusters and a dense one that varies only in its lowest eight bits."""
    rng = random.Random(7)
    fingerprints = {0, 2**63, 2**64 - 1, *range(2**40, 2**40 + 256, 3)}
    for centre in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(60):
            fingerprints.add(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
            )
    return {value - (value >> 63 << 64) for value in fingerprints}


@pytest.mark.parametrize("distance, cell_size", [(1, 8), (2, 8), (2, 1_024), (3, 64)])
def test_finds_all_similar_pairs_regardless_of_cell_size(spark, distance, cell_size):
    fingerprints = clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = pivots.find_similar_pairs(
        fingerprints_df.coalesce(2), distance, cell_size
    ).collect()
    assert_same_rows(actual, list(brute_force.close_pairs(fingerprints, distance)))


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, links_per_task
):
    chain = random.Random(3).sample(range(150), 150)
    edges = {
        *zip(chain, chain[1:]),
        *((500, n) for n in range(501, 540)),
        (-1, -2),
        (-3, -4),
    }
    edges_df = spark.createDataFrame(list(edges), "a bigint, b bigint")
    labels = dict(components.connected_components(edges_df, links_per_task).collect())
    groups = {a: frozenset(b for b in labels if labels[b] == labels[a]) for a in labels}
    assert groups == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force(spark, any_size):
    actual = simhash.near_duplicate_groups(documents(spark, ROWS)).collect()
    expected = brute_force.near_duplicates(ROWS)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    groups = brute_force.near_duplicates(ROWS)
    expected = {
        row for row, (doc_id, _, min_id) in zip(ROWS, groups) if doc_id == min_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], list(expected))


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
