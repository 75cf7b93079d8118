"""Host trust and distrust scores, computed by personalised PageRank over the link graph.

Trust propagates forwards from trusted seeds. Distrust propagates backwards from blocked seeds, as
a host is responsible for its outbound links, not its inbound ones. No Python runs on the executors.
"""

from pyspark.sql import DataFrame

from funnelhouse.operators.joins import ROWS_PER_SALT, lookup
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint

DAMPING_PERCENT = 85
ITERATIONS = 20
ROWS_PER_TASK = 500_000

# Ranks are fixed-point integers so that sums don't depend on row order.
_RANK_SCALE = 10**16
_ITERATIONS_PER_CHECKPOINT = 4
_NODE_KEY = ["is_trust", "host"]


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    links_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the fraction of total `trust` and `distrust` for each `host` in the links or seeds.

    `links` has `source` and `target` hosts; `seeds` has `host` and `is_trusted`. Links are
    deduplicated, and self-links and rows with nulls are dropped. Rank that reaches a dangling node
    is not redistributed, so the scores can sum to less than one.
    """
    forward_edge = "struct(true AS is_trust, source AS host, target AS receiver)"
    reverse_edge = "struct(false AS is_trust, target AS host, source AS receiver)"
    links = checkpoint(
        links.filter("source != target").select("source", "target").distinct()
    )
    initial_ranks = _seed_ranks(seeds)
    # The session's partition count is sized for the page data, which is far larger than the graph.
    num_partitions = (2 * links.count() + initial_ranks.count()) // ROWS_PER_TASK + 1

    def sum_ranks(*dfs: DataFrame) -> DataFrame:
        sums = summarise(
            stack(dfs), _NODE_KEY, rank="coalesce(sum(rank), 0)", degree="max(degree)"
        )
        return sums.coalesce(num_partitions)

    edges = links.coalesce(num_partitions).selectExpr(
        f"inline(array({forward_edge}, {reverse_edge}))"
    )
    nodes = checkpoint(
        sum_ranks(initial_ranks, summarise(edges, _NODE_KEY, degree="count(*)"))
    )
    # Salt the edges of high-degree hosts to avoid skew; contributions are replicated to each salt.
    num_salts = f"(degree - 1) DIV {links_per_salt:d} + 1"
    with_degree = lookup(
        edges, nodes, _NODE_KEY, sized_by=nodes, weight="degree", row_id="receiver"
    )
    salted = with_degree.selectExpr(
        *edges.columns, f"pmod(xxhash64(receiver), {num_salts}) AS salt"
    )
    edges = checkpoint(salted.coalesce(num_partitions))

    ranks = nodes
    restart = derive(nodes, rank=f"rank * {100 - DAMPING_PERCENT} DIV 100")
    for iteration in range(1, iterations + 1):
        contributions = ranks.filter("rank > 0 AND degree > 0").selectExpr(
            *_NODE_KEY,
            f"rank * {DAMPING_PERCENT} DIV 100 DIV degree AS rank",
            f"explode(sequence(0L, {num_salts} - 1)) AS salt",
        )
        messages = edges.join(contributions, [*_NODE_KEY, "salt"])
        ranks = sum_ranks(
            messages.selectExpr("is_trust", "receiver AS host", "rank"), restart
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return summarise(
        ranks,
        ["host"],
        trust=f"sum(IF(is_trust, rank, 0)) / {_RANK_SCALE}D",
        distrust=f"sum(IF(is_trust, 0, rank)) / {_RANK_SCALE}D",
    )


def _seed_ranks(seeds: DataFrame) -> DataFrame:
    """Split the initial trust evenly among trusted seeds, and distrust among blocked seeds."""
    seeds = checkpoint(
        seeds.selectExpr("is_trusted AS is_trust", "host").dropna().distinct()
    )
    num_trusted, num_blocked = seeds.selectExpr(
        "count_if(is_trust)", "count_if(NOT is_trust)"
    ).first()
    return derive(
        seeds,
        rank=f"{_RANK_SCALE}L DIV greatest(IF(is_trust, {num_trusted}, {num_blocked}), 1)",
    )
