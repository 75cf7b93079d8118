"""Hamming-distance similarity self-join of 64-bit fingerprints, using pivot filtering.

Each fingerprint is mapped to its Hamming distances to 64 fixed pivots. By the triangle inequality,
the largest difference between two fingerprints' pivot distances is a lower bound on their own
distance. Pairs are pruned on this bound, and only the remaining candidates are compared exactly.

Pivot distances also provide the blocking keys. The first pivots form a chain in which each step
flips a different pair of bits. One differing bit therefore changes one delta between consecutive
pivot distances, and fingerprints k bits apart differ in at most k deltas. The deltas are
partitioned into classes. For every choice of k free (masked) classes, a fingerprint is assigned to
the cell keyed by its remaining deltas. Oversized cells are split again by halving the free classes.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from funnelhouse.llm.tasks import group_count, add_library_to_worker_path
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint

NUM_STEPS = 32
CELL_SIZE = 1024
MEMBERS_PER_GROUP = 200_000

_RANDOM_PIVOTS = [xxh64_intdigest(b"pivot", seed) for seed in range(NUM_STEPS)]
_CHAIN_PIVOTS = [_RANDOM_PIVOTS[0] ^ (4**step - 1) for step in range(NUM_STEPS + 1)]
PIVOTS = np.array(_CHAIN_PIVOTS + _RANDOM_PIVOTS[1:], np.uint64)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return all pairs `a` < `b` of `fingerprint` values that differ in 1 to `max_distance` bits.

    `fingerprints` is read several times and should be materialised and deduplicated. `cell_size`
    is only the threshold for splitting a cell; it does not affect the result.
    """
    if not 1 <= max_distance <= 4:
        raise ValueError("pivot cells are only selective for distances from 1 to 4")
    spark = fingerprints.sparkSession
    add_library_to_worker_path(spark)
    num_classes = max_distance
    finalised = []
    total_members = 0
    members = derive(
        fingerprints, steps=_pack_chain_deltas(), free=f"sequence(0, {num_classes - 1})"
    )
    while True:
        members = _assign_to_cells(members, num_classes, max_distance)
        num_classes *= 2
        total_members += members.count()
        if num_classes >= NUM_STEPS:
            break
        sizes = summarise(members, ["cell"], size="count(*)")
        oversized_cells = checkpoint(
            sizes.filter(f"size > {cell_size:d}").select("cell")
        )
        if not oversized_cells.count():
            break
        oversized_cells = broadcast_if_small(oversized_cells)
        finalised.append(members.join(oversized_cells, "cell", "left_anti"))
        members = checkpoint(
            members.join(oversized_cells, "cell", "left_semi").distinct()
        )

    num_groups = group_count(spark, total_members, MEMBERS_PER_GROUP)
    bucketed = stack([*finalised, members]).selectExpr(
        "cell", "fingerprint", f"pmod(cell, {num_groups}) g"
    )
    pairs = bucketed.groupBy("g").applyInArrow(
        lambda cells: _search_cells(cells, max_distance), "a bigint, b bigint"
    )
    return pairs.distinct()


def _pack_chain_deltas() -> str:
    """Build SQL that packs the deltas of consecutive chain distances (-2, 0 or 2), two bits each."""
    distances = [
        f"bit_count(fingerprint ^ {p}L)" for p in PIVOTS[: NUM_STEPS + 1].view(np.int64)
    ]
    return " | ".join(
        f"shiftleft(({distances[step + 1]} - {distances[step]} + 2) DIV 2, {2 * step})"
        for step in range(NUM_STEPS)
    )


def _assign_to_cells(members: DataFrame, num_classes: int, num_free: int) -> DataFrame:
    """Split each free class in half and assign a cell for every combination of `num_free` halves.

    With n classes, class c contains the deltas whose index modulo n is c.
    """
    halves = [
        f"free[{i}] + {shift}" for i in range(num_free) for shift in (0, num_classes)
    ]
    choices = ", ".join(
        f"sort_array(array({', '.join(c)}))" for c in combinations(halves, num_free)
    )
    masks = [
        sum(3 << 2 * s for s in range(c, NUM_STEPS, 2 * num_classes))
        for c in range(2 * num_classes)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    free_mask = " | ".join(
        f"array({mask_literals})[free[{i}]]" for i in range(num_free)
    )
    exploded = members.selectExpr(
        "fingerprint", "steps", f"explode(array({choices})) AS free"
    )
    return derive(exploded, cell=f"xxhash64(steps | {free_mask}, free, {num_classes})")


def _search_cells(members: pa.Table, max_distance: int) -> pa.Table:
    """Find similar pairs in each cell with a sliding window over sorted first-pivot distances."""
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    cells = members["cell"].to_numpy()
    order = np.lexsort((np.bitwise_count(fingerprints ^ PIVOTS[0]), cells))
    fingerprints, cells = fingerprints[order], cells[order]
    pivot_dists = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], axis=1
    ).view(np.int8)

    matches = [np.empty((0, 2), np.uint64)]
    rows, offset = np.arange(len(fingerprints) - 1), 1
    while len(rows):
        in_window = pivot_dists[rows + offset, 0] - pivot_dists[rows, 0] <= max_distance
        rows = rows[in_window & (cells[rows + offset] == cells[rows])]
        candidates = rows[
            np.abs(pivot_dists[rows + offset] - pivot_dists[rows]).max(axis=1)
            <= max_distance
        ]
        pairs = np.stack(
            [fingerprints[candidates], fingerprints[candidates + offset]], axis=1
        )
        distances = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
        matches.append(pairs[(distances > 0) & (distances <= max_distance)])
        offset += 1
        rows = rows[rows + offset < len(fingerprints)]
    pairs = np.concatenate(matches).view(np.int64)
    return pa.table({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})
