"""Stratified training shards that each match the source distribution of the corpus.

Rows are shuffled by a seeded hash and ranked within their source. Dividing rank by source size
spreads each source evenly between 0 and 1, so sorting by that fraction interleaves the sources
proportionally: any contiguous range, whether a shard or part of one, has the overall distribution.
Both rankings use range partitioning, so no task has to hold an entire source. No Python runs on
the executors.
"""

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import column
from funnelhouse.operators.dedupe import row_digest
from funnelhouse.operators.ordering import running_totals
from funnelhouse.operators.relational import derive
from funnelhouse.session import checkpoint

NUM_SHARDS = 24
SEED = 42


def assign_shards(
    df: DataFrame,
    shards: int = NUM_SHARDS,
    stratify_by: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are consecutive from 0 within each shard.

    Shard row counts differ by at most one. Null sources form their own stratum. Rows with a null
    or duplicate `doc_id` are assigned normally, and the result is independent of input order. All
    columns are carried through the sorts, so pass narrow rows, as `write_shards` does. If the
    input is empty or has fewer rows than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = df.selectExpr(
        "struct(*) AS row",
        f"{column(stratify_by)} AS stratum",
        f"xxhash64({seed:d}L, doc_id) AS draw",
        f"xxhash64({row_digest(df.columns)}) AS content",
    )
    ranked = running_totals(
        checkpoint(hashed), ["stratum"], ["draw", "content"], rank="1"
    )
    # Give each source its own offset so that small sources don't all cluster in the middle.
    offset = f"pmod(xxhash64({seed:d}L, stratum), 1000003) / 1000003D"
    normalised = ranked.selectExpr(
        "row", "stratum", f"(rank - 1 + {offset}) / rank_total AS fraction"
    )
    interleaved = running_totals(normalised, [], ["fraction", "stratum"], place="1")
    sharded = derive(
        interleaved, shard=f"CAST((place - 1) * {shards:d} DIV place_total AS INT)"
    )
    shard_start = f"(shard * place_total + {shards - 1:d}) DIV {shards:d} + 1"
    return sharded.selectExpr(
        *_passthrough_columns(df), "shard", f"place - ({shard_start}) AS slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = NUM_SHARDS,
    stratify_by: str = "source",
    seed: int = SEED,
) -> None:
    """Write full rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    digest = f"{row_digest(docs.columns)} AS digest"
    doc_keys = docs.selectExpr("doc_id", f"{column(stratify_by)} AS source", digest)
    assignments = assign_shards(doc_keys, shards, seed=seed).select(
        "digest", "shard", "slot"
    )
    distinct_docs = docs.selectExpr(digest, "struct(*) AS row").dropDuplicates(
        ["digest"]
    )
    sharded = distinct_docs.join(assignments, "digest")
    ordered = sharded.selectExpr(*_passthrough_columns(docs), "shard", "slot").orderBy(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [
        f"row.{column(name)}"
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
