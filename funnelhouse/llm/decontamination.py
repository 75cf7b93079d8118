"""Detect benchmark contamination in training documents using per-shard suffix arrays.

Documents are processed in shards of a few megabytes, each with a suffix array built within its
partition. Every suffix of every benchmark item is binary-searched in every shard. The documents
are never shuffled; the benchmark is broadcast in blocks of bounded size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from funnelhouse.llm.suffix_arrays import find_maximal_matches
from funnelhouse.llm.tasks import DOCUMENT_KEY, make_text_udf
from funnelhouse.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, split_words
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.ordering import running_totals
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint

WINDOW_WORDS = 13
HIT_THRESHOLD_PERCENT = 5
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = (
    "struct<doc_start: bigint, length: bigint, item_id: string, item_start: bigint>"
)
_ITEM_BYTES = "octet_length(text) + octet_length(item_id) + 16L"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each document's verbatim matches against a benchmark table of `item_id` and `text`.

    A match must span at least `window` words, or the whole of a shorter item. Returns `doc_id`,
    `n_words`, the maximal `matches` with word offsets in the document and item, `n_hit` (the number
    of matched words), `item_ids` (sorted, as strings) and `contaminated` (`n_hit` is nonzero and at
    least `threshold_percent` of the words). Null and empty texts have no words in either table. A
    null `item_id` becomes an empty string. Documents are deduplicated on id and text. Long texts
    are searched in full, other columns are ignored, and either table may be empty.
    """
    return _build_report(docs, benchmark, window, threshold_percent, block_bytes).drop(
        "key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns regardless of their names."""
    report = _build_report(docs, benchmark, window, threshold_percent, BLOCK_BYTES)
    contaminated_keys = broadcast_if_small(
        checkpoint(report.filter("contaminated").select("key"))
    )
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "struct(*) AS document")
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("document.*")


def find_longest_matches(report: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its location, breaking ties by lowest `doc_id`."""
    longest_match = "min(struct(-length AS shortness, doc_id, doc_start, item_start))"
    matches = report.selectExpr("doc_id", "inline(matches)")
    return summarise(
        matches, ["item_id"], best=longest_match, n_matches="count(*)"
    ).selectExpr(
        "item_id",
        "-best.shortness AS length",
        "best.doc_id",
        "best.doc_start",
        "best.item_start",
        "n_matches",
    )


def _build_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_percent: int,
    block_bytes: int,
) -> DataFrame:
    spark = docs.sparkSession
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        search_func = partial(
            _search_shard, block=spark.sparkContext.broadcast(block), window=window
        )
        search_udf = make_text_udf(
            spark, search_func, f"n_words bigint, matches array<{_MATCH_SCHEMA}>"
        )
        block_results.append(
            docs.select(
                F.expr(DOCUMENT_KEY).alias("key"), search_udf("text").alias("one")
            )
        )
    merged = summarise(
        stack(block_results),
        ["key"],
        n_words="max(one.n_words)",
        matches="sort_array(array_distinct(flatten(collect_set(one.matches))))",
    )
    union_length = """
        aggregate(matches, struct(0L AS total, 0L AS reached), (so_far, m) -> struct(
            so_far.total + greatest(
                m.doc_start + m.length - greatest(m.doc_start, so_far.reached), 0L) AS total,
            greatest(m.doc_start + m.length, so_far.reached) AS reached)).total"""
    with_hit_counts = merged.selectExpr(
        "key",
        "key.doc_id",
        "n_words",
        "matches",
        f"{union_length} AS n_hit",
        "sort_array(array_distinct(matches.item_id)) AS item_ids",
    )
    return derive(
        with_hit_counts,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {threshold_percent:d} * n_words",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks covering all distinct items, each at most one item over `block_bytes`."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id", "text"
    )
    total_bytes = items.selectExpr(f"sum({_ITEM_BYTES})").first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    block_items = running_totals(
        items.distinct(), [], ["item_id", "text"], bytes=_ITEM_BYTES
    )
    block_items = checkpoint(
        block_items.selectExpr("item_id", "text", f"bytes DIV {block_bytes:d} AS block")
    )
    for (block_id,) in block_items.select("block").distinct().collect():
        yield block_items.filter(f"block = {block_id}").toArrow()


def _search_shard(texts: pa.Array, block: Broadcast, window: int) -> pa.Array:
    doc_words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    item_words = split_words(block.value["text"], ALPHANUMERIC_TRANSLATION)
    # Each document gets a unique end token. Items use -1 for both end tokens and out-of-vocabulary words.
    tokens, doc_offsets = _append_end_tokens(
        doc_words, doc_words.codes, len(doc_words.vocabulary) + np.arange(len(texts))
    )
    shard_codes = (
        pc.index_in(item_words.vocabulary, doc_words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    query, item_offsets = _append_end_tokens(
        item_words, shard_codes[item_words.codes], -1
    )

    min_lengths = np.clip(item_words.counts, 1, window)
    suffix_counts = item_words.counts - min_lengths + 1
    suffix_starts = concat_ranges(item_offsets, suffix_counts)
    matches = find_maximal_matches(
        tokens, query, suffix_starts, min_lengths[counts_to_run_ids(suffix_counts)]
    )
    query_positions, shard_positions, lengths = matches[np.argsort(matches[:, 1])].T
    doc_indices = np.searchsorted(doc_offsets, shard_positions, "right") - 1
    item_indices = np.searchsorted(item_offsets, query_positions, "right") - 1
    match_batch = pa.record_batch(
        {
            "doc_start": shard_positions - doc_offsets[doc_indices],
            "length": lengths,
            "item_id": block.value["item_id"].take(item_indices).combine_chunks(),
            "item_start": query_positions - item_offsets[item_indices],
        }
    )
    match_offsets = counts_to_offsets(
        np.bincount(doc_indices, minlength=len(texts))
    ).astype(np.int32)
    matches_per_doc = pa.ListArray.from_arrays(
        match_offsets, match_batch.to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [doc_words.counts, matches_per_doc], ["n_words", "matches"]
    )


def _append_end_tokens(
    words: TokenizedTexts, codes: np.ndarray, end_tokens: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the codes with an end token after each text, and each text's new start offset."""
    start_offsets = words.firsts[:-1] + np.arange(len(words.counts))
    return np.insert(codes, words.firsts[1:], end_tokens), start_offsets
