"""Exact substring deduplication against earlier documents, using fixed-size blocks as anchors.

If a text is split into blocks of half the minimum match length, every duplicate span contains a
whole block, so only those non-overlapping blocks are indexed. The algorithm has five steps:

1. Hash-partition documents into chunks of a few megabytes. Each chunk emits a short hash of every
   block-length sliding window, flagged if the window is a block. Hashes are deduplicated within
   each chunk.
2. In each hash bucket, probe the block index with the window hashes and return the matches, called
   anchors, to their chunks.
3. Emit the context (surrounding words) of each anchor, again deduplicated within each chunk.
4. Extend all occurrences of an anchor together, word by word, which avoids pairwise comparisons.
   The actual words are compared, so hash collisions cost time but don't affect the result.
   Extension stops where the next block covers the match.
5. In each chunk, merge the extended matches into maximal duplicate spans and remove them.

Texts are compressed individually and shuffled once; steps 1, 3 and 5 all reuse that shuffle.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from funnelhouse.functions.logic import column
from funnelhouse.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    counts_to_run_ids,
    pack,
    factorize_pairs,
    run_start_mask,
    unpack,
)
from funnelhouse.llm.tasks import group_count, release_memory, make_text_udf
from funnelhouse.llm.words import TokenizedTexts, split_words

MIN_WORDS = 13
CHUNK_BYTES = 3 << 20

# Anchors with more occurrences than this are treated as skewed and extended across multiple tasks.
SKEW_THRESHOLD = 2048

_BYTES_PER_WORD = 6
_NO_ID = np.iinfo(np.int64).max
_NO_ANCHOR = np.iinfo(np.uint64).max
_MARK_BIT = np.uint64(1)

_PROBE_SCHEMA = "bucket bigint, chunk bigint, hashes binary, counts binary"
_ANCHOR_SCHEMA = "chunk bigint, keys binary"
_CONTEXT_SCHEMA = (
    "route bigint, chunk bigint, doc_id bigint, starts array<int>, lead int, size int"
)
_HIT_SCHEMA = "chunk bigint, spans binary"
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_REPORT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed {_SPANS_SCHEMA}"
)


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every span of `min_words` or more words that also occurs in a document with a smaller id.

    For every row, returns `doc_id`, the `other` columns as a struct, the remaining `text`,
    `n_words`, `n_removed`, and the `removed` spans as half-open ranges of word indices. Words are
    split on ASCII whitespace and compared exactly, always against the original texts. The remaining
    text keeps its spacing, and null or empty texts are returned unchanged. Null ids sort last.
    Duplicates within one text or between rows with the same id are not removed. A long text makes
    its chunk larger but is never truncated. Other columns may have any name, and empty input
    returns no rows.
    """
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    spark = docs.sparkSession
    total_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64L)").first()[0] or 0
    )
    # Cap the chunk count at the words per chunk, so a hash found in every chunk at most doubles its bucket.
    chunk_bytes = max(chunk_bytes, isqrt(total_bytes * _BYTES_PER_WORD))
    search = _DuplicateSearch(
        min_words, group_count(spark, total_bytes, chunk_bytes), skew_threshold
    )
    chunked_docs = docs.select(
        F.expr(f"pmod(xxhash64(doc_id, text), {search.groups}) AS chunk"),
        "doc_id",
        F.expr("struct(* EXCEPT (text)) AS other"),
        make_text_udf(spark, _compress_texts, "binary")("text").alias("compressed"),
    )
    schema = StructType(
        [
            *chunked_docs.select("doc_id", "other").schema,
            *StructType.fromDDL(_REPORT_SCHEMA),
        ]
    )
    chunks = chunked_docs.groupBy("chunk")
    probes = chunks.applyInArrow(lambda rows: search.hash_windows(rows), _PROBE_SCHEMA)
    anchors = probes.groupBy("bucket").applyInArrow(
        lambda rows: search.probe(rows), _ANCHOR_SCHEMA
    )
    contexts = chunks.cogroup(anchors.groupBy("chunk")).applyInArrow(
        lambda rows, keys: search.contexts(rows, keys),
        f"{_CONTEXT_SCHEMA}, context binary",
    )
    hits = contexts.groupBy("route").applyInArrow(
        lambda rows: search.extend(rows), _HIT_SCHEMA
    )
    return chunks.cogroup(hits.groupBy("chunk")).applyInArrow(
        _remove_duplicate_spans, schema
    )


def strip_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate spans from `text`, keeping all columns and dropping rows that lose every word."""
    deduped = deduplicate_substrings(docs, min_words).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped.select("other.*", "text").select(*map(column, docs.columns))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Implements steps 1 to 4. From high to low bits, a key holds a bucket id, a 31-bit hash and a flag."""

    min_words: int
    groups: int
    crowd: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Number of words a block must be extended by, left and right combined, to span `min_words`."""
        return self.min_words - self.block

    def hash_windows(self, rows: pa.Table) -> pa.Table:
        """Return a chunk's distinct window keys and counts, one row per bucket, with blocks flagged."""
        words = split_words(_decompress_texts(rows))
        starts, keys = self._window_keys(words)
        is_block = (starts - words.firsts[words.owners[starts]]) % self.block == 0
        keys, counts = np.unique(keys | is_block, return_counts=True)
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "chunk": pa.repeat(rows["chunk"][0], len(buckets)),
                "hashes": pack(keys.astype("<u4"), counts_to_offsets(sizes)),
                "counts": pack(
                    np.minimum(counts, 0xFFFF).astype("<u2"), counts_to_offsets(sizes)
                ),
            }
        )

    def probe(self, rows: pa.Table) -> pa.Table:
        """Return each chunk's keys that match a block and occur more than once, flagged if skewed."""
        hashes, offsets = unpack(rows["hashes"], "<u4")
        counts, _ = unpack(rows["counts"], "<u2")
        block_hashes = pc.unique(pa.array(hashes[hashes & 1 == 1] >> 1))
        block_ids = (
            pc.index_in(pa.array(hashes >> 1), block_hashes).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(block_ids >= 0)
        occurrences = np.bincount(block_ids[matched], counts[matched])[
            block_ids[matched]
        ]
        hits = matched[occurrences > 1]
        is_skewed = occurrences[occurrences > 1] > self.crowd
        keys = (
            np.uint64(rows["bucket"][0].as_py() << 32)
            | hashes[hits] & ~_MARK_BIT
            | is_skewed
        )
        offsets = np.searchsorted(hits, offsets)
        anchors = pa.table(
            {"chunk": rows["chunk"], "keys": pack(keys.astype("<u8"), offsets)}
        )
        return anchors.filter(np.diff(offsets) > 0)

    def contexts(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return the distinct contexts around a chunk's anchors, with the `starts` of each.

        A context's words are emitted only for the first document in the chunk that contains it.
        Occurrences in later documents are known duplicates and pass through step 4 as spans only.
        """
        rows = _sort_rows(rows)
        words = split_words(_decompress_texts(rows))
        starts, ends, words_before, keys = self._anchored_runs(
            words, unpack(anchors["keys"], "<u8")[0]
        )
        encoded = pc.dictionary_encode(
            pa.array(words.phrases(starts, ends), pa.binary())
        )
        codes = encoded.indices.to_numpy()
        doc_ids = (
            rows["doc_id"]
            .cast(pa.int64())
            .fill_null(_NO_ID)
            .to_numpy()[words.owners[starts]]
        )
        is_duplicate = doc_ids > _min_id_per_group(codes, doc_ids)

        order = np.lexsort((is_duplicate, codes))
        group_starts = np.flatnonzero(run_start_mask((2 * codes + is_duplicate)[order]))
        first = order[group_starts]
        contexts = encoded.dictionary.take(
            pa.array(codes[first], mask=is_duplicate[first])
        )
        partition_keys = keys[first] >> 1
        is_skewed = (keys[first] & _MARK_BIT == 1) & ~is_duplicate[first]
        partition_keys[is_skewed] = _hash_values(contexts.filter(is_skewed))
        partition_keys[is_duplicate[first]] = rows["chunk"][0].as_py()
        offsets = np.append(group_starts, len(order)).astype(np.int32)
        return pa.table(
            {
                "route": (partition_keys % self.groups).astype(np.int64),
                "chunk": pa.repeat(rows["chunk"][0], len(first)),
                "doc_id": doc_ids[first],
                "starts": pa.ListArray.from_arrays(
                    offsets, starts[order].astype(np.int32)
                ),
                "lead": words_before[first].astype(np.int32),
                "size": (ends - starts)[first].astype(np.int32),
                "context": contexts,
            }
        )

    def extend(self, rows: pa.Table) -> pa.Table:
        """Return the spans of each chunk's contexts that also occur in an earlier document."""
        rows = rows.sort_by("chunk")
        begins = np.zeros(len(rows), np.int64)
        ends = rows["size"].to_numpy().astype(np.int64)
        needs_extension = rows["context"].is_valid().to_numpy().copy()
        # If multiple chunks have the same context, only the earliest needs to be extended.
        codes = (
            pc.dictionary_encode(rows["context"].drop_null()).combine_chunks().indices
        )
        doc_ids = rows["doc_id"].to_numpy()[needs_extension]
        needs_extension[np.flatnonzero(needs_extension)] = doc_ids == _min_id_per_group(
            codes.to_numpy(), doc_ids
        )
        begins[needs_extension], ends[needs_extension] = self._repeated_extents(
            rows.filter(needs_extension)
        )

        row_indices = counts_to_run_ids(pc.list_value_length(rows["starts"]).to_numpy())
        starts = pc.list_flatten(rows["starts"]).to_numpy()
        is_duplicate = (begins < ends)[row_indices]
        spans = np.stack(
            [starts + begins[row_indices], starts + ends[row_indices]], axis=1
        )[is_duplicate]
        chunks, counts = np.unique(
            rows["chunk"].to_numpy()[row_indices[is_duplicate]], return_counts=True
        )
        packed = pack(spans.astype("<i4").ravel(), 2 * counts_to_offsets(counts))
        return pa.table({"chunk": chunks, "spans": packed})

    def _window_keys(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and unflagged key of every block-length sliding window."""
        word_hashes = _hash_values(words.vocabulary)[words.codes]
        window_hashes = np.zeros(max(len(words) - self.block + 1, 0), np.uint64)
        for step in range(self.block):
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += word_hashes[step : step + len(window_hashes)]
        starts = words.window_starts(self.block)
        window_hashes = window_hashes[starts]
        return (
            starts,
            (window_hashes >> 32) % self.groups << 32 | window_hashes & 0xFFFFFFFE,
        )

    def _anchored_runs(
        self, words: TokenizedTexts, anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each context's start, end, number of words before the anchor, and anchor key.

        Each candidate span selects its anchor with the smallest key (the minimizer). All
        occurrences of a span select the same anchor, and adjacent spans usually share an anchor and
        therefore a context. Around a skewed anchor, each candidate span becomes a separate context
        so that it can be partitioned by content.
        """
        positions, keys = self._window_keys(words)
        anchor_indices = (
            pc.index_in(pa.array(keys), pa.array(anchors & ~_MARK_BIT))
            .fill_null(-1)
            .to_numpy()
        )
        key_at = np.full(len(words), _NO_ANCHOR)
        key_at[positions[anchor_indices >= 0]] = anchors[
            anchor_indices[anchor_indices >= 0]
        ]

        starts = words.window_starts(self.min_words)
        anchors_before = counts_to_offsets(key_at != _NO_ANCHOR)
        starts = starts[
            anchors_before[starts + self.reach + 1] > anchors_before[starts]
        ]
        minimizers = starts.copy()
        for step in range(1, self.reach + 1):
            minimizers = np.where(
                key_at[starts + step] < key_at[minimizers], starts + step, minimizers
            )
        is_run_start = run_start_mask(minimizers) | (
            key_at[minimizers] & _MARK_BIT == 1
        )
        ends = starts[np.roll(is_run_start, -1)] + self.min_words
        return (
            starts[is_run_start],
            ends,
            (minimizers - starts)[is_run_start],
            key_at[minimizers[is_run_start]],
        )

    def _repeated_extents(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each context's duplicate span, or an empty interval if it has none.

        `left[k]` and `right[k]` group the occurrences that still match k words beyond the block.
        """
        words = split_words(rows["context"])
        doc_ids = rows["doc_id"].to_numpy()
        words_before = rows["lead"].to_numpy()
        words_after = words.counts - words_before - self.block
        anchor_starts = words.firsts[:-1] + words_before

        def refine_groups(group_ids: np.ndarray, step: int) -> np.ndarray:
            return factorize_pairs(
                group_ids, words.codes.take(anchor_starts + step, mode="clip")
            )

        block_groups = np.zeros(len(rows), np.int32)
        for step in range(self.block):
            block_groups = refine_groups(block_groups, step)
        left, right = [block_groups], [block_groups]
        for step in range(self.reach):
            left.append(refine_groups(left[-1], -1 - step))
            right.append(refine_groups(right[-1], self.block + step))

        begins = words.counts.copy()
        ends = np.zeros(len(rows), np.int64)
        for n_left, n_right in zip(range(self.reach + 1), range(self.reach, -1, -1)):
            candidates = np.flatnonzero(
                (words_before >= n_left) & (words_after >= n_right)
            )
            group_ids = factorize_pairs(
                left[n_left][candidates], right[n_right][candidates]
            )
            duplicates = candidates[
                doc_ids[candidates] > _min_id_per_group(group_ids, doc_ids[candidates])
            ]
            begins[duplicates] = words_before[duplicates] - n_left
            ends[duplicates] = np.maximum(
                ends[duplicates], words_before[duplicates] + self.block + n_right
            )
        return begins, ends


def _remove_duplicate_spans(rows: pa.Table, hits: pa.Table) -> pa.Table:
    """Remove each duplicate span, from its first word up to the next retained word (step 5)."""
    rows = _sort_rows(rows)
    originals = _decompress_texts(rows)
    words = split_words(originals)
    spans, _ = unpack(hits["spans"], "<i4")
    is_removed = interval_mask(spans[0::2], spans[1::2], len(words))
    bounds = np.append(
        np.flatnonzero(run_start_mask(is_removed) | run_start_mask(words.owners)),
        len(words),
    )
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    row_indices = words.owners[starts]
    offsets = counts_to_offsets(np.bincount(row_indices, minlength=len(rows)))

    texts = originals.to_pylist()
    for row in np.unique(row_indices):
        row_spans = slice(offsets[row], offsets[row + 1])
        retained_starts = words.origins[
            ends[row_spans][ends[row_spans] < words.firsts[row + 1]]
        ]
        retained_ranges = zip(
            [0, *retained_starts], [*words.origins[starts[row_spans]], None]
        )
        texts[row] = b"".join(
            texts[row][start:end] for start, end in retained_ranges
        ).rstrip()
    removed_spans = [
        starts - words.firsts[row_indices],
        ends - words.firsts[row_indices],
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "other": rows["other"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.sums(is_removed),
            "removed": pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                pa.StructArray.from_arrays(removed_spans, ["start", "end"]),
            ),
        }
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = ZstdCompressor(level=1).compress
    return pa.array(
        [t and compress(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary()
    )


def _decompress_texts(rows: pa.Table) -> pa.Array:
    release_memory()
    decompress = ZstdDecompressor().decompress
    return pa.array(
        [t and decompress(t) for t in rows["compressed"].to_pylist()], pa.binary()
    )


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort a chunk deterministically so that word positions are stable across steps and retries."""
    return rows.sort_by([("doc_id", "ascending"), ("compressed", "ascending")])


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


def _min_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(group_ids), _NO_ID)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids[group_ids]
