"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelhouse.llm.arrays import counts_to_run_ids, concat_ranges
from funnelhouse.llm.components import connected_components
from funnelhouse.llm.pivots import find_similar_pairs
from funnelhouse.llm.tasks import DOCUMENT_KEY, make_text_udf
from funnelhouse.llm.words import LOWERCASE_TRANSLATION, split_words
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import summarise
from funnelhouse.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's minimum id).

    Fingerprints match if their Hamming distance is at most `max_distance`, and groups are the
    connected components of those matches. ASCII letters are lowercased. A text shorter than a
    shingle is treated as one shingle. Null or empty texts have fingerprint zero, which is matched
    like any other. Duplicate rows are all returned. `component_id` is null only if no group member
    has an id. Long texts are not truncated, and a tied bit is set to 0. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group: the one with the minimum id, even if it is duplicated."""
    grouped = _with_representatives(docs, shingle_words, max_distance)
    representatives = grouped.filter("key = leader").select("key")
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "struct(*) AS document")
    return (
        keyed.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, fingerprint and group representative (`leader`).

    Fingerprints are deduplicated first, so exact copies enter the similarity search only once.
    """
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_fn, "bigint")
    doc_fingerprints = checkpoint(
        docs.select(
            F.expr(DOCUMENT_KEY).alias("key"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    min_key = "min(struct(key.doc_id IS NULL AS lacks_id, key))"
    deduped = checkpoint(summarise(doc_fingerprints, ["fingerprint"], least=min_key))
    labels = connected_components(
        find_similar_pairs(deduped.select("fingerprint"), max_distance)
    )
    matched = checkpoint(
        deduped.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_min_keys = summarise(matched, ["label"], overall="min(least)")
    matched = lookup(
        matched.drop("least"), component_min_keys, ["label"], row_id="fingerprint"
    )
    representatives = deduped.join(matched, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(overall, least).key AS leader"
    )
    return lookup(doc_fingerprints, representatives, ["fingerprint"], row_id="key")


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute the 64-bit SimHash of each text.

    A bit is set if it is set in more than half of the text's shingle hashes, including duplicates.
    """
    words = split_words(texts, LOWERCASE_TRANSLATION)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, np.sign(words.counts))
    text_indices = counts_to_run_ids(shingle_counts)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.firsts[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    bit_counts = [
        np.bincount(text_indices << 8 | byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())
