"""Insult lexicon for the abuse quality rule, optionally extended from labelled documents."""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelhouse.llm.arrays import counts_to_offsets
from funnelhouse.llm.components import connected_components
from funnelhouse.llm.tasks import make_text_udf
from funnelhouse.llm.words import TokenizedTexts, split_words
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.session import checkpoint

logger = logging.getLogger(__name__)

# Common English terms of abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "dimwit",
    "disgusting",
    "dumb",
    "dumbass",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

SAMPLE_SIZE = 10_000
MAX_LEARNED_WORDS = 10_000

# A word must occur in at least four toxic texts, four times as many toxic as clean texts, and three
# disjoint toxic contexts. Otherwise every rare word in a passage shared by toxic texts is flagged.
# The context threshold is a count, not a ratio, so repeating a passage cannot mask an insult.
_IS_INSULT = "toxic >= 4 AND toxic >= 4 * clean AND contexts >= 3"

# As the toxic fraction grows, more ordinary words pass those thresholds. So also require a rate
# four times as high in toxic texts, and a likelihood ratio of at least 300 against equal rates.
_IS_TOXIC_INDICATOR = (
    "toxic * all_clean >= 4 * clean * all_toxic AND evidence >= ln(300)"
)

# Use two words on each side, since the edits in a near-duplicate rarely change all four.
_NEIGHBOUR_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}
_OCCURRENCES_SCHEMA = f"array<struct<word: string, {', '.join(f'{name}: string' for name in _NEIGHBOUR_OFFSETS)}>>"

# Texts sharing 70% of their word trigrams almost always collide in a band; at 10%, 1 in 300 do.
_BANDS, _BAND_HASHES = 32, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_insult_lexicon(
    docs: DataFrame, labels: DataFrame | None, sample_size: int = SAMPLE_SIZE
) -> list[str]:
    """Return `INSULTS` plus words, in any language, associated with documents labelled `toxic`.

    Samples up to `sample_size` labelled ids by hash and adds up to `MAX_LEARNED_WORDS` of the most
    frequent qualifying words. Duplicate texts count once, as toxic if any of their labels is, and
    content shared by near-duplicates counts once. Nulls are ignored.
    Any class balance is supported, but with fewer clean texts a word must be more frequent to
    qualify. Logs a warning if no word qualifies, for example when all texts have the same label.
    """
    if labels is None:
        return list(INSULTS)
    doc_labels = labels.selectExpr("doc_id", "boolean(toxic) AS is_toxic").dropna()
    doc_labels = summarise(doc_labels, ["doc_id"], is_toxic="bool_or(is_toxic)")
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    texts = checkpoint(
        summarise(labelled.dropna(), ["text"], is_toxic="bool_or(is_toxic)")
    )
    texts = _with_near_duplicate_groups(texts)
    word_stats = _with_log_likelihood_ratio(checkpoint(_count_words(texts)), texts)
    toxic_words = word_stats.filter(f"{_IS_INSULT} AND {_IS_TOXIC_INDICATOR}")
    learned = (
        toxic_words.orderBy(F.desc("toxic"), "word").limit(MAX_LEARNED_WORDS).collect()
    )
    if not learned:
        logger.warning(
            "no word tells the toxic texts from the clean; only English insults count"
        )
    return sorted({*INSULTS, *(row.word for row in learned)})


def normalise_vocabulary(words: TokenizedTexts) -> pa.Array:
    """Normalise the vocabulary for lookup: trim surrounding punctuation and lowercase A-Z."""
    return pc.ascii_lower(
        pc.ascii_trim(words.vocabulary.view(pa.string()), " .,;:!?\"'()")
    )


def _with_near_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Add a `copy_group` id shared by near-duplicates, or null for texts without any.

    Uses MinHash because changing one word flips several bits of a short text's SimHash.
    """
    bands_udf = make_text_udf(
        texts.sparkSession, _compute_minhash_bands, "array<bigint>"
    )
    texts = derive(texts, node="xxhash64(text)")
    banded = texts.select("node", F.explode_outer(bands_udf("text")).alias("band"))
    buckets = summarise(banded, ["band"], a="min(node)", nodes="collect_list(node)")
    edges = buckets.selectExpr("a", "explode(nodes) AS b").filter("a != b").distinct()
    groups = connected_components(edges).withColumnRenamed("label", "copy_group")
    return texts.join(F.broadcast(groups), "node", "left")


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the `toxic` texts, `clean` texts and distinct toxic `contexts` for each word.

    Within a near-duplicate group, only occurrences in a new context count. Copied content thus
    counts once, while distinct comments added to a shared page template all count.
    """
    occurrences_udf = make_text_udf(
        texts.sparkSession, _extract_first_occurrences, _OCCURRENCES_SCHEMA
    )
    exploded = texts.select(
        "node", "is_toxic", "copy_group", F.inline_outer(occurrences_udf("text"))
    )
    occurrences = exploded.filter("word IS NOT NULL")
    ungrouped = occurrences.filter("copy_group IS NULL")
    grouped = _filter_new_contexts(
        occurrences.filter("copy_group IS NOT NULL"), "word", "is_toxic", "copy_group"
    )
    counts = summarise(
        ungrouped.select("word", "is_toxic").union(grouped.select("word", "is_toxic")),
        ["word"],
        toxic="count_if(is_toxic)",
        clean="count_if(NOT is_toxic)",
    )
    context_counts = summarise(
        _filter_new_contexts(occurrences.filter("is_toxic"), "word"),
        ["word"],
        contexts="count(*)",
    )
    return counts.join(context_counts, "word", "left")


def _with_log_likelihood_ratio(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Add class totals and each word's log-likelihood ratio of per-class rates to a pooled rate.

    `all_toxic` and `all_clean` split the text count by each class's share of word occurrences.
    Otherwise every word would appear to be associated with the class that has longer texts.
    """
    num_unique_texts = (
        texts.selectExpr("is_toxic", "coalesce(copy_group, node)").distinct().count()
    )
    toxic_fraction = (
        words.selectExpr("sum(toxic) / sum(toxic + clean)").first()[0] or 0.0
    )
    with_totals = derive(
        words,
        all_toxic=f"greatest(toxic, {num_unique_texts * toxic_fraction}D)",
        all_clean=f"greatest(clean, {num_unique_texts * (1 - toxic_fraction)}D)",
    )
    per_class = f"{_log_likelihood('toxic', 'all_toxic')} + {_log_likelihood('clean', 'all_clean')}"
    pooled = _log_likelihood("(toxic + clean)", "(all_toxic + all_clean)")
    return derive(with_totals, evidence=f"{per_class} - {pooled}")


def _log_likelihood(hits: str, total: str) -> str:
    terms = (
        f"IF({n} > 0, {n} * ln({n} / {total}), 0)"
        for n in (hits, f"({total} - {hits})")
    )
    return f"({' + '.join(terms)})"


def _filter_new_contexts(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return `keys` for occurrences sharing no neighbour with an earlier one with the same keys."""
    hash_exprs = ", ".join(
        f"xxhash64({step}, {name})" for name, step in _NEIGHBOUR_OFFSETS.items()
    )
    neighbours = derive(occurrences, neighbour=f"explode(array({hash_exprs}))")
    earliest = summarise(neighbours, [*keys, "neighbour"], node="min(node)")
    neighbour_counts = summarise(earliest, [*keys, "node"], new_neighbours="count(*)")
    return neighbour_counts.filter(
        f"new_neighbours = {len(_NEIGHBOUR_OFFSETS)}"
    ).select(*keys)


def _compute_minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash LSH bands over its normalised word trigrams."""
    words = split_words(texts)
    vocab = normalise_vocabulary(words).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, vocab), np.uint64, len(vocab))[
        words.codes
    ]
    trigrams = np.zeros(len(words), np.uint64)
    for step in (-1, 0, 1):
        trigrams = (
            _mix_hashes(trigrams)
            + hashes[_shift_positions(words, np.arange(len(words)), step)]
        )
    has_words = words.counts > 0
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    for band in np.repeat(np.arange(_BANDS), _BAND_HASHES):
        trigrams = _mix_hashes(trigrams)
        min_hashes = np.minimum.reduceat(trigrams, words.firsts[:-1][has_words])
        bands[has_words, band] += _mix_hashes(min_hashes)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _BANDS
    return pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER


def _shift_positions(
    words: TokenizedTexts, places: np.ndarray, step: int
) -> np.ndarray:
    """Shift word positions by `step`, clamping each to the bounds of its text."""
    text_ids = words.owners[places]
    return np.clip(
        places + step, words.firsts[text_ids], words.firsts[text_ids + 1] - 1
    )


def _extract_first_occurrences(texts: pa.Array) -> pa.Array:
    """Return the first occurrence of each normalised word per text, with its neighbours."""
    words = split_words(texts)
    vocab = pc.dictionary_encode(normalise_vocabulary(words))
    codes = vocab.indices.to_numpy()[words.codes]
    _, positions = np.unique(words.owners << 32 | codes, return_index=True)
    text_ids = words.owners[positions]
    steps = {"word": 0, **_NEIGHBOUR_OFFSETS}
    window = {
        name: _shift_positions(words, positions, step) for name, step in steps.items()
    }
    occurrences = pa.record_batch(
        {name: vocab.dictionary.take(codes[idx]) for name, idx in window.items()}
    )
    offsets = counts_to_offsets(np.bincount(text_ids, minlength=len(texts))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, occurrences.to_struct_array())
