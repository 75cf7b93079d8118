"""Nearest-centroid language identification, with several centroids per language.

Texts are represented as L2-normalised TF-IDF vectors of character n-grams. Document frequencies
and rejection thresholds are computed from all labelled texts. Only clustering uses a sample: up to
`sample_size` distinct texts per language, selected by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import value_if, translate
from funnelhouse.llm.arrays import counts_to_run_ids, pack, unpack
from funnelhouse.llm.ngrams import NUM_FEATURES, SparseVectors, count_ngrams
from funnelhouse.llm.tasks import (
    iter_text_batches,
    add_library_to_worker_path,
    make_text_udf,
)
from funnelhouse.operators.relational import derive, summarise

UNDETERMINED = "und"
NUM_CENTROIDS = 4
SAMPLE_SIZE = 1000

# Limits the size of the broadcast model (256 kB per centroid).
MAX_CENTROIDS = 1024

_BATCH_BYTES = 512 << 10
_KMEANS_ITERATIONS = 10
_MIN_CLUSTER_FRACTION = 0.05

# Reject a text if its distance is this many standard deviations above the mean for its size class.
_REJECTION_DEVIATIONS = 4
_MIN_DEVIATION = 0.03
_MIN_EXAMPLES = 5
_NUM_SIZE_CLASSES = 2 * NUM_FEATURES.bit_length()

_PREDICTION_SCHEMA = (
    "nearest_lang string, score double, size_class int, is_rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Column c of `centroids` belongs to `languages[owners[c]]`.
    `radii` holds the maximum accepted cosine distance for each language and size class.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radii: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language, cosine similarity, size class and rejection flag."""
        vectors = count_ngrams(texts).weighted(self.idf)
        size_classes = (2 * np.log2(vectors.sizes + 1)).astype(np.int32)
        nearest_langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_rejected = np.ones(len(texts), bool)
        if self.languages:
            similarities = vectors.times(self.centroids)
            lang_ids = self.owners[similarities.argmax(axis=1)]
            nearest_langs = np.where(
                vectors.sizes > 0,
                np.array(self.languages, object)[lang_ids],
                nearest_langs,
            )
            scores = similarities.max(axis=1).astype(np.float64).clip(0, 1).round(4)
            is_rejected = (scores == 0) | (
                1 - scores > self.radii[lang_ids, size_classes]
            )
        columns = [
            pa.array(nearest_langs, pa.string()),
            scores,
            size_classes,
            is_rejected,
        ]
        fields = ["nearest_lang", "score", "size_class", "is_rejected"]
        return pa.StructArray.from_arrays(columns, fields)


def fit_language_model(
    labelled: DataFrame,
    num_centroids: int = NUM_CENTROIDS,
    sample_size: int = SAMPLE_SIZE,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null in either or with no letters.

    If there are no usable rows, the model classifies every text as undetermined.
    """
    add_library_to_worker_path(labelled.sparkSession)
    labelled = labelled.select("lang", "text").filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    text_counts = summarise(labelled, ["lang"], texts="count(DISTINCT xxhash64(text))")
    text_counts = dict(text_counts.limit(MAX_CENTROIDS + 1).collect())
    if len(text_counts) * num_centroids > MAX_CENTROIDS:
        raise ValueError(f"too many languages for {MAX_CENTROIDS} centroids in all")

    idf = _compute_idf(labelled)
    clustered = (
        _sample_per_language(labelled, text_counts, sample_size)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_centroids(sample, idf, num_centroids),
            "lang string, centroid binary",
        )
    )
    centroids = clustered.toArrow().sort_by(
        [("lang", "ascending"), ("centroid", "ascending")]
    )
    languages, lang_ids = np.unique(centroids["lang"].to_numpy(), return_inverse=True)
    matrix = (
        unpack(centroids["centroid"], np.float32)[0].reshape(-1, NUM_FEATURES).T.copy()
    )
    radii = np.ones((len(languages), _NUM_SIZE_CLASSES))
    model = LanguageModel(languages.tolist(), idf, matrix, lang_ids, radii)
    return replace(model, radii=_compute_rejection_radii(labelled, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `nearest_lang`, its cosine `score`, `is_rejected` and `lang` for each row.

    Predictions use the full text and nothing else. `lang` is the nearest language, or `und` if it
    is rejected as too distant. Null texts and texts without letters get `und` in both columns and
    score 0. Ties are broken alphabetically. Duplicate rows are kept, other columns are ignored
    regardless of name, and empty input gives empty output. Does not shuffle.
    """
    predictions = _predict(docs, "doc_id", model).drop("size_class")
    return derive(predictions, lang=f"IF(is_rejected, '{UNDETERMINED}', nearest_lang)")


def _predict(docs: DataFrame, passthrough_col: str, model: LanguageModel) -> DataFrame:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        lambda t: broadcast_model.value.judge(t),
        _PREDICTION_SCHEMA,
        _BATCH_BYTES,
    )
    return docs.select(passthrough_col, predict_udf("text").alias("judged")).select(
        passthrough_col, "judged.*"
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, pre-aggregating document frequencies per partition.

    The extra index after the last feature holds the total document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for vectors in map(
                count_ngrams, iter_text_batches(batch["text"], _BATCH_BYTES)
            ):
                doc_freq += np.bincount(vectors.features, minlength=len(doc_freq))
                doc_freq[NUM_FEATURES] += np.count_nonzero(vectors.sizes)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature bigint, texts bigint"
    )
    totals = summarise(partial_counts, ["feature"], texts="sum(texts)").toArrow()
    doc_freq = np.zeros(NUM_FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freq[NUM_FEATURES]) / (1 + doc_freq[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Select the `sample_size` texts with the lowest hashes in each language.

    A pre-filter limits the shuffle to about twice the sample size.
    """
    fractions = {
        lang: (2 * sample_size + 20) / count for lang, count in text_counts.items()
    }
    hashed = derive(labelled, draw="xxhash64(text) / power(2, 64) + 0.5")
    candidates = hashed.filter(f"draw <= {translate('lang', fractions)}").filter(
        F.col("text").rlike(r"\pL")
    )
    ranked = derive(
        candidates.distinct(),
        place="row_number() OVER (PARTITION BY lang ORDER BY draw)",
    )
    return ranked.filter(f"place <= {sample_size:d}")


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample.

    Tiny clusters are dropped, as they are more likely mislabelled texts than a language variant.
    """
    texts = sample.sort_by("place")["text"].combine_chunks()
    vectors = SparseVectors.stack(
        list(map(count_ngrams, iter_text_batches(texts, _BATCH_BYTES)))
    ).weighted(idf)
    row_ids = counts_to_run_ids(vectors.sizes)
    assignments = np.arange(len(texts)) % num_centroids
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments)
        flat_indices = assignments[row_ids] * NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.values, len(cluster_sizes) * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)
        sums = sums[
            cluster_sizes
            >= min(_MIN_CLUSTER_FRACTION * len(texts), cluster_sizes.max())
        ]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = (sums / np.where(norms > 0, norms, 1)).astype(np.float32)
        assignments = vectors.times(centroids.T.copy()).argmax(axis=1)
    packed = pack(centroids.ravel(), NUM_FEATURES * np.arange(len(centroids) + 1))
    return pa.table(
        {"lang": pa.repeat(sample["lang"][0], len(centroids)), "centroid": packed}
    )


def _compute_rejection_radii(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the rejection radius for each language and size class.

    Radii vary by size because short texts are further from every centroid. A class with too few
    examples inherits the radius of the next smaller one.
    """
    # Using this condition as a filter would make Spark evaluate the UDF twice per text.
    distance = value_if("lang = nearest_lang AND score > 0", "1 - score")
    distance_stats = summarise(
        derive(_predict(labelled, "lang", model), distance=distance),
        ["lang", "size_class"],
        examples="count(distance)",
        radius=f"avg(distance) + {_REJECTION_DEVIATIONS} * greatest(stddev(distance), {_MIN_DEVIATION})",
    )
    radii = model.radii.copy()
    for row in sorted(distance_stats.filter(f"examples >= {_MIN_EXAMPLES}").collect()):
        radii[model.languages.index(row.lang), row.size_class :] = round(row.radius, 4)
    return radii
