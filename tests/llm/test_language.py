"""Tests for language identification."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from funnelhouse.llm import language, ngrams, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Synthetic languages. The first is written in two scripts, and the last is excluded from training.
SYLLABLES = {
    "aa-latin": "ka ki ku ta to ra ri no ni",
    "aa-cyrillic": "жа ши бу до го ля ме че",
    "bb": "sch ung ein ber lich ver keit ach",
    "untaught": "wyx qop zuv fyp xaw jom ka",
}


def generate_language_text(name: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[name].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def labelled_documents(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_ngram_counts_match_brute_force_and_respect_text_boundaries():
    texts = ["Ab, AB 12 äb", None, "b", "", "3 + 4", "x" * 5_000]
    vectors = ngrams.count_ngrams(pa.array(texts))
    for text, counts in zip(texts, np.split(vectors.values, vectors.offsets[1:-1])):
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", (text or "").lower()), ""])
        char_ngrams = (
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(
            Counter(ngram for ngram in char_ngrams if ngram.strip()).values()
        )


def test_fits_centroids_per_script_and_rejects_unseen_language(spark):
    training_rows = [
        (name[:2], generate_language_text(name, n))
        for name in list(SYLLABLES)[:3]
        for n in range(40)
    ]
    noise_rows = [
        (None, generate_language_text("untaught", 1)),
        ("cc", None),
        ("cc", "123"),
        *training_rows[:5],
    ]
    model = language.fit_language_model(
        labelled_documents(spark, training_rows + noise_rows), sample_size=50
    )
    assert model.languages == ["aa", "bb"]
    aa_centroids = model.centroids[:, model.owners == 0]
    assert (aa_centroids.T @ aa_centroids).min() < 0.1

    texts = [
        *(generate_language_text(name, 99) for name in SYLLABLES),
        "12 + 3 ́",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    predictions = sorted(language.identify_languages(docs_df, model).collect())
    assert [row.lang for row in predictions[:8]] == ["aa", "aa", "bb"] + ["und"] * 5
    for row, text in zip(predictions, texts, strict=True):
        assert (row.nearest_lang != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row.score <= 1


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_language_model(labelled_documents(spark, []))
    predictions = language.identify_languages(
        documents(spark, [(None, "text")] * 2), model
    ).collect()
    assert predictions == [(None, "und", 0.0, True, "und")] * 2
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, sample):
    docs_df = spark.read.parquet(f"{sample('0.01')}/documents.parquet")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_df = docs_df.selectExpr(
        "doc_id", "text", f"IF({queries.IS_HELD_OUT}, 'xx', lang) AS lang"
    )
    predictions = queries.predicted_languages(spark, {"documents": masked_df}).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.is_rejected for row in held_out]) < 0.03
