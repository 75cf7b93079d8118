"""Tests for substring deduplication."""

import random

import pytest

from funnelhouse.llm import substrings
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def overlapping_passage_rows() -> list:
    """Return rows with shared passages at varying offsets, tiny vocabularies and edge cases."""
    rng = random.Random(11)
    passages = [random_text(seed, 40).split() for seed in range(5)]
    rows = [
        (2_000, "again " * 40),
        *((n, random_text(n, 150, vocabulary=2)) for n in range(200, 215)),
    ]
    for doc_id in rng.sample(range(-60, 60), 120):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(20)
            words += rng.choice(passages)[start : start + rng.randrange(10, 30)]
            words += random_text(rng.random(), rng.randrange(3)).split()
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows + edge_case_rows()


@pytest.mark.parametrize(
    "min_words, chunk_bytes, crowd",
    [(13, 1 << 20, 2_048), (13, 4_000, 4), (4, 20_000, 30), (1, 1 << 20, 9)],
)
def test_deduplication_matches_brute_force(spark, min_words, chunk_bytes, crowd):
    rows = overlapping_passage_rows()
    actual = substrings.deduplicate_substrings(
        documents(spark, rows), min_words, chunk_bytes, crowd
    ).collect()
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, brute_force.remove_duplicate_spans(rows, min_words)
        )
    ]
    assert_same_rows(
        [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in actual],
        expected,
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    long_text = random_text(1, 30)
    short_text = random_text(2, 12)
    rows = [
        (1, f" {long_text}  a {short_text} "),
        (2, f"x\n\ny {long_text}\nz\t{short_text}"),
        (3, long_text),
        (4, None),
    ]
    actual = (
        substrings.deduplicate_substrings(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        rows[0][1],
        f"x\n\ny z\t{short_text}",
        "",
        None,
    ]
    assert [row.removed for row in actual] == [[], [(2, 32)], [(0, 30)], []]


def test_stripping_preserves_columns_and_drops_only_emptied_rows(spark):
    docs_df = documents(
        spark, [(1, random_text(1, 20)), (2, random_text(1, 20)), (3, ""), (4, None)]
    )
    stripped_df = substrings.strip_duplicate_substrings(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert_same_rows(stripped_df.collect(), docs_df.filter("doc_id != 2").collect())


def test_texts_are_shuffled_once(spark, sample):
    deduplicated_df = substrings.deduplicate_substrings(
        spark.read.parquet(f"{sample('0.001')}/documents.parquet")
    )
    deduplicated_df.collect()
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert substrings.deduplicate_substrings(documents(spark, [])).collect() == []
