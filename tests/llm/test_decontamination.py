"""Tests for suffix arrays and benchmark contamination detection."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelhouse.llm import decontamination, suffix_arrays
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text

QUESTION = random_text(70, 30)
ITEMS = [
    (2, QUESTION),
    (10, f"{random_text(71, 5)} {QUESTION}"),
    (10, "Two words!"),
    (None, "ONE"),
    (3, None),
    (4, "?!"),
    (5, "again " * 20),
    (6, random_text(72, 60, vocabulary=2)),
    (2, QUESTION),
]
ROWS = [
    (1, QUESTION.upper().replace(" ", ", ")),
    (2, " ".join([random_text(2, 40), *QUESTION.split()[5:17], random_text(3, 40)])),
    (3, " ".join([random_text(4, 247), *QUESTION.split()[17:]])),
    (4, " ".join([*QUESTION.split()[:13], random_text(5, 248)])),
    *((n, random_text(n, 200, vocabulary=2)) for n in range(10, 20)),
    *edge_case_rows(),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(values):
    tokens = [*values, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_arrays.build_suffix_array(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    report_df = decontamination.find_contamination(
        documents(spark, ROWS), benchmark(spark, ITEMS), block_bytes=block_bytes
    )
    expected = [
        (doc_id, *brute_force.contamination(text, ITEMS)) for doc_id, text in set(ROWS)
    ]
    assert_same_rows(report_df.drop("matches").collect(), expected)


def test_longest_match_reports_document_and_benchmark_offsets(spark):
    report_df = decontamination.find_contamination(
        documents(spark, ROWS[:4]), benchmark(spark, ITEMS[:2])
    )
    longest_matches = decontamination.find_longest_matches(report_df).collect()
    assert_same_rows(longest_matches, [("2", 30, 1, 0, 0, 3), ("10", 30, 1, 0, 5, 3)])


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    docs_df = documents(spark, [*ROWS[:4], (None, QUESTION), (None, None)])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.collect(), docs_df.filter("doc_id IN (2, 4) OR text IS NULL").collect()
    )


def test_handles_empty_documents_or_benchmark(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ROWS[:4])
    assert (
        decontamination.find_contamination(empty_df, benchmark(spark, ITEMS)).collect()
        == []
    )
    assert decontamination.drop_contaminated(docs_df, benchmark(spark, [])).count() == 4
