"""Tests for tokenization and sequence packing by minimum bin slack."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelhouse.llm import packing, tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, random_text

CAPACITY = 256
ROWS = [*edge_case_rows(), *((n, random_text(n, n * 7 % 90)) for n in range(150))]


def read_tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_pieces(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), CAPACITY)):
            piece_tokens = np.array(ids[start : start + CAPACITY], "<u4")
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    return pieces


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_when_cache_overflows(name, by_word):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(f"{name}.json"))
    encoder = tokens.Encoder(read_tokenizer_file(f"{name}.json"), memo_bytes=4_000)
    assert encoder.drops_white_space == by_word
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        *([random_text(n, 200, 300), "one"] for n in range(4)),
    ):
        encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
        ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 50),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    combinations = product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * n for length, n in zip(length_counts, combination))
        for combination in combinations
    )
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_bin_plan_beats_first_fit_decreasing():
    """First-fit decreasing would open a third bin after 5 + 4 and 4 + 3 + 2."""
    assert (
        sum(n_bins for _, n_bins in packing.plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10))
        == 2
    )


def test_bin_plan_is_compact_with_low_slack_for_billions_of_pieces():
    counts = {length: 10**11 // (length + 50) for length in range(1, 513)}
    plan = list(packing.plan_bins(counts, 512))
    packed_counts = sum(
        (
            Counter({k: n * n_bins for k, n in pattern.items()})
            for pattern, n_bins in plan
        ),
        Counter(),
    )
    assert packed_counts == counts and len(plan) < 2_000
    assert sum(n_bins for _, n_bins in plan) * 512 < 1.0001 * sum(
        k * n for k, n in counts.items()
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        list(packing.plan_bins({11: 1}, 10))


def test_packs_all_pieces_contiguously_with_near_minimal_sequence_count(
    spark, any_size
):
    packed_rows = packing.pack_documents(documents(spark, ROWS), CAPACITY).collect()
    assert_same_rows([row[:5] for row in packed_rows], reference_pieces(ROWS))
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= CAPACITY
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / CAPACITY + 3


def test_sequences_contain_token_ids_of_their_pieces(spark):
    actual = []
    for row in packing.build_sequences(documents(spark, ROWS), CAPACITY).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += [
            (i, len(p), zlib.crc32(p.tobytes())) for i, p in zip(row.doc_ids, pieces)
        ]
    assert_same_rows(
        actual, [(piece[0], *piece[3:]) for piece in reference_pieces(ROWS)]
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, [])).collect() == []
