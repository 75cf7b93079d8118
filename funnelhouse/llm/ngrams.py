"""Sparse TF-IDF vectors of hashed character n-grams, computed over full texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from funnelhouse.llm.arrays import counts_to_offsets, counts_to_run_ids

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR format: row i spans `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: list[Self]) -> Self:
        """Concatenate the rows of all `parts`."""
        return cls(
            counts_to_offsets(np.concatenate([part.sizes for part in parts])),
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct features in each row."""
        return np.diff(self.offsets)

    def weighted(self, idf: np.ndarray) -> Self:
        """Convert counts to sublinear TF-IDF weights and L2-normalise each row."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        row_ids = counts_to_run_ids(self.sizes)
        norms = np.sqrt(np.bincount(row_ids, weights * weights)).astype(np.float32)
        return type(self)(self.offsets, self.features, weights / norms[row_ids])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        rows = (slice(start, end) for start, end in pairwise(self.offsets.tolist()))
        return np.stack(
            [self.values[row] @ matrix.take(self.features[row], 0) for row in rows]
        )


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed n-grams of lowercased letters and word boundaries in each text.

    Every character is a boundary except letters and combining marks that directly follow a letter.
    A row is therefore empty if and only if its text is null or has no letters.
    """
    raw = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {(text or b'').decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase, is_mark = _build_character_tables()
    codes = lowercase[code_points]
    mark_positions = np.flatnonzero(is_mark[code_points[1:]] & (codes[:-1] != 0)) + 1
    codes[mark_positions] = code_points[mark_positions]

    starts = counts_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[starts] = True
    codes = codes[keep_mask]
    row_ids = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) << FEATURE_BITS)
    )
    row_prefixes = np.repeat(
        row_ids << FEATURE_BITS, np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )

    # Consecutive boundaries occur only where one text ends and the next begins.
    within_text = (codes[:-1] | codes[1:]) != 0
    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    is_valid = np.ones(len(codes), bool)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[shift:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        ngram_keys = row_prefixes[: len(hashes)] | hashes >> (32 - FEATURE_BITS)
        keys.append(ngram_keys[is_valid if shift else codes != 0])
        is_valid = is_valid[:-1] & within_text[shift:]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.append(np.searchsorted(keys, row_ids << FEATURE_BITS), len(keys))
    return SparseVectors(offsets, (keys & (NUM_FEATURES - 1)).astype(np.intp), counts)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 for non-letters) and combining mark flag."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    lowercase = np.zeros(len(code_points), np.uint32)
    is_mark = np.zeros(len(code_points), bool)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("<U1"))).tolist()
    lowercase[letters] = [ord(chr(cp).lower()[0]) for cp in letters]
    is_mark[:0x20000] = [
        unicodedata.category(chr(cp))[0] == "M" for cp in range(0x20000)
    ]
    return lowercase, is_mark
