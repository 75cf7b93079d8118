"""Vectorized word tokenization of text batches into flat arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    pack,
    concat_ranges,
    unpack,
)

SPACE = 0x20

# Translation tables map each UTF-8 byte to itself, to lowercase or, for word separators, to space.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TRANSLATION = WHITESPACE_TRANSLATION.lower()
ALPHANUMERIC_TRANSLATION = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in LOWERCASE_TRANSLATION
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    `data` holds all words, each followed by one space, and word i starts at offset `bounds[i]`.
    Text j spans the words from `firsts[j]` to `firsts[j + 1]`, exclusive. `origins[i]` is the byte
    offset of word i in its source text.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.origins)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return counts_to_run_ids(self.counts)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words as bytes, each with its trailing space."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return pc.dictionary_encode(pack(self.data, self.bounds))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of `length` words within a text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each [start, end) range, joined by spaces."""
        data = self.data.tobytes()
        spans = zip(self.bounds[starts].tolist(), (self.bounds[ends] - 1).tolist())
        return [data[start:end] for start, end in spans]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(counts_to_offsets(values)[self.firsts])


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Tokenize full texts on the translation table's separators. Null texts yield no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space, null_handling="replace"
    )
    raw_bytes, offsets = unpack(padded_texts, np.uint8)
    translated = np.frombuffer(raw_bytes.tobytes().translate(translation), np.uint8)
    keep_mask = translated != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    keep_mask[ends] = True
    first_word_indices = np.searchsorted(starts, offsets)
    source_offsets = starts - np.repeat(offsets[:-1], np.diff(first_word_indices))
    return TokenizedTexts(
        translated[keep_mask],
        counts_to_offsets(ends - starts + 1),
        first_word_indices,
        source_offsets,
    )
