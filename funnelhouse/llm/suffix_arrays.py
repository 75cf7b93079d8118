"""Word-level suffix array construction and batched phrase search over a shard of texts."""

from collections.abc import Iterator

import numpy as np

from funnelhouse.llm.arrays import counts_to_run_ids, concat_ranges, run_start_mask
from funnelhouse.llm.tasks import iter_batch_slices

_OCCURRENCE_BATCH_SIZE = 1 << 20


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return token positions sorted by suffix. The last token must be a unique sentinel.

    Uses prefix doubling, with each pass sorting only the suffixes that are still tied.
    """
    indices = np.arange(len(tokens))
    packed = np.sort(tokens.astype(np.int64) << 32 | indices)
    suffix_array = packed & 0xFFFFFFFF
    keys = packed >> 32
    ranks, depth = np.empty(len(tokens), np.int64), 1
    while len(indices):
        is_run_start = run_start_mask(keys)
        ranks[suffix_array[indices]] = np.maximum.accumulate(
            np.where(is_run_start, indices, 0)
        )
        indices = indices[~(is_run_start & np.roll(is_run_start, -1))]
        tied = suffix_array[indices]
        keys = ranks[tied] << 32 | ranks[tied + depth]
        sort_order = np.argsort(keys)
        suffix_array[indices], keys = tied[sort_order], keys[sort_order]
        depth *= 2
    return suffix_array


def find_maximal_matches(
    tokens: np.ndarray, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
) -> np.ndarray:
    """Return (query position, token position, length) for matches that can't be extended either way.

    Searches for the suffix of `query` at each position in `starts` and reports matches at least as
    long as the corresponding `min_lengths` entry. Both arrays must terminate their texts with a
    sentinel token that does not occur in the other.
    """
    suffix_array = build_suffix_array(tokens)
    results = [np.empty((0, 3), np.int64)]
    for suffixes, low, high, length in _iter_right_maximal_matches(
        tokens, suffix_array, query, starts, min_lengths
    ):
        for batch in iter_batch_slices(high - low, _OCCURRENCE_BATCH_SIZE):
            counts = high[batch] - low[batch]
            query_pos = suffixes[batch][counts_to_run_ids(counts)]
            token_pos = suffix_array[concat_ranges(low[batch], counts)]
            matches = np.stack(
                [query_pos, token_pos, np.full(len(token_pos), length)], axis=1
            )
            results.append(matches[query[query_pos - 1] != tokens[token_pos - 1]])
    return np.concatenate(results)


def _iter_right_maximal_matches(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    starts: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Narrow each query suffix's range token by token, yielding the subranges that stop matching."""
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    depth = 0
    while len(starts):
        targets = query[starts + depth]
        new_low = _bisect(tokens[depth:], suffix_array, targets, low, high)
        new_high = _bisect(tokens[depth:], suffix_array, targets + 1, new_low, high)
        for first, last in ((low, new_low), (new_high, high)):
            is_match = (min_lengths <= depth) & (first < last)
            yield starts[is_match], first[is_match], last[is_match], depth
        active = new_low < new_high
        starts = starts[active]
        min_lengths = min_lengths[active]
        low = new_low[active]
        high = new_high[active]
        depth += 1


def _bisect(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of `suffix_array` for the first index whose token is >= its target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        below = tokens[suffix_array[middle]] < targets[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
    return low
