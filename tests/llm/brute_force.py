"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter
from itertools import combinations
from math import inf

from xxhash import xxh64_intdigest

from tests.llm.corpus import Row, lower_ascii, split_words


def ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def quality_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
    }


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints: set[int], max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def connected_components(
    nodes: set[int], edges: set[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def near_duplicates(rows: list[Row]) -> list[tuple[int | None, int, int | None]]:
    simhashes = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in simhashes}
    groups = connected_components(distinct, close_pairs(distinct, 2))

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (i for i, v in simhashes if v in groups[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in simhashes]


def remove_duplicate_spans(rows: list[Row], length: int = 13) -> list[list[str]]:
    """Return each row's words, excluding n-grams that also occur in a document with a lower ID."""
    docs = [
        (inf if doc_id is None else doc_id, split_words(text)) for doc_id, text in rows
    ]
    min_ids = {}
    for doc_id, words in docs:
        for ngram in ngrams(words, length):
            min_ids[ngram] = min(min_ids.get(ngram, inf), doc_id)
    deduplicated = []
    for doc_id, words in docs:
        dup_starts = [
            i
            for i, ngram in enumerate(ngrams(words, length))
            if min_ids[ngram] < doc_id
        ]
        dup_positions = {i + k for i in dup_starts for k in range(length)}
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in dup_positions]
        )
    return deduplicated


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def contamination(
    text: str | None, benchmark_items: list[Row], length: int = 13
) -> tuple:
    """Return the word count, matched word count, matched item IDs and contamination flag."""
    words = normalised_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        size = min(length, len(normalised_words(item)))
        item_ngrams = set(ngrams(normalised_words(item), size)) if size else set()
        for i, ngram in enumerate(ngrams(words, size)):
            if ngram in item_ngrams:
                hits.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hits),
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )
