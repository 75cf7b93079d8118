"""Best-fit bin packing of token pieces into sequences, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a length histogram with at
most `capacity` entries, regardless of corpus size. Spark then ranks pieces within each length and
assigns them to the planned slots. The corpus is packed globally, so there is only one final bin.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.tokens import tokenize_pieces
from funnelhouse.operators.ordering import with_row_number
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.session import checkpoint

SEQUENCE_TOKENS = 2048

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_RUN_FIELDS = ("first_rank", "per_sequence", "first_sequence", "first_offset")
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in _RUN_FIELDS])


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents and pack their pieces; see `tokenize_pieces` and `place_pieces`.

    Only texts longer than `capacity` are split. A null or empty text becomes a single-token piece.
    Duplicate rows and rows without an id are kept; other columns are ignored regardless of name.
    """
    return place_pieces(tokenize_pieces(docs, capacity, tokenizer_file), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Only the checksum `ids_crc32` is shuffled, not the token ids. Every row gets its own slot, even
    with a null or duplicate `doc_id`. The result is independent of row order, and empty input
    gives empty output.
    """
    metadata = checkpoint(
        derive(pieces, ids_crc32="crc32(ids)").select(*_PIECE_COLUMNS)
    )
    length_counts = dict(
        metadata.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    runs = pieces.sparkSession.createDataFrame(_runs_by_length(length_counts, capacity))
    ranked = with_row_number(
        metadata, ["length"], ["doc_id", "piece", "ids_crc32"], "rank"
    )
    assigned = derive(
        ranked.join(F.broadcast(runs), "length"),
        run="element_at(filter(runs, run -> run.first_rank <= rank), -1)",
    )
    return assigned.selectExpr(
        *_PIECE_COLUMNS,
        "run.first_sequence + (rank - run.first_rank) DIV run.per_sequence AS sequence_id",
        "run.first_offset + (rank - run.first_rank) % run.per_sequence * length AS offset",
    )


def build_sequences(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Build training sequences: `sequence_id`, `ids`, and their pieces' `doc_ids` and `offsets`.

    Token ids are little-endian 32-bit integers, without padding. A sequence has at most `capacity`
    pieces, which bounds the size of each aggregation group.
    """
    return _assemble_sequences(docs, capacity, tokenizer_file).selectExpr(
        "sequence_id", "ids", "parts.key.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def pack_with_sequences(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the `pack_documents` rows, with each training sequence attached to its first piece.

    Where `offset` is 0, `token_ids` holds the full sequence as returned by `build_sequences`.
    It is null on all other rows, so no tokens are duplicated.
    """
    token_ids_expr = "IF(part.offset = 0, ids, NULL) AS token_ids"
    row_expr = f"struct(part.key AS key, part.offset AS offset, {token_ids_expr})"
    inline_expr = f"inline(transform(parts, part -> {row_expr}))"
    placements = _assemble_sequences(docs, capacity, tokenizer_file).selectExpr(
        "sequence_id", inline_expr
    )
    return placements.select("key.*", "sequence_id", "offset", "token_ids")


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length combination, number of bins) pairs until all pieces are packed.

    Each bin starts with the longest remaining piece, so hard-to-fit pieces don't accumulate at the
    end, and is filled with the best-fitting combination of the rest. Removing pieces can't improve
    the fit, so the combination is reused while enough pieces remain. This at least halves the
    count of one length, which keeps the plan small at any scale.
    """
    if not all(0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        combination = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        combination[longest] += 1
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the lengths with the largest sum up to `capacity`, preferring those listed first.

    `sums` is a bitset: bit s is set if some subset of the pieces seen so far sums to s.
    """
    sums, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _assemble_sequences(
    docs: DataFrame, capacity: int, tokenizer_file: str | None
) -> DataFrame:
    """Return the ordered `parts` and concatenated `ids` for each `sequence_id`."""
    pieces = checkpoint(tokenize_pieces(docs, capacity, tokenizer_file))
    join_key = f"struct({', '.join(_PIECE_COLUMNS)}) AS key"
    placements = place_pieces(pieces, capacity).selectExpr(
        join_key, "sequence_id", "offset"
    )
    token_ids = (
        derive(pieces, ids_crc32="crc32(ids)")
        .selectExpr(join_key, "ids")
        .dropDuplicates(["key"])
    )
    parts_expr = "sort_array(collect_list(struct(offset, key, ids)))"
    sequences = summarise(
        placements.join(token_ids, "key"), ["sequence_id"], parts=parts_expr
    )
    return derive(
        sequences,
        ids="aggregate(parts.ids, X'', (joined, more) -> concat(joined, more))",
    )


def _runs_by_length(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from piece length to the rank ranges used by each planned combination."""
    runs = defaultdict(list)
    assigned_counts = Counter()
    num_sequences = 0
    for combination, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            runs[length].append(
                (assigned_counts[length] + 1, count, num_sequences, offset)
            )
            assigned_counts[length] += num_bins * count
            offset += length * count
        num_sequences += num_bins
    schema = pa.schema({"length": pa.int64(), "runs": pa.list_(_RUN_TYPE)})
    return pa.table({"length": list(runs), "runs": list(runs.values())}, schema)
