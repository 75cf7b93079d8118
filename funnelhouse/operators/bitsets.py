"""Exact integer sets stored as bitsets of 64-bit words.

Each member takes one bit, so duplicates use no extra space, and nearby values, such as a user's
active weeks or a session's event ids, are shuffled as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import column
from funnelhouse.operators.relational import derive, summarise

WORD, BITS = "word_no", "bits"


def _with_word_index(df: DataFrame, number: str) -> DataFrame:
    return derive(df, **{WORD: f"shiftright(bigint({number}), 6)"})


def bit_mask(number: str) -> str:
    """Return a SQL expression for an integer's bit mask within its word."""
    return f"shiftleft(1L, int(({number}) & 63))"


def pack_bitsets(
    df: DataFrame, by: Sequence[str], number: str, /, **extra_aggs: str
) -> DataFrame:
    """Pack each group's values of an integer expression into rows of `WORD` and `BITS`.

    Null values are grouped under a null word. `extra_aggs` are computed over each word's rows.
    """
    aggs = {BITS: f"bit_or({bit_mask(number)})", **extra_aggs}
    return summarise(_with_word_index(df, number), [*by, WORD], **aggs)


def union_bitsets(bitsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the union of the bitsets within each group."""
    return summarise(bitsets, [*by, WORD], **{BITS: f"bit_or({BITS})"})


def unpack_bitsets(bitsets: DataFrame, name: str, bits_column: str = BITS) -> DataFrame:
    """Explode bitsets into one row per member, with the value in the column `name`."""
    set_bits = derive(bitsets, _place="explode(sequence(0, 63))").filter(
        f"getbit({bits_column}, _place) = 1"
    )
    return derive(set_bits, **{name: f"shiftleft({WORD}, 6) + _place"}).drop(
        "_place", WORD, bits_column
    )


def count_distinct_ids(
    df: DataFrame, id_column: str, by: Sequence[str], /, **conditions: str
) -> DataFrame:
    """Compute the exact distinct count of a non-null integer id per group and condition."""
    id_expr = column(id_column)
    bitsets = summarise(
        _with_word_index(df, id_expr),
        [*by, WORD],
        **{
            name: f"bit_or(IF({condition}, {bit_mask(id_expr)}, 0))"
            for name, condition in conditions.items()
        },
    )
    count_aggs = {
        name: f"coalesce(sum(bit_count({column(name)})), 0)" for name in conditions
    }
    return summarise(bitsets, by, **count_aggs)
