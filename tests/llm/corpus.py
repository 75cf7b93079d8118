"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "ÄÖÜ straße İstanbul ΣΟΦΟΣ é ́ 日本語 😀 no break next\u0085line nul\x00byte",
    "<|endoftext|> it's 3.14, isn't it?",
    "x" * 70_000,
    "again " * 3_000,
    "line one\nline one\n\n \nline one \nline one\r\n- item\n- item\nand so...\nand on…",
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "other",
    "chunk",
    "n_words",
    "kept",
    "length",
    "rank",
    "a.`b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words. Different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows(first_id: int = 1_000) -> list[Row]:
    """Return the edge-case texts, a duplicated row, an ID with two texts, and two null-ID rows."""
    duplicate_row = (first_id + 100, random_text(901, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 100, random_text(902, 60)),
        (None, random_text(901, 60)),
        (None, random_text(903, 60)),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with the `CONFLICTING_COLUMNS` added."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    extra_cols = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return docs.selectExpr("*", *extra_cols)
