"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns. See the operator docstrings for the handling of
nulls, empty or long texts and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm import (
    decontamination,
    insults,
    packing,
    quality,
    simhash,
    substrings,
)
from funnelhouse.operators.relational import derive
from funnelhouse.session import build_session
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import open_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    If a `labels` table exists, it is used to extend the abusive language lexicon.
    """
    tables = open_tables(spark, sf_dir)
    lexicon = insults.build_insult_lexicon(
        docs, tables["labels"] if "labels" in tables else None
    )
    return quality.filter_by_policy(docs, insults=lexicon)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip substrings seen in earlier documents, recompute `n_chars` and drop empty documents."""
    df = substrings.strip_duplicate_substrings(docs)
    return (
        derive(df, n_chars="CAST(length(text) AS BIGINT)")
        if "n_chars" in df.columns
        else df
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, open_tables(spark, sf_dir)["benchmark"]
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens.

    Rows with `offset` 0 contain the complete sequence in `token_ids`.
    """
    return packing.pack_with_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table and return the final stage's output.

    Each stage is checkpointed as Parquet under `output` (by default a new shared directory) and
    read back by the next. A rerun with the same `output` resumes at the first incomplete stage
    and recomputes all downstream stages, since their input may have changed.
    """
    store = Store(spark, output) if output else Store.scratch(spark, "corpus")
    docs = open_tables(spark, sf_dir)["documents"]
    can_skip = True
    for name, stage in STAGES:
        can_skip = can_skip and store.is_complete(name)
        docs = (
            store.read(name)
            if can_skip
            else store.replace(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
