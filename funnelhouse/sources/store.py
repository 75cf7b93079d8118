"""The output location of a job, with one Parquet directory per table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import inf

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from funnelhouse.functions.logic import column
from funnelhouse.operators.layout import repartition_by_keys
from funnelhouse.session import scratch_folder
from funnelhouse.sources.csv_files import csv_writer
from funnelhouse.sources.files import exists, list_names

_COMPLETION_MARKER = "_SUCCESS"

# Override cluster defaults so an overwrite always drops old partitions and writes _SUCCESS.
_REPLACE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# The large history tables are mostly random ids, which Snappy compresses poorly.
HISTORY_CODEC = "zstd"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers for tasks that write to few partitions.

    Spark would otherwise sort each task's rows by partition, which can spill to disk.
    """
    original_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(original_limit), _OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_limit)


def _writer(
    df: DataFrame, partition_by: Sequence[str], gather: bool
) -> DataFrameWriter:
    """Build a writer, first repartitioning by the partition columns to avoid small files.

    Set `gather=False` to skip that shuffle, which isn't worth it for a handful of partitions.
    """
    if not partition_by:
        return df.write
    output_df = repartition_by_keys(df, partition_by) if gather else df
    return output_df.write.partitionBy(*partition_by).option(
        "compression", HISTORY_CODEC
    )


class Store:
    """Named tables under one root path. Writes go to table directories, never the root itself."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, label))

    def path(self, name: str) -> str:
        """Return the directory of a table or partition."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} doesn't name a table inside the store")
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the directory has the _SUCCESS marker of a completed write."""
        return exists(self.spark, f"{self.path(name)}/{_COMPLETION_MARKER}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing a schema avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite an entire table and return it, read back from storage."""
        self._require_own_folder(name)
        writer = _writer(df, partition_by, gather).options(**_REPLACE_OPTIONS)
        writer.parquet(self.path(name), "overwrite")
        written = self.read(name, df.schema)
        return written.selectExpr(*map(column, df.columns)) if partition_by else written

    def rewrite(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Rewrite a table in place without a shuffle. Rows must stay in their original partitions.

        Dynamic partition overwrite stages the new files, then commits one partition at a time.
        The table stays marked complete throughout, so if interrupted the caller must `replace` it.
        """
        writer = _writer(df, partition_by, False).option(
            "partitionOverwriteMode", "dynamic"
        )
        with unsorted_writes(self.spark):
            writer.parquet(self.path(name), "overwrite")

    def replace_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a table stored as CSV files."""
        self._require_own_folder(name)
        csv_writer(df).mode("overwrite").options(**_REPLACE_OPTIONS).save(
            self.path(name)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Append rows to a table."""
        _writer(df, partition_by, gather).parquet(self.path(name), "append")

    def replace_part(
        self, name: str, partition_key: str, value: int, df: DataFrame
    ) -> DataFrame:
        """Overwrite the partition `partition_key=value`, even if `df` is empty.

        The write is idempotent, which makes loads safe to rerun.
        Returns the written partition without the partition column.
        """
        return self.replace(f"{name}/{partition_key}={value:d}", df.drop(partition_key))

    def parts(
        self, name: str, partition_key: str, above: float = -inf, below: float = inf
    ) -> list[int]:
        """Return the values of fully written partitions within the exclusive bounds, ascending."""
        partition_dirs = list_names(self.spark, self.path(name), f"{partition_key}=")
        values = sorted(int(dir_name.partition("=")[2]) for dir_name in partition_dirs)
        return [
            v
            for v in values
            if above < v < below and self.is_complete(f"{name}/{partition_key}={v}")
        ]

    def read_parts(
        self,
        name: str,
        partition_key: str,
        values: Sequence[int],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given partitions of a table, including the partition column."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        partition_dirs = [
            f"{self.path(name)}/{partition_key}={value:d}" for value in values
        ]
        return reader.option("basePath", self.path(name)).parquet(*partition_dirs)

    def _require_own_folder(self, name: str) -> None:
        """Raise if the directory holds something other than a complete or partly written table."""
        if self.is_complete(name):
            return
        for entry in list_names(self.spark, self.path(name)):
            if not entry.startswith(("part-", "_", ".")) and "=" not in entry:
                raise FileExistsError(
                    f"{self.path(name)} is not a table: it holds {entry}"
                )
