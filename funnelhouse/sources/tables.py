"""The input folder, which holds each table as a file or directory NAME.parquet or NAME.csv."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.csv_files import read_text_csv, read_typed_csv
from funnelhouse.sources.files import exists, list_names
from funnelhouse.sources.schemas import TABLES, to_ddl

Tables = Mapping[str, DataFrame]

# A report's input: the path of an input folder, or a mapping of table names to DataFrames.
Source = str | Tables

_FORMATS = ("parquet", "csv")


class SchemaMismatch(ValueError):
    """A table is missing a declared column, or has a column or values of the wrong type."""


class InputFolder(Tables):
    """A read-only mapping of a folder's tables by name, loaded with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise if a CSV value doesn't match its type."""
        if name not in TABLES:
            return self.as_stored(name)
        if self._is_csv(name):
            typed_df = read_typed_csv(self.spark, self.path(name, "csv"), TABLES[name])
            if name not in self._checked:
                _validate_value_types(name, typed_df)
                self._checked.add(name)
            return typed_df.drop("bad_columns")
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        entries = (
            entry.rpartition(".") for entry in list_names(self.spark, self.folder)
        )
        return iter(
            dict.fromkeys(name for name, _, suffix in entries if suffix in _FORMATS)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return any(exists(self.spark, self.path(name, suffix)) for suffix in _FORMATS)

    def path(self, name: str, suffix: str = "parquet") -> str:
        """Return the expected path of a table."""
        return f"{self.folder}/{name}.{suffix}"

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema of its files instead of the declared schema."""
        if self._is_csv(name):
            return read_text_csv(self.spark, self.path(name, "csv"))
        return self.spark.read.parquet(self.path(name))

    def check_schema(self, name: str) -> None:
        """Validate files against the declared schema; Spark would read missing columns as nulls."""
        actual_types = dict(self.as_stored(name).dtypes)
        if self._is_csv(name):
            actual_types = {field: TABLES[name].get(field) for field in actual_types}
        errors = [
            f"{field} should be {expected_type} but is {actual_types.get(field, 'missing')}"
            for field, expected_type in TABLES[name].items()
            if actual_types.get(field) != expected_type
        ]
        if errors:
            raise SchemaMismatch(f"{name}: {'; '.join(errors)}")

    def _is_csv(self, name: str) -> bool:
        has_csv = exists(self.spark, self.path(name, "csv"))
        return has_csv and not exists(self.spark, self.path(name))


def _validate_value_types(name: str, typed_df: DataFrame) -> None:
    counts = (
        typed_df.selectExpr("explode(bad_columns) AS field")
        .groupBy("field")
        .count()
        .collect()
    )
    if counts:
        errors = (
            f"{n} in {field} ({TABLES[name][field]})" for field, n in sorted(counts)
        )
        raise SchemaMismatch(
            f"{name} has values that don't fit their type: {'; '.join(errors)}"
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a source's tables, keyed by name."""
    return source if isinstance(source, Mapping) else InputFolder(spark, source)
