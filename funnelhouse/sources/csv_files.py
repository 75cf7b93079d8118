"""Write CSV files, and read them with a declared or inferred schema or as numbered raw lines."""

import re
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from funnelhouse.functions.logic import column, literal, value_if
from funnelhouse.functions.records import matches
from funnelhouse.operators.ordering import with_row_number
from funnelhouse.operators.relational import derive, literal_table, summarise
from funnelhouse.sources.files import full_uri, list_files
from funnelhouse.sources.schemas import TABLES, TEXT, TIME, Schema

# RFC 4180 quoting with a header row. Strings are preserved exactly and null is an empty field.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file isn't splittable and is read by a single task, so exports cap its size.
ROWS_PER_FILE = 1_000_000

# The pattern all values of a column must match for each type, narrowest first. Values with leading
# zeros, padding or too many digits for a numeric type, such as codes and IDs, remain strings.
_TYPE_PATTERNS = {
    "bigint": r"0|-?[1-9]\d{0,18}",
    "double": r"-?(?:0|[1-9]\d{0,14})(?:\.\d+)?(?:[eE][-+]?\d+)?|NaN|-?Infinity",
    "boolean": r"true|false",
    "date": r"\d{4}-\d\d-\d\d",
    TIME: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for `df`. Nulls and empty strings are both written as empty fields."""
    string_df = derive(
        df, **{name: f"nullif(string({column(name)}), '')" for name in df.columns}
    )
    options = {**_DIALECT, "lineSep": "\n", "maxRecordsPerFile": ROWS_PER_FILE}
    return string_df.write.format("csv").options(**options)


def read_text_csv(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read CSV files as string columns. Without `line_end`, line endings are detected per file."""
    return spark.read.options(**_DIALECT).csv(
        str(path), multiLine=True, lineSep=line_end
    )


def apply_types(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns to `schema`. Failed casts become null and are listed in `bad_columns`."""
    casts = {
        name: f"try_cast({column(name)} AS {data_type})"
        for name, data_type in schema.items()
    }
    failures = ", ".join(
        value_if(f"{column(name)} IS NOT NULL AND {cast_expr} IS NULL", literal(name))
        for name, cast_expr in casts.items()
    )
    return derive(df, **casts, bad_columns=f"array_compact(array({failures}))")


def read_typed_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared CSV columns using `apply_types`, so invalid values never fail the read."""
    return apply_types(
        read_text_csv(spark, path).selectExpr(*map(column, schema)), schema
    )


def _type_bit(value: str, exact: bool) -> str:
    """Build a SQL expression for the bit flag of the narrowest type that matches `value`.

    Bits follow the order of `_TYPE_PATTERNS`. Null gives 0, and any other string gives -1.
    """

    def can_cast(data_type: str) -> str:
        cast_expr = f"try_cast({value} AS {data_type})"
        return f"string({cast_expr}) = {value}" if exact else f"{cast_expr} IS NOT NULL"

    matches_any_type = matches(value, "|".join(_TYPE_PATTERNS.values()))
    cases = " ".join(
        f"WHEN {matches(value, pattern)} AND {can_cast(data_type)} THEN {1 << index}"
        for index, (data_type, pattern) in enumerate(_TYPE_PATTERNS.items())
    )
    return f"CASE WHEN {value} IS NULL THEN 0 WHEN NOT {matches_any_type} THEN -1 {cases} ELSE -1 END"


def infer_types(df: DataFrame, exact: bool = False) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in a single pass.

    With `exact`, a type fits only if every value round-trips to the same string. This keeps
    versions such as 17, 17.1 and 17.10 distinct.
    """

    def resolve_type(bitmask: int | None) -> str:
        types = [
            name
            for index, name in enumerate(_TYPE_PATTERNS)
            if (bitmask or 0) >> index & 1
        ]
        can_widen = not exact and types == ["bigint", "double"]
        return types[-1] if len(types) == 1 or can_widen else TEXT

    agg_exprs = {
        name: f"bit_or({_type_bit(column(name), exact)})" for name in df.columns
    }
    bitmasks = summarise(df, [], **agg_exprs).first()
    return {name: resolve_type(bitmask) for name, bitmask in bitmasks.asDict().items()}


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    times: Sequence[str] = (),
    line_end: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Read CSV files, inferring the schema with `infer_types`.

    Columns listed in `times` are always cast to timestamps; unparseable values become null.
    """
    raw_df = read_text_csv(spark, path, line_end)
    schema = infer_types(raw_df, exact) | {
        name: TIME for name in times if name in raw_df.columns
    }
    return apply_types(raw_df, schema).drop("bad_columns")


def read_delivery(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the given files in a folder (all by default) as source_file, line_no and line_text.

    source_file is the path relative to the folder. Compression is detected from the file
    extension. Spark's readers skip files whose name starts with a dot or an underscore.
    Large files are read in splits, each sequentially, so line numbers are stable across retries.
    """
    folder = str(folder).rstrip("/")
    file_names = list_files(spark, folder) if file_names is None else file_names
    if not file_names:
        return literal_table(spark, TABLES["extract_lines"], [])
    paths = [
        re.sub(r"[][*?{}\\]", r"\\\g<0>", f"{folder}/{name}") for name in file_names
    ]
    root = unquote(urlparse(full_uri(spark, folder)).path).rstrip("/")
    encoded_path = "regexp_replace(_metadata.file_path, '^[^:]+:(//[^/]*)?', '')"
    lines = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        f"substr(url_decode(replace({encoded_path}, '+', '%2B')), {len(root) + 2}) AS source_file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    numbered = with_row_number(
        lines, ["source_file"], ["split_start", "read_order"], "line_no"
    )
    return numbered.select("source_file", "line_no", "line_text")


def find_unreadable_file(error: Exception, file_names: Sequence[str]) -> str | None:
    """Return the file from `file_names` that a FAILED_READ_FILE error refers to, if any."""
    match = re.search(r"FAILED_READ_FILE.*? reading file (\S+)\.\s", str(error))
    candidates = [
        name for name in file_names if match and unquote(match[1]).endswith(f"/{name}")
    ]
    return max(candidates, key=len, default=None)
