"""Parse CSV extracts. Lines land as text and are cast later, so bad values can't fail a load."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from funnelhouse.functions import records
from funnelhouse.functions.logic import case_when, literal
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.sources.schemas import FEEDS, STAGE_PREFIX, TEXT


def _is_in_folder(feed: str) -> str:
    return f"startswith(source_file, '{feed}/')"


def _case_by_feed(build_expr: Callable[[str], str]) -> str:
    """Build a CASE expression that dispatches on each line's feed; null for unknown folders."""
    cases = " ".join(
        f"WHEN {_is_in_folder(feed)} THEN {build_expr(feed)}" for feed in FEEDS
    )
    return f"CASE {cases} END"


def _is_valid_record(feed: str) -> str:
    return records.is_valid_record("line_text", FEEDS[feed].values())


def _first_invalid_field(feed: str) -> str:
    cases = " ".join(
        f"WHEN {records.is_invalid_field(f'get(fields, {index})', data_type)} "
        f"THEN named_struct('name', '{name}', 'place', {index})"
        for index, (name, data_type) in enumerate(FEEDS[feed].items())
        if data_type != TEXT
    )
    return f"CASE {cases} END" if cases else "NULL"


def filter_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Return the lines from files in the given feed's folder."""
    return lines.filter(_is_in_folder(feed))


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per `source_file` with its target table, checksum and error message.

    A file is readable (null `error_message`) if its folder matches a known feed and its header
    lists exactly that feed's fields.
    """
    is_header = _case_by_feed(lambda feed: records.is_header("line_text", FEEDS[feed]))
    files = summarise(
        lines,
        ["source_file"],
        has_lines="max(line_no) > 0",
        has_header=f"count_if(line_no = 1 AND {is_header}) > 0",
        checksum="bit_xor(xxhash64(source_file, line_no, line_text))",
    )
    error_message = case_when(
        {
            "the folder names no known feed": "table_name IS NULL",
            "the file is empty, damaged, or named like a hidden one": "NOT has_lines",
            "the header doesn't list the declared columns": "NOT has_header",
        }
    )
    manifest = derive(
        files, table_name=_case_by_feed(lambda feed: literal(STAGE_PREFIX + feed))
    )
    return derive(manifest, error_message=error_message).drop("has_lines", "has_header")


def readable_records(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the lines from readable files, excluding headers and empty lines."""
    readable_files = manifest.filter("error_message IS NULL").select("source_file")
    data_lines = lines.filter("line_no <> 1 AND line_text <> ''")
    return lookup(
        data_lines, readable_files, ["source_file"], "left_semi", row_id="line_no"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the `readable_records` to quarantine, with their raw text and rejection reason.

    'malformed' means invalid quoting or an incorrect field count. 'bad_value' includes the name
    and raw value of the first field that fails type validation. Only invalid lines are split.
    """
    invalid_lines = lines.filter(f"NOT {_case_by_feed(_is_valid_record)}")
    field_count = _case_by_feed(lambda feed: str(len(FEEDS[feed])))
    parsed = derive(
        derive(invalid_lines, fields=records.split_fields("line_text")),
        unfit=f"IF(array_size(fields) = {field_count}, {_case_by_feed(_first_invalid_field)}, NULL)",
    )
    return parsed.selectExpr(
        "source_file",
        "line_no",
        "IF(unfit IS NULL, 'malformed', 'bad_value') AS reason",
        "unfit.name AS bad_column",
        "get(fields, unfit.place) AS bad_value",
        "line_text",
    )


def staged_rows(
    lines: DataFrame, feed: str, batch_id: int, loaded_at: datetime
) -> DataFrame:
    """Parse a feed's valid `readable_records` into typed, uncleaned rows with batch metadata."""
    valid_lines = filter_feed_lines(lines, feed).filter(_is_valid_record(feed))
    cast_exprs = (
        f"{records.cast_field(f'get(fields, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(FEEDS[feed].items())
    )
    return derive(valid_lines, fields=records.split_fields("line_text")).selectExpr(
        "source_file",
        "line_no",
        *cast_exprs,
        f"{batch_id:d}L AS batch_id",
        f"{literal(loaded_at)} AS loaded_at",
    )
