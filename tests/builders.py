"""Helpers for writing small test input folders from rows given as dictionaries."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelhouse.sources.schemas import FEEDS, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(12,6)": pa.decimal128(12, 6),
}
_LOAD_METADATA = {"batch_id": 1, "loaded_at": datetime(2026, 5, 20, 2)}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file. Omitted columns are null, except default load metadata."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    assert all(row.keys() <= TABLES[table].keys() for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([_LOAD_METADATA | row for row in rows], schema), path
    )


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder`. Tables that are not provided are written empty."""
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def file_lines(
    source_file: str, *records: str | None, header: str | None = None
) -> list[dict]:
    """Build the `extract_lines` rows for one file. `header` defaults to the feed's header."""
    header = header or ",".join(FEEDS[source_file.partition("/")[0]])
    return [
        {"source_file": source_file, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate((header, *records), 1)
    ]
