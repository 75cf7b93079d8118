"""Shared helpers for the nightly run tests."""

from datetime import timedelta
from pathlib import Path

import duckdb

from funnelhouse.definitions import get_definition_sql
from funnelhouse.plans.load import DEFAULT_LOADED_AT
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.warehouse.model import DEFAULT_AS_OF
from tests.compare import connect

NEXT_AS_OF = DEFAULT_AS_OF + timedelta(days=1)


def fail(*_: object) -> None:
    """Raise an error. Patch this over a function to make the job step that calls it fail."""
    raise RuntimeError("made to fail")


def file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under the folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def next_run_sql(name: str) -> str:
    """Return the named SQL definition with the next run's as-of timestamp."""
    return get_definition_sql(name).replace(str(DEFAULT_AS_OF), str(NEXT_AS_OF))


def connect_after_load(folder: str, batch_id: int) -> duckdb.DuckDBPyConnection:
    """Open the folder's tables in DuckDB, with valid extract records appended to staging."""
    db = connect(folder)
    db.execute(f"CREATE TABLE lines AS {get_definition_sql('checked_lines')}")
    for feed, fields in FEEDS.items():
        casts = ", ".join(
            f"nullif(fields[{n}], '')::{t}" for n, t in enumerate(fields.values(), 1)
        )
        db.execute(f"ALTER VIEW stage_{feed} RENAME TO given_{feed}")
        db.execute(
            f"CREATE VIEW stage_{feed} AS SELECT * FROM given_{feed} UNION ALL "
            f"SELECT {casts.replace('_ntz', '')}, {batch_id}, TIMESTAMP '{DEFAULT_LOADED_AT}', "
            f"source_file FROM lines WHERE feed = '{feed}' AND is_record AND reason IS NULL"
        )
    return db
