"""Tests for loading extract files from disk. All are synthetic; some are deliberately corrupt."""

import gzip
from datetime import datetime

from funnelhouse.plans import load
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.sources.store import Store
from tests.builders import write_folder

COUNTRIES = (
    f"{','.join(FEEDS['geography'])}\nSE,Sweden,North,Baltic,SEK,East\n".encode()
)
EVENTS = f"{','.join(FEEDS['product_events'])}\n,login,u,a,,,,,,,,,0,\n".encode()


def load_files(spark, tmp_path, day, files):
    delivery_dir = tmp_path / f"night [{day}]"
    for name, content in files.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_bytes(content)
    folder = write_folder(tmp_path / "in")
    log_df = load.load_extracts(
        spark, folder, tmp_path / "out", datetime(2026, 6, day), delivery_dir
    )
    assert log_df.count() == len(files)
    return {
        row.source_file: (row.load_status, row.rows_loaded) for row in log_df.collect()
    }


def test_load_logs_files_of_any_name_depth_size_or_compression(spark, tmp_path):
    readable = {
        "geography/a.csv": COUNTRIES,
        "geography/b.csv.gz": gzip.compress(COUNTRIES),
        "geography/c.CSV": COUNTRIES,
        "geography/2026/a.csv": COUNTRIES,
        "geography/_late/day=1/a.csv": COUNTRIES,
        "geography/50% é+{1}*.txt": COUNTRIES,
    }
    unreadable = {
        "geography/empty.csv": b"",
        "geography/_hidden.csv": COUNTRIES,
        "geography/cut.csv.gz": gzip.compress(COUNTRIES * 9_000)[:-20],
        "eu/geography/e.csv": COUNTRIES,
        "us/geography/e.csv": COUNTRIES,
        "notes.txt": b"none",
    }
    assert load_files(spark, tmp_path, 1, readable | unreadable) == {
        **dict.fromkeys(readable, ("SUCCESS", 1)),
        **dict.fromkeys(unreadable, ("FAILED", 0)),
    }
    staged_rows = Store(spark, tmp_path / "out").read("stage_geography").collect()
    assert sorted((row.source_file, row.country_code) for row in staged_rows) == [
        (name, "SE") for name in sorted(readable)
    ]


def test_skips_redelivered_event_file_but_loads_new_and_changed_files(spark, tmp_path):
    unchanged, changed, new = (
        f"product_events/{name}.csv" for name in ("same", "changed", "new")
    )
    first_batch = {unchanged: EVENTS, changed: EVENTS, "geography/all.csv": COUNTRIES}
    assert load_files(spark, tmp_path, 1, first_batch) == dict.fromkeys(
        first_batch, ("SUCCESS", 1)
    )
    second_batch = first_batch | {
        changed: EVENTS.replace(b"login", b"logout"),
        new: EVENTS,
    }
    expected = dict.fromkeys(second_batch, ("SUCCESS", 1)) | {unchanged: ("SUCCESS", 0)}
    assert load_files(spark, tmp_path, 2, second_batch) == expected
    assert Store(spark, tmp_path / "out").read("stage_product_events").count() == 4
