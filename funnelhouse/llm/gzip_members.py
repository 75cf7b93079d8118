"""Make WARC archives seekable with one gzip member per record and a sidecar offset index.

An archive compressed as one stream is not splittable, so a single task must read it sequentially.
`normalise_archives` does this once. `read_records` can then distribute an archive's byte ranges
across tasks and fetch any record with one ranged read. Tasks open files through `pyarrow.fs`.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.llm.tasks import (
    TEXT_BATCH_BYTES,
    iter_batch_slices,
    group_count,
    add_library_to_worker_path,
)
from funnelhouse.sources.files import full_uri, list_files, list_names

COMPRESSION_LEVEL = 4
ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
TASK_BYTES = 128 << 20

_RANGES_PER_TASK = 32
_BLANK_LINE = b"\r\n\r\n"
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")
_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Recompress each file under `source` and return the manifest written to `target/manifest`.

    The manifest has one row per file, regardless of depth, extension or size. Names starting with
    a dot or an underscore are skipped as metadata from other jobs. Each archive gets a sidecar
    index with one JSON line per record. Records are preserved byte for byte, and a task holds one
    in memory at a time. A corrupt file doesn't fail the job: records before the corruption are
    kept and its `error` is reported. Files are renamed into place once complete, so tasks are safe
    to retry. The target is rejected if it already has a manifest, is inside the source, or
    contains an unindexed archive that would be overwritten.
    """
    add_library_to_worker_path(spark)
    file_names = [
        name
        for name in list_files(spark, source)
        if not _HIDDEN_PATH_PATTERN.search(name)
    ]
    if len(set(map(_archive_name, file_names))) < len(file_names):
        raise ValueError(
            f"two files in {source} differ only by the ending {ARCHIVE_SUFFIX}"
        )
    _require_safe_target(spark, source, target, file_names)
    files = spark.createDataFrame(pa.table({"name": pa.array(file_names, pa.string())}))
    rewrite = partial(
        _rewrite_archive, full_uri(spark, source), full_uri(spark, target), level
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(rewrite, batch["name"].to_pylist())], _MANIFEST_SCHEMA
            )

    partitioned = files.repartitionByRange(max(len(file_names), 1), "name")
    partitioned.mapInArrow(
        rewrite_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, returning one row per record."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    index: DataFrame, folder: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read the records for the given index rows as `archive`, `offset`, `headers` and `payload`.

    Header names are lower-cased. For HTTP blocks, the payload excludes the HTTP headers.
    Each task reads up to roughly `task_bytes` of compressed records in file order, regardless of
    archive size or skew. Only the index rows are shuffled.
    """
    spark = index.sparkSession
    add_library_to_worker_path(spark)
    fetch = partial(_fetch_records, folder=full_uri(spark, folder))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["length"].to_numpy(), TEXT_BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    [*fetch(batch[batch_slice].to_pylist())], _RECORD_SCHEMA
                )

    locations = index.select("archive", "offset", "length")
    total_bytes = locations.selectExpr("sum(length)").first()[0] or 0
    range_id = F.expr(f"offset DIV {max(task_bytes // _RANGES_PER_TASK, 1):d}")
    partitioned = locations.repartition(
        group_count(spark, total_bytes, task_bytes), "archive", range_id
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        fetch_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _require_safe_target(
    spark: SparkSession, source: str, target: str, file_names: list[str]
) -> None:
    """Raise if the target is inside the source or an unindexed archive would be overwritten.

    An index is committed before its archive, so an archive without one wasn't written by this job.
    """
    source_uri, target_uri = (
        full_uri(spark, folder).rstrip("/") + "/" for folder in (source, target)
    )
    if target_uri.startswith(source_uri):
        raise ValueError(f"{target} must lie outside {source}")
    existing_names = set(list_names(spark, target))
    for name in map(_archive_name, file_names):
        if name in existing_names and name + INDEX_SUFFIX not in existing_names:
            raise FileExistsError(f"{target} already holds another archive {name}")


def _archive_name(file_name: str) -> str:
    """Encode the full relative path as a file name to avoid collisions between folders."""
    encoded_path = file_name.replace("%", "%25").replace("/", "%2F")
    return encoded_path.removesuffix(ARCHIVE_SUFFIX) + ARCHIVE_SUFFIX


def _rewrite_archive(source: str, target: str, level: int, file_name: str) -> dict:
    uri = f"{source}/{quote(file_name)}"
    name = _archive_name(file_name)
    manifest_row = {
        "source": uri,
        "archive": name,
        "records": 0,
        "bytes": 0,
        "error": None,
    }
    fs, path = FileSystem.from_uri(uri)
    with (
        fs.open_input_stream(path, compression=None) as compressed,
        _atomic_write(f"{target}/{quote(name)}") as archive,
        _atomic_write(f"{target}/{quote(name)}{INDEX_SUFFIX}") as index,
    ):
        decompressed = io.BufferedReader(
            gzip.GzipFile(fileobj=compressed), TEXT_BATCH_BYTES
        )
        try:
            for headers, record in _split_records(decompressed):
                member = zlib.compress(record, level, wbits=31)
                index_entry = {
                    "archive": name,
                    "offset": manifest_row["bytes"],
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(index_entry).encode() + b"\n")
                manifest_row["records"] += 1
                manifest_row["bytes"] += len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            manifest_row["error"] = str(exc)
    return manifest_row


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a unique hidden temporary file, and move the file to `uri` on success."""
    fs, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=TEXT_BATCH_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and raw bytes, splitting by Content-Length regardless of content."""
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin with a WARC version")
        chunks = [version]
        while chunks[-1].strip():
            chunks.append(stream.readline())
        headers = _parse_headers(b"".join(chunks))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record doesn't state its length")
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, TEXT_BATCH_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record doesn't end where its length says")
        yield headers, b"".join([*chunks, _BLANK_LINE])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _fetch_records(places: list[dict], folder: str) -> Iterator[dict]:
    for name, archive_locations in groupby(
        places, lambda location: location["archive"]
    ):
        fs, path = FileSystem.from_uri(f"{folder}/{quote(name)}")
        with fs.open_input_file(path) as archive:
            for location in archive_locations:
                record = zlib.decompress(
                    archive.read_at(location["length"], location["offset"]), 31
                )
                raw_headers, _, block = record[: -len(_BLANK_LINE)].partition(
                    _BLANK_LINE
                )
                headers = _parse_headers(raw_headers)
                is_http = headers.get("content-type", "").startswith("application/http")
                payload = block.partition(_BLANK_LINE)[2] if is_http else block
                yield location | {"headers": headers, "payload": payload}
