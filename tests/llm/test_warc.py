"""Tests for writing, normalising and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelhouse.llm import gzip_members, warc
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    *((n, f"http://a.test/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    (20, "http://a.test/ü b\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (21, None, "one"),
    (21, None, "one"),
    (-3, "", "one"),
    (None, "http://a.test/", "Two Words"),
    (None, "http://a.test/", "long " * 600_000),
]


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return df.selectExpr(
        "*", "1 AS key", "2 AS payload", "3 AS digest", "4 AS original"
    )


def record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: a\r\n b\r\ncontent-length: %d"
        % len(block)
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, least_bytes, any_size
):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        ids = [
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        ]
        is_revisit = len(payload) >= least_bytes and page_id != max(ids, default=None)
        type_and_reference = ("revisit", max(ids)) if is_revisit else ("response", None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    folder = str(tmp_path / "my archives")
    warc.write_page_archives(pages(spark, PAGES), folder, least_bytes)
    assert_same_rows(
        [row[:5] for row in warc.read_page_metadata(spark, folder).collect()], expected
    )


def test_each_index_entry_points_to_a_gzip_member_with_one_valid_record(
    spark, tmp_path
):
    warc.write_page_archives(pages(spark, PAGES), str(tmp_path))
    lines = [
        line
        for index in tmp_path.glob("*.idx")
        for line in index.read_text().splitlines()
    ]
    assert len(lines) == len(PAGES)
    for entry in map(json.loads, lines):
        decompressor = zlib.decompressobj(31)
        compressed = (tmp_path / entry["archive"]).read_bytes()[entry["offset"] :]
        header, _, block = decompressor.decompress(compressed).partition(b"\r\n\r\n")
        assert len(compressed) - len(decompressor.unused_data) == entry["length"]
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and int(fields["Content-Length"]) == len(block) - 4
        )
        assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        if fields["WARC-Type"] == "response":
            digest = hashlib.sha1(block[:-4].partition(b"\r\n\r\n")[2]).digest()
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha1:{base64.b32encode(digest).decode()}"
            )


def test_normalise_preserves_external_archive_bytes_and_reports_corruption(
    spark, tmp_path
):
    blocks = [bytes(range(256)), b"", RECORD_LIKE_PAYLOAD.encode()]
    warc_bytes = b"".join(map(record, blocks))
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "whole é.warc.gz").write_bytes(gzip.compress(warc_bytes))
    # Deliberately corrupt archives: one is truncated and the other is not gzipped.
    (source / "cut.warc.gz").write_bytes(gzip.compress(warc_bytes[:-9]))
    (source / "plain.warc.gz").write_bytes(warc_bytes)

    manifest = gzip_members.normalise_archives(
        spark, str(source), str(target)
    ).collect()
    assert {row.archive: (row.records, row.error is None) for row in manifest} == {
        "whole é.warc.gz": (3, True),
        "cut.warc.gz": (2, False),
        "plain.warc.gz": (0, False),
    }
    assert gzip.decompress((target / "whole é.warc.gz").read_bytes()) == warc_bytes
    index_df = gzip_members.read_index(spark, str(target)).filter(
        "startswith(archive, 'whole')"
    )
    records = (
        gzip_members.read_records(index_df, str(target)).orderBy("offset").collect()
    )
    assert [(row.headers["x-note"], row.payload) for row in records] == [
        ("a b", b) for b in blocks
    ]


def test_manifest_lists_files_of_any_depth_extension_or_size(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    names = [
        "eu/a.warc.gz",
        "us/a.warc.gz",
        "eu%2Fa.warc.gz",
        "B.WARC.GZ",
        "manifest/day=1/c",
    ]
    for name in names:
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(gzip.compress(record(name.encode())))
    (source / "empty.warc.gz").touch()
    (source / "_SUCCESS").touch()

    manifest = gzip_members.normalise_archives(spark, str(source), target).collect()
    assert (
        sorted((row.records, row.error) for row in manifest)
        == [(0, None)] + [(1, None)] * 5
    )
    records = gzip_members.read_records(
        gzip_members.read_index(spark, target), target
    ).collect()
    assert sorted(row.payload.decode() for row in records) == sorted(names)

    (source / "eu" / "a").touch()
    with pytest.raises(ValueError, match="differ only by the ending"):
        gzip_members.normalise_archives(spark, str(source), str(tmp_path / "other"))


@pytest.mark.parametrize(
    ("target", "refusal"),
    [("in", ValueError), ("in/out", ValueError), ("inn", FileExistsError)],
)
def test_normalise_never_overwrites_original_archives(spark, tmp_path, target, refusal):
    # Deliberately truncated: rewriting this file in place would permanently lose its last record.
    original = gzip.compress(record(b"first") + record(b"last")[:-5])
    archive_paths = [tmp_path / folder / "a.warc.gz" for folder in ("in", "inn")]
    for path in archive_paths:
        path.parent.mkdir()
        path.write_bytes(original)
    with pytest.raises(refusal):
        gzip_members.normalise_archives(
            spark, str(tmp_path / "in"), str(tmp_path / target)
        )
    assert all(path.read_bytes() == original for path in archive_paths)


def test_restart_completes_partial_archive_and_output_is_splittable(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    blocks = [b"%d" % n for n in range(2_000)]
    source.mkdir()
    (source / "a.warc.gz").write_bytes(gzip.compress(b"".join(map(record, blocks))))
    target.mkdir()
    for partial_output in ("a.warc.gz", "a.warc.gz.idx", ".draft-1"):
        (target / partial_output).touch()

    archive_size = (
        gzip_members.normalise_archives(spark, str(source), str(target)).first().bytes
    )
    index_df = gzip_members.read_index(spark, str(target))
    records_df = gzip_members.read_records(
        index_df, str(target), task_bytes=archive_size // 16
    )
    records = records_df.select(
        "offset", "payload", F.spark_partition_id().alias("task")
    ).collect()
    assert [row.payload for row in sorted(records)] == blocks
    assert max(Counter(row.task for row in records).values()) < len(blocks) / 8


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_page_archives(pages(spark, []), str(tmp_path))
    assert warc.read_page_metadata(spark, str(tmp_path)).collect() == []
