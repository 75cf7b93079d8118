"""Write pages to WARC 1.1 archives with payload deduplication, and read them back."""

from datetime import datetime
from string import ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import literal
from funnelhouse.llm.gzip_members import normalise_archives, read_index, read_records
from funnelhouse.operators.joins import broadcast_if_small, lookup
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.session import checkpoint, scratch_folder

# Fallback timestamp (UTC) for pages with an unknown capture time.
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD = "coalesce(html, '')"


class DamagedArchive(RuntimeError):
    """Raised when a newly written archive cannot be read in full."""


def write_page_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime = DEFAULT_CAPTURE_TIME,
) -> DataFrame:
    """Write pages to a new folder of seekable, indexed archives, and return its manifest."""
    spark = pages.sparkSession
    staging_folder = scratch_folder(spark, "warc-streams")
    write_warc_streams(pages, staging_folder, min_revisit_bytes, capture_time)
    manifest = normalise_archives(spark, staging_folder, folder)
    if error_row := manifest.filter("error IS NOT NULL").first():
        raise DamagedArchive(f"{error_row.source}: {error_row.error}")
    return manifest


def write_warc_streams(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime = DEFAULT_CAPTURE_TIME,
) -> None:
    """Write a WARC record for each row's `page_id`, `url` and `html`, one gzip stream per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    ID becomes a response record and the others become revisit records. Null IDs sort lowest, and
    duplicate rows produce duplicate records. Null HTML becomes an empty payload, and a null URL
    becomes `about:blank`. Payloads are never truncated, extra columns are ignored regardless of
    name, and empty input produces no records.
    """
    key_expr = f"struct(page_id, sha1({_PAYLOAD}) AS digest) AS key"
    dedup_candidates = pages.filter(
        f"octet_length({_PAYLOAD}) >= {min_revisit_bytes:d}"
    )
    keys = checkpoint(dedup_candidates.selectExpr(key_expr)).select("key", "key.*")
    originals = summarise(keys, ["digest"], original="max(page_id)")
    revisits = lookup(keys, originals, ["digest"], row_id="page_id")
    revisits = (
        revisits.filter("NOT page_id <=> original").select("key", "original").distinct()
    )

    keyed_pages = pages.selectExpr(key_expr, "url", f"{_PAYLOAD} AS payload")
    pages_with_originals = keyed_pages.join(
        broadcast_if_small(checkpoint(revisits)), "key", "left"
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "octet_length(payload)",
        },
    )
    blocks = derive(
        pages_with_originals,
        block=f"concat({http_header}, IF(original IS NULL, payload, ''))",
    )
    records = blocks.selectExpr(f"concat({_warc_header(capture_time)}, block)")
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def read_page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read metadata for archived pages, computing sizes and digests from the stored payloads.

    Returns one row per record: `page_id`, `payload_bytes`, `payload_digest` (base32 SHA-1),
    `record_type`, `refers_to` (the original page), `url`, and the payload's `archive` and `offset`.
    Revisits take their payload fields and `refers_to` from the referenced response; these are null
    if that response is missing from the folder.
    """
    records = read_records(read_index(spark, folder), folder).selectExpr(
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
        "struct(archive, offset, length(payload) AS bytes, sha1(payload) AS digest) AS stored",
    )
    records = checkpoint(records.filter("record_type IN ('response', 'revisit')"))
    responses = summarise(
        records.filter("record_type = 'response'"),
        ["response_id"],
        payload="min(stored)",
        original="max(page_id)",
    )
    return lookup(records, responses, ["response_id"], row_id="page_id").selectExpr(
        "page_id",
        "CAST(payload.bytes AS BIGINT) AS payload_bytes",
        f"{_hex_to_base32('payload.digest')} AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original, NULL) AS refers_to",
        "url",
        "payload.archive",
        "payload.offset",
    )


def _warc_header(capture_time: datetime) -> str:
    date = literal(capture_time.isoformat(timespec="seconds") + "Z")
    url = "coalesce(nullif(url, ''), 'about:blank')"
    for whitespace in " \t\r\n":
        url = f"replace({url}, char({ord(whitespace)}), '%{ord(whitespace):02X}')"

    def build_record_id(page_id: str) -> str:
        """Build a name-based UUID so that retries write the same ID and revisits can derive it."""
        name_hash = f"md5(concat_ws(' ', {date}, {page_id}, key.digest))"
        uuid_regex_args = (
            "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
        )
        return f"regexp_replace({name_hash}, {uuid_regex_args})"

    return _format_header(
        "WARC/1.1",
        {
            "WARC-Type": "IF(original IS NULL, 'response', 'revisit')",
            "WARC-Record-ID": build_record_id("key.page_id"),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Page-ID": "key.page_id",
            "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('key.digest')})",
            "WARC-Profile": f"IF(original IS NULL, NULL, '{_REVISIT_PROFILE}')",
            "WARC-Refers-To": f"IF(original IS NULL, NULL, {build_record_id('original')})",
            "Content-Type": "'application/http;msgtype=response'",
            "Content-Length": "octet_length(block)",
        },
    )


def _format_header(start_line: str, fields: dict[str, str]) -> str:
    """Return a SQL expression for a header and its trailing blank line, omitting null fields."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"concat_ws('\r\n', '{start_line}', {lines}, '', '')"


def _hex_to_base32(digest: str) -> str:
    """Convert a 40-digit hex digest to base32. Every 10 hex digits map to exactly 8 in base32."""
    chunks = (
        f"lpad(conv(substr({digest}, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    spark_alphabet = (digits + ascii_uppercase)[:32]
    standard_alphabet = ascii_uppercase + "234567"
    return f"translate(concat({', '.join(chunks)}), '{spark_alphabet}', '{standard_alphabet}')"
