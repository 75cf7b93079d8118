"""Queries that run the LLM operators on corpus tables, returning digests in place of large outputs."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm import (
    chat,
    decontamination,
    insults,
    language,
    layouts,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
    urls,
    warc,
)
from funnelhouse.session import scratch_folder
from funnelhouse.sources.tables import Source, open_tables

URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
IS_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 3 <=> 1)"


def packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Return every document piece with its position in a packed 2,048-token sequence."""
    return packing.pack_documents(open_tables(spark, source)["documents"])


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    normalised_text = (
        r"trim(regexp_replace(coalesce(text, ''), '\\s{2,}|[\\t-\\r]', ' '))"
    )
    return substrings.deduplicate_substrings(
        open_tables(spark, source)["documents"]
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        open_tables(spark, source)["documents"]
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and current policies.

    If a `labels` table exists, it is used to extend the lexicon for the `abusive` rule.
    """
    tables = open_tables(spark, source)
    docs = tables["documents"]
    lexicon = insults.build_insult_lexicon(
        docs, tables["labels"] if "labels" in tables else None
    )
    metrics = quality.write_quality_metrics(
        docs, scratch_folder(spark, "quality-ledger"), lexicon
    )
    return quality.apply_policy(metrics).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality.passes_policy(quality.BASE_POLICY)} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matching item ids."""
    tables = open_tables(spark, source)
    return decontamination.find_contamination(
        tables["documents"], tables["benchmark"]
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss text after a format/parse round trip.

    Each JSON `record` must come with a `conv_id`, as assigned by `chat.collect_conversation_parts`.
    """
    formatted = chat.format_conversations(layouts.normalise_conversations(records))
    return chat.compute_digests(chat.parse_conversations(formatted))


def shard_places(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count and stratified by source."""
    doc_metadata = open_tables(spark, source)["documents"].selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(doc_metadata).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = open_tables(spark, source)["documents"]
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "nearest_lang AS lang_pred",
        "score",
        "is_rejected",
    )


def url_verdicts(
    spark: SparkSession, source: Source, links: DataFrame | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed. `links` adds to the host links extracted from pages."""
    pages = open_tables(spark, source)["pages"]
    page_links = urls.extract_host_links(pages)
    return urls.classify_urls(
        pages, page_links if links is None else page_links.unionByName(links), URL_RULES
    )


def archived_pages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write pages as WARC, by default to a new shared directory, and read back their metadata."""
    output_dir = output or scratch_folder(spark, "warc")
    warc.write_page_archives(open_tables(spark, source)["pages"], output_dir)
    return warc.read_page_metadata(spark, output_dir).drop("url", "archive", "offset")
