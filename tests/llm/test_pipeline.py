"""End-to-end tests of the five-stage pipeline, on synthetic documents that exercise every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from funnelhouse.llm import packing
from funnelhouse.llm.tokens import tokenize_pieces
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

CLEAN = random_text(1, 3_000)
SHARED = random_text(2, 60)
QUESTION = random_text(3, 20)
ROWS = [
    (1, CLEAN),
    (2, CLEAN.replace(" ", " | ")),
    (3, CLEAN),
    (4, f"{CLEAN} more"),
    (5, f"{random_text(5, 70)}\n{SHARED}"),
    (6, f"{SHARED}\n{random_text(6, 70)}"),
    (7, f"{random_text(7, 70)} {QUESTION}"),
    (8, SHARED),
]


def run(spark, tmp_path, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_stages_drop_expected_rows_and_rerun_skips_completed_stages(spark, tmp_path):
    stage_outputs = run(spark, tmp_path, ROWS + edge_case_rows())
    assert [
        sorted(row.doc_id or 0 for row in output) for output in stage_outputs[:-1]
    ] == [
        [0, 0, 1, 3, 4, 5, 6, 7, 8, 1_100, 1_100, 1_100],
        [0, 1, 5, 6, 7, 8, 1_100, 1_100],
        [0, 1, 5, 6, 7, 1_100, 1_100],
        [0, 1, 5, 6, 1_100, 1_100],
    ]
    texts = {row.doc_id: row.text for row in stage_outputs[3]}
    assert (texts[1], texts[5], texts[6]) == (CLEAN, ROWS[4][1], random_text(6, 70))
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert {piece.doc_id for piece in stage_outputs[4]} == texts.keys()

    output_paths = sorted((tmp_path / "out").rglob("*"))
    rerun_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        rerun_df.count() == len(stage_outputs[4])
        and sorted((tmp_path / "out").rglob("*")) == output_paths
    )


def test_last_stage_stores_every_token_in_its_sequence(spark, tmp_path, any_size):
    docs_df = documents(spark, ROWS + edge_case_rows())
    _, last_stage = corpus_pipeline.STAGES[-1]
    rows = last_stage(spark, docs_df, str(tmp_path)).collect()
    stored_sequences = [
        (row.sequence_id, row.token_ids) for row in rows if row.offset == 0
    ]
    assert all(row.token_ids is None for row in rows if row.offset)
    assert_same_rows(
        [row[:-1] for row in rows], packing.pack_documents(docs_df).collect()
    )

    sequences = dict(stored_sequences)
    pieces = [
        (*r[:4], sequences[r.sequence_id][4 * r.offset :][: 4 * r.length]) for r in rows
    ]
    assert Counter(pieces) == Counter(
        tokenize_pieces(docs_df, packing.SEQUENCE_TOKENS).collect()
    )
    assert sum(len(ids) for _, ids in stored_sequences) == 4 * sum(
        row.length for row in rows
    )


def test_recomputed_stage_invalidates_downstream_stages(spark, tmp_path, monkeypatch):
    def make_filter_stage(condition):
        return lambda spark, docs, folder: docs.filter(condition)

    def run_and_count(first_stage_name, condition):
        stages = [
            (first_stage_name, make_filter_stage(condition)),
            ("last", make_filter_stage("true")),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        run_and_count("lenient", "doc_id <= 5"),
        run_and_count("strict", "doc_id <= 2"),
    ) == (5, 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_fully_filtered_input_produces_empty_stages(spark, tmp_path, rows):
    assert run(spark, tmp_path, rows) == [[]] * 5
