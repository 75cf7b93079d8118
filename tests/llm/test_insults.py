"""Tests for learning the abuse rule's insult lexicon. All texts and insults are synthetic."""

import random

import pytest

from funnelhouse.llm import insults, quality
from funnelhouse.llm.insults import INSULTS, build_insult_lexicon
from funnelhouse.llm.queries import IS_HELD_OUT
from funnelhouse.session import checkpoint
from funnelhouse.sources.tables import open_tables
from tests.llm.corpus import documents, edge_case_rows, random_text

CLEAN = [
    (n, f"{random_text(n, 30)} ordinary {random_text(-n - 500, 30)}") for n in range(60)
]
ABUSIVE = [
    (n, f"{random_text(n, 30)} Grömp! {random_text(n + 50, 30)} ordinary")
    for n in range(100, 106)
]
NEAR_COPIES = [
    (n, f"{random_text(200, 30)} bystander {random_text(201, 30)} {n}")
    for n in range(200, 220)
]


def labels(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    return df.selectExpr("*", "'extra' AS text", "1 AS is_toxic")


def learn_insults(spark, toxic_texts, clean_texts):
    rows = list(enumerate([*toxic_texts, *clean_texts]))
    labels_df = labels(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    return set(build_insult_lexicon(documents(spark, rows), labels_df)) - set(INSULTS)


def extract_texts(rows):
    return [text for _, text in rows]


def generate_edited_copies(text, n_copies, n_edits):
    rng, words = random.Random(0), text.split()
    for copy_id in range(n_copies):
        edit_positions = rng.sample(range(len(words)), n_edits)
        yield " ".join(
            f"e{copy_id}x{n}" if n in edit_positions else word
            for n, word in enumerate(words)
        )


def test_learns_only_words_shared_by_many_distinct_toxic_texts(spark):
    docs_df = documents(spark, CLEAN + ABUSIVE + NEAR_COPIES + edge_case_rows())
    rows = [(n, 0) for n, _ in CLEAN + edge_case_rows()] + [
        (n, 1) for n, _ in ABUSIVE + NEAR_COPIES
    ]
    labels_df = labels(
        spark, [*rows, *rows, (100, 0), (1, None), (None, 1), (9_999, 1)]
    )
    assert build_insult_lexicon(docs_df, labels_df) == sorted([*INSULTS, "grömp"])
    assert build_insult_lexicon(docs_df, labels_df, sample_size=3) == list(INSULTS)


@pytest.mark.parametrize(("copies", "edits"), [(10, 1), (10, 12), (300, 3)])
def test_toxic_near_duplicates_do_not_change_lexicon(spark, copies, edits):
    toxic_texts = [
        *extract_texts(ABUSIVE),
        *generate_edited_copies(ABUSIVE[0][1], copies, edits),
    ]
    assert learn_insults(spark, toxic_texts, extract_texts(CLEAN)) == {"grömp"}


def test_clean_near_duplicates_quoting_an_insult_count_once(spark):
    quoting_texts = generate_edited_copies(
        f"{random_text(300, 30)} grömp {random_text(301, 30)}", 10, 1
    )
    assert learn_insults(
        spark, extract_texts(ABUSIVE), [*extract_texts(CLEAN), *quoting_texts]
    ) == {"grömp"}


def test_distinct_texts_with_shared_boilerplate_count_separately(spark):
    pages = [
        f"{random_text(300, 200)} {random_text(n, 3)} grömp {random_text(n + 50, 3)}"
        for n in range(100, 106)
    ]
    assert learn_insults(
        spark, [*pages, *generate_edited_copies(pages[0], 10, 1)], extract_texts(CLEAN)
    ) == {"grömp"}


@pytest.mark.parametrize("n_toxic", [58, 62, 300])
def test_learns_only_insults_regardless_of_class_balance(spark, n_toxic):
    toxic_texts = [
        f"{random_text(1_000 + n, 30)} grömp {random_text(2_000 + n, 30)}"
        for n in range(n_toxic)
    ]
    assert learn_insults(
        spark, [f"{text} ordinary" for text in toxic_texts], extract_texts(CLEAN)
    ) == {"grömp"}


def test_word_extraction_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(insults, "checkpoint", explain_and_checkpoint)
    toxic_texts = [*extract_texts(ABUSIVE), ""]
    clean_texts = [*extract_texts(CLEAN), " "]
    assert learn_insults(spark, toxic_texts, clean_texts) == {"grömp"}
    plans = capsys.readouterr().out
    assert plans.count("ArrowEvalPython") == plans.count("Generate inline") > 0


def test_logs_when_no_insults_are_learned(spark, caplog):
    assert learn_insults(spark, extract_texts(ABUSIVE), []) == set()
    assert "only English insults count" in caplog.text


@pytest.mark.parametrize("rows", [None, [], [(1_001, 0)], [(n, 1) for n, _ in ABUSIVE]])
def test_returns_default_lexicon_when_either_class_is_missing(spark, rows):
    docs_df = documents(spark, CLEAN + ABUSIVE + edge_case_rows())
    assert build_insult_lexicon(
        docs_df, None if rows is None else labels(spark, rows)
    ) == list(INSULTS)


def test_lexicon_flags_held_out_toxic_texts_but_not_clean_texts(spark, sample):
    tables = open_tables(spark, sample("0.1"))
    docs_df = tables["documents"]
    labels_df = tables["labels"]
    lexicon = build_insult_lexicon(docs_df, labels_df.filter(f"NOT {IS_HELD_OUT}"))
    metrics_df = quality.compute_quality_metrics(
        docs_df.filter(IS_HELD_OUT), lexicon
    ).join(labels_df, "doc_id")
    is_abusive = quality.RULES["abusive"]
    assert (
        metrics_df.filter("toxic = 1").selectExpr(f"avg(int({is_abusive}))").first()[0]
        > 0.85
    )
    assert metrics_df.filter(f"toxic = 0 AND quality = 1 AND {is_abusive}").count() == 0
