"""Tests for quality metrics, filtering policies and rule ablations."""

from funnelhouse.llm import quality
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text

CLEAN = random_text(1, 120)

# Synthetic texts that each fail exactly one rule.
FAILING_TEXTS = {
    "too_short": random_text(2, 49),
    "repeated_phrases": f"{random_text(3, 30)} {random_text(4, 59)} {random_text(3, 30)}",
    "odd_word_length": " ".join(word * 4 for word in CLEAN.split()),
    "many_symbols": CLEAN.replace("w1", "#w1"),
    "few_letters": CLEAN.replace("w", ""),
    "repeated_lines": CLEAN + "".join(f"\nmenu\n{n}a\nmenu" for n in range(4)),
    "bullet_list": "\n".join(f"• {random_text(n, 12)}" for n in range(8)),
    "teaser_lines": "\n".join(f"{random_text(n, 12)}..." for n in range(8)),
    "abusive": f"Stupid, {CLEAN} idiot!",
}


def test_metrics_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(FAILING_TEXTS.values()),
        (50, random_text(5, 400, vocabulary=6)),
    ]
    metric_names = list(brute_force.quality_metrics(""))
    metrics_df = quality.compute_quality_metrics(documents(spark, rows)).select(
        "doc_id", *metric_names
    )
    expected = [
        (doc_id, *brute_force.quality_metrics(text).values()) for doc_id, text in rows
    ]
    assert_same_rows(metrics_df.collect(), expected)


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    boundary_texts = [
        random_text(2, 50),
        f"{random_text(3, 30)} {random_text(4, 60)} {random_text(3, 30)}",
        f"{CLEAN} dumb",
    ]
    rows = list(enumerate([*FAILING_TEXTS.values(), CLEAN, *boundary_texts]))
    metrics_df = quality.compute_quality_metrics(documents(spark, rows)).orderBy(
        "doc_id"
    )
    assert list(FAILING_TEXTS) == list(quality.RULES)
    assert [row.failure_bits for row in metrics_df.collect()] == [
        1 << n for n in range(9)
    ] + [0] * 4


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [
        CLEAN,
        FAILING_TEXTS["abusive"],
        FAILING_TEXTS["many_symbols"],
        "#a #b",
        "too short",
    ]
    metrics_df = quality.write_quality_metrics(
        documents(spark, list(enumerate(texts))), str(tmp_path / "l")
    )
    for version, expected_ids in {1: {0, 1, 2}, 2: {0, 1}, 3: {0}}.items():
        assert {
            r.doc_id
            for r in quality.apply_policy(metrics_df, version).collect()
            if r.kept
        } == expected_ids
    ablations = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations[3, "many_symbols"] == (True, 1, 2, 1, 120)
    assert ablations[3, "too_short"] == (True, 1, 2, 1, 2)
    assert ablations[1, "too_short"] == (True, 3, 2, 2, 4)
    assert ablations[2, "abusive"] == (False, 2, 1, 1, 122)


def test_filter_returns_passing_rows_unchanged_and_computes_metrics_once(spark):
    docs_df = documents(
        spark, [(1, CLEAN), (1, CLEAN), (None, CLEAN), (2, None), (3, "")]
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(
        filtered_df.collect(), docs_df.filter("length(text) > 0").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_rule_ablations(
            quality.compute_quality_metrics(documents(spark, []))
        ).collect()
        == []
    )
