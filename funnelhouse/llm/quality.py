"""Document quality rules, with results stored as a failure bitmask in a metrics table.

Metrics are computed once per text and each failed rule sets one bit. A policy is a mask over those
bits, so changing the policy or running a rule ablation reads only the stored metrics, not the texts.
"""

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import literal
from funnelhouse.llm.arrays import interval_mask, factorize_pairs
from funnelhouse.llm.insults import INSULTS, normalise_vocabulary
from funnelhouse.llm.tasks import make_text_udf
from funnelhouse.llm.words import TokenizedTexts, split_words
from funnelhouse.operators.relational import derive, summarise

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "▪"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_insults",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition per rule. A rule's index is its bit in stored metrics, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teaser_lines": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_insults > 1 AND 1000 * n_insults > 5 * n_words",
}

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {1: ("too_short", "repeated_phrases")}
POLICIES[2] = (
    *POLICIES[1],
    "odd_word_length",
    "many_symbols",
    "few_letters",
    "repeated_lines",
    "bullet_list",
    "teaser_lines",
)
POLICIES[3] = (*POLICIES[2], "abusive")
BASE_POLICY, CURRENT_POLICY = 1, 3


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def passes_policy(policy: int) -> str:
    """Return a SQL predicate on `failure_bits` that is true if a document passes the policy version."""
    return f"(failure_bits & {rule_mask(POLICIES[policy])}) = 0"


def compute_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS` and `failure_bits` for every row, including duplicates.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    `n_dup_lines` counts lines equal to an earlier one, and `n_repeat_words` counts the words in
    trigrams that occur more than once in the text. Null or empty texts get zero for every metric
    and fail `too_short`; long texts are not truncated. Other columns are ignored regardless of
    name, and empty input returns no rows. Does not shuffle.
    """
    return _with_failure_bits(docs, "doc_id", insults)


def write_quality_metrics(
    docs: DataFrame, path: str, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Write the quality metrics to a new Parquet directory and read them back."""
    compute_quality_metrics(docs, insults).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(metrics: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and `policy_version` to the quality metrics."""
    return derive(metrics, kept=passes_policy(policy), policy_version=str(policy))


def filter_by_policy(
    docs: DataFrame, policy: int = CURRENT_POLICY, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Other columns may have any name."""
    metrics = _with_failure_bits(docs, "struct(*) AS document", insults)
    return apply_policy(metrics, policy).filter("kept").select("document.*")


def compute_rule_ablations(metrics: DataFrame) -> DataFrame:
    """Compute the effect of toggling each rule individually in each policy version.

    `failing_docs` counts documents that fail the rule. `decided_docs` and `decided_words` cover
    those that fail no other rule in the policy: they would be kept if an `enforced` rule were
    disabled, or dropped if an unenforced rule were enabled. Empty input returns no rows.
    """
    failure_counts = summarise(
        metrics, ["failure_bits"], docs="count(*)", words="sum(n_words)"
    )
    ablation_structs = ", ".join(
        f"struct({version} AS policy_version, {literal(rule)} AS rule,"
        f" {rule_mask(rules)}L AS mask, {rule_mask([rule])}L AS bit)"
        for version, rules in POLICIES.items()
        for rule in RULES
    )
    ablations = failure_counts.selectExpr("*", f"inline(array({ablation_structs}))")
    is_only_failure = "(failure_bits & (mask | bit)) = bit"
    return summarise(
        derive(ablations, enforced="(mask & bit) != 0"),
        ["policy_version", "rule", "enforced"],
        kept_docs="sum(IF((failure_bits & mask) = 0, docs, 0))",
        failing_docs="sum(IF((failure_bits & bit) != 0, docs, 0))",
        decided_docs=f"sum(IF({is_only_failure}, docs, 0))",
        decided_words=f"sum(IF({is_only_failure}, words, 0))",
    )


def _with_failure_bits(
    docs: DataFrame, passthrough_expr: str, insults: Sequence[str]
) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics_udf = make_text_udf(
        docs.sparkSession, partial(_compute_text_metrics, insults=insults), schema
    )
    bits_expr = " | ".join(
        f"IF({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    metrics = docs.select(
        F.expr(passthrough_expr), metrics_udf("text").alias("measures")
    )
    return derive(
        metrics.select(metrics.columns[0], "measures.*"), failure_bits=bits_expr
    )


def _compute_text_metrics(texts: pa.Array, insults: Sequence[str]) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary.view(pa.string())
    word_metrics = {
        "word_chars": pc.subtract(pc.utf8_length(vocabulary), 1),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_insults": pc.is_in(
            normalise_vocabulary(words), pc.ascii_lower(pa.array(insults, pa.string()))
        ),
    }
    metrics = {
        name: words.sums(values.to_numpy(zero_copy_only=False)[words.codes])
        for name, values in word_metrics.items()
    }
    layouts = [
        _compute_layout_metrics(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    metrics |= {name: [layout[name] for layout in layouts] for name in layouts[0]}
    metrics |= {"n_words": words.counts, "n_repeat_words": _count_repeated_words(words)}
    columns = [pa.array(metrics[name], pa.int64()) for name in METRIC_COLUMNS]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _compute_layout_metrics(text: bytes) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(line.lstrip().startswith(BULLETS) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    }


def _count_repeated_words(words: TokenizedTexts, window: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are compared word by word and pruned once their prefix is unique within the text.
    """
    starts = words.window_starts(window)
    group_ids = words.owners[starts]
    for step in range(window):
        group_ids = factorize_pairs(group_ids, words.codes[starts + step])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return words.sums(interval_mask(starts, starts + window, len(words)))
