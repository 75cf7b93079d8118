"""A scorecard model: weight of evidence (WoE) encoding, calibrated by logistic regression.

Each feature value gets a WoE, which measures how much it shifts the log odds of the outcome.
Features in the same group (theme) are correlated, so a plain sum would overcount them, and a
regression fits a coefficient for each theme's sum. All sums are exact, so the scores are identical
regardless of partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.logistic import INTERCEPT, odds_ratios
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.operators.reshape import melt
from funnelhouse.session import checkpoint
from funnelhouse.sources.store import Store

# Smoothing pseudo-count: shrinks each value towards the overall rate, so rare ones get low weight.
PRIOR_ROWS = 100


def weights_of_evidence(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Compute the smoothed WoE `weight` for each feature (`trait`) and `value` in `train_df`."""
    row_count, positives = train_df.selectExpr(
        "count(*)", f"coalesce(sum({label}), 0)"
    ).first()
    base_rate = literal((positives + 1) / (row_count + 2))
    examples = train_df.selectExpr(f"{label} AS hit", *features)
    unpivoted = melt(
        examples, "trait", "value", {feature: feature for feature in features}
    )
    smoothed_rate = (
        f"(sum(hit) + {PRIOR_ROWS} * {base_rate}) / (count(*) + {PRIOR_ROWS})"
    )
    return summarise(unpivoted, ["trait", "value"], rate=smoothed_rate).selectExpr(
        "trait",
        "value",
        f"ln(rate / (1 - rate)) - ln({base_rate} / (1 - {base_rate})) AS weight",
    )


def predict_probability(
    df: DataFrame,
    label: str,
    is_training: str,
    themes: Mapping[str, Sequence[str]],
    name: str,
) -> DataFrame:
    """Add the predicted probability that a binary label is 1, fitted on the training rows only.

    `themes` maps each feature group to categorical feature expressions of any cardinality.
    Null is a separate category, and categories unseen in training get a weight of zero.
    """
    groups = {
        f"_{theme}": {f"_{theme}{index}": expr for index, expr in enumerate(features)}
        for theme, features in themes.items()
    }
    category_exprs = {
        key: f"coalesce(concat('=', string({expr})), '')"
        for features in groups.values()
        for key, expr in features.items()
    }
    features_df = checkpoint(derive(df, **category_exprs))
    fitted_weights = weights_of_evidence(
        features_df.filter(is_training), label, list(category_exprs)
    )
    # Write the weights to files so each lookup has an accurate size for its broadcast decision.
    weights = Store.scratch(df.sparkSession, "scorecard").replace(
        "weights", fitted_weights
    )

    encoded = features_df
    for key in category_exprs:
        woe = weights.filter(f"trait = '{key}'").selectExpr(
            f"value AS {key}", "weight AS _weight"
        )
        joined = lookup(encoded, woe, [key], sized_by=features_df)
        encoded = derive(joined, **{key: "coalesce(_weight, 0)"}).drop("_weight")
    scored = derive(
        encoded, **{theme: " + ".join(features) for theme, features in groups.items()}
    )
    scored = checkpoint(scored.drop(*category_exprs))

    fitted = odds_ratios(
        scored.filter(is_training), label, {theme: theme for theme in groups}
    )
    log_odds = " + ".join(
        f"{literal(math.log(row.odds_ratio))} * {1 if row.term == INTERCEPT else row.term}"
        for row in fitted.collect()
    )
    return derive(scored, **{name: f"1 / (1 + exp(-({log_odds})))"}).drop(*groups)
