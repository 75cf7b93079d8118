"""Logistic regression on a small number of features, fitted to the full dataset in Spark."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from funnelhouse.functions.logic import column, literals, is_in
from funnelhouse.operators.relational import derive, literal_table, summarise
from funnelhouse.session import checkpoint

INTERCEPT = "intercept"

_MAX_NEWTON_ITERATIONS = 200

# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12

_ODDS_SCHEMA = {
    "term": "string",
    "odds_ratio": "double",
    "trials_with_term": "bigint",
    "trials": "bigint",
    "hits": "bigint",
}


class Strata(NamedTuple):
    """A string column to stratify by, and the values to fit a separate model for."""

    name: str
    values: Sequence[str]


def odds_ratios(
    df: DataFrame,
    hits: str,
    factors: Mapping[str, str],
    trials: str = "1",
    strata: Strata | None = None,
) -> DataFrame:
    """Fit a logistic regression and return odds ratios for the numeric factors and intercept.

    Each row represents `hits` successes out of `trials`. The fit minimises the total log loss plus
    an L2 penalty (half the sum of all squared coefficients), so the solution is unique even for
    empty input. Rows with identical factors are pre-aggregated. Each Newton iteration then runs
    one aggregation and collects only the loss, gradient and Hessian to the driver.
    """
    if strata is None:
        pooled = Strata("_all", [""])
        return odds_ratios(derive(df, _all="''"), hits, factors, trials, pooled).drop(
            pooled.name
        )

    terms = {**factors, INTERCEPT: "1"}
    features = [f"x{i}" for i in range(len(terms))]
    design_matrix = df.filter(is_in(column(strata.name), strata.values)).selectExpr(
        f"array_position(array({literals(strata.values)}), {column(strata.name)}) - 1 AS model",
        *(
            f"double({sql}) AS {x}"
            for x, sql in zip(features, terms.values(), strict=True)
        ),
        f"{trials} AS trials",
        f"{hits} AS hits",
    )
    sums = {"trials": "sum(trials)", "hits": "sum(hits)"}
    grouped = checkpoint(summarise(design_matrix, ["model", *features], **sums))
    support = {x: f"sum(IF({x} <> 0, trials, 0))" for x in features}
    counts = {
        row[0]: row[1:]
        for row in summarise(grouped, ["model"], **support, **sums).collect()
    }

    rows = []
    for model, coefficients in enumerate(
        _penalised_fit(grouped, features, len(strata.values))
    ):
        *trials_with_term, total_trials, total_hits = counts.get(
            model, [0] * (len(terms) + 2)
        )
        rows += [
            (
                strata.values[model],
                term,
                math.exp(coefficient),
                n,
                total_trials,
                total_hits,
            )
            for term, coefficient, n in zip(
                terms, coefficients, trials_with_term, strict=True
            )
        ]
    return literal_table(df.sparkSession, {strata.name: "string", **_ODDS_SCHEMA}, rows)


def _penalised_fit(
    df: DataFrame, features: Sequence[str], num_models: int
) -> np.ndarray:
    """Fit all models at once with Newton's method, halving any step that increases the loss."""
    best_coefs, steps = np.zeros((2, num_models, len(features)))
    best_loss = np.full(num_models, np.inf)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        loss, gradient, hessian = _loss_and_derivatives(
            df, features, best_coefs - steps
        )
        improved = loss <= best_loss * (1 + _ROUNDING_TOLERANCE)
        best_coefs[improved], best_loss[improved] = (best_coefs - steps)[
            improved
        ], loss[improved]
        newton_steps = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        steps = np.where(improved[:, None], newton_steps, steps / 2)
        if np.abs(steps).max() < _CONVERGENCE_TOLERANCE:
            return best_coefs - steps
    raise ArithmeticError(
        f"the fit hasn't converged after {_MAX_NEWTON_ITERATIONS} steps"
    )


def _loss_and_derivatives(
    df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the penalised loss, gradient and Hessian of each model.

    Terms are summed as decimals, so the result is independent of partitioning.
    """
    log_odds = " + ".join(
        f"array({literals(c)})[model] * {x}"
        for x, c in zip(features, coefficients.T.tolist())
    )
    log_losses = derive(
        derive(df, z=log_odds),
        at_hit="greatest(-z, 0) + log1p(exp(-abs(z)))",
        at_miss="greatest(z, 0) + log1p(exp(-abs(z)))",
    )
    scored = derive(
        log_losses,
        error="(trials - hits) * exp(-at_hit) - hits * exp(-at_miss)",
        weight="trials * exp(-at_hit - at_miss)",
    )
    row_idx, col_idx = np.triu_indices(len(features))
    terms = [
        "hits * at_hit + (trials - hits) * at_miss",
        *(f"error * {x}" for x in features),
        *(f"weight * {features[i]} * {features[j]}" for i, j in zip(row_idx, col_idx)),
    ]
    sum_exprs = {
        f"s{i}": f"sum(CAST({term} AS DECIMAL(38, 18)))" for i, term in enumerate(terms)
    }
    sums = np.zeros((len(coefficients), len(terms)))
    for model, *model_sums in summarise(scored, ["model"], **sum_exprs).collect():
        sums[model] = model_sums
    loss, gradient, upper_triangle = np.split(sums, [1, 1 + len(features)], axis=1)
    hessian = np.zeros((*coefficients.shape, len(features)))
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = upper_triangle
    penalty = (coefficients**2).sum(axis=1) / 2
    return (
        loss[:, 0] + penalty,
        gradient + coefficients,
        hessian + np.eye(len(features)),
    )
