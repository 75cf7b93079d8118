"""Statistical functions that Spark lacks, or whose built-in versions fail on constant input."""

MIN_P_VALUE = 1e-6


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation aggregate of non-null inputs; null if either is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({both_vary}, {pearson}, NULL)"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the upper-tail chi-square p-value, clamped to at least `MIN_P_VALUE`.

    With a = dof / 2 and x = statistic / 2, the lower tail is the sum over n >= 0 of
    exp(-x) * x^(a + n) / Gamma(a + n + 1). The first term is computed in log space and the rest
    by recurrence, to avoid overflow with many degrees of freedom.
    """
    a, x = f"({dof} / 2D)", f"({statistic} / 2D)"
    log_first_term = (
        f"aggregate(sequence({dof}, 1, -2), "
        f"{a} * ln({x}) - {x} - IF({dof} % 2 = 1, ln(pi()) / 2, 0D), "
        "(total, k) -> total - ln(k / 2D))"
    )
    # This far above the mean, the tail probability is well below MIN_P_VALUE.
    tail_cutoff = f"(10 * sqrt({a}) + 30)"
    lower_tail = (
        f"aggregate(sequence(1, CAST(3 * {tail_cutoff} AS INT)), "
        f"named_struct('term', exp({log_first_term}), 'total', 0D), "
        f"(s, n) -> named_struct('term', s.term * {x} / ({a} + n), 'total', s.total + s.term), "
        "s -> s.total)"
    )
    return (
        f"CASE WHEN {statistic} IS NULL OR {dof} < 1 THEN NULL "
        f"WHEN {x} <= 0 THEN 1D "
        f"WHEN {x} > {a} + {tail_cutoff} THEN {MIN_P_VALUE}D "
        f"ELSE greatest(1 - {lower_tail}, {MIN_P_VALUE}D) END"
    )
