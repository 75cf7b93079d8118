"""Ratios and exact rounding. Division by zero always returns null."""


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio."""
    return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Return the unrounded percentage."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def rounded_int_quotient(dividend: str, divisor: str) -> str:
    """Divide an integer by a positive integer, rounding half away from zero.

    Uses only integer arithmetic, so floating-point error cannot affect how ties are rounded.
    """
    rounding_offset = f"IF(({dividend}) < 0, -({divisor}), {divisor})"
    return f"((2L * ({dividend}) + {rounding_offset}) DIV nullif(2L * ({divisor}), 0))"


def rounded_quotient(dividend: str, divisor: str, places: int = 1) -> str:
    """Divide like `rounded_int_quotient`, but return a decimal rounded to `places` places."""
    scaled = rounded_int_quotient(f"{10**places}L * ({dividend})", divisor)
    return f"CAST({scaled} * 1E-{places}BD AS DECIMAL(18, {places}))"


def rounded_percent(numerator: str, denominator: str, places: int = 1) -> str:
    """Return one count as a percentage of another, rounded half away from zero."""
    return rounded_quotient(f"100L * ({numerator})", denominator, places)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite floating-point values with null."""
    return f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, NULL)"
