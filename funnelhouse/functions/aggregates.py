"""Ordered first-value and last-value aggregates."""

from funnelhouse.functions.logic import value_if


def last_non_null(value: str, *order_by: str) -> str:
    """Return the last non-null value by `order_by` (nulls first), taking the maximum on ties."""
    sort_key = f"struct({', '.join(order_by)}, {value} AS _value)"
    return f"max({value_if(f'{value} IS NOT NULL', sort_key)})._value"


def first_value_by(value: str, order_by: str) -> str:
    """Return the minimum non-null value among the rows with the lowest non-null `order_by`."""
    sort_key = f"struct({order_by}, {value} IS NULL, {value})"
    return f"min_by({value}, {value_if(f'{order_by} IS NOT NULL', sort_key)})"
