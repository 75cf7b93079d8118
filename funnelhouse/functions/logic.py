"""SQL literals, flags and conditional expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

Value = str | int | float | Decimal | date | datetime | None


def literal(value: Value) -> str:
    """Format a Python value as a Spark SQL literal. Datetimes become TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped dollar sign could trigger Spark's ${variable} substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"CAST('{value}' AS DOUBLE)"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def column(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def value_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null so that aggregates skip the row."""
    return f"IF({condition}, {value}, NULL)"


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Check whether the value is one of the choices."""
    in_list = literals(choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_not_null(values: Iterable[str]) -> str:
    """Check whether all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def fill_null(value: str, default: Value) -> str:
    """Replace null with a constant default."""
    return f"coalesce({value}, {literal(default)})"


def case_when(conditions: Mapping[Value, str], otherwise: Value = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def translate(value: str, mapping: Mapping[Value, Value]) -> str:
    """Look up the value in a small constant mapping, returning null if there is no match."""
    entries = ", ".join(literals(entry) for entry in mapping.items())
    return f"try_element_at(map({entries}), {value})" if mapping else "NULL"
