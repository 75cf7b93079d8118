"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quoting. Loads that must quarantine such lines need
strict RFC 4180 validation, implemented here as one regular expression per feed.
"""

from collections.abc import Iterable

from funnelhouse.functions.logic import literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"

# Formats the feeds use for non-string types: timestamps, single-digit flags and amounts.
FIELD_FORMATS = {
    "timestamp_ntz": rf"{_VALID_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}",
    "int": r"\d",
    "decimal(18,4)": r"-?\d{1,14}(?:\.\d{1,4})?",
}


def matches(text: str, pattern: str) -> str:
    """Check whether the regular expression matches the entire string."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_header(line: str, column_names: Iterable[str]) -> str:
    """Check whether the line lists exactly these plain column names, each optionally quoted."""
    return matches(line, ",".join(f'(?:{name}|"{name}")' for name in column_names))


def is_valid_record(line: str, data_types: Iterable[str]) -> str:
    """Check for valid quoting and one field per type, each empty or in that type's format."""

    def field_pattern(data_type: str) -> str:
        pattern = FIELD_FORMATS.get(data_type)
        return _FIELD if pattern is None else f'(?:{pattern}|"(?:{pattern})?")?'

    return matches(line, ",".join(map(field_pattern, data_types)))


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields, or return null if quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1) """
        f"WHEN {matches(line, _RECORD)} THEN transform({raw_fields}, f -> {unquoted}) END"
    )


def cast_field(field: str, data_type: str) -> str:
    """Cast an unquoted field to the given type. Empty fields become null."""
    return f"try_cast(nullif({field}, '') AS {data_type})"


def is_invalid_field(field: str, data_type: str) -> str:
    """Check whether an unquoted field is non-empty and does not match its type's format."""
    return f"({field} <> '' AND NOT {matches(field, FIELD_FORMATS[data_type])})"
