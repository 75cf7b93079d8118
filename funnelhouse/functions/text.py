"""Text normalisation. Only spaces are trimmed; tabs and other whitespace are preserved."""


def tidy(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def tidy_lower(text: str) -> str:
    """Apply `tidy` and convert to lowercase, the canonical form for statuses and roles."""
    return f"lower({tidy(text)})"


def tidy_upper(text: str) -> str:
    """Apply `tidy` and convert to uppercase, the canonical form for country and currency codes."""
    return f"upper({tidy(text)})"


def is_missing(text: str) -> str:
    """Check whether the text is null or empty. A string of only spaces is not missing."""
    return f"({text} IS NULL OR {text} = '')"
