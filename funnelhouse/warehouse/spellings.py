"""Custom event aliases and types, stored in a small table that extends the built-in mapping."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.relational import literal_table
from funnelhouse.warehouse.vocabulary import (
    TYPE_BY_SPELLING,
    UNMAPPED,
    EventType,
    Spellings,
)

ALIAS_TABLE = "event_aliases"

# Each row maps an alias to an event type. A row with a category and sort order also defines it.
ALIAS_SCHEMA = {
    "alias": "string",
    "event_name_canonical": "string",
    "feature_category": "string",
    "sort_order": "int",
}

# The mapping is embedded in every query plan that cleans events, so its size is capped.
MAX_ALIASES = 10_000


def with_aliases(spellings: Spellings, aliases: DataFrame) -> Spellings:
    """Return `spellings` extended with aliases, each mapping to exactly one existing or new type.

    New types are never core or login events, since those have dedicated fact table columns.
    """
    rows = aliases.selectExpr(*ALIAS_SCHEMA).take(MAX_ALIASES + 1)
    if len(rows) > MAX_ALIASES:
        raise ValueError(f"there are more than {MAX_ALIASES} aliases")
    types = {event_type.name: event_type for event_type in spellings.values()}
    for _, name, category, sort_order in rows:
        if name not in (None, UNMAPPED.name) and None not in (category, sort_order):
            event_type = types.setdefault(
                name, EventType(name, category, False, sort_order)
            )
            if (event_type.category, event_type.sort_order) != (category, sort_order):
                raise ValueError(f"the event type {name} is defined in two ways")
    extended = dict(spellings)
    for alias, name, _, _ in rows:
        if not alias or name not in types:
            raise ValueError(f"the alias {alias!r} names no known event type")
        if extended.setdefault(alias, types[name]).name != name:
            raise ValueError(
                f"the alias {alias!r} names both {extended[alias].name} and {name}"
            )
    return extended


def alias_table(spark: SparkSession, spellings: Spellings) -> DataFrame:
    """Build the table of custom aliases from which `with_aliases` can restore `spellings`."""
    rows = [
        (alias, event_type.name, event_type.category, event_type.sort_order)
        for alias, event_type in spellings.items()
        if alias not in TYPE_BY_SPELLING
    ]
    return literal_table(spark, ALIAS_SCHEMA, rows)
