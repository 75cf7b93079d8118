"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, column
from funnelhouse.operators.relational import derive


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key. Both snapshots must have unique, non-null keys.

    `change_type` is 'insert', 'update' or 'delete'. The `old` and `new` structs hold each side's
    non-key columns, and are null where the key is missing from that side. Comparison is null-safe.
    """
    value_columns = ", ".join(column(name) for name in new.columns if name not in keys)
    before = old.selectExpr(*map(column, keys), f"struct({value_columns}) AS old")
    after = new.selectExpr(*map(column, keys), f"struct({value_columns}) AS new")
    changed = before.join(after, list(keys), "full").filter("NOT (old <=> new)")
    change_type = case_when(
        {"insert": "old IS NULL", "delete": "new IS NULL"}, otherwise="update"
    )
    return derive(changed, change_type=change_type)
