"""Key checks: uniqueness, referential integrity and overlap between key sets."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import column, literal, value_if, translate
from funnelhouse.operators.joins import densify
from funnelhouse.operators.relational import derive, literal_table, stack, summarise
from funnelhouse.operators.reshape import melt


class Relationship(NamedTuple):
    """A foreign key: each value of the child column should match a key in the parent table."""

    child_table: str
    child_column: str
    parent_table: str


def key_violations(
    df: DataFrame,
    key: str,
    unique_rule: str,
    row_rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the number of violating rows (`row_count`) per `rule_name` and `key_value`.

    `unique_rule` is the rule name reported for duplicate non-null keys. `row_rules` maps rule
    names to conditions that mark a single row as invalid. A null key is reported as ''.
    """
    row_rules = row_rules or {}
    violation_counts = {
        rule: f"count_if({condition})" for rule, condition in row_rules.items()
    }
    keyed = df.selectExpr("*", f"{key} AS _key")
    per_key = summarise(keyed, ["_key"], _rows="count(*)", **violation_counts)
    rules = {unique_rule: value_if("_key IS NOT NULL AND _rows > 1", "_rows")}
    rules |= {rule: column(rule) for rule in row_rules}
    failures = melt(per_key, "rule_name", "row_count", rules).filter("row_count > 0")
    return failures.selectExpr(
        "rule_name", "coalesce(string(_key), '') AS key_value", "row_count"
    )


def key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null key across all tables, with a boolean `in_<name>` per table.

    Filter the result to get intersections and differences of the key sets, or to test equality.
    """
    tagged = stack(
        df.selectExpr(column(key), f"{index} AS _table")
        for index, df in enumerate(tables.values())
    )
    flags = {
        f"in_{name}": f"bool_or(_table = {index})" for index, name in enumerate(tables)
    }
    return summarise(tagged.filter(f"{column(key)} IS NOT NULL"), [key], **flags)


def check_relationships(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    relationships: Sequence[Relationship],
    weight: str | None = None,
) -> DataFrame:
    """Count child rows, null foreign keys and orphaned foreign keys for each relationship.

    `primary_keys` maps each parent table to its unique key column. Each child table is scanned
    once for all its relationships and aggregated to distinct values before the join. If it has
    the `weight` column, its rows are weighted by that column.
    """
    # Rows are repeated per relationship, so use a compact integer ID instead of the three names.
    by_id = dict(enumerate(relationships))
    fk_values = stack(
        _foreign_key_values(
            tables[child],
            {
                i: rel.child_column
                for i, rel in by_id.items()
                if rel.child_table == child
            },
            weight,
        )
        for child in dict.fromkeys(rel.child_table for rel in relationships)
    )
    parent_keys = stack(
        tables[parent].selectExpr(
            f"{literal(parent)} AS parent_table",
            f"string({column(primary_keys[parent])}) AS value",
            "true AS is_known",
        )
        for parent in dict.fromkeys(rel.parent_table for rel in relationships)
    )
    fk_counts = derive(
        summarise(fk_values, ["number", "value"], n="sum(n)"),
        parent_table=translate(
            "number", {i: rel.parent_table for i, rel in by_id.items()}
        ),
    )
    is_orphan = "value IS NOT NULL AND is_known IS NULL"
    stats = summarise(
        fk_counts.join(parent_keys, ["parent_table", "value"], "left"),
        ["number"],
        child_rows="sum(n)",
        null_rows=f"sum({value_if('value IS NULL', 'n')})",
        dangling_rows=f"sum({value_if(is_orphan, 'n')})",
        dangling_keys=f"count_if({is_orphan})",
    )
    schema = {"number": "int", **dict.fromkeys(Relationship._fields, "string")}
    spine = literal_table(
        fk_values.sparkSession, schema, [(i, *rel) for i, rel in by_id.items()]
    )
    return densify(spine, stats, ["number"]).drop("number")


def _foreign_key_values(
    child: DataFrame, columns: Mapping[int, str], weight: str | None
) -> DataFrame:
    string_exprs = {
        rel_id: f"string({column(name)})" for rel_id, name in columns.items()
    }
    return melt(child, "_number", "_value", string_exprs).selectExpr(
        "_number AS number",
        "_value AS value",
        f"{column(weight) if weight in child.columns else 1} AS n",
    )
