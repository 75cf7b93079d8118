"""Normalise chat and instruction records from various JSON layouts into canonical turns.

A record's nested field paths are hashed into a schema fingerprint, which selects a layout.
Layouts are declarative: they list the paths of the turns and are compiled into Spark expressions.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal, literals, value_if, translate
from funnelhouse.llm.tasks import make_text_udf
from funnelhouse.operators.relational import derive, summarise

Paths = frozenset[str]


@dataclass(frozen=True)
class Turn:
    """A single turn read from `path`. Text at each `more` path is appended after a blank line."""

    role: str
    path: str
    more: tuple[str, ...] = ()
    is_optional: bool = False

    def shapes(self) -> list[Paths]:
        """Return every set of field paths that matches this turn."""
        path_sets = [extra | {self.path} for extra in _subsets(self.more)]
        return [*path_sets, frozenset()] if self.is_optional else path_sets

    def turns(self, record: str) -> str:
        """Build a SQL expression that extracts this turn as an array."""
        parts = ", ".join(
            f"nullif({_extract_text(record, p)}, '')" for p in (self.path, *self.more)
        )
        turn = f"array(struct({literal(self.role)} AS role, concat_ws('\\n\\n', {parts}) AS text))"
        return f"filter({turn}, turn -> turn.text != '')" if self.is_optional else turn


@dataclass(frozen=True)
class Messages:
    """A list of turns at `path`, each with a `role` field and text at one of the `texts` paths."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[Paths]:
        """Return every set of field paths that matches this message list."""
        return [
            frozenset(f"{self.path}[].{name}" for name in (self.role, *text_paths))
            for text_paths in _subsets(self.texts)
            if text_paths
        ]

    def turns(self, record: str) -> str:
        """Build a SQL expression that extracts the messages as an array of turns."""
        raw_role = _extract_text("message", self.role)
        role = f"coalesce({translate(raw_role, self.role_names)}, {raw_role}, '')"
        text = f"coalesce({', '.join(_extract_text('message', path) for path in self.texts)}, '')"
        turn = f"struct({role} AS role, {text} AS text)"
        return f"transform({_extract_list(record, self.path)}, message -> {turn})"


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "system", is_optional=True)
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", ("content[].text", "content"))),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", ("input",)),
        Turn("assistant", "output"),
    ),
    "completion": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    "question": (_SYSTEM, Turn("user", "question"), Turn("assistant", "answer.text")),
}


def normalise_conversations(
    records: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record`, returning `conv_id`, `paths`, `fingerprint`, `layout` and `turns`.

    The fingerprint only covers paths used by a layout, so metadata fields can vary. Null roles and
    texts become empty strings. Null, malformed and unmatched records are kept with null layout and
    turns; use `count_by_schema` to inspect them. Long records are not truncated, other columns are
    ignored regardless of name, and empty input gives empty output.
    """
    layout_by_paths: dict[Paths, str] = {}
    for name, parts in layouts.items():
        for path_sets in product(*(part.shapes() for part in parts)):
            if (
                existing := layout_by_paths.setdefault(
                    frozenset().union(*path_sets), name
                )
            ) != name:
                raise ValueError(
                    f"the layouts {existing} and {name} can have the same fields"
                )
    layout_by_fingerprint = {
        _fingerprint(paths): name for paths, name in layout_by_paths.items()
    }
    known_paths = f"array_intersect(paths, array({literals(sorted(frozenset().union(*layout_by_paths)))}))"
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN concat({', '.join(part.turns('parsed') for part in parts)})"
        for name, parts in layouts.items()
    )
    paths_udf = make_text_udf(records.sparkSession, _field_paths, "array<string>")
    fingerprinted = derive(
        records.select("conv_id", "record", paths_udf("record").alias("paths")),
        fingerprint=f"left(sha2(array_join({known_paths}, ' '), 256), 16)",
        parsed="try_parse_json(record)",
    )
    layout = value_if(
        "parsed IS NOT NULL", translate("fingerprint", layout_by_fingerprint)
    )
    return derive(fingerprinted, layout=layout).selectExpr(
        "conv_id",
        "paths",
        "fingerprint",
        "layout",
        f"CASE layout {when_clauses} END AS turns",
    )


def count_by_schema(conversations: DataFrame) -> DataFrame:
    """Count `normalise_conversations` rows per set of field paths, with an example id for each."""
    group_cols = ["fingerprint", "layout", "paths"]
    return summarise(
        conversations, group_cols, records="count(*)", example_id="min(conv_id)"
    )


def _subsets(paths: Sequence[str]) -> list[Paths]:
    return [
        frozenset(subset)
        for n in range(len(paths) + 1)
        for subset in combinations(paths, n)
    ]


def _fingerprint(paths: Paths) -> str:
    return hashlib.sha256(" ".join(sorted(paths)).encode()).hexdigest()[:16]


def _extract_list(value: str, path: str) -> str:
    return f"try_variant_get({value}, {literal(f'$.{path}')}, 'array<variant>')"


def _extract_text(value: str, path: str) -> str:
    """Build a SQL expression for the text at `path`, concatenating across any arrays in it."""
    outer, is_list, inner = path.partition("[].")
    if not is_list:
        return f"try_variant_get({value}, {literal(f'$.{path}')}, 'string')"
    return f"array_join(transform({_extract_list(value, outer)}, part -> {_extract_text('part', inner)}), '')"


def _field_paths(records: pa.Array) -> pa.Array:
    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from iter_leaf_paths(child, f"{path}.{name}")
        elif isinstance(value, list):
            for child in value:
                yield from iter_leaf_paths(child, f"{path}[]")
        else:
            yield path.removeprefix(".").encode(errors="replace").decode()

    def extract_paths(record: bytes | None) -> list[str]:
        try:
            return sorted(set(iter_leaf_paths(json.loads(record or b"{}"), "")))
        except (ValueError, RecursionError):
            return []

    return pa.array(
        map(extract_paths, records.cast(pa.large_binary()).to_pylist()),
        pa.list_(pa.string()),
    )
