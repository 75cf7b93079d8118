"""Format conversations with a chat template and loss mask, and parse them back into turns."""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from funnelhouse.llm.tasks import add_library_to_worker_path
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.ordering import running_totals
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint

TRAINED_ROLE = "assistant"
MAX_PART_BYTES = 4 << 20

_TURN_BYTES = "(octet_length(role) + octet_length(text) + 64L)"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "lines", "loss_sha256": "loss_text"}
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that begin a conversation, and that open and close each role's turns.

    A role without `markers` is spelled out between the first two of `other`, and the third closes
    its turn. Inside texts, a backslash is doubled and one is put after the first character of
    every control string. So no text can pose as a marker, and every text can be restored.
    """

    begin: str
    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        reserved_chars = {control[0] for control in self.controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or reserved_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "control strings must start with a character that none has later"
            )
        if any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        ):
            raise ValueError("no control string may begin another")
        if len({*self._roles, self.other[0]}) <= len(self.markers):
            raise ValueError("every role needs an opening of its own")

    @cached_property
    def controls(self) -> set[str]:
        """All control strings."""
        return {
            self.begin,
            *self.other,
            *(m for pair in self.markers.values() for m in pair),
        }

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, sorted(self.controls)))})")

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in `text`."""
        return self._control.sub(
            lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\")
        )

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def render(self, turns: list[dict[str, str | None]]) -> dict[str, Any]:
        """Return the formatted text and its loss spans as code point offsets."""
        parts = [self.begin]
        spans = []
        position = len(self.begin)
        for turn in filter(None, turns):
            role = turn["role"] or ""
            text = self.escape(turn["text"] or "")
            fallback_markers = (
                self.other[0] + self.escape(role) + self.other[1],
                self.other[2],
            )
            opening, closing = self.markers.get(role, fallback_markers)
            position += len(opening)
            if role == TRAINED_ROLE:
                spans.append({"start": position, "end": position + len(text)})
            position += len(text) + len(closing)
            parts += [opening, text, closing]
        return {"formatted": "".join(parts), "loss_spans": spans}

    def parse(self, formatted: str, loss_spans: list[dict[str, int]]) -> dict[str, Any]:
        """Parse formatted text into its turns and the text within its loss spans, both unescaped."""
        segments = self._control.split(formatted)
        marker_text_pairs = zip(segments[3::2], segments[4::2])
        turns = []
        for opening, text in marker_text_pairs:
            if opening == self.other[0]:
                role = self.unescape(text)
                text = next(marker_text_pairs)[1]
            else:
                role = self._roles[opening]
            turns.append({"role": role, "text": self.unescape(text)})
            next(marker_text_pairs)
        loss_texts = (
            self.unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )
        return {
            "turns": turns,
            "loss_text": "".join(loss_texts),
            "formatted_chars": len(formatted),
        }


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TURN]", "[/TURN]"),
)


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `turn`, `role` and `text` into one sorted `turns` array per `conv_id`.

    Duplicate rows are kept. Null turn numbers sort last, role and text break ties, and a null
    role or text becomes an empty string. Use `collect_conversation_parts` instead unless
    conversations are known to be short.
    """
    message = (
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS message"
    )
    sorted_turns = (
        f"sort_array(collect_list(struct(turn IS NULL, turn, {message}))).message"
    )
    return summarise(df, ["conv_id"], turns=sorted_turns)


def collect_conversation_parts(
    df: DataFrame, part_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Aggregate like `collect_turns`, splitting conversations over `part_bytes` into several examples.

    Splits fall on turn boundaries, so a part exceeds the limit by at most one turn and no turn is
    dropped. `conv_id` becomes a struct of `id` and an increasing `part` number, which is null for
    unsplit conversations. Rows with a null id are treated as one conversation.
    """
    turns = df.selectExpr(
        "struct(conv_id AS id) AS key",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = summarise(turns, ["key"], bytes=f"sum({_TURN_BYTES})")
    oversized_keys = checkpoint(sizes.where(f"bytes > {part_bytes:d}").select("key"))

    def collect_by_part(
        turns_df: DataFrame, part_expr: str = "bigint(NULL)"
    ) -> DataFrame:
        return collect_turns(
            derive(turns_df, conv_id=f"struct(key.id, {part_expr} AS part)")
        )

    if oversized_keys.isEmpty():
        return collect_by_part(turns)
    oversized_keys = broadcast_if_small(oversized_keys)
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    with_offsets = running_totals(
        turns.join(oversized_keys, "key", "semi"), ["key"], order_by, end=_TURN_BYTES
    )
    parts = collect_by_part(with_offsets, f"(end - {_TURN_BYTES}) DIV {part_bytes:d}")
    return stack([collect_by_part(turns.join(oversized_keys, "key", "anti")), parts])


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Render each row's `turns`, returning `conv_id`, `formatted` and half-open `loss_spans`.

    The spans cover each assistant text, excluding markers. Null `turns` produce null outputs.
    """
    result_schema = (
        "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    return _apply_udf(conversations, template.render, ["turns"], result_schema)


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Reverse `format_conversations`, returning `conv_id`, `turns`, `loss_text` and `formatted_chars`."""
    turns_type = "array<struct<role: string, text: string>>"
    result_schema = f"turns {turns_type}, loss_text string, formatted_chars bigint"
    return _apply_udf(
        formatted, template.parse, ["formatted", "loss_spans"], result_schema
    )


def compute_digests(parsed: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation from the parts `parse_conversations` returns.

    SHA-256 is sequential, so all parts of a conversation are streamed through one task in order.
    A conversation with an unparsed part gets null sizes and digests.
    """
    parts = parsed.selectExpr(
        "conv_id.id AS conv_id",
        "conv_id.part",
        "bigint(array_size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS lines",
        "bigint(length(loss_text)) AS loss_chars",
        "loss_text",
        "formatted_chars",
    )
    hash_exprs = {
        name: f"sha2({source_column}, 256)"
        for name, source_column in _DIGEST_SOURCE_COLUMNS.items()
    }
    unsplit_digests = derive(parts.where("part IS NULL"), **hash_exprs).select(
        *_DIGEST_SCHEMA.names
    )
    split_parts = parts.where("part IS NOT NULL").repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "part")
    return stack(
        [
            unsplit_digests,
            sorted_parts.mapInArrow(_stream_digests, from_arrow_schema(_DIGEST_SCHEMA)),
        ]
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        totals, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            if part["lines"] is None:
                totals, hashers = {}, {}
                break
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, source_column in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_column].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], _DIGEST_SCHEMA
        )


def _apply_udf(
    df: DataFrame,
    row_func: Callable[..., dict],
    input_columns: list[str],
    result_schema: str,
) -> DataFrame:
    add_library_to_worker_path(df.sparkSession)
    result_type = to_arrow_type(StructType.fromDDL(result_schema))

    def process_batch(batch: pa.Array) -> pa.Array:
        rows = batch.to_pylist()
        return pa.array(
            [None if None in row.values() else row_func(**row) for row in rows],
            result_type,
        )

    result = F.arrow_udf(process_batch, result_schema)(F.struct(*input_columns))
    return df.select("conv_id", result.alias("result")).select("conv_id", "result.*")
