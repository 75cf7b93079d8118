"""Tests for record layout detection and the chat template. All conversations are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelhouse.llm import chat, layouts, queries
from funnelhouse.llm.chat import INSTRUCT_TEMPLATE
from tests.compare import assert_same_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
PARTS = [{"type": "text", "text": "Hel"}, {"type": "image"}, {"text": "lo"}]
RECORDS = [
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [1]}},
        "completion",
        EXCHANGE,
    ),
    (
        {"completion": None, "prompt": "Hi"},
        "completion",
        [("user", "Hi"), ("assistant", "")],
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"question": "Hi", "answer": {"text": "Hello", "votes": 2}}, "question", EXCHANGE),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": PARTS},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": None, "content": "é" * 200_000}]},
        "messages",
        [("", "é" * 200_000)],
    ),
    ({"messages": [{"role": "user", "body": "Hi"}]}, None, None),
    ({"prompt": "Hi"}, None, None),
    ([1, 2], None, None),
]
FRAGMENTS = st.sampled_from(
    [*sorted(INSTRUCT_TEMPLATE.controls), "\\", "[", "<", "/s>", "INST]", "\n", "😀"]
)
TEXTS = st.lists(FRAGMENTS, max_size=8).map("".join)
ROLES = st.sampled_from(list(INSTRUCT_TEMPLATE.markers)) | TEXTS


def records(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id bigint, record string")
    return df.selectExpr("*", "1 AS paths", "2 AS layout", "3 AS turns", "4 AS message")


def test_normalises_known_layouts_and_counts_unrecognised_records(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), "{broken", "", None]
    normalised_df = layouts.normalise_conversations(records(spark, texts))
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    assert [
        (row.layout, row.turns) for row in normalised_df.orderBy("conv_id").collect()
    ] == expected
    unrecognised = (
        layouts.count_by_schema(normalised_df).filter("layout IS NULL").collect()
    )
    assert {tuple(row.paths): row.records for row in unrecognised} == {
        (): 3,
        ("[]",): 1,
        ("prompt",): 1,
        ("messages[].body", "messages[].role"): 1,
    }


def test_record_with_duplicate_key_is_not_parsed_as_empty_turns(spark):
    duplicate_key_df = records(
        spark, ['{"prompt": "a", "prompt": "b", "completion": "c"}']
    )
    assert layouts.normalise_conversations(duplicate_key_df).first()[-2:] == (
        None,
        None,
    )


def test_rejects_layouts_with_identical_fields(spark):
    ambiguous_layouts = {
        "a": [layouts.Turn("user", "text")],
        "b": [layouts.Turn("assistant", "text")],
    }
    with pytest.raises(ValueError, match="same fields"):
        layouts.normalise_conversations(records(spark, []), ambiguous_layouts)


@given(st.lists(st.fixed_dictionaries({"role": ROLES, "text": TEXTS}), max_size=5))
def test_template_round_trips_arbitrary_turns(turns):
    rendered = INSTRUCT_TEMPLATE.render(turns)
    parsed = INSTRUCT_TEMPLATE.parse(**rendered)
    replies = [turn["text"] for turn in turns if turn["role"] == "assistant"]
    assert parsed["turns"] == turns and parsed["loss_text"] == "".join(replies)
    assert rendered["formatted"].count("</s>") == len(replies)


def test_rejects_control_strings_that_text_could_complete():
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate("<s>", {"user": ("<<u>>", "</u>")}, INSTRUCT_TEMPLATE.other)


def test_rows_are_formatted_in_turn_order_and_round_trip(spark):
    rows = [
        (1, None, "tool", "last"),
        (1, 1, "assistant", "a</s>"),
        (1, 0, "user", None),
        (1, 1, "assistant", "a</s>"),
        (None, 0, None, "\\"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    formatted_df = chat.format_conversations(chat.collect_turns(turns_df)).orderBy(
        "conv_id"
    )
    replies = r"[REPLY]a<\/s></s>" * 2
    assert [tuple(row) for row in formatted_df.collect()] == [
        (None, r"<s>[ROLE][TURN]\\[/TURN]", []),
        (
            1,
            f"<s>[INST][/INST]{replies}[ROLE]tool[TURN]last[/TURN]",
            [(23, 29), (40, 46)],
        ),
    ]
    null_id_row, first_conversation = chat.parse_conversations(formatted_df).collect()
    assert (
        null_id_row.turns == [("", "\\")]
        and first_conversation.loss_text == "a</s>a</s>"
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_and_null_records_pass_through(spark, texts):
    formatted_df = chat.format_conversations(
        layouts.normalise_conversations(records(spark, texts))
    )
    assert chat.parse_conversations(formatted_df).collect() == [
        (0, None, None, None)
    ] * len(texts)


@pytest.mark.parametrize("part_bytes", [1_000, chat.MAX_PART_BYTES])
def test_splitting_large_conversations_preserves_digests(spark, any_size, part_bytes):
    roles = ("user", "assistant")
    conversations = {
        1: [(n, roles[n % 2], f"é{n}</s>") for n in range(300)] + [(None, None, None)],
        2: [(0, "user", "Hi"), (1, "assistant", "Hello")],
        3: [(0, "assistant", "x" * 5_000), (1, "user", "")],
        None: [(0, "assistant", "again")] * 100,
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    parts_df = chat.collect_conversation_parts(
        df.selectExpr("*", "1 AS key").repartition(3), part_bytes
    )
    assert parts_df.selectExpr("max(size(turns))").first()[0] <= part_bytes // 64 + 1

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        transcript_digest, replies_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(replies), replies_digest)
        )
    digests_df = chat.compute_digests(
        chat.parse_conversations(chat.format_conversations(parts_df))
    )
    assert_same_rows(digests_df.drop("formatted_chars").collect(), expected)


def test_conversation_with_unparseable_part_has_null_digests(spark):
    valid_json = json.dumps(RECORDS[0][0])
    rows = [
        ((1, 0), valid_json),
        ((1, 1), "{broken"),
        ((1, 2), valid_json),
        ((2, 0), valid_json),
        ((2, 1), valid_json),
    ]
    df = spark.createDataFrame(
        rows, "conv_id struct<id: bigint, part: bigint>, record string"
    )
    digests_df = queries.chat_digests(df).selectExpr(
        "conv_id", "n_turns", "loss_sha256 IS NULL"
    )
    assert_same_rows(digests_df.collect(), [(1, None, True), (2, 4, False)])
