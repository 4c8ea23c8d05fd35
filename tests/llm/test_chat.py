"""Test lossless round trips through the chat template. All conversations are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from carereach.llm.chat import (
    SPECIAL_TOKENS,
    ChatFormat,
    format_conversations,
    span_mask,
)
from tests.llm.made_up import LONG_TEXT, make_df, generate_prose

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TEXT_FRAGMENTS = [
    *SPECIAL_TOKENS,
    "<",
    "\\",
    "/turn>",
    " ",
    "\n",
    "é",
    "😀",
    "ok",
    "\x00",
    ".",
]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def chat_format():
    return ChatFormat.from_file()


@pytest.fixture(scope="module")
def codec(chat_format):
    return chat_format.codec()


@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        min_size=1,
    )
)
def test_turns_round_trip_and_loss_mask_selects_assistant_text(codec, turns):
    example = codec.encode([{"role": role, "text": text} for role, text in turns])
    assert codec.read_turns(example["token_ids"]) == turns
    assistant_texts = [text for role, text in turns if role == "assistant" and text]
    assert (
        codec.read_masked(example["token_ids"], example["loss_mask"]) == assistant_texts
    )
    assert (example["token_ids"] >= min(codec.special_ids.values())).sum() == 3 * len(
        turns
    )


@given(
    st.sets(st.integers(0, 40), min_size=2),
    st.lists(st.integers(0, 40), min_size=6, max_size=6),
)
def test_span_mask_marks_overlapping_tokens(token_bounds, span_bounds):
    offsets = np.column_stack([sorted(token_bounds)[:-1], sorted(token_bounds)[1:]])
    spans = np.sort(span_bounds).reshape(-1, 2)
    expected = [
        any(max(a, start) < min(b, end) for start, end in spans) for a, b in offsets
    ]
    assert span_mask(offsets, spans).tolist() == expected


@pytest.mark.parametrize("character", [" ", "\n", "a", "7", "\\"])
def test_long_single_character_runs_round_trip(codec, character):
    text = f"{character * 1_100_000}x"
    example = codec.encode([{"role": "assistant", "text": text}])
    assert codec.read_masked(example["token_ids"], example["loss_mask"]) == [text]


def test_loss_on_close_includes_closing_token_in_mask():
    codec = ChatFormat.from_file(loss_on_close=True).codec()
    example = codec.encode(
        [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "a\\b"}]
    )
    assert (
        example["formatted"]
        == "<turn>user<say>Hi</turn><turn>assistant<say>a\\b</turn>"
    )
    assert codec.read_masked(example["token_ids"], example["loss_mask"]) == [
        "a\\b</turn>"
    ]


def test_input_with_only_short_conversations_is_not_split(spark, chat_format, tmp_path):
    path = str(tmp_path / "turns")
    make_df(
        spark,
        [(1, 1, "assistant", "Yes"), (1, 0, "user", "Hi"), (2, 0, "user", "")],
        TURNS_SCHEMA,
    ).write.parquet(path)
    examples_df = format_conversations(spark.read.parquet(path), chat_format).filter(
        "whole"
    )
    assert sorted(row[:4] for row in examples_df.collect()) == [
        (1, True, 0, "<turn>user<say>Hi</turn><turn>assistant<say>Yes</turn>"),
        (2, True, 0, "<turn>user<say></turn>"),
    ]


def test_oversized_conversation_parts_concatenate_to_full_encoding(
    spark, chat_format, codec
):
    rows = [
        (1, n, ("user", "assistant")[n % 2], generate_prose(n, 30)) for n in range(60)
    ] + [(2, 0, "user", "Hi")]
    *parts, short_example = sorted(
        format_conversations(
            make_df(spark, rows[::-1], TURNS_SCHEMA), chat_format, 2000
        ).collect()
    )
    expected = codec.encode(
        [{"role": role, "text": text} for _, _, role, text in rows[:60]]
    )
    assert (
        short_example["whole"]
        and len(parts) > 5
        and not any(part["whole"] for part in parts)
    )
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == expected[
            column
        ].tolist()


@pytest.mark.parametrize(
    "numbers",
    [[*range(59), 2**62], [7] * 60, [None] * 60],
    ids=["outlier", "equal", "null"],
)
def test_part_size_is_bounded_regardless_of_turn_numbering(
    spark, chat_format, codec, numbers
):
    texts = sorted(
        f"{generate_prose(n % 3, 20)} {generate_prose(n, 10)}" for n in range(60)
    )
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (None, 1)
        for turn, text in zip(numbers, texts)
    ]
    examples = format_conversations(
        make_df(spark, rows[::-1], TURNS_SCHEMA), chat_format, 2000
    ).collect()
    assert max(len(row["formatted"]) for row in examples) < 2400
    for conv_id in (None, 1):
        parts = sorted(
            (row["part"], row["token_ids"])
            for row in examples
            if row["conv_id"] == conv_id
        )
        assert [part_no for part_no, _ in parts] == list(range(len(parts)))
        assert [
            text for _, token_ids in parts for _, text in codec.read_turns(token_ids)
        ] == texts


def test_edge_case_rows_are_ordered_deterministically(spark, chat_format, codec):
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(None, 0, "assistant", ""), (None, 1, "assistant", LONG_TEXT)]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "whole", "turns", "first"], lit("extra"))
    )
    examples = (
        format_conversations(turns_df, chat_format).orderBy("conv_id", "part").collect()
    )
    assert [
        (row["conv_id"], *turn)
        for row in examples
        for turn in codec.read_turns(row["token_ids"])
    ] == [
        (None, "assistant", ""),
        (None, "assistant", LONG_TEXT),
        (1, "", ""),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, "user", "b"),
    ]


def test_handles_empty_input(spark, chat_format):
    assert (
        format_conversations(make_df(spark, [], TURNS_SCHEMA), chat_format).collect()
        == []
    )
