"""Tokenize conversations and build a loss mask for training on assistant responses.

Each conversation is rendered with the chat template, recording the byte span of each assistant message, and
tokenized once with byte offsets. Binary search then finds the tokens within each span. Template delimiters are
special tokens, so no token crosses a message boundary and the mask is exact.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

from carereach.llm.ranges import compute_prefix_sums
from carereach.llm.text import sanitize_text
from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, checkpoint_with_stats

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Whitespace runs are capped to avoid overflowing the regex engine.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,10000}(?!\S)|\s"

# A turn is rendered as OPEN role SAY text CLOSE. Special token IDs follow the base vocabulary, in this order.
SPECIAL_TOKENS = END_OF_TEXT, OPEN, SAY, CLOSE = (
    "<|endoftext|>",
    "<turn>",
    "<say>",
    "</turn>",
)
_SPECIAL_TOKEN_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(token[1:]) for token in SPECIAL_TOKENS)}))"
)
_TO_ESCAPE = re.compile(f"<{_SPECIAL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_SPECIAL_TOKEN_LOOKAHEAD}")

# Text prefix length that keeps range partition bounds small. Within a range, the full text is compared.
_BOUND_CHARS = 64
_EXAMPLE_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash after the `<`. Already escaped tokens get one more."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Remove one level of escaping added by `escape`."""
    return _ESCAPED.sub("<", text)


def span_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted arrays of (start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    deltas = np.zeros(len(offsets) + 1, np.int32)
    np.add.at(deltas, offsets[:, 1].searchsorted(spans[:, 0], "right"), 1)
    np.add.at(deltas, offsets[:, 0].searchsorted(spans[:, 1], "left"), -1)
    return deltas.cumsum()[:-1] > 0


@dataclass(frozen=True)
class ChatFormat:
    """Byte-level BPE vocabulary and loss settings: the roles to train on and whether to include their CLOSE token."""

    ranks: bytes
    split_pattern: str = SPLIT_PATTERN
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_close: bool = False

    @classmethod
    def from_file(cls, path: str | None = None, **options) -> "ChatFormat":
        """Load a `tiktoken` rank file, by default from $TOKENIZER_DIR. The file is only needed on the driver."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes(),
            **options,
        )

    def codec(self) -> "ChatCodec":
        """Build the codec. This is relatively expensive, so call it once per task."""
        return ChatCodec(self)


class ChatCodec:
    """Chat template encoder and decoder. Roles and texts are escaped but otherwise unchanged."""

    def __init__(self, chat_format: ChatFormat):
        self._format = chat_format
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, chat_format.ranks.splitlines())
        }
        self.special_ids = {
            token: token_id
            for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=chat_format.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        for vocabulary in (ranks, self.special_ids):
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        token_ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        byte_lengths = self._token_bytes[token_ids]
        return token_ids, np.column_stack(
            [byte_lengths.cumsum() - byte_lengths, byte_lengths.cumsum()]
        )

    def encode(self, turns: list[dict]) -> dict:
        """Encode turns, each with a `role` and `text`, into `formatted` text, `token_ids` and a `loss_mask`."""
        rendered, spans = bytearray(), []
        for turn in turns:
            rendered += (OPEN + escape(turn["role"]) + SAY).encode()
            start = len(rendered)
            rendered += (escape(turn["text"]) + CLOSE).encode()
            if turn["role"] in self._format.loss_roles:
                spans.append(
                    (
                        start,
                        len(rendered)
                        - (0 if self._format.loss_on_close else len(CLOSE)),
                    )
                )
        formatted = rendered.decode()
        token_ids, offsets = self._encode_with_offsets(formatted)
        mask = span_mask(offsets, np.array(spans, np.int64).reshape(-1, 2))
        return {"formatted": formatted, "token_ids": token_ids, "loss_mask": mask}

    def _decode(self, token_ids: np.ndarray) -> str:
        return self._encoding.decode(np.asarray(token_ids).tolist())

    def read_turns(self, token_ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token IDs into the original (role, text) of each turn."""
        turns = (
            turn.removeprefix(OPEN).partition(SAY)
            for turn in self._decode(token_ids).split(CLOSE)[:-1]
        )
        return [(unescape(role), unescape(text)) for role, _, text in turns]

    def read_masked(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous span of tokens where `loss_mask` is true."""
        spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [unescape(self._decode(token_ids[start:stop])) for start, stop in spans]


def _assign_parts_by_bytes(
    turns_df: DataFrame, n_conversations: int, part_bytes: int
) -> DataFrame:
    """Add `part`, a turn's byte offset in its conversation DIV `part_bytes`, using a distributed prefix sum."""
    sort_key = struct(
        "conv_id", "turn", "role", substring("text", 1, _BOUND_CHARS).alias("opening")
    )
    keyed_df = turns_df.withColumn("key", sort_key)
    sizes_df = checkpoint(keyed_df.select("key", "size"))
    prefix_sums = compute_prefix_sums(sizes_df)
    starts_df = checkpoint(
        prefix_sums.add_to(sizes_df)
        .groupBy("key.conv_id")
        .agg(F.min("byte").alias("start"))
    )
    offsets_df = lookup_join(
        prefix_sums.add_to(keyed_df, "text"),
        starts_df,
        ["conv_id"],
        size=n_conversations,
    )
    return offsets_df.withColumn("part", expr(f"(byte - start) DIV {part_bytes}"))


def _collect_turns(turns_df: DataFrame, *group_cols: str) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    return (
        turns_df.withColumn("conv_id", col("conv_id.value"))
        .groupBy("conv_id", *group_cols)
        .agg(sorted_turns)
    )


def _group_turns_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect sorted `turns` per `conv_id` and `part`. `whole` is true for conversations within `part_bytes`."""
    sized_df = turns_df.withColumn(
        "size", expr("bigint(octet_length(role)) + octet_length(text) + 16")
    )
    totals_df = sized_df.groupBy("conv_id").agg(F.sum("size").alias("total"))
    oversized_df, n_oversized, _ = checkpoint_with_stats(
        totals_df.where(col("total") > part_bytes).select("conv_id")
    )
    unsplit_exprs = "conv_id", "true AS whole", "0L AS part", "turns"
    if not n_oversized:
        return _collect_turns(turns_df).selectExpr(*unsplit_exprs)
    short_df, long_df = (
        lookup_join(sized_df, oversized_df, ["conv_id"], how, size=n_oversized)
        for how in ("left_anti", "left_semi")
    )
    split_df = _collect_turns(
        _assign_parts_by_bytes(long_df, n_oversized, part_bytes), "part"
    )
    return (
        _collect_turns(short_df)
        .selectExpr(*unsplit_exprs)
        .unionByName(split_df.withColumn("whole", lit(False)))
    )


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, part_bytes: int = 1 << 20
) -> DataFrame:
    """Build one training example per conversation from rows of `conv_id`, `turn`, `role` and `text`.

    The output columns are `conv_id`, `whole`, `part`, `formatted`, `token_ids` and `loss_mask`. A conversation
    larger than `part_bytes` has `whole` set to false and is split at turn boundaries into parts with increasing
    numbers, which are encoded by separate tasks. No part exceeds `part_bytes` by more than its last turn,
    regardless of turn numbering. Concatenating the parts in order reproduces the unsplit example exactly.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces no examples.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = chat_format.codec()
        for conversations in batches:
            yield pa.array(
                [codec.encode(conversation.as_py()) for conversation in conversations],
                _EXAMPLE_TYPE,
            )

    # Wrap the ID in a struct to make the join key null-safe.
    join_key = struct(col("conv_id").alias("value")).alias("conv_id")
    sanitized_df = turns_df.select(
        join_key,
        "turn",
        *(sanitize_text(col(name)).alias(name) for name in ("role", "text")),
    )
    example = arrow_udf(encode, from_arrow_type(_EXAMPLE_TYPE))("turns").alias(
        "example"
    )
    return (
        _group_turns_into_parts(sanitized_df, part_bytes)
        .select("*", example)
        .select("conv_id", "whole", "part", "example.*")
    )
