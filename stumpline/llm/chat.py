"""Format conversations for fine-tuning, with a loss mask aligned to token offsets.

Each conversation is rendered as a single string and tokenized once, exactly as the model will see it. The spans of
the target turns are then intersected with the token spans using binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.llm.frames import WorkerSingleton, text_or_empty
from stumpline.llm.tokenizing import (
    SPLIT_PATTERN,
    RankEncoder,
    read_tokenizer_definition,
)
from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.scratch import stash

TURN_ORDER = ["unnumbered", "turn", "role", "text"]
# Per-turn overhead added to the role and text size, so that parts made up of empty turns are also bounded.
BYTES_PER_TURN = 32
ROWS_PER_BATCH = 32
FORMATTED_SCHEMA = "conv_id long, part long, text string, input_ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = "conv_id long, part long, turns array<struct<role string, text string>>, loss_text string, n_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `<turn>role</role>text</turn>`, where each marker is one special token.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker or
    `reserved` string. This prevents text from injecting another turn, and `unescape` reverses it losslessly.
    """

    turn_start: str = "<turn>"
    role_end: str = "</role>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self.markers
        ):
            raise ValueError(
                "A marker needs two characters or more, no backslash, and no marker's opener inside it."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for special_token in (*self.markers, *self.reserved):
            while special_token in text:
                text = text.replace(
                    special_token, f"{special_token[0]}\\{special_token[1:]}"
                )
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render `(role, text)` turns, returning the string and the UTF-8 byte span of each turn's text."""
        segments = []
        for role, text in turns:
            segments += [
                self.turn_start + self.escape(role) + self.role_end,
                self.escape(text),
                self.turn_end,
            ]
        return (
            "".join(segments),
            np.cumsum([len(segment.encode()) for segment in segments]).reshape(-1, 3)[
                :, :2
            ],
        )

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        turns = (
            turn.removeprefix(self.turn_start).split(self.role_end)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    target_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 1 << 20,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Build each conversation's `text`, `input_ids` and `loss_mask` from rows of `conv_id`, `turn`, `role` and `text`.

    `tokenizer_path` points to a rank file, and `split_pattern` must match its vocabulary.

    The mask is true for exactly the text tokens of turns from `target_roles`. Each conversation produces one row with
    `part` 0. Conversations larger than `part_bytes`, far beyond any model's context window, are flagged `in_parts` and
    split at turn boundaries into rows of about that size. Concatenating those rows in `part` order reproduces the
    unsplit text, ids and mask.

    Null roles and texts are treated as empty, and long texts are never split or truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are preserved. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    tokenizer = WorkerSingleton(
        turns.sparkSession, RankEncoder, definition, template.markers, split_pattern
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parts = [
                [(turn["role"], turn["text"]) for turn in part]
                for part in batch["turns"].to_pylist()
            ]
            texts, ids, masks = zip(
                *(
                    _encode(part, template, tokenizer.get(), target_roles)
                    for part in parts
                )
            )
            yield pa.record_batch(
                [
                    batch["conv_id"],
                    batch["part"],
                    pa.array(texts),
                    pa.array(ids),
                    pa.array(masks),
                ],
                ["conv_id", "part", "text", "input_ids", "loss_mask"],
            )

    def format_parts(df: DataFrame, in_parts: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias(
            "turns"
        )
        parts_df = df.groupBy("conv_id", "part").agg(sorted_turns)
        return parts_df.mapInArrow(encode_batches, FORMATTED_SCHEMA).withColumn(
            "in_parts", F.lit(in_parts)
        )

    prepared_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.lit(0).cast("long").alias("part"),
    )
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + BYTES_PER_TURN
    )
    sizes_df = prepared_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(turn_bytes).alias("bytes")
    )
    oversized_ids_df = stash(
        sizes_df.filter(F.col("bytes") > part_bytes).select("long_id")
    )
    if oversized_ids_df.isEmpty():
        return format_parts(prepared_df, in_parts=False)
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ordered_groups = OrderedGroups.of(
        stash(prepared_df.join(oversized_ids_df, join_cond, "left_semi")),
        ["conv_id"],
        TURN_ORDER,
    )
    split_df = ordered_groups.with_running_sums(end=turn_bytes).rows.withColumn(
        "part", F.floor((F.col("end") - turn_bytes) / part_bytes)
    )
    return format_parts(
        prepared_df.join(oversized_ids_df, join_cond, "left_anti"), in_parts=False
    ).union(format_parts(split_df, in_parts=True))


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the token ids and loss mask of each formatted row.

    Returns `conv_id`, `part`, the parsed `turns`, the unescaped `loss_text` selected by the mask, and `n_chars`, the
    length of the full decoded text.
    """
    tokenizer = WorkerSingleton(
        formatted_df.sparkSession,
        RankEncoder,
        read_tokenizer_definition(tokenizer_path),
        template.markers,
    )
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer.get().decode
        for batch in _split_batches(batches):
            ids, masks = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("input_ids", "loss_mask")
            )
            texts = [decode(row) for row in ids]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "part": batch["part"],
                    "turns": pa.array(
                        [template.parse(text) for text in texts], turns_type
                    ),
                    "loss_text": [
                        template.unescape(decode(row[mask]))
                        for row, mask in zip(ids, masks)
                    ],
                    "n_chars": [len(text) for text in texts],
                }
            )

    return formatted_df.select("conv_id", "part", "input_ids", "loss_mask").mapInArrow(
        decode_batches, DECODED_SCHEMA
    )


def _encode(
    turns: Sequence[tuple[str, str]],
    template: ChatTemplate,
    tokenizer: RankEncoder,
    target_roles: Sequence[str],
) -> tuple[str, np.ndarray, np.ndarray]:
    text, spans = template.render(turns)
    starts, ends = spans[np.array([role in target_roles for role, _ in turns])].T
    ids, offsets = tokenizer.encode(text)
    mask_deltas = np.zeros(len(offsets), np.int64)
    np.add.at(mask_deltas, np.searchsorted(offsets[1:], starts, "right"), 1)
    np.add.at(mask_deltas, np.searchsorted(offsets[:-1], ends, "left"), -1)
    return text, ids, np.cumsum(mask_deltas[:-1]) > 0


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)
