"""Compute a live score for every innings from streams of balls and wickets that may arrive out of order.

A wicket references only its ball, so the streams are joined in state keyed by blocks of consecutive delivery ids.
A block holds a bounded number of balls regardless of over or innings size, and buffers each wicket until its ball
arrives. Scores are then aggregated in three steps:

1. Each block updated by a batch emits its segments: consecutive balls that end at an over boundary or a wicket.
   The segments are packed into one report row, along with a bitmap of their over ids.
2. Those overs are cogrouped with the block to compute its partial score for every innings that changed.
3. The stored partial scores of those innings are combined into totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stumpline.functions.scoring import ball_runs, sum_columns
from stumpline.operators.frames import filter_not_null
from stumpline.scale.pruning import prune_by_key_ranges
from stumpline.scale.scratch import stash
from stumpline.scale.skew import splittable_join
from stumpline.scale.workers import pickle_module_by_value
from stumpline.streaming import plumbing

pickle_module_by_value(__name__)

BLOCK_BITS = 14
KEYS = ["inning_id"]
PARTIAL_SCORE_KEYS = [*KEYS, "block"]
# A slot is the state of one delivery id, stored as a row of integers. Ball and wicket events set their own
# fields and leave the others 0, so slots with the same id can be merged by summing.
SLOT_COLUMNS = ["delivery_id", "over_id", "balls", "runs", "wickets"]
SLOT_DTYPE = "<i8"
# A segment extends the slot layout: its last delivery and over ids, its slot totals, and the number of changed slots.
SEGMENT_COLUMNS = [*SLOT_COLUMNS, "news"]
# Consecutive over ids per span. A span is keyed by its first id and has a bitmap of the overs that a block references.
SPAN_SIZE = 64
REPORT_SCHEMA = "block long, passages binary, spans array<long>, needed array<long>"
PARTIAL_SCORE_METRICS = [
    "balls",
    "runs",
    "wickets",
    "runs_to_last_wicket",
    "last_delivery_id",
]
ZLIB_HEADER_BYTE = b"\x78"


def start_scoreboard(
    balls: DataFrame,
    wickets: DataFrame,
    overs: DataFrame,
    location: str,
    every: str | None = None,
    block_bits: int = BLOCK_BITS,
) -> StreamingQuery:
    """Start a query that upserts the score of every innings changed by a batch. `overs` is a static DataFrame.

    Balls with no matching over and wickets with no matching ball are not counted. Each batch reads only the id ranges
    that it touches from the overs and the stored partial scores.
    """
    ball_events_df = balls.select(
        "id", "over_id", F.lit(1), ball_runs(), F.lit(0)
    ).toDF(*SLOT_COLUMNS)
    wicket_events_df = wickets.select(
        "delivery_id", F.lit(0), F.lit(0), F.lit(0), F.lit(1)
    ).toDF(*SLOT_COLUMNS)
    reports_df = (
        filter_not_null(
            ball_events_df.union(wicket_events_df), "delivery_id", "over_id"
        )
        .mapInArrow(
            partial(_pack_by_block, block_bits=block_bits), "block long, slots binary"
        )
        .groupBy("block")
        .applyInPandasWithState(
            _update_block,
            REPORT_SCHEMA,
            "slots binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partials_sink = plumbing.KeyedSink(
            spark, f"{location}/pieces", PARTIAL_SCORE_KEYS
        )
        partials_sink.write(
            _compute_changed_partial_scores(stash(batch_df), overs), batch_id
        )
        changed_innings_df = partials_sink.changed_by(batch_id).select(KEYS)
        plumbing.KeyedSink(spark, location, KEYS).write(
            _combine_partial_scores(partials_sink.snapshot(changed_innings_df)),
            batch_id,
        )

    return plumbing.start(reports_df, location, process_batch, every)


def read_scoreboard(spark: SparkSession, location: str) -> DataFrame:
    """Return the runs, balls, wickets, latest delivery and score at the last wicket of every innings with a ball."""
    return plumbing.KeyedSink(spark, location, KEYS).read()


def _compute_changed_partial_scores(
    reports_df: DataFrame, overs: DataFrame
) -> DataFrame:
    spans_df = reports_df.selectExpr(
        "block AS needed_by", "inline(arrays_zip(spans, needed)) AS (span, bits)"
    )
    pruned_overs_df = prune_by_key_ranges(
        overs, "id", spans_df.select("span"), reach=SPAN_SIZE - 1
    )
    block_overs_df = (
        pruned_overs_df.selectExpr(
            "bigint(id) AS id", "inning_id", f"id & {-SPAN_SIZE} AS span"
        )
        .join(spans_df, "span")
        .where(f"getbit(bits, int(id & {SPAN_SIZE - 1})) = 1")
        .select("needed_by", "id", "inning_id")
    )
    fields = [
        f"inning_id {dict(overs.dtypes)['inning_id']}",
        *(f"{name} long" for name in ["block", *PARTIAL_SCORE_METRICS]),
    ]
    cogrouped = (
        reports_df.select("block", "passages")
        .groupBy("block")
        .cogroup(block_overs_df.groupBy("needed_by"))
    )
    return cogrouped.applyInArrow(_aggregate_block_by_innings, ", ".join(fields))


def _aggregate_block_by_innings(report: pa.Table, overs: pa.Table) -> pa.Table:
    """Aggregate one block's segments by innings, looked up in `overs`, and return only the innings that changed."""
    segments = _decompress_rows(report["passages"][0].as_py(), len(SEGMENT_COLUMNS))
    over_idx = (
        pc.index_in(segments[:, SEGMENT_COLUMNS.index("over_id")], overs["id"])
        .fill_null(-1)
        .to_numpy()
    )
    innings = (
        overs["inning_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    innings_idx = innings.indices.to_numpy()[over_idx[over_idx >= 0]]
    num_innings = len(innings.dictionary)
    last_delivery_ids, _, balls, runs, wickets, change_counts = segments[
        over_idx >= 0
    ].T

    def agg_by_innings(values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        result = np.zeros(num_innings, np.int64)
        agg_func.at(result, innings_idx, values)
        return result

    positions = np.arange(len(innings_idx))
    wicket_counts = agg_by_innings(wickets)
    last_wicket_pos = agg_by_innings(positions * (wickets > 0), np.maximum)
    partial_scores = {
        "inning_id": innings.dictionary,
        "block": pa.repeat(report["block"][0], num_innings),
        "balls": agg_by_innings(balls),
        "runs": agg_by_innings(runs),
        "wickets": wicket_counts,
        "runs_to_last_wicket": pa.array(
            agg_by_innings(runs * (positions <= last_wicket_pos[innings_idx])),
            mask=wicket_counts == 0,
        ),
        "last_delivery_id": last_delivery_ids[agg_by_innings(positions, np.maximum)],
    }
    return pa.table(partial_scores).filter(agg_by_innings(change_counts) > 0)


def _combine_partial_scores(partials_df: DataFrame) -> DataFrame:
    last_wicket_blocks_df = (
        partials_df.where("wickets > 0")
        .groupBy(KEYS)
        .agg(F.max("block").alias("last_fall"))
    )
    runs_to_last_wicket_sql = "CASE WHEN block < last_fall THEN runs WHEN block = last_fall THEN runs_to_last_wicket END"
    return (
        splittable_join(partials_df, last_wicket_blocks_df, KEYS, "left")
        .groupBy(KEYS)
        .agg(
            *sum_columns("runs", "balls"),
            F.max("last_delivery_id").alias("last_delivery_id"),
            F.sum("wickets").alias("wickets"),
            F.expr(f"sum({runs_to_last_wicket_sql}) AS score_at_last_wicket"),
        )
    )


def _pack_by_block(
    batches: Iterator[pa.RecordBatch], block_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of events into slots before the shuffle, and pack them into one row per block."""
    for events in filter(len, batches):
        slots = _merge_slots(
            np.column_stack([column.to_numpy() for column in events.columns])
        )
        blocks, offsets = np.unique(slots[:, 0] >> block_bits, return_index=True)
        yield pa.record_batch(
            {
                "block": blocks,
                "slots": [chunk.tobytes() for chunk in np.split(slots, offsets[1:])],
            }
        )


def _update_block(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new slots into the block's state, and emit its segments with bitmaps of the overs they reference."""
    new_slots = _unpack_slots(b"")
    for pdf in batches:
        new_slots = _merge_slots(
            np.concatenate([new_slots, _unpack_slots(b"".join(pdf["slots"]))])
        )
    slots = (
        _merge_slots(
            np.concatenate(
                [new_slots, _decompress_rows(state.get[0], len(SLOT_COLUMNS))]
            )
        )
        if state.exists
        else new_slots
    )
    state.update((_compress_rows(slots),))

    is_changed = np.isin(slots[:, 0], new_slots[:, 0])
    ball_slots = np.column_stack([slots, is_changed]).compress(
        slots[:, SLOT_COLUMNS.index("balls")] > 0, axis=0
    )
    if len(ball_slots) == 0:
        return
    _, over_ids, _, _, wickets, _ = ball_slots.T
    segments = _sum_segments(
        ball_slots, (over_ids[:-1] != over_ids[1:]) | (wickets[:-1] > 0), labels=2
    )
    over_ids = np.sort(segments[:, SEGMENT_COLUMNS.index("over_id")])
    spans, offsets = np.unique(over_ids & -SPAN_SIZE, return_index=True)
    bitmaps = np.bitwise_or.reduceat(1 << (over_ids & (SPAN_SIZE - 1)), offsets)
    yield pd.DataFrame(
        {
            "block": [key[0]],
            "passages": [_compress_rows(segments)],
            "spans": [spans],
            "needed": [bitmaps],
        }
    )


def _merge_slots(slots: np.ndarray) -> np.ndarray:
    """Merge slots with the same delivery id and return them sorted by that id."""
    sorted_slots = slots.take(np.argsort(slots[:, 0], kind="stable"), axis=0).astype(
        SLOT_DTYPE, copy=False
    )
    return _sum_segments(
        sorted_slots, sorted_slots[:-1, 0] != sorted_slots[1:, 0], labels=1
    )


def _sum_segments(rows: np.ndarray, is_boundary: np.ndarray, labels: int) -> np.ndarray:
    """Sum each segment delimited by `is_boundary`, taking the first `labels` columns from the segment's last row."""
    if is_boundary.all():
        return rows
    end_idx = np.flatnonzero(np.r_[is_boundary, True])
    totals = np.diff(np.cumsum(rows, axis=0).take(end_idx, axis=0), axis=0, prepend=0)
    totals[:, :labels] = rows.take(end_idx, axis=0)[:, :labels]
    return totals


def _unpack_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, SLOT_DTYPE).reshape(-1, len(SLOT_COLUMNS))


def _compress_rows(rows: np.ndarray) -> bytes:
    """Delta-encode and compress rows to 1-2 bytes per ball. Wickets can be arbitrarily late, so state never expires."""
    return pa.compress(
        np.diff(rows, axis=0, prepend=0).astype(SLOT_DTYPE, copy=False).tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_rows(frozen: bytes, num_columns: int) -> np.ndarray:
    """Decompress and delta-decode rows. Existing checkpoints may still hold zlib-compressed blocks."""
    if frozen.startswith(ZLIB_HEADER_BYTE):
        deltas = zlib.decompress(frozen)
    else:
        deltas = pa.input_stream(pa.py_buffer(frozen), "zstd").read()
    return np.cumsum(np.frombuffer(deltas, SLOT_DTYPE).reshape(-1, num_columns), axis=0)
