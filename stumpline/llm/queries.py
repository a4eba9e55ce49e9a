"""Predefined queries that take `(spark, data_dir)`, apply an operator to a whole table, and report on every row.

`data_dir` holds `documents`, `labels`, `benchmark`, `pages` and `conversations`, each as `<table>.parquet`. For
operators with large output, the query returns digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.llm import chat, packing
from stumpline.llm.decontamination import find_contamination
from stumpline.llm.exact_duplicates import find_exact_duplicates
from stumpline.llm.frames import text_or_empty
from stumpline.llm.html_extraction import extract_main_text
from stumpline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from stumpline.llm.personal_data import find_personal_data
from stumpline.llm.quality import fit_quality, score_quality
from stumpline.llm.sharding import shard_documents
from stumpline.llm.tokenizing import resolve_tokenizer_path
from stumpline.llm.toxicity import fit_toxicity, score_toxicity
from stumpline.llm.training import in_fold
from stumpline.scale.sizing import ensure_parallelism
from stumpline.sources.datasets import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Maps each label to (fold held out from training, number of folds).
HOLDOUT_FOLDS = {"toxic": (2, 4), "quality": (0, 5)}
SCORE_THRESHOLD = 0.3
NUM_SHARDS = 40
BASE_PII_TYPES = ("email", "ip", "card", "phone")
CHAT_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return `doc_id` and `label` for one label column, excluding its holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 1, 2, 4, ... 2048 tokens: one row per sequence, with its checksum."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.split_into_power_of_two_chunks(
        documents, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    )
    sequences = packing.bucket_by_length(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_digests(
    turns: DataFrame, tokenizer_dir: str | None = None, part_bytes: int = 1 << 20
) -> DataFrame:
    """Format each conversation, decode its token ids, and hash its turns and the text selected by the loss mask."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    formatted = chat.format_conversations(turns, tokenizer_path, part_bytes=part_bytes)
    single_part = chat.decode_conversations(
        formatted.filter("NOT in_parts"), tokenizer_path
    )
    multi_part = chat.decode_conversations(formatted.filter("in_parts"), tokenizer_path)
    # Hashing is order-sensitive. Stream a conversation's parts in order rather than holding them all in memory.
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.union(sorted_parts).mapInArrow(
        _digest_conversations, CHAT_DIGESTS_SCHEMA
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, using a model trained on 75% of the labels."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    model = fit_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(documents, model), "toxic")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as one line of plain text."""
    extracted = extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of near-equal size.

    `law` names the balancing metric. `grown_shard` is null because adding a shard reassigns all documents.
    """
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return shard_documents(
        documents, NUM_SHARDS, carry=[F.crc32(text_or_empty()).alias("text_crc32")]
    ).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each document which of its exact duplicates is kept: the one with the largest id."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a model trained on 80% of the labels."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    model = fit_quality(documents, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(documents, model), "quality")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _to_predictions(scores: DataFrame, label_col: str) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*HOLDOUT_FOLDS[label_col]).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(rows, 1024)):
        batch = pa.RecordBatch.from_pylist(batch_rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["n_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
