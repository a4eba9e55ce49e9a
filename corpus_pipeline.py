"""Build training sequences from raw documents: toxicity filtering, deduplication, decontamination and packing.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. The four filter stages return a subset of their input rows
and preserve all columns, regardless of their names. Every stage treats null text as an empty string, processes long
texts without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline import build_session
from stumpline.llm.decontamination import drop_contaminated
from stumpline.llm.exact_duplicates import drop_exact_duplicates
from stumpline.llm.near_duplicates import drop_near_duplicates
from stumpline.llm.packing import pack_documents, write_buckets
from stumpline.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SCORE_THRESHOLD,
    read_table,
    read_training_labels,
)
from stumpline.llm.tokenizing import resolve_tokenizer_path
from stumpline.llm.toxicity import drop_toxic, fit_toxicity
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import ensure_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score each row's text for toxicity and drop rows scoring 0.3 or higher. Keep all rows if no label is toxic."""
    docs = ensure_parallelism(docs)
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        SCORE_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. A null ID is kept only if the text has no other ID."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (similarity >= 0.8 on 5-word shingles) and all null-ID rows."""
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a word-level 10-gram with a benchmark item. Each row is checked independently."""
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicate and null-ID rows, into token sequences (`ids`) of length 1, 2, 4, ... 2048."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    sequences = pack_documents(
        ensure_parallelism(docs), tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    )
    return sequences.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the sequences, with one subfolder per length"
    )
    arguments = parser.parse_args()
    write_buckets(run_pipeline(build_session(), arguments.data), arguments.output)
