"""Tests for sequence packing, comparing the chunks with token IDs from the reference tokenizer."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stumpline.llm import queries, tokenizing
from stumpline.llm.packing import (
    split_into_power_of_two_chunks,
    bucket_by_length,
    pack_documents,
    write_buckets,
)
from stumpline.llm.tokenizing import (
    WordEncoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from stumpline.session import with_settings
from tests.llm.corpus import frame, make_edge_case_rows, prose, read_table_rows
from tests.support.compare import assert_same_rows

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")


def reference_chunks(rows, path, max_length=2048):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(read_tokenizer_definition(WORD_BPE)), Tokenizer.from_file(
        WORD_BPE
    )


@pytest.mark.parametrize("path, word_by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_edge_case_rows_round_trip(spark, path, word_by_word):
    sequences = pack_documents(
        frame(spark, make_edge_case_rows()), path, 1, word_by_word=word_by_word
    )
    chunks = sequences.select("doc_id", "start", "length", "doc_tokens", "ids")
    assert_same_rows(chunks, reference_chunks(make_edge_case_rows(), path))
    assignments = sorted(sequences.select("sequence_id", "length", "offset").collect())
    assert [row.sequence_id for row in assignments] == list(range(len(assignments)))
    assert [row.length for row in assignments] == sorted(
        (row.length for row in assignments), reverse=True
    )
    assert {row.offset for row in assignments} == {0}


def test_query_matches_reference_on_sample_data(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in reference_chunks(rows, WORD_BPE)
    ]
    result = queries.packed_sequences(spark, sample)
    assert_same_rows(
        result.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"), expected
    )
    assert {data_type for _, data_type in result.dtypes} == {"bigint"}


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(
            st.text(max_size=3)
            | st.sampled_from([*"aZ' .,!\n\u0301Σ", "'s", "<|endoftext|>"])
        )
    )
)
def test_word_encoder_matches_full_text_tokenization(encoders, fragments):
    word_encoder, tokenizer = encoders
    texts = ["".join(parts) for parts in fragments]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_REMEMBERED_WORDS", 50)
    word_encoder, tokenizer = encoders
    for text in (prose(seed, 200) for seed in range(3)):
        assert word_encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(read_tokenizer_definition(BYTE_BPE))


def test_batches_are_full_and_do_not_depend_on_partitioning(spark, tmp_path):
    chunks = split_into_power_of_two_chunks(
        frame(spark, [(n, prose(n, 40)) for n in range(40)]), WORD_BPE, 1, max_length=16
    )
    sequences = bucket_by_length(chunks, tokens_per_batch=64)
    with with_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            sequences, bucket_by_length(chunks.repartition(2), tokens_per_batch=64)
        )
    write_buckets(sequences, str(tmp_path / "buckets"))
    max_length_rows = spark.read.parquet(
        str(tmp_path / "buckets" / "length=16")
    ).collect()
    batch_sizes = Counter(row.batch for row in max_length_rows)
    assert len(batch_sizes) > 10 and {
        size for batch, size in batch_sizes.items() if batch < max(batch_sizes)
    } == {4}


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert pack_documents(frame(spark, []), WORD_BPE, 1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(frame(spark, []), WORD_BPE, 1, max_length=1000)
