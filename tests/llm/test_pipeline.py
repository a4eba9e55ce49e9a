"""Tests for the pipeline, using a synthetic corpus with rows for each filter stage to remove."""

import pytest

import corpus_pipeline
from stumpline.scale.scratch import stash
from tests.llm.corpus import (
    replace_words,
    frame,
    make_edge_case_rows,
    prose,
    write_table,
)
from tests.support.compare import assert_same_rows

QUESTION = prose(5000, 30)
CLEAN = [(n, prose(n + 100, 120)) for n in range(120)]
TOXIC = [
    (n, f"{prose(n, 60)} stupid idiot {prose(n + 1000, 60)}") for n in range(300, 330)
]
EXACT_DUPLICATES = [(-100, CLEAN[0][1]), (-2, ""), (None, None), (-7, prose(7001, 30))]
NEAR_DUPLICATES = [
    (400, replace_words(CLEAN[1][1], 1, 0)),
    (401, CLEAN[2][1].replace(" ", "\n")),
]
CONTAMINATED = [(500, f"{prose(500, 50)} {QUESTION}")]
DOCUMENTS = [
    *CLEAN,
    *TOXIC,
    EXACT_DUPLICATES[0],
    *NEAR_DUPLICATES,
    *CONTAMINATED,
    *make_edge_case_rows(),
]


@pytest.fixture
def corpus_dir(tmp_path):
    labels = [
        *((doc_id, 0) for doc_id, _ in CLEAN),
        *((doc_id, 1) for doc_id, _ in TOXIC[:25]),
    ]
    write_table(tmp_path, "labels", labels, doc_id="int64", toxic="int32")
    return write_table(
        tmp_path, "benchmark", [(1, QUESTION)], item_id="int64", text="string"
    )


def test_each_stage_removes_only_expected_rows(spark, corpus_dir):
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = frame(spark, DOCUMENTS)
    expected = list(DOCUMENTS)
    for (_, stage), removed_rows in zip(
        filters, [TOXIC, EXACT_DUPLICATES, NEAR_DUPLICATES, CONTAMINATED], strict=True
    ):
        for row in removed_rows:
            expected.remove(row)
        docs = stash(stage(spark, docs, corpus_dir))
        assert docs.dtypes == frame(spark, expected).dtypes
        assert_same_rows(docs, frame(spark, expected))
    assert_same_rows(
        pack(spark, docs, corpus_dir).filter("start = 0").select("doc_id"),
        [row[:1] for row in expected],
    )


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    write_table(corpus_dir, "documents", [], doc_id="int64", text="string")
    assert corpus_pipeline.run_pipeline(spark, corpus_dir).collect() == []
