"""Tests for the attention network and quality scoring. The junk passages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from stumpline.llm import attention, queries
from stumpline.llm.arrays import lengths_to_offsets
from stumpline.llm.passages import encode_passages
from stumpline.llm.quality import fit_quality, score_quality
from stumpline.llm.training import in_fold
from tests.llm.corpus import frame, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, label int"
JUNK = " ".join(["BUY!! $$$"] * 32)


def make_document(seed, num_passages, junk_index=None):
    return " ".join(
        JUNK if i == junk_index else prose(100 * seed + i, 64)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_document(n, 1 + n % 13, n % (1 + n % 13) if n % 3 == 0 else None))
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(240)),
        (None, 1),
        (1, None),
        (-1, 0),
        (-5, 1),
        (-7, 1),
        (-7, 1),
    ]
    documents = frame(spark, [*rows, *make_edge_case_rows()])
    return fit_quality(
        documents, frame(spark, labels, LABELS_SCHEMA), max_training_passages=900
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(5, rng).items()
    }
    instances = rng.normal(size=(9, 5))
    offsets = lengths_to_offsets([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        logits = attention.forward(
            {**weights, name: weights[name] + delta}, instances, offsets
        ).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in attention.compute_gradients(
        weights, instances, offsets, labels
    ).items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_passage_encoding_does_not_depend_on_batching():
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "  leading blanks",
        prose(1, 65),
    ]
    batched, offsets = encode_passages(pa.array(texts), 64)
    assert np.array_equal(
        batched,
        np.concatenate([encode_passages(pa.array([text]), 64)[0] for text in texts]),
    )
    assert np.diff(offsets).tolist() == [
        max(-(-len(text.encode().split()) // 64), 1) for text in texts
    ]


def test_attention_identifies_single_junk_passage(spark, model):
    documents = frame(
        spark, [(0, make_document(900, 30, 29)), (1, make_document(900, 30))]
    )
    junk_row, clean_row = sorted(score_quality(documents, model).collect())
    assert junk_row.score < 0.3 < clean_row.score
    assert np.argmax(junk_row.attention) == 29 and sum(
        junk_row.attention
    ) == pytest.approx(1)


def test_handles_edge_cases_empty_input_and_no_labels(spark, model):
    scores = score_quality(frame(spark, make_edge_case_rows()), model).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in scores)
    untrained_model = fit_quality(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert score_quality(frame(spark, []), untrained_model).collect() == []
    assert (
        score_quality(frame(spark, [(1, "any text")]), untrained_model).first().score
        == 0.5
    )


def test_held_out_accuracy(spark, sample):
    assert (
        queries.read_training_labels(spark, sample, "quality")
        .where(in_fold(0, 5))
        .isEmpty()
    )
    scores = queries.quality_scores(spark, sample).where("held_out")
    held_out = scores.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9
