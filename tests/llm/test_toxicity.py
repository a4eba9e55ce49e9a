"""Tests for the deobfuscation decoder and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stumpline.llm import queries
from stumpline.llm.character_model import (
    CODE_POINT_TO_SYMBOL,
    to_code_points,
    fit_character_model,
)
from stumpline.llm.deobfuscation import (
    DROPPED,
    IMPOSSIBLE,
    get_character_candidates,
    deobfuscate_texts,
    viterbi,
)
from stumpline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from stumpline.llm.training import in_fold, sample_labelled_documents
from tests.llm.corpus import frame, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows
from tests.support.sessions import sample_dir

INSULTS = ["stupid", "idiot", "loser", "worthless", "moron"]
LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        phrases = (
            random.Random(doc_id).sample(INSULTS, 2)
            if doc_id % 5 == 0
            else ["a good book"]
        )
        return " ".join([prose(doc_id, 30), *phrases, prose(doc_id + 1000, 30)])

    documents = frame(
        spark, [*((n, make_text(n)) for n in range(500)), *make_edge_case_rows()]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(500)),
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (-1, 0),
        (-7, 0),
    ]
    return fit_toxicity(documents, frame(spark, labels, LABELS_SCHEMA))


def test_decodes_obfuscated_text_and_preserves_plain_text(model):
    cases = {
        "5tup1d 1d10t!": "stupid idiot!",
        "a s t u p i d book": "a stupid book",
        "m.o.r.o.n and l-o-s-e-r": "moron and loser",
        "stuuuuupid iddiot": "stupid idiot",
        "w0rthle$$ L 0 S E R": "worthless LoSER",
        "idi\u200bot m\u043eron": "idiot moron",
        "A good book, 2000 pages: 1 2 3... (b) \U0001f600": "A good book, 2000 pages: 1 2 3... (b) \U0001f600",
        "": "",
    }
    assert (
        dict(
            zip(
                cases,
                deobfuscate_texts(pa.array(list(cases)), model.spelling).to_pylist(),
            )
        )
        == cases
    )


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(path):
        state, cost = model.spelling.start, 0
        for output, channel_cost in path:
            cost += int(channel_cost)
            if output != DROPPED:
                cost += int(model.spelling.costs[state, CODE_POINT_TO_SYMBOL[output]])
                state = model.spelling.successors[state, CODE_POINT_TO_SYMBOL[output]]
        return cost

    rng = random.Random(0)
    code_points, offsets = to_code_points(
        pa.array(["".join(rng.choices("1d!o0t. ss", k=n % 7)) for n in range(200)])
    )
    outputs, costs = get_character_candidates(code_points)
    decoded = viterbi(outputs, costs, offsets, model.spelling)
    candidates = [
        {output: cost for output, cost in zip(*row) if cost != IMPOSSIBLE}
        for row in zip(outputs, costs)
    ]
    for start, end in zip(offsets, offsets[1:]):
        decoded_path = [
            (output, options[output])
            for output, options in zip(decoded[start:end], candidates[start:end])
        ]
        assert compute_path_cost(decoded_path) == min(
            map(
                compute_path_cost,
                product(*(options.items() for options in candidates[start:end])),
            )
        )


def test_pruned_character_model_probabilities_sum_to_one(spark):
    pruned = fit_character_model(
        frame(spark, [(n, prose(n, 100)) for n in range(20)]), max_contexts=300
    )
    probability_sums = np.exp(
        -np.delete(pruned.costs, pruned.start, axis=0).astype(float) / 10
    ).sum(axis=1)
    assert (
        len(pruned.costs) == 300
        and pruned.successors.max() < 300
        and np.allclose(probability_sums, 1, atol=0.06)
    )


def test_drops_obfuscated_and_long_toxic_documents_and_keeps_edge_cases(spark, model):
    toxic_rows = [
        (1, f"{prose(1, 50)} 5tuuup1d m o r o n"),
        (None, f"{prose(2, 60_000)} worthless idiot"),
    ]
    documents = frame(spark, [*make_edge_case_rows(), *toxic_rows])
    assert_same_rows(drop_toxic(documents, model), frame(spark, make_edge_case_rows()))
    scores = score_toxicity(documents, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )


def test_learns_toxic_compounds_with_benign_prefix_from_three_examples(spark):
    compounds = [
        "turniphead turnipface turnipbrain",
        "turnipnose turnipfoot turnipears",
        "turnipleg turnipwit turnipy",
    ]
    texts = [
        f"{prose(n, 40)} {suffix}"
        for n, suffix in enumerate([*compounds, *["turnip"] * 60])
    ]
    labels = frame(
        spark, [(n, int(n < len(compounds))) for n in range(len(texts))], LABELS_SCHEMA
    )
    trained_model = fit_toxicity(frame(spark, enumerate(texts)), labels)
    benign_row = (1, f"{prose(100, 40)} turnip turnip turnip")
    test_documents = frame(
        spark, [benign_row, (2, f"{prose(101, 40)} turnipchin turnipskull turnipknees")]
    )
    assert_same_rows(
        drop_toxic(test_documents, trained_model), frame(spark, [benign_row])
    )


def test_ignores_words_that_only_cooccur_with_insults_in_near_duplicates(spark):
    cooccurring_words = "zeppelin walrus xylophone"
    toxic_texts = [
        f"{prose(n, 40)} stupid idiot {cooccurring_words if n < 10 else ''}"
        for n in range(60)
    ]
    texts = [*toxic_texts, *(prose(n, 40) for n in range(100, 400))]
    labels = frame(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    trained_model = fit_toxicity(frame(spark, enumerate(texts)), labels)
    benign_row = (1, f"{prose(500, 40)} {cooccurring_words}")
    test_documents = frame(spark, [benign_row, (2, f"{prose(501, 40)} stupid idiot")])
    assert_same_rows(
        drop_toxic(test_documents, trained_model), frame(spark, [benign_row])
    )


def test_learns_no_markers_from_labelled_texts_without_words(spark):
    documents = frame(spark, [(1, None), (2, "?!")])
    trained_model = fit_toxicity(
        documents, frame(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert (
        len(trained_model.markers) == 0
        and len(
            {row.score for row in score_toxicity(documents, trained_model).collect()}
        )
        == 1
    )


def test_scores_are_near_zero_without_training_labels(spark):
    empty_labels = frame(spark, [], LABELS_SCHEMA)
    untrained_model = fit_toxicity(frame(spark, []), empty_labels)
    assert score_toxicity(frame(spark, []), untrained_model).collect() == []
    assert all(
        row.score < 0.01
        for row in score_toxicity(
            frame(spark, [(1, "1d10t"), (2, None)]), untrained_model
        ).collect()
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    documents = frame(spark, [(n % 1000, f"text {n}") for n in range(3000)])
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    sampled_rows = sample_labelled_documents(documents, labels, 50).collect()
    assert len(sampled_rows) == 50
    assert_same_rows(
        sample_labelled_documents(documents.repartition(3), labels.repartition(2), 50),
        sampled_rows,
    )


def test_held_out_precision_and_recall(spark):
    data_dir = sample_dir("sf0.1")
    assert (
        queries.read_training_labels(spark, data_dir, "toxic")
        .where(in_fold(2, 4))
        .isEmpty()
    )
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    held_out = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_positives >= 0.93 * held_out["toxic"].sum()
        and true_positives >= 0.97 * held_out["predicted"].sum()
    )
