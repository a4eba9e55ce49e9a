"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from stumpline.llm import queries
from stumpline.llm.decontamination import drop_contaminated, find_contamination
from stumpline.llm.plain_sql import load_sql
from tests.llm.corpus import frame, make_edge_case_rows, prose, write_table
from tests.support.compare import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = prose(100, 25)
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, "Which of these: " + QUESTION),
    (3, "Été, TWO words"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, prose(101, 12)),
    (7, prose(102, 7)),
]
DOCUMENTS = [
    *make_edge_case_rows(),
    (1, f"{prose(1, 20)} {QUESTION} {prose(2, 20)}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " --\n".join(QUESTION.split()[15:]).replace("a", "A")),
    (4, " ".join(reversed(QUESTION.split()))),
    (5, "Été two_words, été two words"),
    (6, f"{prose(3, 40_000)} {prose(101, 12)}"),
    (7, f"{prose(102, 7)} {prose(102, 7)}"),
    (7, prose(4, 20)),
    (None, QUESTION),
]


def reference_decontamination(documents, items, width=10):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngrams = {
        (item_id, words[i : i + width])
        for item_id, text in items
        if (words := tokenize(text))
        for i in range(max(len(words) - width + 1, 1))
    }
    for doc_id, text in documents:
        words = tokenize(text)
        starts = range(len(words))
        hits = [
            (item, i, len(ngram))
            for item, ngram in ngrams
            for i in starts
            if words[i : i + len(ngram)] == ngram
        ]
        matched_positions = {
            pos for _, i, length in hits for pos in range(i, i + length)
        }
        yield doc_id, len(words), len(matched_positions), sorted(
            {item for item, *_ in hits} - {None}
        ), bool(hits)


def run_decontamination(spark, documents, items, width=10):
    result_df = find_contamination(
        frame(spark, documents), frame(spark, items, ITEMS_SCHEMA), width
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_edge_cases_match_reference(spark, as_if_large):
    assert_same_rows(
        run_decontamination(spark, DOCUMENTS, ITEMS),
        reference_decontamination(DOCUMENTS, ITEMS),
    )


@pytest.mark.parametrize("width", [2, 10])
def test_frequent_shingles_from_small_vocabulary_match_reference(spark, width):
    rng = random.Random(width)

    def make_rows(count, min_words, max_words):
        return [
            (n, " ".join(rng.choices("abc", k=rng.randint(min_words, max_words))))
            for n in range(count)
        ]

    documents = make_rows(150, 0, 200)
    items = make_rows(30, 6, 16)
    assert_same_rows(
        run_decontamination(spark, documents, items, width),
        reference_decontamination(documents, items, width),
    )


def test_drops_only_contaminated_rows(spark, as_if_large):
    clean_rows = [
        row
        for row, result in zip(DOCUMENTS, reference_decontamination(DOCUMENTS, ITEMS))
        if not result[-1]
    ]
    assert_same_rows(
        drop_contaminated(frame(spark, DOCUMENTS), frame(spark, ITEMS, ITEMS_SCHEMA)),
        frame(spark, clean_rows),
    )


def test_empty_tables(spark):
    assert run_decontamination(spark, [], ITEMS).collect() == []
    assert_same_rows(
        run_decontamination(spark, [(1, "a b")], []), [(1, 2, 0, [], False)]
    )


def test_query_matches_sql(spark, sample, tmp_path):
    short_documents = [row for row in DOCUMENTS if len(row[1] or "") < 9999]
    write_table(tmp_path, "documents", short_documents, doc_id="int64", text="string")
    for data_dir in (
        sample,
        write_table(tmp_path, "benchmark", ITEMS, item_id="int64", text="string"),
    ):
        result_df = queries.benchmark_contamination(spark, data_dir)
        assert_matches_sql(result_df, load_sql("benchmark_contamination"), data_dir)
