"""Test exact deduplication against an in-memory reference that groups rows by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stumpline.llm import exact_duplicates, queries
from stumpline.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from stumpline.llm.plain_sql import load_sql
from tests.llm.corpus import frame, make_edge_case_rows, prose
from tests.support.compare import assert_matches_sql, assert_same_rows

DOCUMENTS = [
    *(
        (n, "a third of all rows" if n % 3 == 0 else prose(n % 200, 5))
        for n in range(900)
    ),
    *make_edge_case_rows(),
    (1000, "A third of all rows"),
    (1001, "a third of all rows "),
    (None, "a third of all rows"),
    (1002, prose(-5, 60_000)),
    (1003, prose(-5, 60_000) + "."),
]


def reference_exact_duplicates(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, canonical_id, len(ids), i == ids.index(canonical_id))
            for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "keep, choose, fan_in, runs", [("smallest", min, 2, 11), ("largest", max, 3, 1)]
)
def test_groups_are_independent_of_fan_in_and_partitioning(
    spark, as_if_large, keep, choose, fan_in, runs
):
    result_df = find_exact_duplicates(
        frame(spark, DOCUMENTS).repartition(runs), keep, fan_in
    )
    assert_same_rows(
        result_df.drop("digest"), reference_exact_duplicates(DOCUMENTS, choose)
    )


def test_weak_digest_does_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        frame(spark, DOCUMENTS),
        digest=lambda text: F.left(text, F.lit(1)).cast("binary"),
    )
    assert_same_rows(
        result_df.drop("digest"), reference_exact_duplicates(DOCUMENTS, min)
    )


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates.F, "xxhash64", lambda text: F.length(text).cast("long")
    )
    with pytest.raises(ValueError, match="Different texts"):
        find_exact_duplicates(
            frame(spark, [(1, "ab"), (2, "ba")]), digest=lambda text: F.lit(b"same")
        )


def test_keeps_one_complete_row_per_text(spark, as_if_large):
    rows = [
        (1, "x", "a"),
        (3, "x", "c"),
        (3, "x", "b"),
        (3, "y", "a"),
        (None, "y", "a"),
        (None, "z", "a"),
    ]
    rows += [(None, "z", "a"), (4, None, None), (2, "", "a")]
    expected = [(3, "x", "b"), (3, "y", "a"), (None, "z", "a"), (4, None, None)]
    schema = "doc_id long, text string, source string"
    assert_same_rows(
        drop_exact_duplicates(frame(spark, rows, schema), "largest"),
        frame(spark, expected, schema),
    )


def test_empty_input(spark):
    assert find_exact_duplicates(frame(spark, [])).collect() == []


def test_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample), load_sql("exact_duplicates"), sample
    )
