"""Tests for PII detection against a plain regex reference. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from stumpline.llm import queries
from stumpline.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    get_executed_plan,
    read_table_rows,
    write_table,
)
from tests.support.compare import assert_same_rows


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(span)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_personal_data(rows):
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [sum(span[-1] == kind for span in spans) for kind in RULES]
        yield doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def detect_spans(spark, texts):
    rows = sorted(find_personal_data(frame(spark, enumerate(texts))).collect())
    return [
        [(kind, texts[doc_id][start:end], score) for kind, start, end, score in spans]
        for doc_id, spans in rows
    ]


def test_query_matches_reference_on_sample_and_fuzzed_data(spark, sample, tmp_path):
    fragments = [
        *"@.-+ _()\n7é\U0001f600",
        "a@b.c",
        "x.y",
        "10.0.0.1",
        "256.",
        "000255.",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "378282246310005", "+4930", "0" * 14]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(3000)
    ]
    rows += [row for row in make_edge_case_rows() if row[0] != -6]
    for data_dir in (
        sample,
        write_table(tmp_path, "documents", rows, doc_id="int64", text="string"),
    ):
        result = queries.personal_data(spark, data_dir)
        assert_same_rows(
            result.drop("spans"),
            reference_personal_data(
                read_table_rows(data_dir, "documents", "doc_id", "text")
            ),
        )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.75)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "Visa 4222222222222": [("short_card", "4222222222222", 0.65)],
        "item 4222222222222": [],
        "card 4111111111111112": [],
        "123-45-6789 is my SSN": [("ssn", "123-45-6789", 0.65)],
        "part 123-45-6789, or ssn 000-45-6789 in a far longer sentence".replace(
            ", or", " " * 30
        ): [],
        "call (555) 010-9999 today": [("local_phone", "(555) 010-9999", 0.65)],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 1.0)],
        "version 10.2.3.4": [("ip", "10.2.3.4", 0.5)],
        "client 10.2.3.4": [("ip", "10.2.3.4", 1.0)],
    }
    assert dict(zip(cases, detect_spans(spark, list(cases)))) == cases


@pytest.mark.parametrize("filler", ["7", "a", "1 ", "a.", "+1", "@a."])
def test_long_repetitive_input_does_not_hang_or_overflow(spark, filler):
    [spans] = detect_spans(
        spark, [filler * 100_000 + "; a@b" + ".c" * 50_000 + " 10.0.0.1"]
    )
    assert [(kind, len(text)) for kind, text, _ in spans[-2:]] == [
        ("email", 100_003),
        ("ip", 8),
    ]


def test_handles_many_spans_edge_cases_and_empty_input(spark):
    assert detect_spans(spark, ["é 10.0.0.1, " * 20_000]) == [
        [("ip", "10.0.0.1", 0.7)] * 20_000
    ]
    assert_same_rows(
        find_personal_data(frame(spark, make_edge_case_rows())),
        [(doc_id, []) for doc_id, _ in make_edge_case_rows()],
    )
    assert find_personal_data(frame(spark, [])).collect() == []
