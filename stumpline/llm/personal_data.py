"""PII detection using only column expressions, in a single pass with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words adjust the score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.llm.frames import select_texts

CHARS_BEFORE, CHARS_AFTER = 40, 20
# Context boost and penalty. Scores are integer hundredths so that sums compare exactly against a threshold.
SUPPORT, DOUBT = 30, 20
# Context words indicating that the number that follows identifies a thing rather than a person.
NON_PII_CONTEXT = "version|release|build|section|order|invoice|serial|tracking|isbn|sku"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type. `pattern` and `context` are Java regular expressions."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context: str


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(
            F.when(index_from_right % 2 == 1, doubled).otherwise(digit)
        ) - ord("0")

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the IBAN mod-97 checksum, in which letters map to the values 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda span: F.when(
        F.length(_extract_digits(span)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(span)),
    )


def _is_ipv4_address(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear and avoid stack
# overflows on very long runs of letters or digits. The first four types score too high for context to reject them.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        90,
        "e-?mail|mailto|contact|write",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        70,
        "ip|address|host|client|login",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(14, 19),
        75,
        "card|credit|debit|visa|mastercard|amex",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: F.length(_extract_digits(span)).between(10, 15),
        70,
        "phone|telephone|tel|mobile|call|fax",
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        passes_mod_97,
        75,
        "iban|account|bank|transfer",
    ),
    Recogniser(
        "short_card",
        r"4(?<![\w-]4)[0-9]{12}(?![ -]?[0-9])\b",
        _make_card_validator(13, 13),
        35,
        "card|credit|debit|visa",
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![\w+()-].)(?<![0-9)] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![.-]?\w)",
        lambda span: F.length(_extract_digits(span)).between(10, 11),
        35,
        "phone|telephone|tel|mobile|call|fax",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda span: ~span.rlike("^(000|666|9)|-00-|0000$"),
        35,
        "ssn|social security|taxpayer",
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` (`kind`, `start`, `end`, `score`) scoring at least `min_score`.

    Each recogniser takes its leftmost non-overlapping matches and drops those that fail validation, without retrying
    a shorter match. A match must contain a digit or an at sign. Spans of different types may overlap. They are sorted
    by start, then by recogniser order. Positions are zero-based code point offsets, and the end is exclusive.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    text = F.col("text")
    candidates = F.concat(
        *(
            _find_scored_spans(text, recogniser, order)
            for order, recogniser in enumerate(recognisers)
        )
    )
    confirmed = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    spans = F.transform(
        confirmed,
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )
    return select_texts(documents).select(
        "doc_id",
        F.when(text.rlike("[0-9@]"), spans).otherwise(F.array()).alias("spans"),
    )


def _find_scored_spans(text: Column, recogniser: Recogniser, order: int) -> Column:
    """Return a span per match, with a null score if invalid. Offsets are prefix sums of the gap and match lengths."""

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            score = _score_match(recogniser, before=gaps[i], after=gaps[i + 1])
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                F.when(recogniser.is_valid(matches[i]), score).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(_prefix_sums(segment_lengths), build_span)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, recogniser.pattern))
        return _evaluate_once(
            F.struct(matches.alias("matches"), gaps.alias("gaps")), locate_matches
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), matches_to_spans
    )


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    """Score a match using its context window, which stops at adjacent matches of the same pattern."""
    before = F.right(before, F.lit(CHARS_BEFORE))
    after = F.left(after, F.lit(CHARS_AFTER))
    has_pii_context = (
        F.concat_ws(" ", before, after)
        .rlike(rf"(?i)\b({recogniser.context})\b")
        .cast("int")
    )
    has_non_pii_context = before.rlike(rf"(?i)\b({NON_PII_CONTEXT})\b").cast("int")
    return (
        F.least(
            recogniser.score + SUPPORT * has_pii_context - DOUBT * has_non_pii_context,
            F.lit(100),
        )
        / 100
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, which is O(n log n) where appending to an array would be O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            scan_step,
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it in a loop over an array."""
    return F.transform(F.array(value), func)[0]
