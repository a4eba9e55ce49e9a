"""Validate documents before loading. Every delivery is checked within its document's row, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions.json_values import flatten_arrays, first_date, size_or_zero
from stumpline.operators.documents.parsing import (
    parse_documents,
    with_play_arrays,
    with_column_evaluated_once,
)


def _indicator(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _count_matching(array_column: str, condition: str) -> str:
    return size_or_zero(f"filter({array_column}, it -> {condition})")


# Missing-value count for each required field. Fields nested in a missing `info` or `runs` are not reported.
MISSING_FIELD_COUNTS = {
    "info": _indicator("info IS NULL"),
    "innings": _indicator(f"{size_or_zero('innings')} = 0"),
    "info.event": _indicator("info IS NOT NULL AND info.event IS NULL"),
    "info.outcome": _indicator("info IS NOT NULL AND info.outcome IS NULL"),
    "info.dates": _indicator(f"info IS NOT NULL AND {size_or_zero('info.dates')} = 0"),
    "info.teams": _indicator("info IS NOT NULL AND info.teams IS NULL"),
    "info.players": _indicator("info IS NOT NULL AND info.players IS NULL"),
    "innings.team": _count_matching("innings", "it.team IS NULL"),
    "over.over": _count_matching("all_overs", "it.over IS NULL"),
    "ball.batter": _count_matching("all_balls", "it.batter IS NULL"),
    "ball.bowler": _count_matching("all_balls", "it.bowler IS NULL"),
    "ball.non_striker": _count_matching("all_balls", "it.non_striker IS NULL"),
    "ball.runs": _count_matching("all_balls", "it.runs IS NULL"),
    "ball.runs.batter": _count_matching(
        "all_balls", "it.runs IS NOT NULL AND it.runs.batter IS NULL"
    ),
    "ball.runs.extras": _count_matching(
        "all_balls", "it.runs IS NOT NULL AND it.runs.extras IS NULL"
    ),
    "wicket.player_out": _count_matching("all_wickets", "it.player_out IS NULL"),
    "wicket.kind": _count_matching("all_wickets", "it.kind IS NULL"),
}

# For each stored text column: its maximum length in code points, and SQL for its source values in a document.
FIELD_LENGTH_LIMITS = {
    "event_name": (100, "array(info.event.name)"),
    "match_type": (10, "array(info.match_type)"),
    "venue": (100, "array(info.venue)"),
    "city": (150, "array(info.city)"),
    "gender": (10, "array(info.gender)"),
    "team_type": (50, "array(info.team_type)"),
    "method": (20, "array(info.outcome.method)"),
    "result": (20, "array(info.outcome.result)"),
    "team": (150, "info.teams"),
    "player": (150, flatten_arrays("map_values(info.players)")),
    "kind": (150, "all_wickets.kind"),
    "extra_type": (
        50,
        flatten_arrays("transform(all_balls, it -> map_keys(it.extras))"),
    ),
}
OVERLONG_VALUES = {
    field: f"filter({values}, text -> length(text) > {limit})"
    for field, (limit, values) in FIELD_LENGTH_LIMITS.items()
}

INVALID_DATE_CONDITION = (
    f"{size_or_zero('info.dates')} > 0 AND {first_date('info.dates')} IS NULL"
)

# Rules are evaluated in order, and the first match sets the rejection reason.
REJECTION_RULES = {
    "malformed_json": "malformed",
    "missing_field": " OR ".join(
        f"{count_expr} > 0"
        for field, count_expr in MISSING_FIELD_COUNTS.items()
        if field not in ("info.event", "innings")
    ),
    "missing_event": f"{MISSING_FIELD_COUNTS['info.event']} > 0",
    "no_innings": f"{MISSING_FIELD_COUNTS['innings']} > 0",
    "bad_date": INVALID_DATE_CONDITION,
    "too_long": " OR ".join(
        f"array_size({values}) > 0" for values in OVERLONG_VALUES.values()
    ),
}


def validate_documents(raw_docs: DataFrame, require_event: bool = True) -> DataFrame:
    """Parse `body` and add a rejection `reason`, which is null for valid documents.

    A `source_error` column, if present, takes precedence. If `require_event` is false, matches outside any
    competition are also valid.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
        if require_event or reason != "missing_event"
    )
    if "source_error" in raw_docs.columns:
        when_clauses = f"WHEN source_error IS NOT NULL THEN source_error {when_clauses}"
    validated_docs = with_column_evaluated_once(
        with_play_arrays(parse_documents(raw_docs)),
        "reason",
        f"CASE {when_clauses} END",
    )
    return validated_docs.drop(
        "source_error", "malformed", "all_overs", "all_balls", "all_wickets"
    )


def select_accepted(validated_docs: DataFrame) -> DataFrame:
    return validated_docs.filter("reason IS NULL").drop("reason", "body")


def select_rejected(validated_docs: DataFrame) -> DataFrame:
    """Return each rejected document's `doc_id`, `update_id` (null for non-updates), `reason`, raw `body` and its hash."""
    update_id = (
        "update_id"
        if "update_id" in validated_docs.columns
        else "cast(NULL AS bigint) AS update_id"
    )
    rejected_docs = validated_docs.filter("reason IS NOT NULL")
    return rejected_docs.selectExpr(
        "doc_id", update_id, "reason", "body", "sha2(body, 256) AS body_sha256"
    )


def find_missing_fields(raw_docs: DataFrame) -> DataFrame:
    """Return each required `field` missing from a well-formed document, with its `occurrences`."""
    count_structs = ", ".join(
        f"struct('{field}' AS field, bigint({count_expr}) AS occurrences)"
        for field, count_expr in MISSING_FIELD_COUNTS.items()
    )
    return (
        _parse_well_formed(raw_docs)
        .selectExpr("doc_id", f"inline(array({count_structs}))")
        .filter("occurrences > 0")
    )


def find_limit_violations(raw_docs: DataFrame) -> DataFrame:
    """Return each `field` of a well-formed document that exceeds its length limit or holds an invalid match date."""
    length_exprs = {
        field: f"transform({values}, text -> length(text))"
        for field, values in OVERLONG_VALUES.items()
    }
    length_exprs["match_date"] = (
        f"if({INVALID_DATE_CONDITION}, array(cast(NULL AS int)), NULL)"
    )
    length_structs = ", ".join(
        f"struct('{field}' AS field, {expression} AS lengths)"
        for field, expression in length_exprs.items()
    )
    return (
        _parse_well_formed(raw_docs)
        .selectExpr("doc_id", f"inline(array({length_structs}))")
        .filter("array_size(lengths) > 0")
        .selectExpr(
            "doc_id",
            "field",
            "bigint(array_size(lengths)) AS occurrences",
            "array_max(lengths) AS max_length",
        )
    )


def count_by_status(validated_docs: DataFrame) -> DataFrame:
    """Count `documents` by `source` and status (loaded or rejection reason), with their `share` of that source."""
    status = F.coalesce("reason", F.lit("loaded")).alias("status")
    counts = validated_docs.groupBy("source", status).agg(
        F.count("*").alias("documents")
    )
    return counts.withColumn(
        "share",
        F.col("documents") / F.sum("documents").over(Window.partitionBy("source")),
    )


def _parse_well_formed(raw_docs: DataFrame) -> DataFrame:
    return with_play_arrays(parse_documents(raw_docs).filter("NOT malformed"))
