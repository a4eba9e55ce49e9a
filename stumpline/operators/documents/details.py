"""Extract match metadata from documents: version, toss, officials and person ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.json_values import first_date, json_string, size_or_zero
from stumpline.operators.documents.flatten import with_ids
from stumpline.operators.documents.records import PEOPLE
from stumpline.operators.documents.resolving import resolve_player
from stumpline.operators.documents.validation import validate_documents
from stumpline.scale.skew import splittable_join


def extract_match_details(records: DataFrame) -> DataFrame:
    """Build the meta table, with one row per match. The toss winner and player of the match are null if unresolved."""
    return with_ids(records).selectExpr(
        "matches_id",
        "doc_id",
        "data_version",
        "created",
        "revision",
        "balls_per_over",
        "match_type_number",
        "match_group",
        "toss_decision",
        "if(array_contains(teams, toss_winner), toss_winner, NULL) AS toss_winner",
        f"{resolve_player('player_of_match', 'player_names')} AS player_of_match",
        f"{size_or_zero('umpires')} AS n_officials",
    )


def extract_registered_people(raw_docs: DataFrame) -> DataFrame:
    """Return each (`name`, `person_id`) pair registered in valid documents, with its document count and date range."""
    entries = (
        validate_documents(raw_docs)
        .filter("reason IS NULL")
        .selectExpr(f"{first_date('info.dates')} AS match_date", "body")
        .selectExpr("match_date", f"explode({PEOPLE}) AS (name, person)")
        .selectExpr("match_date", "name", f"{json_string('person')} AS person_id")
        .filter("person_id IS NOT NULL")
    )
    return entries.groupBy("name", "person_id").agg(
        F.count("*").alias("documents"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def with_namesake_count(people: DataFrame) -> DataFrame:
    """Add the number of other people with the same name. Reports that group by name merge these people."""
    namesake_counts = people.groupBy("name").agg((F.count("*") - 1).alias("namesakes"))
    return splittable_join(people, namesake_counts, ["name"])
