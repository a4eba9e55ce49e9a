"""Deduplicate and version documents that are resent as duplicates or corrections.

The latest version is determined by `modified_at`, with ties broken by the higher `update_id`. Arrival order has
no effect, and an invalid version never replaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.scratch import stash
from stumpline.scale.skew import splittable_join

VERSION_ORDER = ("modified_at", "update_id")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest valid version of each document, plus one row per invalid update.

    Partial aggregation runs in each task first, so a document with many versions or duplicates does not cause skew.
    """
    invalid_update_id = F.when(F.col("reason").isNotNull(), F.col("update_id"))
    latest_record = F.max_by(
        F.struct(*records.columns), F.struct(*VERSION_ORDER)
    ).alias("newest")
    return (
        records.groupBy("doc_id", invalid_update_id)
        .agg(latest_record)
        .select("newest.*")
    )


def drop_stale_versions(versions: DataFrame, stored_matches: DataFrame) -> DataFrame:
    """Drop valid versions that are no newer than the same document's version in `stored_matches`.

    A match loaded from a file has null version fields, so it sorts before every update.
    """
    version = F.struct(*VERSION_ORDER)
    stored_versions = stored_matches.groupBy("doc_id").agg(
        F.max(version).alias("standing")
    )
    should_keep = (
        F.isnotnull("reason") | F.isnull("standing") | (version > F.col("standing"))
    )
    return (
        splittable_join(versions, stored_versions, ["doc_id"], "left")
        .filter(should_keep)
        .drop("standing")
    )


def build_document_history(records: DataFrame) -> DataFrame:
    """Return one row per valid update, with its per-document version number and changes to the winner and total runs."""
    total_runs = "aggregate(balls, 0L, (total, ball) -> total + ball.runs_batter + ball.runs_extras)"
    versions = records.selectExpr(
        "update_id", "doc_id", "modified_at", "outcome.winner", f"{total_runs} AS runs"
    ).distinct()
    ordered_versions = OrderedGroups.of(versions, ["doc_id"], VERSION_ORDER)
    history = (
        ordered_versions.with_row_number("version")
        .with_neighbours("update_id", "winner", "runs")
        .rows
    )
    return history.selectExpr(
        "update_id",
        "doc_id",
        "int(version) AS version",
        "next.update_id AS replaced_by",
        "winner",
        "runs",
        "if(version > 1, winner IS DISTINCT FROM previous.winner, NULL) AS winner_changed",
        "runs - previous.runs AS runs_change",
    )


def find_duplicate_documents(raw_docs: DataFrame) -> DataFrame:
    """Return each `doc_id` that is an exact duplicate of an `original`, the lowest `doc_id` with the same body.

    Hashes are shuffled instead of bodies, and each duplicate joins to a single row, no matter how many there are.
    """
    hashes = stash(
        raw_docs.filter("body <> ''").selectExpr("doc_id", "sha2(body, 256) AS sha256")
    )
    hash_groups = hashes.groupBy("sha256").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("files")
    )
    duplicates = splittable_join(
        hashes, hash_groups.filter("files > 1"), ["sha256"]
    ).filter("doc_id <> original")
    return duplicates.select("doc_id", "original", "files", "sha256")
