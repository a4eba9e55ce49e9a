"""Update win records incrementally as documents arrive, retracting the games and wins that a correction supersedes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.json_values import first_date, position_of
from stumpline.functions.scoring import RAIN_RULE, win_percentage
from stumpline.operators.documents.validation import select_accepted, validate_documents
from stumpline.operators.teams.win_records import TEAM_YEAR_KEYS
from stumpline.scale.scratch import stash
from stumpline.scale.sizing import ensure_parallelism
from stumpline.streaming import plumbing


def start_win_records(
    updates: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each document's latest result and applies each batch's deltas to the win records.

    Each result is stored with the one it supersedes, so a replayed batch computes the same deltas.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_sink = plumbing.KeyedSink(
            batch_df.sparkSession, f"{location}/results", ["doc_id"]
        )
        results_sink.write(
            _filter_newer_results(
                stash(_get_latest_results(ensure_parallelism(batch_df))), results_sink
            ),
            batch_id,
        )
        records_sink = plumbing.KeyedSink(
            batch_df.sparkSession, location, TEAM_YEAR_KEYS
        )
        records_sink.add(_compute_deltas(results_sink.changed_by(batch_id)), batch_id)

    return plumbing.start(updates, location, process_batch, every)


def read_win_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the current records of all teams with at least one win."""
    records_df = (
        plumbing.KeyedSink(spark, location, TEAM_YEAR_KEYS).read().filter("wins > 0")
    )
    return records_df.withColumn("winning_percentage", win_percentage("wins", "games"))


def _get_latest_results(updates: DataFrame) -> DataFrame:
    """Return each document's latest valid `version` and its `result`, which is null if excluded from win records."""
    result_sql = f"""struct(
        year({first_date("info.dates")}) AS year, info.gender, info.teams,
        {position_of("info.outcome.winner", "info.teams")} AS winner_pos)"""
    is_eligible_sql = f"info.gender IS NOT NULL AND info.outcome.method IS DISTINCT FROM '{RAIN_RULE}'"
    versions_df = select_accepted(validate_documents(updates)).selectExpr(
        "doc_id",
        "struct(modified_at, update_id) AS version",
        f"if({is_eligible_sql}, {result_sql}, NULL) AS result",
    )
    return (
        versions_df.groupBy("doc_id")
        .agg(F.max(F.struct("version", "result")).alias("it"))
        .select("doc_id", "it.*")
    )


def _filter_newer_results(
    incoming_df: DataFrame, results_sink: plumbing.KeyedSink
) -> DataFrame:
    """Return results that are new or newer than the stored version, with any superseded result as `withdrawn`."""
    stored_df = (
        results_sink.read(incoming_df.select("doc_id"))
        if results_sink.exists
        else incoming_df.limit(0)
    )
    previous_df = stored_df.selectExpr(
        "doc_id", "version AS standing", "result AS withdrawn"
    )
    return (
        incoming_df.join(previous_df, "doc_id", "left")
        .filter("standing IS NULL OR version > standing")
        .drop("standing")
    )


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.selectExpr("stack(2, 1, result, -1, withdrawn) AS (sign, result)")
        .selectExpr("sign", "result.*", "posexplode(result.teams) AS (team_pos, name)")
        .filter("name IS NOT NULL")
        .groupBy(TEAM_YEAR_KEYS)
        .agg(
            F.sum("sign").alias("games"),
            F.expr("sum(if(team_pos = winner_pos, sign, 0)) AS wins"),
        )
    )
