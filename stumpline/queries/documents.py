"""Queries that profile, validate and flatten raw match documents.

The `flatten_` queries cover valid documents only, and identify each row by `doc_id` and zero-based array positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.operators.documents import (
    details,
    flatten,
    profiling,
    resolving,
    validation,
    versions,
)
from stumpline.operators.documents.records import (
    PLAY_FIELDS,
    parse_match_records,
    parse_valid_records,
)
from stumpline.operators.frames import union_by_name
from stumpline.queries.inputs import (
    archive_members,
    match_files,
    match_updates,
    get_output_folder,
)
from stumpline.sources.archives import members_to_documents
from stumpline.sources.table_folder import new_load_id

BALL_KEYS = ("doc_id", "innings_pos", "over_pos", "ball_pos")


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_records(match_files(spark, data_dir))


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per valid document, with the winner's position in the team list.

    The date is the first one listed. `winner_pos` is null unless the outcome's winner exactly matches a listed
    team; winning a tie-break does not count as a win.
    """
    fixture_columns = [
        "event_name",
        "match_number",
        "match_type",
        "venue",
        "city",
        "match_date",
        "year",
    ]
    matches_df = flatten.matches(_read_valid_records(spark, data_dir))
    return matches_df.select(
        "doc_id", *fixture_columns, "gender", "overs", "team_type", "winner_pos"
    )


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team in each match.

    Non-string entries in the team list are skipped but still count towards `team_pos`. Repeated names are not
    deduplicated.
    """
    return flatten.teams(_read_valid_records(spark, data_dir)).select(
        "doc_id", "team_pos", "name", "team_type"
    )


def flatten_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result, method, margin and tie-break teams of each match.

    A missing margin is null rather than 0. Each `_pos` column is the first position of that name in the team list,
    or null if it is not found.
    """
    margin_columns = ["by_runs", "by_innings", "by_wickets"]
    df = flatten.outcomes(_read_valid_records(spark, data_dir))
    return df.select(
        "doc_id",
        "method",
        "result",
        *margin_columns,
        "winner_pos",
        "bowl_out_pos",
        "eliminator_pos",
    )


def flatten_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roster entry, with its team in that match.

    Rosters of unlisted teams are excluded. Null and duplicate entries are kept.
    """
    return flatten.players(_read_valid_records(spark, data_dir)).select(
        "doc_id", "team_pos", "player_pos", "team", "name"
    )


def flatten_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per innings, with its batting team resolved.

    Innings with no overs or an unlisted team are kept; `team_pos` is null for an unlisted team.
    """
    return flatten.innings(_read_valid_records(spark, data_dir)).select(
        "doc_id", "innings_pos", "team", "team_pos"
    )


def flatten_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per over of every innings.

    `over_number` is the source value and may have gaps or duplicates; `over_pos` gives the order of play.
    """
    overs_df = flatten.overs(_read_valid_records(spark, data_dir))
    return overs_df.select(
        "doc_id", "innings_pos", "over_pos", "over_number", "n_deliveries"
    )


def flatten_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ball, with its runs and its batter, bowler and non-striker resolved within the match.

    A reference such as '1/4' is the `team_pos` and `player_pos` of the first roster entry with that name. If no
    entry matches, the reference is null and the row is kept.
    """
    return flatten.deliveries(_read_valid_records(spark, data_dir)).select(
        *BALL_KEYS,
        "batter",
        "batter_ref",
        "bowler_ref",
        "non_striker_ref",
        "runs_batter",
        "runs_extras",
        "total_runs",
    )


def flatten_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dismissal, with the dismissed player resolved within the match.

    A ball may have several dismissals, and the dismissed player need not be the striker. References use the same
    format as `flatten_deliveries`.
    """
    wickets_df = flatten.wickets(_read_valid_records(spark, data_dir))
    return wickets_df.select(
        *BALL_KEYS, "wicket_pos", "player_out", "player_out_ref", "kind"
    )


def flatten_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ball and type of extra.

    All types are kept as written, including unknown types and those with a zero or null amount.
    """
    return flatten.extras(_read_valid_records(spark, data_dir)).selectExpr(
        *BALL_KEYS, "extra_type", "count AS extra_count"
    )


def flatten_match_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `meta` and `officials` tables, and return each match's version, toss and player of the match.

    These fields never invalidate a document, so a value with an unexpected JSON type becomes null. A toss winner
    or player of the match not listed in the match also becomes null.
    """
    folder = get_output_folder(spark, output, "details")
    load_id = new_load_id()
    headers_df = folder.stage(
        "headers", _read_valid_records(spark, data_dir).drop(*PLAY_FIELDS), load_id
    )
    officials_df = flatten.officials(headers_df).select("id", "matches_id", "name")
    folder.publish(
        {"meta": details.extract_match_details(headers_df), "officials": officials_df},
        load_id=load_id,
    )
    return folder.read("meta").drop("matches_id")


def build_player_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `registry` of person ids, and report which names map to more than one person.

    One row per `name` and `person_id` pair in the valid documents, with its `documents` count and date range.
    `namesakes` counts the other ids with the same name.
    """
    people_df = details.extract_registered_people(match_files(spark, data_dir))
    folder = get_output_folder(spark, output, "registry").publish(
        {"registry": people_df}
    )
    return details.with_namesake_count(folder.read("registry"))


def quarantine_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate documents, storing accepted ones as parsed records and rejected ones with their reason and raw body.

    Both are written in a single pass to the `documents` table, partitioned by `status`.
    """
    records_df = parse_match_records(match_files(spark, data_dir))
    classified_df = records_df.selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'rejected') AS status"
    )
    folder = get_output_folder(spark, output, "quarantine").publish(
        {"documents": classified_df}, partition_by="status"
    )
    return folder.read("documents").select("doc_id", "status", "reason")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every required field missing from each document, so that the sender can fix them all at once.

    One row per `doc_id` and `field`, such as 'ball.runs.batter', with its `occurrences`. Null counts as missing.
    Malformed documents cannot be checked, and complete ones produce no rows.
    """
    return validation.find_missing_fields(match_files(spark, data_dir))


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate table constraints: strings over the length limit and invalid match dates.

    One row per `doc_id` and `field`, with its `occurrences` and the `max_length` found, in code points. Every
    well-formed document is checked, even if it lacks required fields.
    """
    return validation.find_limit_violations(match_files(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, archive members and updates that pass validation, and the failures by reason.

    One row per `source` and `status`, with its `share` of that source. An unreadable archive counts as one
    document, and duplicate updates are counted once.
    """
    sources = {
        "files": match_files(spark, data_dir),
        "archives": members_to_documents(archive_members(spark, data_dir)),
    }
    documents_df = union_by_name(
        df.withColumn("source", F.lit(source)) for source, df in sources.items()
    )
    # Deduplicate updates after validation to shuffle validation results rather than document bodies.
    updates_df = (
        validation.validate_documents(match_updates(spark, data_dir))
        .select("update_id", "reason")
        .distinct()
    )
    results_df = validation.validate_documents(documents_df).select("source", "reason")
    return validation.count_by_status(
        results_df.union(updates_df.selectExpr("'updates' AS source", "reason"))
    )


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that do not resolve within their document and would silently drop wins or balls from reports.

    One row per `doc_id`, `role` and `name`. Team names are looked up in the team list, and player names in the
    rosters of listed teams.
    """
    return resolving.find_unresolved_names(_read_valid_records(spark, data_dir))


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in the documents.

    One row per `level` (top, info, innings or ball), `field` and `json_type`, with its `occurrences` and the number
    of `documents` that contain it. Invalid documents are included as long as they are JSON objects.
    """
    return profiling.profile_fields(match_files(spark, data_dir))


def find_copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate files, each of which would load as a separate match.

    One row per duplicate, with the `original` to keep and the number of `files` with the same content.
    """
    return versions.find_duplicate_documents(match_files(spark, data_dir))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of updated documents, flagging updates that changed a result.

    One row per valid update, with its `version` in save order and the update that it was `replaced_by`.
    `winner_changed` and `runs_change` compare it with the previous version.
    """
    return versions.build_document_history(
        parse_valid_records(match_updates(spark, data_dir))
    )
