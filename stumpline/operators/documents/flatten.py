"""Flatten valid match records into the nine tables without a shuffle.

Each builder identifies its rows in two ways: by `doc_id` and zero-based array positions, and by primary and foreign
keys. Callers select the columns they need, and Spark prunes the rest. An id is the row's path within its document,
so it is deterministic across runs and independent of file read order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stumpline.functions.json_values import json_string, path_key
from stumpline.model import BALL_ROLES, MatchTables, table_columns
from stumpline.operators.documents.resolving import (
    resolve_player,
    resolve_team,
    team_position,
)

# The array positions that locate each row type within a match.
TEAM_POSITION_COLUMNS = ("team_pos",)
PLAYER_POSITION_COLUMNS = (*TEAM_POSITION_COLUMNS, "player_pos")
INNINGS_POSITION_COLUMNS = ("innings_pos",)
OVER_POSITION_COLUMNS = (*INNINGS_POSITION_COLUMNS, "over_pos")
BALL_POSITION_COLUMNS = (*OVER_POSITION_COLUMNS, "ball_pos")

# Ancestor ids are denormalized onto loaded rows so that readers can skip the joins up to the match.
ADDED_COLUMNS = {
    "matches": ["outcome_id", "doc_id", "update_id", "modified_at", "year"],
    "teams": ["year"],
    "outcomes": ["year"],
    "players": ["matches_id", "year"],
    "innings": ["year"],
    "overs": ["matches_id", "year"],
    "deliveries": ["total_runs", "batter", "inning_id", "matches_id", "year"],
    "wickets": ["matches_id", "year"],
    "extras": ["matches_id", "year"],
}
DETAIL_COLUMNS = {
    "meta": ["data_version", "created", "revision", "matches_id", "year"],
    "officials": ["id", "name", "matches_id", "year"],
    "registry": ["id", "person_id", "player_id", "matches_id", "year"],
}


def to_tables(records: DataFrame) -> MatchTables:
    """Flatten valid match records into the nine related tables, plus the detail tables if there is a `people` column."""
    builders = (
        matches,
        teams,
        outcomes,
        players,
        innings,
        overs,
        deliveries,
        wickets,
        extras,
    )
    builders_by_name = {
        builder.__name__: builder for builder in (*builders, meta, officials, registry)
    }
    columns = {
        name: [*table_columns(name), *added_columns]
        for name, added_columns in ADDED_COLUMNS.items()
    } | DETAIL_COLUMNS
    records = with_ids(records)
    return MatchTables(
        lambda name: builders_by_name[name](records).selectExpr(*columns[name]),
        "people" in records.columns,
    )


def matches(records: DataFrame) -> DataFrame:
    """Return one header row per document. The winner comes only from `outcome.winner`, never from a tie-break."""
    null_version_columns = [
        "cast(NULL AS bigint) AS update_id",
        "cast(NULL AS timestamp_ntz) AS modified_at",
    ]
    return with_ids(records).selectExpr(
        "*",
        "matches_id AS id",
        "matches_id AS outcome_id",
        f"{team_position('outcome.winner')} AS winner_pos",
        f"{resolve_team('outcome.winner')} AS winner_id",
        f"{resolve_team('toss_winner')} AS toss_winner_id",
        f"{resolve_player('player_of_match')} AS player_of_match_id",
        *([] if "update_id" in records.columns else null_version_columns),
    )


def teams(records: DataFrame) -> DataFrame:
    """Return one row per team name listed in a document, including duplicates."""
    listed_teams = with_ids(records).selectExpr(
        "*", "posexplode_outer(teams) AS (team_pos, name)"
    )
    return listed_teams.filter("name IS NOT NULL").selectExpr(
        "*", f"{_id(*TEAM_POSITION_COLUMNS)} AS id"
    )


def outcomes(records: DataFrame) -> DataFrame:
    """Return one row per document with its result, method, margin, winner and tie-break teams."""
    roles = ("winner", "bowl_out", "eliminator")
    return with_ids(records).selectExpr(
        "*",
        "matches_id AS id",
        "outcome.method",
        "outcome.result",
        *(f"outcome.by.{unit} AS by_{unit}" for unit in ("runs", "innings", "wickets")),
        *(f"{team_position(f'outcome.{role}')} AS {role}_pos" for role in roles),
        *(f"{resolve_team(f'outcome.{role}')} AS {role}_id" for role in roles),
    )


def players(records: DataFrame) -> DataFrame:
    """Return one row per roster entry of a listed team, including null and duplicate entries."""
    return _unnest(records, "roster", "team_pos").selectExpr(
        "*",
        f"{_id(*PLAYER_POSITION_COLUMNS)} AS id",
        f"{_id(*TEAM_POSITION_COLUMNS)} AS team_id",
        "teams[team_pos] AS team",
    )


def innings(records: DataFrame) -> DataFrame:
    """Return one row per innings with its batting team, including innings with no overs."""
    exploded_innings = with_ids(records).selectExpr(
        "*", "posexplode(innings_teams) AS (innings_pos, team)"
    )
    return exploded_innings.selectExpr(
        "*",
        f"{_id(*INNINGS_POSITION_COLUMNS)} AS id",
        f"{team_position('team')} AS team_pos",
        f"{resolve_team('team')} AS team_id",
    )


def overs(records: DataFrame) -> DataFrame:
    """Return one row per over. Over numbers come from the scorer and may have gaps or duplicates."""
    return _unnest(records, "overs_bowled", "over_pos").selectExpr(
        "*",
        f"{_id(*OVER_POSITION_COLUMNS)} AS id",
        f"{_id(*INNINGS_POSITION_COLUMNS)} AS inning_id",
    )


def deliveries(records: DataFrame) -> DataFrame:
    """Return one row per delivery. Each `_ref` column identifies a player as 'team position/roster position'."""
    return _unnest(records, "balls", "ball_pos").selectExpr(
        "*",
        f"{_id(*BALL_POSITION_COLUMNS)} AS id",
        f"{_id(*OVER_POSITION_COLUMNS)} AS over_id",
        f"{_id(*INNINGS_POSITION_COLUMNS)} AS inning_id",
        *(f"{resolve_player(role)} AS {role}_id" for role in BALL_ROLES),
        *(
            f"{resolve_player(role, 'player_refs')} AS {role}_ref"
            for role in BALL_ROLES
        ),
        "bigint(runs_batter) + runs_extras AS total_runs",
    )


def wickets(records: DataFrame) -> DataFrame:
    """Return one row per dismissal; a delivery can have several."""
    return _unnest(records, "wickets", "wicket_pos").selectExpr(
        "*",
        f"{_id(*BALL_POSITION_COLUMNS, 'wicket_pos')} AS id",
        f"{_id(*BALL_POSITION_COLUMNS)} AS delivery_id",
        f"{resolve_player('player_out')} AS player_out_id",
        f"{resolve_player('player_out', 'player_refs')} AS player_out_ref",
    )


def extras(records: DataFrame) -> DataFrame:
    """Return one row per delivery and extra type, without filtering on type or amount."""
    return _unnest(records, "extras", "extra_pos").selectExpr(
        "*",
        f"{_id(*BALL_POSITION_COLUMNS, 'extra_pos')} AS id",
        f"{_id(*BALL_POSITION_COLUMNS)} AS delivery_id",
    )


def meta(records: DataFrame) -> DataFrame:
    """Return one row per document with its version metadata, including documents that have none."""
    return with_ids(records)


def officials(records: DataFrame) -> DataFrame:
    """Return one row per umpire listed in a match, including duplicates."""
    umpires = with_ids(records).selectExpr(
        "*", "posexplode(umpires) AS (umpire_pos, name)"
    )
    return umpires.selectExpr("*", f"{_id('umpire_pos')} AS id")


def registry(records: DataFrame) -> DataFrame:
    """Return one row per roster entry whose name has a person id in the same document."""
    person_id = json_string("try_element_at(people, name)")
    entries = players(records).selectExpr(
        "*", "id AS player_id", f"{person_id} AS person_id"
    )
    return entries.filter("person_id IS NOT NULL")


def with_ids(records: DataFrame) -> DataFrame:
    """Add `year`, `matches_id` and the team and player lookup arrays, unless already present.

    The year is part of the id, so reloading a single year cannot cause id collisions with other years.
    """
    if "matches_id" in records.columns:
        return records
    keyed_records = records.selectExpr(
        "*",
        "year(match_date) AS year",
        "year(match_date) || '/' || doc_id AS matches_id",
    )
    return keyed_records.selectExpr(
        "*",
        f"transform(teams, (team, team_pos) -> {_id(*TEAM_POSITION_COLUMNS)}) AS team_ids",
        "roster.name AS player_names",
        f"transform(roster, entry -> {_id('entry.team_pos', 'entry.player_pos')}) AS player_ids",
        "transform(roster, entry -> entry.team_pos || '/' || entry.player_pos) AS player_refs",
    )


def _id(*positions: str) -> str:
    return path_key("matches_id", *positions)


def _unnest(records: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode `array_column` into rows. A plain `inline` would add an inferred filter that builds the array twice more."""
    return (
        with_ids(records)
        .selectExpr("*", f"inline_outer({array_column})")
        .filter(f"{position_column} IS NOT NULL")
    )
