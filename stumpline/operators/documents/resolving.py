"""Resolve a document's team and player names against its own teams and rosters.

A name resolves to the first team or roster entry that matches exactly, or to null. The lookup arrays are stored
in the document's row, so no join is needed, no matter how common a name is across matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.json_values import position_of

# SQL for the array of names that a match record references in each role.
TEAM_ROLES = {
    "winner": "array(outcome.winner)",
    "bowl_out": "array(outcome.bowl_out)",
    "eliminator": "array(outcome.eliminator)",
    "innings_team": "innings_teams",
    "roster_team": "roster_teams",
}
PLAYER_ROLES = {
    "batter": "balls.batter",
    "bowler": "balls.bowler",
    "non_striker": "balls.non_striker",
    "player_out": "wickets.player_out",
}


def team_position(name: str) -> str:
    """Return SQL for the position of a team name in a record's `teams`, or null if not found."""
    return position_of(name, "teams")


def resolve_team(name: str) -> str:
    """Return SQL that resolves a team name to its id, or null. Requires the `teams` and `team_ids` arrays."""
    return f"get(team_ids, int(array_position(teams, {name})) - 1)"


def resolve_player(name: str, values_column: str = "player_ids") -> str:
    """Return SQL for the element of `values_column` at the name's position in `player_names`, or null if not found."""
    return f"get({values_column}, int(array_position(player_names, {name})) - 1)"


def find_unresolved_names(records: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `name` and `role` that matches no team or player in its own document."""
    role_structs = ", ".join(
        f"struct('{role}' AS role, {names} AS names, array_except({names}, {known_names}) AS unknown)"
        for known_names, roles in (
            ("teams", TEAM_ROLES),
            ("player_names", PLAYER_ROLES),
        )
        for role, names in roles.items()
    )
    return (
        records.selectExpr("*", "roster.name AS player_names")
        .selectExpr("doc_id", f"inline(array({role_structs}))")
        .filter("array_size(unknown) > 0")
        .selectExpr(
            "doc_id",
            "role",
            "explode(filter(names, name -> array_contains(unknown, name))) AS name",
        )
        .groupBy("doc_id", "role", "name")
        .agg(F.count("*").alias("occurrences"))
    )
