"""Derive each player's history of spells with teams from per-match rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables
from stumpline.operators.context import with_match_columns
from stumpline.operators.frames import filter_not_null
from stumpline.scale.ordered import OrderedGroups


def player_team_spells(tables: MatchTables) -> DataFrame:
    """Return the team spells for each player name. Duplicate roster rows count as one appearance."""
    teams = with_match_columns(
        tables,
        tables.teams.selectExpr("id AS team_id", "name AS team", "matches_id"),
        "match_date",
    )
    rosters = (
        filter_not_null(tables.players, "name")
        .select("name", "team_id")
        .join(filter_not_null(teams, "match_date"), "team_id")
    )
    return build_spells(rosters.drop("team_id").distinct(), ["name"])


def build_spells(appearances: DataFrame, player_keys: Sequence[str]) -> DataFrame:
    """Group each player's distinct appearances, in date order, into spells of consecutive matches for one `team`.

    Returning to a team starts a new spell; a gap between dates does not.
    """
    numbered = (
        OrderedGroups.of(appearances, player_keys, ["match_date", "matches_id", "team"])
        .with_neighbours("team")
        .with_running_sums(spell_no=F.expr("int(team IS DISTINCT FROM previous.team)"))
        .rows
    )
    return numbered.groupBy(*player_keys, "spell_no", "team").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count("*").alias("appearances"),
        F.expr("max(nullif(next.team, team)) AS next_team"),
    )
