"""Net run rate, the tie-breaker for teams that finish a competition with equal points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import BALLS_PER_OVER, WICKETS_PER_INNINGS
from stumpline.model import MatchTables
from stumpline.operators.context import with_match_columns
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_name
from stumpline.operators.order_of_play import get_first_n_innings
from stumpline.operators.teams.games import build_games
from stumpline.operators.totals import with_totals

STANDINGS_KEYS = ["event_name", "year", "gender"]
OVER_LENGTH = f"if(balls_per_over > 0, balls_per_over, {BALLS_PER_OVER})"
# A side that is bowled out counts as having used all its overs.
OVERS_USED = f"if(wickets >= {WICKETS_PER_INNINGS}, overs, (balls - illegal_balls) / {OVER_LENGTH})"


def net_run_rates(tables: MatchTables) -> DataFrame:
    """Compute runs scored per over minus runs conceded per over, by event, year, gender and team.

    A limited-overs game is included if it was won or tied on the field and both teams faced a ball in its first two
    innings. No-results are excluded, as are games with an outcome `method`: awarded games were not completed, and
    the tables have no par score for rain-rule games. Tie-breaks are ignored. Duplicate wicket rows count as one
    dismissal, and retiring hurt is not a dismissal.
    """
    innings = with_name(
        tables, get_first_n_innings(tables, 2), "innings.team_id", how="inner"
    )
    innings = innings.join(_get_completed_games(tables), "matches_id").filter(
        "name IN (team_a, team_b)"
    )
    dismissals = tables.wickets.filter("kind IS DISTINCT FROM 'retired hurt'").select(
        "delivery_id", "player_out_id"
    )
    cleaned_tables = tables.replace(wickets=dismissals.distinct())
    innings_totals = with_totals(
        cleaned_tables,
        innings,
        "inning_id",
        ["runs", "balls", "illegal_balls", "wickets"],
    ).filter("balls > 0")
    team_score = F.struct("name", "runs", F.expr(OVERS_USED).alias("overs"))
    team_totals = (
        innings_totals.groupBy(*STANDINGS_KEYS, "matches_id")
        .agg(F.min(team_score).alias("one"), F.max(team_score).alias("other"))
        .filter("one.name <> other.name")
        .selectExpr(
            *STANDINGS_KEYS, "stack(2, one, other, other, one) AS (own, opponent)"
        )
        .groupBy(*STANDINGS_KEYS, F.col("own.name").alias("name"))
        .agg(
            F.count("*").alias("games"),
            F.sum("own.runs").alias("runs_for"),
            F.sum("own.overs").alias("overs_faced"),
            F.sum("opponent.runs").alias("runs_against"),
            F.sum("opponent.overs").alias("overs_bowled"),
        )
    )
    net_run_rate = F.try_divide("runs_for", "overs_faced") - F.try_divide(
        "runs_against", "overs_bowled"
    )
    return team_totals.withColumn("net_run_rate", net_run_rate)


def _get_completed_games(tables: MatchTables) -> DataFrame:
    """Return the limited-overs games in the standings that were won or tied and have no outcome `method`."""
    outcomes = tables.outcomes.groupBy("matches_id").agg(
        F.max("method").alias("method"), F.expr("bool_or(result = 'tie') AS tied")
    )
    games = with_match_columns(
        tables,
        filter_not_null(build_games(tables), *STANDINGS_KEYS),
        "overs",
        "balls_per_over",
    ).filter("overs > 0")
    return games.join(outcomes, "matches_id", "left").filter(
        "method IS NULL AND (winner IS NOT NULL OR tied)"
    )
