"""Build games from two-team matches and derive head-to-head records, standings, streaks and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.model import MatchTables
from stumpline.operators.context import select_matches_with_year
from stumpline.operators.frames import filter_not_null
from stumpline.operators.lookups import with_name
from stumpline.scale.ordered import OrderedGroups

TEAM_KEYS = ["name", "gender"]
POINTS_PER_WIN = 2
POINTS_PER_UNDECIDED_GAME = 1


def two_sided_matches(tables: MatchTables) -> DataFrame:
    """Return each `matches_id` with exactly two distinct team names, where `team_a` sorts before `team_b`."""
    return (
        tables.teams.select("matches_id", "name")
        .distinct()
        .groupBy("matches_id")
        .agg(
            F.min("name").alias("team_a"),
            F.max("name").alias("team_b"),
            F.count("*").alias("names"),
        )
        .filter("names = 2")
        .drop("names")
    )


def build_games(tables: MatchTables) -> DataFrame:
    """Return the two-team matches with a non-null gender.

    `winner` is one of the two teams, or null if `winner_id` does not resolve to either team's name.
    """
    match_cols = ["matches_id", "gender", "match_date", "year", "event_name"]
    matches = filter_not_null(select_matches_with_year(tables), "gender").select(
        *match_cols, "winner_id"
    )
    return (
        with_name(tables, matches, "matches.winner_id", "winner")
        .join(two_sided_matches(tables), "matches_id")
        .selectExpr(
            *match_cols,
            "team_a",
            "team_b",
            "if(winner IN (team_a, team_b), winner, NULL) AS winner",
        )
    )


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per team `name`, with a `won` flag."""
    team_games = games.selectExpr("*", "explode(array(team_a, team_b)) AS name")
    return team_games.selectExpr("*", "name <=> winner AS won")


def head_to_head(games: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return games.groupBy("gender", "team_a", "team_b").agg(
        F.count("*").alias("games"),
        F.expr("count_if(winner = team_a) AS wins_a"),
        F.expr("count_if(winner = team_b) AS wins_b"),
        F.expr("count_if(winner IS NULL) AS undecided"),
        F.max("match_date").alias("last_played"),
    )


def event_standings(games: DataFrame) -> DataFrame:
    """Return the standings per event, year and gender. Teams tied on points and wins share a position."""
    group_keys = ["event_name", "year", "gender"]
    results = (
        explode_sides(filter_not_null(games, "event_name", "match_date"))
        .groupBy(*group_keys, "name")
        .agg(
            F.count("*").alias("played"),
            F.count_if("won").alias("won"),
            F.expr("count_if(winner <> name) AS lost"),
            F.expr("count_if(winner IS NULL) AS undecided"),
        )
        .withColumn(
            "points",
            POINTS_PER_WIN * F.col("won")
            + POINTS_PER_UNDECIDED_GAME * F.col("undecided"),
        )
    )
    ordered = OrderedGroups.of(
        results, group_keys, [F.desc("points"), F.desc("won"), F.asc("name")]
    )
    return ordered.with_rank("position", tied_on=["points", "won"]).rows


def win_streaks(games: DataFrame) -> DataFrame:
    """Return each team's longest win streak (the earliest, if tied) and its current streak."""
    results = explode_sides(filter_not_null(games, "match_date")).select(
        *TEAM_KEYS, "match_date", "matches_id", "won"
    )
    # Gaps and islands: each non-win starts a new group that includes the consecutive wins after it.
    ordered = OrderedGroups.of(results, TEAM_KEYS, ["match_date", "matches_id"])
    win_date = F.when(F.col("won"), F.col("match_date"))
    streaks = (
        ordered.with_running_sums(stretch=(~F.col("won")).cast("int"))
        .rows.groupBy(*TEAM_KEYS, "stretch")
        .agg(
            F.count_if("won").alias("wins"),
            F.min(win_date).alias("first_date"),
            F.max(win_date).alias("last_date"),
        )
    )
    longest_then_earliest = F.struct("wins", -F.col("stretch"))
    return streaks.groupBy(TEAM_KEYS).agg(
        F.max("wins").alias("longest"),
        F.max_by("first_date", longest_then_earliest).alias("first_date"),
        F.max_by("last_date", longest_then_earliest).alias("last_date"),
        F.max_by("wins", "stretch").alias("current_streak"),
    )


def with_prior_form(games: DataFrame, lookback_days: int) -> DataFrame:
    """Return one row per team and dated game, with `rest_days` and rolling `prior_games` and `prior_wins`.

    The window covers the previous `lookback_days`, excluding the day of the game. It runs over one row per team and
    day, so its size is bounded by the date range regardless of how many games a team plays.
    """
    team_games = explode_sides(filter_not_null(games, "match_date")).withColumn(
        "day", F.unix_date("match_date")
    )
    team_window = Window.partitionBy(TEAM_KEYS).orderBy("day")
    lookback_window = team_window.rangeBetween(-lookback_days, -1)
    form = team_games.groupBy(*TEAM_KEYS, "day").agg(
        F.coalesce(F.sum(F.count("*")).over(lookback_window), F.lit(0)).alias(
            "prior_games"
        ),
        F.coalesce(F.sum(F.count_if("won")).over(lookback_window), F.lit(0)).alias(
            "prior_wins"
        ),
        (F.col("day") - F.lag("day").over(team_window)).alias("rest_days"),
    )
    return team_games.join(form, [*TEAM_KEYS, "day"])


def form_before_match(games: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return each team's rest days and its win rate over the `lookback_days` before each game."""
    win_rate = F.try_divide("prior_wins", "prior_games").alias("prior_win_rate")
    return with_prior_form(games, lookback_days).select(
        "matches_id", "name", "prior_games", "prior_wins", win_rate, "rest_days"
    )
