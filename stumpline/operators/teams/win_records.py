"""Games, wins and win percentage per team, year and gender, and the rankings derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions.scoring import RAIN_RULE, REPORT_YEAR, win_percentage
from stumpline.model import MatchTables
from stumpline.operators.context import select_matches_with_year, filter_by_year
from stumpline.operators.frames import filter_not_null, top_n_per_group
from stumpline.operators.lookups import with_name
from stumpline.scale.ordered import OrderedGroups
from stumpline.scale.skew import splittable_join

TEAM_YEAR_KEYS = ["name", "year", "gender"]


def matches_by_method(
    tables: MatchTables, methods: Sequence[str] = (RAIN_RULE,)
) -> DataFrame:
    """Return `matches_id` and `method` for outcomes whose method exactly matches one of `methods`."""
    return tables.outcomes.filter(_settled_by(methods)).select("matches_id", "method")


def exclude_methods(
    tables: MatchTables, df: DataFrame, methods: Sequence[str] = (RAIN_RULE,)
) -> DataFrame:
    """Keep rows whose match has an outcome with a method that is null or not in `methods`."""
    return df.join(
        tables.outcomes.filter(~_settled_by(methods)).select("matches_id"),
        "matches_id",
        "left_semi",
    )


def decided_matches(tables: MatchTables) -> DataFrame:
    """Return matches with a non-null `winner_id`."""
    return filter_not_null(select_matches_with_year(tables), "winner_id")


def get_eligible_matches(
    tables: MatchTables,
    methods: Sequence[str] = (RAIN_RULE,),
    decided_only: bool = False,
) -> DataFrame:
    """Return the matches used for win records: those with a year, a gender and an outcome not settled by `methods`."""
    matches = (
        decided_matches(tables) if decided_only else select_matches_with_year(tables)
    )
    matches = filter_not_null(matches, "gender", "match_date").select(
        "matches_id", "year", "gender", "winner_id"
    )
    return exclude_methods(tables, matches, methods)


def match_winners(tables: MatchTables, matches: DataFrame) -> DataFrame:
    """Add the winner's `name` to `matches`, dropping matches without a winner."""
    return with_name(tables, matches, "matches.winner_id", how="inner")


def games_played(tables: MatchTables, matches: DataFrame) -> DataFrame:
    """Count the team rows for `matches` per team and year, including ties and no-results."""
    appearances = splittable_join(
        tables.teams.select("matches_id", "name"), matches, ["matches_id"]
    )
    return appearances.groupBy(TEAM_YEAR_KEYS).agg(F.count("*").alias("games"))


def games_won(tables: MatchTables, matches: DataFrame) -> DataFrame:
    """Count the wins in `matches` per team and year."""
    return (
        match_winners(tables, matches)
        .groupBy(TEAM_YEAR_KEYS)
        .agg(F.count("*").alias("wins"))
    )


def games_with_wins(
    games: DataFrame, wins: DataFrame, include_winless: bool = False
) -> DataFrame:
    """Join game counts to win counts and add `winning_percentage`."""
    records = games.join(
        wins, TEAM_YEAR_KEYS, "left" if include_winless else "inner"
    ).fillna(0, ["wins"])
    return records.withColumn("winning_percentage", win_percentage("wins", "games"))


def keep_if_any_decided(tables: MatchTables, df: DataFrame) -> DataFrame:
    """Return `df` if any match has a winner. Otherwise return no rows, as an all-zero table would be misleading."""
    return df.filter(decided_matches(tables).exists())


def win_records(
    tables: MatchTables,
    methods: Sequence[str] = (RAIN_RULE,),
    decided_only: bool = False,
    include_winless: bool = False,
) -> DataFrame:
    """Compute `games`, `wins` and `winning_percentage` per team and year, excluding matches settled by `methods`.

    Ties and no-results count as games unless `decided_only` is set. Teams with no wins in a year are included only
    if `include_winless` is set. Winning a tie-break does not count as a win.
    """
    matches = get_eligible_matches(tables, methods, decided_only)
    return games_with_wins(
        games_played(tables, matches), games_won(tables, matches), include_winless
    )


def sort_records(records: DataFrame) -> DataFrame:
    return records.orderBy("name", "year", "winning_percentage", "gender")


def best_teams(
    records: DataFrame, year: int = REPORT_YEAR, top_n: int = 1
) -> DataFrame:
    """Return the `top_n` teams per gender in `year`, with their `rank`."""
    return top_n_per_group(
        filter_by_year(records, year), ["gender"], _ranking_order(), top_n
    )


def rank_teams(records: DataFrame) -> DataFrame:
    """Rank teams within each year and gender, and add the rank change from the previous calendar year."""
    ranked = (
        OrderedGroups.of(records, ["year", "gender"], _ranking_order())
        .with_row_number("rank")
        .rows
    )
    previous_year_window = (
        Window.partitionBy("name", "gender").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        ranked.withColumn("rank", F.col("rank").cast("int"))
        .withColumn("previous_rank", F.max("rank").over(previous_year_window))
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank"))
    )


def team_appearances(tables: MatchTables) -> DataFrame:
    """Return the result and margin for each team row that has both a match and an outcome."""
    matches = select_matches_with_year(tables).select(
        "matches_id", "year", "gender", "winner_id"
    )
    outcomes = tables.outcomes.select(
        "matches_id",
        "by_runs",
        "by_wickets",
        _settled_by([RAIN_RULE]).alias("rain_rule"),
    )
    results = with_name(tables, matches, "matches.winner_id", "winner").join(
        outcomes, "matches_id"
    )
    result_expr = "CASE WHEN winner IS NULL THEN 'undecided' WHEN winner = name THEN 'won' ELSE 'lost' END AS result"
    appearances = splittable_join(
        tables.teams.selectExpr("id AS team_id", "matches_id", "name"),
        results,
        ["matches_id"],
    )
    return appearances.selectExpr(
        "team_id",
        "matches_id",
        "name",
        "year",
        "gender",
        result_expr,
        "by_runs",
        "by_wickets",
        "rain_rule",
    )


def record_coverage(tables: MatchTables) -> DataFrame:
    """Count matches by `year`, `gender` and `treatment` (how the default win records include or exclude them)."""
    matches = select_matches_with_year(tables).select(
        "matches_id", "year", "gender", "winner_id"
    )
    outcomes = tables.outcomes.select(
        "matches_id", _settled_by([RAIN_RULE]).alias("rain_rule")
    )
    treatment_expr = """
        CASE WHEN year IS NULL THEN 'no_date' WHEN gender IS NULL THEN 'no_gender'
             WHEN rain_rule IS NULL THEN 'no_outcome' WHEN rain_rule THEN 'rain_rule'
             WHEN winner IS NULL THEN 'counted_without_win' ELSE 'counted' END
    """
    return (
        with_name(tables, matches, "matches.winner_id", "winner")
        .join(outcomes, "matches_id", "left")
        .groupBy("year", "gender", F.expr(treatment_expr).alias("treatment"))
        .agg(F.count("*").alias("match_count"))
    )


def _settled_by(methods: Sequence[str]) -> Column:
    return F.col("method").isNotNull() & F.col("method").isin(*methods)


def _ranking_order() -> list[Column]:
    """Return the sort order: rounded win percentage, then wins, then name as a deterministic tie-breaker."""
    return [F.desc("winning_percentage"), F.desc("wins"), F.asc("name")]
