"""Queries on team results. A team is identified by its exact name and gender.

Win records count team rows and winner references as stored. Standings, streaks, form and ratings are based on games
instead: matches with exactly two team names, counted as won only if the winner reference resolves to one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.operators.context import (
    select_matches_with_year,
    filter_by_year,
    filter_tables_by_year,
)
from stumpline.operators.teams import games, pools, ratings, run_rates, win_records
from stumpline.queries.inputs import stored_tables

MATCH_HEADER_COLUMNS = ("matches_id", "match_date", "gender", "match_type", "venue")


def _load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.build_games(stored_tables(spark, data_dir))


def _load_win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return win_records.win_records(stored_tables(spark, data_dir))


def team_win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins and win percentage by team, year and gender, excluding winless teams and rain-rule matches.

    A match is eligible if it has a date, a gender and an outcome whose method is not exactly 'D/L'. Each of its team
    rows counts as a game, including ties and no-results. The percentage is rounded half-even to a whole number. Rows
    are sorted by name, year and percentage.
    """
    return win_records.sort_records(_load_win_records(spark, data_dir))


def best_teams(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """The team of each gender with the highest win percentage of the year; more wins break a tie.

    Teams compare by their row in `team_win_records`, so by the rounded percentage and with no minimum of games. The
    name settles what is still tied.
    """
    tables = filter_tables_by_year(stored_tables(spark, data_dir), year)
    return win_records.best_teams(win_records.win_records(tables), year)


def decided_win_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win records for all teams, including winless ones, excluding ties, no-results and rain-rule matches.

    Only matches with a recorded winner count. Otherwise the rules of `team_win_records` apply.
    """
    return win_records.win_records(
        stored_tables(spark, data_dir), decided_only=True, include_winless=True
    )


def games_with_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard win records including winless teams, or no rows if no match has a winner."""
    tables = stored_tables(spark, data_dir)
    return win_records.keep_if_any_decided(
        tables, win_records.win_records(tables, include_winless=True)
    )


def games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games played by team, year and gender, excluding rain-rule matches."""
    tables = stored_tables(spark, data_dir)
    return win_records.games_played(tables, win_records.get_eligible_matches(tables))


def games_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games won by team, year and gender, excluding rain-rule matches."""
    tables = stored_tables(spark, data_dir)
    return win_records.games_won(tables, win_records.get_eligible_matches(tables))


def matches_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the matches that started in the given year."""
    tables = filter_tables_by_year(stored_tables(spark, data_dir), year)
    return filter_by_year(select_matches_with_year(tables), year).select(
        *MATCH_HEADER_COLUMNS
    )


def matches_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches decided by the rain rule."""
    return win_records.matches_by_method(stored_tables(spark, data_dir))


def exclude_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with an outcome that was not decided by the rain rule."""
    tables = stored_tables(spark, data_dir)
    return win_records.exclude_methods(tables, select_matches_with_year(tables)).select(
        *MATCH_HEADER_COLUMNS
    )


def decided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with a recorded winner."""
    return win_records.decided_matches(stored_tables(spark, data_dir)).select(
        *MATCH_HEADER_COLUMNS, "winner_id"
    )


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each match's winner."""
    tables = stored_tables(spark, data_dir)
    return win_records.match_winners(
        tables,
        select_matches_with_year(tables).select(*MATCH_HEADER_COLUMNS, "winner_id"),
    ).drop("winner_id")


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's matches with result and margin: the match-level detail behind the win records.

    One row per team row whose match has an outcome. `result` is 'won' or 'lost' based on the winner's name, or
    'undecided' if there is none. `rain_rule` flags the matches excluded from the win records.
    """
    return win_records.team_appearances(stored_tables(spark, data_dir))


def win_record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches included in the win records and, by reason, those excluded.

    One row per year, gender and `treatment`, which is the first applicable value of 'no_date', 'no_gender',
    'no_outcome', 'rain_rule', 'counted_without_win' and 'counted'.
    """
    return win_records.record_coverage(stored_tables(spark, data_dir))


def team_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each year and gender, with the year-over-year change in rank.

    The rows of `team_win_records` are numbered using the `best_teams` ordering. `previous_rank` and `places_gained`
    are null for a team with no row in the previous year.
    """
    return win_records.rank_teams(_load_win_records(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other.

    One row per gender and pair, with `team_a` first in sort order. Rain-rule games are included.
    """
    return games.head_to_head(_load_games(spark, data_dir))


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for each competition and year.

    One row per event, year, gender and team. A win earns two points and a game without a winner earns one. Teams tied
    on both points and wins share a `position`.
    """
    return games.event_standings(_load_games(spark, data_dir))


def net_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's net run rate per limited-overs competition and year.

    Net run rate is runs scored per over minus runs conceded per over. Only games won or tied on the field count;
    no-results, awarded games and rain-rule games are excluded. A team that is bowled out is charged its full quota of
    overs, a batter who retired hurt is not out, and tie-break innings are excluded.
    """
    return run_rates.net_run_rates(stored_tables(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current winning streaks.

    Games are ordered by date, then id. Any game without a win ends a streak, and streaks can span years. The dates
    refer to the earliest of the longest streaks.
    """
    return games.win_streaks(_load_games(spark, data_dir))


def team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's point-in-time form before each game, using no data from that day or later.

    Two rows per game, with the games and wins of the preceding 365 days. `rest_days` is measured from the team's
    previous day of play, with no lookback limit.
    """
    return games.form_before_match(_load_games(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings, which give more weight to wins over strong opponents.

    Teams start at 1500. Each month's decided games are scored against the ratings at the start of that month, and a
    rating then changes by 32 times the mean difference between actual and expected results. One row per team and
    month with a decided game.
    """
    return ratings.elo_ratings(_load_games(spark, data_dir))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's yearly strength from pairwise results, adjusted for opponent strength.

    `strength` is the Bradley-Terry value after twenty iterations on the year's decided games; 1 is average. A team
    of strength s beats one of strength o with probability s / (s + o).
    """
    return ratings.team_strengths(_load_games(spark, data_dir))


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into pools with comparable records: the connected components of the match graph.

    One row per gender and team name. Any two names in the same match are connected, regardless of the result. Each
    `pool` is labelled with its first team name in sort order.
    """
    return pools.team_pools(stored_tables(spark, data_dir))
