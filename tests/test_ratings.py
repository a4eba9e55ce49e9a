"""Tests comparing iterative ratings with pure-Python reference implementations."""

from collections import defaultdict
from itertools import groupby

from stumpline.operators.teams import ratings
from stumpline.operators.teams.games import build_games
from stumpline.queries import players, teams
from stumpline.queries.inputs import stored_tables
from tests.support.compare import assert_same_rows, fetch_sql_rows

DECIDED_SIDES = """
    SELECT date_trunc('month', match_date)::DATE AS month, gender, name, opponent, won
    FROM {game_sides} WHERE winner IS NOT NULL ORDER BY month
"""
NAMED_BALLS = """
    SELECT batter.name, bowler.name, runs_batter
    FROM stored_deliveries
    JOIN stored_players batter ON batter.id = batter_id JOIN stored_players bowler ON bowler.id = bowler_id
    WHERE batter.name IS NOT NULL AND bowler.name IS NOT NULL AND runs_batter IS NOT NULL
"""


def reference_elo_ratings(data_dir):
    rating = defaultdict(lambda: 1500.0)
    for month, sides in groupby(
        fetch_sql_rows(DECIDED_SIDES, data_dir), key=lambda side: side[0]
    ):
        residuals = defaultdict(list)
        for _, gender, name, opponent, won in sides:
            residuals[name, gender].append(
                won
                - 1
                / (1 + 10 ** ((rating[opponent, gender] - rating[name, gender]) / 400))
            )
        for team, values in residuals.items():
            rating[team] += 32 * sum(values) / len(values)
            yield *team, month, len(values), rating[team]


def reference_strengths(data_dir, iterations=20):
    opponents = defaultdict(list)
    wins = defaultdict(int)
    for month, gender, name, opponent, won in fetch_sql_rows(DECIDED_SIDES, data_dir):
        opponents[name, month.year, gender].append((opponent, month.year, gender))
        wins[name, month.year, gender] += won
    strengths = dict.fromkeys(opponents, 1.0)
    for _ in range(iterations):
        strengths = {
            team: (wins[team] + 1)
            / (
                2 / (strength + 1)
                + sum(1 / (strength + strengths[other]) for other in opponents[team])
            )
            for team, strength in strengths.items()
        }
    return [
        (*team, len(opponents[team]), wins[team], strengths[team]) for team in strengths
    ]


def test_elo_ratings(spark, data_dir):
    assert_same_rows(
        teams.team_elo_ratings(spark, data_dir), reference_elo_ratings(data_dir)
    )


def test_team_strengths(spark, data_dir):
    assert_same_rows(
        teams.team_strengths(spark, data_dir), reference_strengths(data_dir)
    )


def test_team_strengths_respects_iteration_count(spark, messy):
    assert_same_rows(
        ratings.team_strengths(build_games(stored_tables(spark, messy)), 5),
        reference_strengths(messy, 5),
    )


def test_opponent_adjusted_batting(spark, data_dir):
    balls = fetch_sql_rows(NAMED_BALLS, data_dir)
    mean_runs = sum(runs for *_, runs in balls) / max(len(balls), 1)
    balls_by_batter = defaultdict(list)
    balls_by_bowler = defaultdict(list)
    for batter, bowler, runs in balls:
        balls_by_batter[batter].append((bowler, runs))
        balls_by_bowler[bowler].append((batter, runs))

    def estimate_effects(balls_by_player, opponent_effects):
        return {
            name: sum(
                runs - mean_runs - opponent_effects[opponent]
                for opponent, runs in records
            )
            / (len(records) + 60)
            for name, records in balls_by_player.items()
        }

    bowling_effects = defaultdict(float)
    for _ in range(10):
        batting_effects = estimate_effects(balls_by_batter, bowling_effects)
        bowling_effects = estimate_effects(balls_by_bowler, batting_effects)
    expected = [
        (
            name,
            len(records),
            100 * sum(runs for _, runs in records) / len(records),
            100 * (mean_runs + batting_effects[name]),
        )
        for name, records in balls_by_batter.items()
    ]
    assert_same_rows(players.opponent_adjusted_batting(spark, data_dir), expected)
