"""Cricket scoring constants and column expressions. Every rate is null when its denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10

# Default year for the main reports.
REPORT_YEAR = 2019

# Outcome method for matches decided by the Duckworth-Lewis rain rule.
RAIN_RULE = "D/L"
# Extras that are charged to the bowler and require the ball to be bowled again.
ILLEGAL_BALL_TYPES = ("wides", "noballs")
# Dismissals that are credited to the bowler.
BOWLER_WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def long_or_zero(column: Column | str) -> Column:
    """Cast an integer column to long, replacing null with 0."""
    return F.coalesce(column, F.lit(0)).cast("long")


def ball_runs() -> Column:
    """Return the total runs for a delivery: batter runs plus extras."""
    return long_or_zero("runs_batter") + long_or_zero("runs_extras")


def match_year(match_date: Column | str = "match_date") -> Column:
    """Extract the calendar year from the match start date."""
    return F.year(match_date).alias("year")


def per_hundred(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(_column(numerator) * 100, denominator)


def win_percentage(wins: Column | str, games: Column | str) -> Column:
    """Compute the win percentage as a whole number using half-even rounding, so 1 in 8 gives 12."""
    return F.bround(per_hundred(wins, games))


def strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per hundred balls, without rounding."""
    return per_hundred(runs, balls)


def runs_per_over(runs: Column | str, legal_balls: Column | str) -> Column:
    """Compute a team's run rate or a bowler's economy rate."""
    return F.try_divide(_column(runs) * BALLS_PER_OVER, legal_balls)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
