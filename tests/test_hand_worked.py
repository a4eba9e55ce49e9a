"""Tests on small synthetic matches with manually calculated expected results."""

from collections import defaultdict
from datetime import date

import pytest

from stumpline.queries import play, players, quality, teams
from tests.support.compare import assert_same_rows
from tests.support.messy_tables import write_stored_tables

DISMISSALS = {
    "W": ["bowled"],
    "V": ["bowled", "bowled"],
    "R": ["run out"],
    "H": ["retired hurt"],
}


class Scorebook:
    """Test data builder for matches between Arden, who bat first, and Brill. Each table's ids start at 1.

    An innings is a string of space-separated overs. In an over, a digit is runs off the bat, '+' a wide, 'W' a
    batter bowled, 'V' the same with a duplicate wicket row, 'R' a run-out and 'H' a batter who retired hurt.
    """

    def __init__(self):
        self.tables = defaultdict(list)

    def add(self, table, **values):
        self.tables[table].append({"id": len(self.tables[table]) + 1, **values})
        return len(self.tables[table])

    def match(
        self, *innings, winner=None, toss=None, method=None, result=None, **overrides
    ):
        defaults = {
            "match_date": date(2019, 5, 1),
            "gender": "male",
            "event_name": "Cup",
            "match_type": "T",
            "overs": 10,
        }
        match_id = self.add("matches", **defaults | overrides)
        team_ids = {
            name: self.add("teams", matches_id=match_id, name=name)
            for name in ("Arden", "Brill")
        }
        self.tables["matches"][-1] |= {
            "winner_id": team_ids.get(winner),
            "toss_winner_id": team_ids.get(toss),
        }
        self.add("outcomes", matches_id=match_id, method=method, result=result)
        bowler_ids = [
            self.add("players", team_id=team_ids["Brill"], name=name)
            for name in ("Opener", "Partner")
        ]
        for team_id, overs in zip([*team_ids.values()] * 2, innings):
            inning_id = self.add("innings", matches_id=match_id, team_id=team_id)
            for over_number, balls in enumerate(overs.split()):
                over_id = self.add(
                    "overs", inning_id=inning_id, over_number=over_number
                )
                for symbol in balls:
                    self._ball(
                        symbol, over_id=over_id, bowler_id=bowler_ids[over_number % 2]
                    )

    def _ball(self, symbol, **foreign_keys):
        runs = int(symbol) if symbol.isdigit() else 0
        delivery_id = self.add(
            "deliveries",
            runs_batter=runs,
            runs_extras=int(symbol == "+"),
            **foreign_keys
        )
        if symbol == "+":
            self.add("extras", delivery_id=delivery_id, extra_type="wides", count=1)
        for kind in DISMISSALS.get(symbol, []):
            self.add("wickets", delivery_id=delivery_id, player_out_id=1, kind=kind)


@pytest.fixture
def book():
    return Scorebook()


@pytest.fixture
def ask(spark, book, tmp_path):
    return lambda query: query(spark, write_stored_tables(tmp_path, book.tables))


def test_net_run_rates(book, ask):
    # Arden make 31 in 2 overs. Brill make 6 and are bowled out, so their innings counts as the full 10 overs.
    book.match("444444 11+1111", "6WWWWW WWWWW", winner="Arden")
    # Five-ball overs: 10 runs each, in 1 and in 2.4 overs, with only nine Brill batters out. The tie-break is ignored.
    book.match(
        "22222", "46VVV WWWWW WH", "66666", "00000", result="tie", balls_per_over=5
    )
    book.match("666666", "1", result="no result")
    book.match("666666", "1", winner="Brill", method="Awarded")
    book.match("666666", "1", winner="Brill", method="D/L")
    net_run_rate = 41 / 3 - 16 / 12.4
    assert_same_rows(
        ask(teams.net_run_rates).drop("event_name", "year", "gender"),
        [
            ("Arden", 2, 41, 3.0, 16, 12.4, net_run_rate),
            ("Brill", 2, 16, 12.4, 41, 3.0, -net_run_rate),
        ],
    )


def test_hat_tricks(book, ask):
    # Balls 5, 6, 13 and 14 are Opener's four consecutive wickets. A run-out and a wide break Partner's streaks.
    book.match("0000WW WWRWW+ WW0000 W00000")
    # Streaks do not span innings, and a duplicate wicket row counts only once.
    book.match("0000WW", "WV0000")
    assert_same_rows(ask(players.hat_tricks), [(1, "Opener", 5, 4)])


def test_phase_scoring(book, ask):
    # Of ten overs, the first three are the opening phase and the last two the closing phase.
    book.match("4 +1 W 1 1 1 1 2 6 66")
    book.match("666", overs=None)
    assert_same_rows(
        ask(play.phase_scoring).drop("name", "gender", "match_type"),
        [
            ("opening", 3, 6, 1, 1, 12.0),
            ("middle", 5, 6, 0, 0, 7.2),
            ("closing", 3, 18, 0, 3, 36.0),
        ],
    )


def test_toss_decisions(book, ask):
    for winner in ("Arden", "Brill", "Brill", "Brill", None):
        book.match(toss="Arden", toss_decision="bat", winner=winner)
    book.match(toss="Brill", toss_decision="field")
    book.match(toss=None, toss_decision="field", winner="Arden")
    book.match(toss="Arden", winner="Arden")
    assert_same_rows(
        ask(play.toss_decisions).drop("year", "gender", "match_type"),
        [("bat", 5, 4, 1, 0.25), ("field", 1, 0, 0, None)],
    )


def test_over_lengths(book, ask):
    book.match("111+111 11111 1111111 11", "1111111")
    book.match("11111 111111 1", balls_per_over=5)
    assert_same_rows(
        ask(quality.check_over_lengths).select(
            "over_id", "legal_balls", "expected_balls"
        ),
        [(2, 5, 6), (3, 7, 6), (5, 7, 6), (7, 6, 5)],
    )
