"""The relational model: nine related tables, from matches down to the wickets and extras of a delivery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from stumpline.scale.pruning import KeyProfile

# `teams` has one row per team per match, and `players` has one row per roster entry of each `teams` row.
TABLE_SCHEMAS = {
    "matches": (
        "id bigint, balls_per_over int, city string, event_name string, match_date date, match_number int, "
        "match_group string, gender string, match_type string, match_type_number int, team_type string, "
        "overs int, winner_id bigint, player_of_match_id bigint, toss_decision string, "
        "toss_winner_id bigint, venue string"
    ),
    "outcomes": (
        "id bigint, matches_id bigint, by_innings int, by_runs int, by_wickets int, bowl_out_id bigint, "
        "eliminator_id bigint, method string, result string, winner_id bigint"
    ),
    "teams": "id bigint, name string, matches_id bigint, team_type string",
    "players": "id bigint, name string, team_id bigint",
    "innings": "id bigint, matches_id bigint, team_id bigint",
    "overs": "id bigint, inning_id bigint, over_number int",
    "deliveries": (
        "id bigint, over_id bigint, batter_id bigint, bowler_id bigint, non_striker_id bigint, "
        "runs_batter int, runs_extras int"
    ),
    "wickets": "id bigint, delivery_id bigint, player_out_id bigint, kind string",
    "extras": "id bigint, delivery_id bigint, extra_type string, count int",
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)
# Tables that are only populated when the full schema is loaded.
DETAIL_TABLES = ("meta", "officials", "registry")


def table_columns(table: str) -> list[str]:
    return [declaration.split()[0] for declaration in TABLE_SCHEMAS[table].split(",")]


def match_key(table: str) -> str:
    """Return the name of the match id column in a loaded table."""
    return "id" if table == "matches" else "matches_id"


class ForeignKey(NamedTuple):
    """A foreign key from `table.column` to `parent.id`."""

    table: str
    column: str
    parent: str


# Child-to-parent foreign keys, ordered with parents before their children.
PARENT_FOREIGN_KEYS = (
    ForeignKey("teams", "matches_id", "matches"),
    ForeignKey("outcomes", "matches_id", "matches"),
    ForeignKey("players", "team_id", "teams"),
    ForeignKey("innings", "matches_id", "matches"),
    ForeignKey("overs", "inning_id", "innings"),
    ForeignKey("deliveries", "over_id", "overs"),
    ForeignKey("wickets", "delivery_id", "deliveries"),
    ForeignKey("extras", "delivery_id", "deliveries"),
)
# Foreign keys that reference teams and players outside the parent-child hierarchy.
REFERENCE_FOREIGN_KEYS = (
    ForeignKey("matches", "winner_id", "teams"),
    ForeignKey("matches", "toss_winner_id", "teams"),
    ForeignKey("matches", "player_of_match_id", "players"),
    ForeignKey("outcomes", "winner_id", "teams"),
    ForeignKey("outcomes", "bowl_out_id", "teams"),
    ForeignKey("outcomes", "eliminator_id", "teams"),
    ForeignKey("innings", "team_id", "teams"),
    ForeignKey("deliveries", "batter_id", "players"),
    ForeignKey("deliveries", "bowler_id", "players"),
    ForeignKey("deliveries", "non_striker_id", "players"),
    ForeignKey("wickets", "player_out_id", "players"),
)
FOREIGN_KEYS = PARENT_FOREIGN_KEYS + REFERENCE_FOREIGN_KEYS

BALL_ROLES = ("batter", "bowler", "non_striker")


def get_referencing_columns(parent: str) -> dict[str, list[str]]:
    """Return the columns that reference `parent`, grouped by table and excluding child-to-parent foreign keys."""
    columns: dict[str, list[str]] = {}
    for foreign_key in REFERENCE_FOREIGN_KEYS:
        if foreign_key.parent == parent:
            columns.setdefault(foreign_key.table, []).append(foreign_key.column)
    return columns


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The {name} table.")


class MatchTables:
    """The nine tables as DataFrames, each opened lazily on first access.

    Operators assume only that ids are unique and sort in order of play within a match. Ids may be numeric or
    strings, all other columns are nullable, and referential integrity is not guaranteed.
    """

    matches = _table_property("matches")
    teams = _table_property("teams")
    outcomes = _table_property("outcomes")
    players = _table_property("players")
    innings = _table_property("innings")
    overs = _table_property("overs")
    deliveries = _table_property("deliveries")
    wickets = _table_property("wickets")
    extras = _table_property("extras")

    def __init__(
        self, open_table: Callable[[str], DataFrame], full_schema: bool = False
    ):
        self._open_table = cache(open_table)
        self._full_schema = full_schema
        self.profiles: Mapping[tuple[str, str], KeyProfile] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def of(cls, **frames: DataFrame) -> MatchTables:
        """Wrap existing DataFrames. Tables that an operator does not read may be omitted."""
        return cls(lambda name: frames[name])

    def replace(self, **frames: DataFrame) -> MatchTables:
        """Return a copy with the given tables replaced."""
        return MatchTables(
            lambda name: frames[name] if name in frames else self[name],
            self._full_schema,
        )

    def with_profiles(
        self, profiles: Mapping[tuple[str, str], KeyProfile]
    ) -> MatchTables:
        """Return a copy with `profiles` keyed by (table, column), so joins can skip probe queries. `replace` drops them."""
        tables = self.replace()
        tables.profiles = profiles
        return tables

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TABLE_NAMES}

    def details(self) -> dict[str, DataFrame]:
        """Return the `DETAIL_TABLES` by name, or an empty dict if the full schema was not loaded."""
        return {name: self[name] for name in DETAIL_TABLES if self._full_schema}
