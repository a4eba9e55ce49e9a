"""Small synthetic stored tables that violate every assumption about real data except unique ids.

Names collide, foreign keys dangle or reference other matches, and any optional value may be null.
The data is also skewed: a third of the foreign keys reference a single row.
"""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from stumpline.model import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
MAX_INT32 = 2**31 - 1
TEAM_NAMES = [
    "Arden",
    "arden",
    " Arden",
    "Brill",
    "Corve",
    "Édale",
    "Édale",
    "",
    "Ａsh",
    "\U0001d400sh",
]
PLAYER_NAMES = [
    "AN Other",
    "AN Other",
    "A Ash",
    "a ash ",
    "B Béech",
    "B Béech",
    "C O'Oak",
    "",
    *"DEFGHIJKLMNOPQRSTUV",
]
DISMISSAL_KINDS = [
    "bowled",
    "caught",
    "Caught",
    "lbw",
    "run out",
    "stumped",
    "retired hurt",
    "unknown",
]
EXTRA_TYPES = ["wides", "wides", "noballs", "byes", "legbyes", "Wides", "penalty"]


def write_table(folder: Path, name: str, schema: str, rows: list[dict]) -> None:
    fields = [
        (column, ARROW_TYPES[data_type])
        for column, data_type in map(str.split, schema.split(","))
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
    )


def write_stored_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the nine stored tables. Omitted tables are empty, and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder, f"stored_{name}", schema, tables.get(name, []))
    return str(folder)


def make_messy_tables(seed: int, num_matches: int = 150) -> dict[str, list[dict]]:
    tables: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}
    rng = Random(seed)
    for index in range(num_matches):
        # Reusing an earlier match's seed duplicates that match under new ids.
        _add_match(
            tables, Random(f"{seed}/{rng.choice([index] * 5 + [0, 1, index // 2])}")
        )
    for rows in tables.values():
        rng.shuffle(rows)
        del rows[: len(rows) // 200 + 2]
    return tables


def _add_match(tables: dict[str, list[dict]], rng: Random) -> None:
    def add_row(table: str, **values) -> int:
        tables[table].append({"id": 3 * len(tables[table]) - 40, **values})
        return tables[table][-1]["id"]

    def pick_or_null(*choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def pick_foreign_key(table: str, valid_ids: list[int]) -> int | None:
        hot_id = -40
        random_id = 3 * int(rng.random() * len(tables[table])) - 40
        return pick_or_null(
            *[rng.choice(valid_ids or [None])] * 6,
            hot_id,
            hot_id,
            hot_id,
            random_id,
            10**12,
        )

    match_date = date(2018, 12, 28) + timedelta(
        days=rng.choice([0, 4, 5, 40, 100, 365, 369, 370, 400, 1100])
    )
    match_id = add_row(
        "matches",
        match_date=pick_or_null(match_date),
        gender=pick_or_null("male", "male", "female", "Male"),
        match_type=pick_or_null("T20", "F5"),
        overs=pick_or_null(20, 20, 20, 2, 0, -1, MAX_INT32),
        venue=pick_or_null("North Oval", ""),
        event_name=pick_or_null("Harbour Cup", "Shield"),
        match_number=pick_or_null(1, 2),
        toss_decision=pick_or_null("bat", "field"),
        balls_per_over=pick_or_null(6, 6, 6, 5, 8, 0),
    )
    match_row = tables["matches"][-1]
    num_teams = rng.choice([2, 2, 2, 2, 2, 3, 4, 1, 0])
    team_ids = [
        add_row("teams", matches_id=match_id, name=rng.choice(TEAM_NAMES))
        for _ in range(num_teams)
    ]
    player_ids = [
        add_row("players", team_id=team_id, name=pick_or_null(*PLAYER_NAMES))
        for team_id in team_ids
        for _ in range(5)
    ]
    match_row.update(
        winner_id=rng.choice([*team_ids, pick_foreign_key("teams", team_ids)]),
        toss_winner_id=pick_foreign_key("teams", team_ids),
        player_of_match_id=pick_foreign_key("players", player_ids),
    )
    add_row(
        "outcomes",
        matches_id=match_id,
        method=rng.choice([None, None, None, None, "D/L", "D/L ", "d/l"]),
        result=pick_or_null(None, None, "tie", "no result"),
        by_runs=pick_or_null(None, 0, 7),
        by_wickets=pick_or_null(None, 8, 10),
        **{
            role: pick_foreign_key("teams", team_ids)
            for role in ("winner_id", "bowl_out_id", "eliminator_id")
        },
    )
    for _ in range(rng.choice([2, 2, 2, 2, 3, 1, 0])):
        inning_id = add_row(
            "innings", matches_id=match_id, team_id=pick_foreign_key("teams", team_ids)
        )
        for _ in range(rng.choice([0, 2, 4, 9])):
            over_id = add_row(
                "overs",
                inning_id=inning_id,
                over_number=pick_or_null(-1, 0, 1, 5, 6, 15, 16, 19, 20, MAX_INT32),
            )
            bowler_id = pick_foreign_key("players", player_ids)
            no_batter_runs = rng.random() < 0.2
            for _ in range(rng.choice([0, 3, 6, 8, 9])):
                delivery_id = add_row(
                    "deliveries",
                    over_id=over_id,
                    batter_id=pick_foreign_key(
                        "players", player_ids[:2] * 8 + player_ids
                    ),
                    bowler_id=rng.choice(
                        [bowler_id] * 9 + [pick_foreign_key("players", player_ids)]
                    ),
                    non_striker_id=pick_foreign_key("players", player_ids),
                    runs_batter=(
                        pick_or_null(0)
                        if no_batter_runs
                        else pick_or_null(*[0, 1, 4, 6, 6] * 60, -9, -9, MAX_INT32)
                    ),
                    runs_extras=pick_or_null(0, 0, 0, 1, 2),
                )
                for _ in range(rng.choice([0] * 16 + [1, 1, 3])):
                    player_out_id = rng.choice(
                        [
                            tables["deliveries"][-1]["batter_id"],
                            pick_foreign_key("players", player_ids),
                        ]
                    )
                    add_row(
                        "wickets",
                        delivery_id=delivery_id,
                        player_out_id=player_out_id,
                        kind=pick_or_null(*DISMISSAL_KINDS),
                    )
                for _ in range(rng.choice([0] * 10 + [1, 1, 3])):
                    add_row(
                        "extras",
                        delivery_id=delivery_id,
                        extra_type=rng.choice(EXTRA_TYPES),
                        count=pick_or_null(0, 1, 1, 2),
                    )
