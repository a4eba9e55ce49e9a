"""Test document export against a row-by-row reference implementation and through a round trip."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from stumpline.model import BALL_ROLES, PARENT_FOREIGN_KEYS, TABLE_NAMES
from stumpline.queries import loads
from tests.support.by_hand import Document
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.messy_tables import write_stored_tables
from tests.support.sessions import sample_dir


def drop_null_fields(**fields):
    return {name: value for name, value in fields.items() if value is not None}


def reference_documents(data_dir):
    arrow_tables = {
        name: pq.read_table(f"{data_dir}/stored_{name}.parquet") for name in TABLE_NAMES
    }
    tables = {
        name: table.sort_by("id").to_pylist() for name, table in arrow_tables.items()
    }
    get_team_name, get_player_name = (
        {row["id"]: row["name"] for row in tables[name]}.get
        for name in ("teams", "players")
    )
    children = defaultdict(list)
    for table, foreign_key, _ in PARENT_FOREIGN_KEYS:
        for row in tables[table]:
            children[table, row[foreign_key]].append(row)

    def build_delivery(row):
        extras = Counter()
        for extra in children["extras", row["id"]]:
            extras[extra["extra_type"]] += extra["count"] or 0
        wickets = children["wickets", row["id"]]
        return drop_null_fields(
            **{role: get_player_name(row[f"{role}_id"]) for role in BALL_ROLES},
            runs=drop_null_fields(batter=row["runs_batter"], extras=row["runs_extras"]),
            extras=dict(extras) or None,
            wickets=[
                drop_null_fields(
                    player_out=get_player_name(wicket["player_out_id"]),
                    kind=wicket["kind"],
                )
                for wicket in wickets
            ]
            or None,
        )

    def build_over(row):
        return drop_null_fields(
            over=row["over_number"],
            deliveries=[
                build_delivery(delivery)
                for delivery in children["deliveries", row["id"]]
            ],
        )

    def build_innings(row):
        return drop_null_fields(
            team=get_team_name(row["team_id"]),
            overs=[build_over(over) for over in children["overs", row["id"]]],
        )

    for match in tables["matches"]:
        teams, rosters = children["teams", match["id"]], defaultdict(list)
        for team in teams:
            rosters[team["name"]] += [
                (player["id"], player["name"])
                for player in children["players", team["id"]]
            ]
        get_outcome_field = (children["outcomes", match["id"]] or [{}])[0].get
        passthrough_columns = [
            "match_type",
            "venue",
            "city",
            "gender",
            "team_type",
            "overs",
            "balls_per_over",
            "match_type_number",
        ]
        player_of_match = get_player_name(match["player_of_match_id"])
        info = drop_null_fields(
            **{name: match[name] for name in passthrough_columns},
            event=drop_null_fields(
                name=match["event_name"],
                match_number=match["match_number"],
                group=match["match_group"],
            ),
            dates=[str(match["match_date"])] if match["match_date"] else [],
            teams=[team["name"] for team in teams],
            players={
                name: [player_name for _, player_name in sorted(roster)]
                for name, roster in rosters.items()
            },
            outcome=drop_null_fields(
                winner=get_team_name(match["winner_id"]),
                **{
                    role: get_team_name(get_outcome_field(f"{role}_id"))
                    for role in ("bowl_out", "eliminator")
                },
                **{name: get_outcome_field(name) for name in ("method", "result")},
                by=drop_null_fields(
                    **{
                        unit: get_outcome_field(f"by_{unit}")
                        for unit in ("runs", "innings", "wickets")
                    }
                )
                or None,
            ),
            toss=drop_null_fields(
                decision=match["toss_decision"],
                winner=get_team_name(match["toss_winner_id"]),
            )
            or None,
            player_of_match=None if player_of_match is None else [player_of_match],
        )
        yield match["id"], {
            "info": info,
            "innings": [
                build_innings(innings) for innings in children["innings", match["id"]]
            ],
        }


def test_exported_documents_match_reference(spark, data_dir):
    exported = sorted(collect_rows(loads.export_match_documents(spark, data_dir)))
    for (matches_id, body, *summary), expected in zip(
        exported, reference_documents(data_dir), strict=True
    ):
        assert (matches_id, json.loads(body)) == expected
        document = Document("", body)
        num_players = sum(map(len, document.info["players"].values()))
        assert summary == [
            num_players,
            len(document.balls),
            len(document.wickets),
            document.reason,
        ]


def test_null_dangling_and_duplicate_ids_are_exported_as_stored(
    spark, as_if_large, tmp_path
):
    tables = {
        "matches": [{"id": 1}],
        "innings": [{"id": 1, "matches_id": 1}],
        "overs": [{"id": 1, "inning_id": 1}, {"id": 2, "inning_id": 1}],
        "players": [
            {"id": 1, "name": "Ash"},
            {"id": 2},
            *[{"id": 3, "name": "Birch"}] * 2,
        ],
        "deliveries": [
            *[
                {
                    "id": 1,
                    "over_id": 1,
                    "batter_id": 1,
                    "bowler_id": 2,
                    "non_striker_id": 99,
                }
            ]
            * 2,
            {"id": 2, "over_id": 1},
            {"id": 3, "batter_id": 1},
            {"id": 4, "over_id": 99, "batter_id": 1},
        ],
        "wickets": [
            {"id": 1, "delivery_id": 2, "player_out_id": 3},
            {"id": 2, "delivery_id": 2},
        ],
    }
    (exported,) = loads.export_match_documents(
        spark, write_stored_tables(tmp_path, tables)
    ).collect()
    expected_deliveries = [
        *[{"batter": "Ash", "runs": {}}] * 2,
        {"runs": {}, "wickets": [*[{"player_out": "Birch"}] * 2, {}]},
    ]
    assert json.loads(exported.body)["innings"] == [
        {"overs": [{"deliveries": expected_deliveries}, {"deliveries": []}]}
    ]
    assert (exported.n_deliveries, exported.n_wickets) == (3, 3)


def test_export_round_trip_preserves_row_counts(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "export")
    loads.load_match_folder(spark, sample_dir("sf0.001"), store_dir)
    valid_df = loads.export_match_documents(spark, store_dir, export_dir).filter(
        "reason IS NULL"
    )
    expected = valid_df.selectExpr(
        "count(*)", "sum(n_players)", "sum(n_deliveries)", "sum(n_wickets)"
    ).collect()
    table_names = ["matches", "players", "deliveries", "wickets"]
    reloaded = (
        loads.load_match_folder(spark, export_dir)
        .groupBy()
        .pivot("table_name", table_names)
    )
    assert_same_rows(reloaded.sum("row_count"), expected)
    assert expected[0][0] > 0
