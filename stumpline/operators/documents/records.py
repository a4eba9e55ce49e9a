"""Build match records: one typed row per document, with ball-by-ball data in flat arrays.

`roster`, `overs_bowled`, `balls`, `wickets` and `extras` each hold the rows of one table, and every element
includes its positions in the document. A job that selects one array never computes or reads the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.json_values import (
    parse_iso_date,
    first_date,
    flat_map,
    json_int,
    json_string,
    size_or_zero,
    optional_field,
    position_of,
)
from stumpline.operators.documents.validation import select_accepted, validate_documents

HEADER_FIELDS = {
    "match_date": first_date("info.dates"),
    "event_name": "info.event.name",
    "match_number": "info.event.match_number",
    "match_type": "info.match_type",
    "venue": "info.venue",
    "city": "info.city",
    "gender": "info.gender",
    "overs": "info.overs",
    "team_type": "info.team_type",
    "outcome": "info.outcome",
    "teams": "info.teams",
    "roster_teams": "map_keys(info.players)",
    "innings_teams": "innings.team",
}

# These fields do not affect validation, so each is null when it has an unexpected JSON type.
UMPIRES = optional_field("info.officials", ".umpires", "array<variant>")
DETAIL_FIELDS = {
    "data_version": json_string(optional_field("meta", ".data_version")),
    "created": parse_iso_date(json_string(optional_field("meta", ".created"))),
    "revision": json_int(optional_field("meta", ".revision")),
    "balls_per_over": json_int("info.balls_per_over"),
    "match_type_number": json_int("info.match_type_number"),
    "match_group": json_string("info.event.group"),
    "toss_decision": json_string(optional_field("info.toss", ".decision")),
    "toss_winner": json_string(optional_field("info.toss", ".winner")),
    "player_of_match": json_string(optional_field("info.player_of_match", "[0]")),
    "umpires": f"array_compact(transform({UMPIRES}, umpire -> {json_string('umpire')}))",
}
PEOPLE = "from_json(body, 'info struct<registry: struct<people: map<string, variant>>>').info.registry.people"

# Include only the rosters of listed teams, once per team, in name resolution order.
ROSTER = flat_map(
    "info.teams",
    f"""(team, team_pos) -> if(
        team_pos = {position_of("team", "info.teams")},
        transform(info.players[team], (name, player_pos) -> struct(team_pos, player_pos, name)),
        NULL)""",
)

INDEXED_OVERS = flat_map(
    "innings",
    """(inning, innings_pos) -> transform(inning.overs, (it, over_pos) -> struct(
        innings_pos, over_pos, it.over AS over_number, it.deliveries AS deliveries))""",
)
INDEXED_BALLS = flat_map(
    "placed_overs",
    """placed -> transform(placed.deliveries, (ball, ball_pos) -> struct(
        placed.innings_pos AS innings_pos, placed.over_pos AS over_pos, ball_pos, ball))""",
)
OVER_POSITION_FIELDS = "it.innings_pos AS innings_pos, it.over_pos AS over_pos"
BALL_POSITION_FIELDS = f"{OVER_POSITION_FIELDS}, it.ball_pos AS ball_pos"
PLAY_FIELDS = {
    "overs_bowled": f"""transform(placed_overs, it -> struct(
        {OVER_POSITION_FIELDS}, it.over_number AS over_number, {size_or_zero("it.deliveries")} AS n_deliveries))""",
    "balls": f"""transform(placed_balls, it -> struct(
        {BALL_POSITION_FIELDS}, it.ball.batter AS batter, it.ball.bowler AS bowler, it.ball.non_striker AS non_striker,
        it.ball.runs.batter AS runs_batter, it.ball.runs.extras AS runs_extras))""",
    "wickets": flat_map(
        "placed_balls",
        f"""it -> transform(it.ball.wickets, (wicket, wicket_pos) -> struct(
            {BALL_POSITION_FIELDS}, wicket_pos, wicket.player_out AS player_out, wicket.kind AS kind))""",
    ),
    "extras": flat_map(
        "placed_balls",
        f"""it -> transform(map_entries(it.ball.extras), (extra, extra_pos) -> struct(
            {BALL_POSITION_FIELDS}, extra_pos, extra.key AS extra_type, extra.value AS count))""",
    ),
}


def parse_match_records(
    raw_docs: DataFrame, require_event: bool = True, with_people: bool = False
) -> DataFrame:
    """Return one record per document, with `reason` and `body` set only for rejected documents.

    `with_people` adds a map of player names to person ids, which requires parsing the JSON again.
    """
    columns = {
        **HEADER_FIELDS,
        **DETAIL_FIELDS,
        "roster": ROSTER,
        **PLAY_FIELDS,
        **({"people": PEOPLE} if with_people else {}),
    }
    return (
        validate_documents(raw_docs, require_event)
        .selectExpr("*", f"{INDEXED_OVERS} AS placed_overs")
        .selectExpr("*", f"{INDEXED_BALLS} AS placed_balls")
        .selectExpr(
            "* EXCEPT (body, meta, info, innings, placed_overs, placed_balls)",
            "if(reason IS NULL, NULL, body) AS body",
            *(f"{expression} AS {name}" for name, expression in columns.items()),
        )
    )


def parse_valid_records(raw_docs: DataFrame) -> DataFrame:
    """Return match records for the documents that pass validation."""
    return select_accepted(parse_match_records(raw_docs))


def trim_to_match_finish(records: DataFrame) -> DataFrame:
    """Filter each record's play arrays to the end of the match.

    Keep the overs of the last innings, the deliveries of its last over, and the wickets and extras of that over's
    last delivery. If the last innings or over is empty, there is no fallback to an earlier one.
    """
    last_over = "try_element_at(overs_bowled, -1)"
    in_last_innings = "it.innings_pos = array_size(innings_teams) - 1"
    in_last_over = f"{in_last_innings} AND it.over_pos = {last_over}.over_pos"
    on_last_ball = f"{in_last_over} AND it.ball_pos = {last_over}.n_deliveries - 1"
    filters = {
        "overs_bowled": in_last_innings,
        "balls": in_last_over,
        "wickets": on_last_ball,
        "extras": on_last_ball,
    }
    return records.withColumns(
        {
            column: F.expr(f"filter({column}, it -> {condition})")
            for column, condition in filters.items()
        }
    )
