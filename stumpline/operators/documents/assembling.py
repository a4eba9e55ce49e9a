"""Assemble the nine tables into one nested JSON document per match (the inverse of flattening).

Each delivery is shuffled twice: first as ids, to join the rows it references, and then as JSON text, by match. The
innings, over and delivery fragments of each match are then sorted and their brackets closed. A document is a single
value, so a match cannot exceed the 2 GB row size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import sum_columns
from stumpline.model import BALL_ROLES, MatchTables, table_columns
from stumpline.operators.context import (
    join_parents,
    select_innings,
    select_overs,
    with_match_id,
)
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.operators.lookups import (
    find_hot_players,
    lookup_players_by_bucket,
    with_name,
    with_ball_bucket,
    with_bucket_maps,
)
from stumpline.scale.pruning import split_by_candidate_keys
from stumpline.scale.sizing import is_small

COUNT_COLUMNS = ["n_deliveries", "n_wickets"]
# The `depth` of a JSON fragment is its nesting level: the number of innings and overs that enclose it.
INNINGS, OVER, BALL = range(3)


def build_match_documents(tables: MatchTables) -> DataFrame:
    """Return the JSON `body` and the roster entry, delivery and wicket counts for each `matches_id`.

    Rows are nested by their parent keys, and orphan rows are dropped. Arrays are ordered by id and keep duplicates.
    Foreign keys resolve to the name of the referenced row, even if it belongs to another match. Nulls are omitted,
    except in rosters.
    """
    matches = _select_schema_columns(tables, "matches").withColumnRenamed(
        "id", "matches_id"
    )
    candidate_players = tables.players
    if not is_small(candidate_players):
        candidate_players, _ = split_by_candidate_keys(
            candidate_players, ["id"], matches.select("player_of_match_id")
        )
    for role in ("winner", "toss_winner", "player_of_match"):
        matches = with_name(
            tables.replace(players=candidate_players),
            matches,
            f"matches.{role}_id",
            role,
        )
    for section in (
        _build_team_rosters(tables),
        _deduplicate_outcomes(tables),
        _serialize_innings(tables),
    ):
        matches = matches.join(section, "matches_id", "left")
    info_expr = f"""struct(
        struct(event_name AS name, match_number, match_group AS `group`) AS event,
        match_type, venue, city, gender, team_type, overs, balls_per_over, match_type_number,
        array_compact(array(string(match_date))) AS dates,
        coalesce(teams, array()) AS teams,
        coalesce(players, map()) AS players,
        struct(winner, bowl_out, eliminator, method, result, `by`) AS outcome,
        {_struct_or_null(decision="toss_decision", winner="toss_winner")} AS toss,
        if(player_of_match IS NULL, NULL, array(player_of_match)) AS player_of_match)"""
    return matches.selectExpr(
        "matches_id",
        f"concat({_json_prefix(f'{info_expr} AS info', 'innings')}, nvl(children, ''), ']}}') AS body",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_players", *COUNT_COLUMNS)
        ),
    )


def _build_team_rosters(tables: MatchTables) -> DataFrame:
    """Aggregate teams and rosters per match, merging the rosters of teams with the same name."""
    teams = tables.teams.selectExpr("id AS team_id", "matches_id", "name AS team")
    rosters = tables.players.groupBy("team_id").agg(
        F.collect_list(F.struct("id", "name")).alias("roster")
    )
    return (
        filter_not_null(teams, "team")
        .join(rosters, "team_id", "left")
        .repartition("matches_id")
        .groupBy("matches_id", "team")
        .agg(
            F.collect_list(F.struct("team_id", "team")).alias("listed"),
            F.sort_array(F.flatten(F.collect_list("roster")))["name"].alias("names"),
        )
        .groupBy("matches_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("listed")))["team"].alias("teams"),
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("team", "names")))
            ).alias("players"),
            F.sum(F.size("names")).alias("n_players"),
        )
    )


def _deduplicate_outcomes(tables: MatchTables) -> DataFrame:
    """Return one outcome per match, keeping the row with the lowest id."""
    outcomes = _select_schema_columns(tables, "outcomes")
    for role in ("bowl_out", "eliminator"):
        outcomes = with_name(tables, outcomes, f"outcomes.{role}_id", role)
    margin_expr = _struct_or_null(
        runs="by_runs", innings="by_innings", wickets="by_wickets"
    )
    first_outcome = F.expr(
        f"min_by(struct(bowl_out, eliminator, method, result, {margin_expr} AS `by`), id) AS outcome"
    )
    return (
        outcomes.groupBy("matches_id")
        .agg(first_outcome)
        .select("matches_id", "outcome.*")
    )


def _serialize_innings(tables: MatchTables) -> DataFrame:
    """Return each match's innings as comma-separated JSON in `children`, with delivery and wicket counts."""
    innings = with_name(tables, select_innings(tables), "innings.team_id", "team")
    overs = with_match_id(tables, select_overs(tables))
    fragments = union_by_name(
        [
            innings.selectExpr(
                "*", f"{INNINGS} AS depth", f"{_json_prefix('team', 'overs')} AS json"
            ),
            overs.selectExpr(
                "*",
                f"{OVER} AS depth",
                f"{_json_prefix('over_number AS `over`', 'deliveries')} AS json",
            ),
            _build_over_fragments(_serialize_deliveries(tables, overs)),
        ]
    )
    # Nulls and lower depths sort first, so the opening fragment of an innings or over precedes its children.
    sorted_fragments = F.expr(
        "sort_array(collect_list(struct(inning_id, over_id, depth, stretch, json))) AS pieces"
    )
    next_depth = "get(pieces, at + 1).depth"
    closed_fragment = f"""concat(
        piece.json,
        repeat(']}}', least(piece.depth + 1, {BALL}) - nvl({next_depth}, {INNINGS})),
        if({next_depth} <= piece.depth, ',', ''))"""
    return (
        filter_not_null(fragments, "matches_id")
        .groupBy("matches_id")
        .agg(sorted_fragments, *sum_columns(*COUNT_COLUMNS))
        .selectExpr(
            "matches_id",
            f"concat_ws('', transform(pieces, (piece, at) -> {closed_fragment})) AS children",
            *COUNT_COLUMNS,
        )
    )


def _build_over_fragments(deliveries: DataFrame) -> DataFrame:
    """Concatenate deliveries into one JSON fragment per over and bucket (`stretch`). These rows are already co-located."""
    deliveries_json = F.expr(
        "array_join(sort_array(collect_list(struct(id, json))).json, ',') AS json"
    )
    fragments = deliveries.groupBy("stretch", "over_id", "inning_id", "matches_id").agg(
        deliveries_json, *sum_columns(*COUNT_COLUMNS)
    )
    return fragments.withColumn("depth", F.lit(BALL))


def _serialize_deliveries(tables: MatchTables, overs: DataFrame) -> DataFrame:
    """Return each delivery's `json` with its match and innings ids, which are null if its over is not in `overs`."""
    # Salting both left joins identically lets them reuse one scan and one shuffle of the players table.
    hot_ids = find_hot_players(tables, "deliveries", "wickets")
    player_id_columns = [f"{role}_id" for role in BALL_ROLES]
    player_names = lookup_players_by_bucket(
        tables, tables.players.select("id", "name"), player_id_columns, "left", hot_ids
    )
    dismissals = with_name(
        tables, tables.wickets, "wickets.player_out_id", "player_out", "left", hot_ids
    )
    wickets = (
        with_ball_bucket(
            tables, filter_not_null(dismissals, "delivery_id"), "delivery_id"
        )
        .groupBy("stretch", "delivery_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(id, struct(player_out, kind) AS wicket))).wicket"
            )
        )
    )
    extras = (
        with_ball_bucket(
            tables,
            filter_not_null(tables.extras, "delivery_id", "extra_type"),
            "delivery_id",
        )
        .groupBy("stretch", "delivery_id", "extra_type")
        .agg(F.expr("coalesce(sum(count), 0) AS count"))
        .groupBy("stretch", "delivery_id")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(extra_type, count))))"
            )
        )
    )
    # Rows compress best when the columns that vary between deliveries are adjacent.
    columns = [
        "stretch",
        "over_id",
        "bowler_id",
        "batter_id",
        "non_striker_id",
        "runs_extras",
        "runs_batter",
        "id",
    ]
    deliveries = with_ball_bucket(tables, tables.deliveries).select(columns)
    over_parents = join_parents(
        tables, deliveries.select("stretch", "over_id").distinct(), overs, "over_id"
    )
    deliveries = with_bucket_maps(
        deliveries,
        names=player_names,
        places=over_parents.select(
            "stretch", "over_id", F.struct("matches_id", "inning_id")
        ),
        wickets=wickets,
        extras=extras,
    )
    fields = [
        *(f"try_element_at(names, {role}_id) AS {role}" for role in BALL_ROLES),
        "struct(runs_batter AS batter, runs_extras AS extras) AS runs",
        *(
            f"try_element_at({column}, id) AS {column}"
            for column in ("extras", "wickets")
        ),
    ]
    return deliveries.selectExpr(
        *(
            f"try_element_at(places, over_id).{parent_key} AS {parent_key}"
            for parent_key in ("matches_id", "inning_id")
        ),
        "over_id",
        "id",
        "stretch",
        f"to_json(struct({', '.join(fields)})) AS json",
        "1 AS n_deliveries",
        "array_size(try_element_at(wickets, id)) AS n_wickets",
    )


def _json_prefix(fields: str, array_key: str) -> str:
    """Return SQL for the JSON of `fields` followed by `array_key`, up to and including that array's opening bracket."""
    return (
        f"regexp_replace(to_json(struct({fields}, array() AS {array_key})), ']}}$', '')"
    )


def _struct_or_null(**fields: str) -> str:
    """Return SQL for a struct that is null if all its fields are null."""
    aliased_fields = ", ".join(f"{column} AS {name}" for name, column in fields.items())
    return f"if(coalesce({', '.join(fields.values())}) IS NULL, NULL, struct({aliased_fields}))"


def _select_schema_columns(tables: MatchTables, table_name: str) -> DataFrame:
    return tables[table_name].select(table_columns(table_name))
