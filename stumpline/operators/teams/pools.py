"""Group teams into pools, the connected components of the match graph. Records are comparable only within a pool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.model import MatchTables
from stumpline.operators.context import with_match_columns
from stumpline.operators.frames import filter_not_null
from stumpline.scale.components import find_connected_components, with_component
from stumpline.scale.scratch import materialize
from stumpline.scale.skew import splittable_join


def team_pools(tables: MatchTables) -> DataFrame:
    """Return each team's `pool` and `pool_size`, per gender. A pool is labelled with its minimum team name."""
    teams = tables.teams.select("matches_id", "name")
    # Linking every team in a match to one anchor team gives the same components as linking all pairs.
    anchors = with_match_columns(
        tables, teams.groupBy("matches_id").agg(F.min("name").alias("anchor")), "gender"
    )
    teams_with_anchor = splittable_join(
        teams, filter_not_null(anchors, "gender"), ["matches_id"]
    )
    edges = materialize(teams_with_anchor.drop("matches_id").distinct())

    roots = find_connected_components(edges, ["gender"], "name", "anchor")
    pool_sizes = roots.groupBy("gender", F.col("root").alias("pool")).agg(
        (F.count("*") + 1).alias("pool_size")
    )
    members = with_component(
        edges.select("gender", "name").distinct(), roots, "name", "pool"
    )
    members_with_size = splittable_join(
        members, pool_sizes, ["gender", "pool"], "left"
    ).fillna(1, ["pool_size"])
    return members_with_size.select("gender", "name", "pool", "pool_size")
