"""Entity resolution: assign one id per person from roster rows that identify players only by name.

1. Spellings that differ only in case, surrounding spaces or Unicode form are normalized to one name.
2. A name that frequently appears on both teams in a match is a scorer's placeholder, not a person.
3. A name within one squad (team and gender) is one person, called a member here.
4. Within a squad, a rare name one typo away from a common one is a misspelling of it, unless the two ever
   appear in the same match.
5. Members of two clubs with the same name and gender are one person if the dates indicate a transfer or a loan.
   A name that alternates between clubs belongs to different people.
6. A national team member is matched to the club player of that name and gender, if there is exactly one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions.names import normalize_name, typo_keys
from stumpline.functions.scoring import sum_columns
from stumpline.model import MatchTables
from stumpline.operators.context import select_matches_with_year
from stumpline.operators.frames import filter_not_null, union_by_name
from stumpline.operators.players.spells import build_spells
from stumpline.scale.components import find_connected_components, with_component
from stumpline.scale.scratch import stash
from stumpline.scale.skew import splittable_join

# Real names rarely appear on both teams; a placeholder must do so in at least this number and share of its matches.
PLACEHOLDER_MATCH_THRESHOLD = 3
PLACEHOLDER_SHARE_THRESHOLD = 0.25
# Minimum length and frequency ratio a name needs for a similar one to count as its misspelling.
MISSPELLING_MIN_LENGTH = 7
MISSPELLING_RATIO = 3

LISTING_KEYS = ["team", "listed_gender", "spelling"]
SQUAD_KEYS = ["team", "gender"]
NAME_KEYS = ["spelling", "gender"]


def resolve_identities(tables: MatchTables) -> DataFrame:
    """Return `player_id`, `name`, `person_id`, `person_name` and `status` for each player row.

    `person_id` is the person's lowest player id and `person_name` their most frequent spelling. Rows whose status is
    'stand_in', 'unnamed' or 'no_team' rather than 'identified' cannot be resolved and keep their own id.
    """
    entries = stash(_get_roster_entries(tables))
    usages = stash(_count_name_usages(entries))
    listings = stash(_build_listings(usages))
    members = listings.groupBy("member_id", *SQUAD_KEYS, "spelling").agg(
        *sum_columns("rows"), F.max("national").alias("national")
    )
    appearances = entries.drop("national").join(listings, LISTING_KEYS)
    transfers = stash(_find_club_transfers(members, appearances))
    edges = union_by_name(
        [
            _find_misspellings(members, appearances),
            transfers,
            _find_national_call_ups(members, transfers),
        ]
    )

    components = find_connected_components(edges, [], "member_id", "same_as")
    people = with_component(listings, components, "member_id", "person_id").select(
        *LISTING_KEYS, "person_id"
    )
    spellings = (
        usages.join(people, LISTING_KEYS)
        .groupBy("person_id", "name")
        .agg(*sum_columns("rows"))
    )
    canonical_names = spellings.groupBy("person_id").agg(
        F.expr("min_by(name, struct(-rows, name)) AS person_name")
    )
    status = """
        CASE WHEN person_id IS NOT NULL THEN 'identified' WHEN spelling IS NULL THEN 'unnamed'
             WHEN team IS NULL THEN 'no_team' ELSE 'stand_in' END
    """
    return entries.join(
        stash(splittable_join(people, canonical_names, ["person_id"])),
        LISTING_KEYS,
        "left",
    ).selectExpr(
        "player_id",
        "name",
        "coalesce(person_id, player_id) AS person_id",
        "person_name",
        f"{status} AS status",
    )


def _get_roster_entries(tables: MatchTables) -> DataFrame:
    matches = select_matches_with_year(tables).select(
        "matches_id", "match_date", "gender"
    )
    teams = (
        _with_normalized_name(tables.teams)
        .join(matches, "matches_id", "left")
        .select(
            F.col("id").alias("team_id"),
            "matches_id",
            "match_date",
            F.col("folded").alias("team"),
            F.expr("coalesce(lower(trim(gender)), '') AS listed_gender"),
            F.expr("team_type <=> 'international' AS national"),
        )
    )
    spelling = F.nullif("folded", F.lit("")).alias("spelling")
    players = _with_normalized_name(tables.players).select(
        F.col("id").alias("player_id"), "name", spelling, "team_id"
    )
    return players.join(teams, "team_id", "left").drop("team_id")


def _with_normalized_name(df: DataFrame) -> DataFrame:
    """Add the normalized name as `folded`. Only non-ASCII names need full normalization, once per distinct name."""
    non_ascii_names = (
        df.select("name").filter("octet_length(name) > length(name)").distinct()
    )
    joined = df.join(
        stash(non_ascii_names.withColumn("folded", normalize_name("name"))),
        "name",
        "left",
    )
    return joined.withColumn("folded", F.expr("coalesce(folded, lower(trim(name)))"))


def _count_name_usages(entries: DataFrame) -> DataFrame:
    """Count the roster `rows` per team, listed gender and raw name, excluding placeholder names."""
    valid_entries = filter_not_null(entries, "spelling", "team")
    placeholders = (
        valid_entries.groupBy("spelling", "matches_id")
        .agg(F.expr("min(xxhash64(team)) <> max(xxhash64(team)) AS both_sides"))
        .groupBy("spelling")
        .agg(F.count_if("both_sides").alias("clashes"), F.count("*").alias("matches"))
        .filter(
            f"clashes >= greatest({PLACEHOLDER_MATCH_THRESHOLD}, {PLACEHOLDER_SHARE_THRESHOLD} * matches)"
        )
    )
    return (
        valid_entries.groupBy(*LISTING_KEYS, "name")
        .agg(
            F.count("*").alias("rows"),
            F.min("player_id").alias("member_id"),
            F.max("national").alias("national"),
        )
        .join(stash(placeholders), "spelling", "left_anti")
    )


def _build_listings(usages: DataFrame) -> DataFrame:
    """Return each distinct listing with its `member_id`, imputing a missing gender from the name's other matches."""
    most_common_gender = F.expr(
        "max_by(listed_gender, struct(listed_gender <> '', rows, listed_gender))"
    )
    gender = F.coalesce(
        F.expr("nullif(listed_gender, '')"),
        most_common_gender.over(Window.partitionBy("team", "spelling")),
    )
    member_window = Window.partitionBy(*SQUAD_KEYS, "spelling")
    return (
        usages.groupBy(LISTING_KEYS)
        .agg(
            *sum_columns("rows"),
            F.min("member_id").alias("member_id"),
            F.max("national").alias("national"),
        )
        .withColumn("gender", gender)
        .withColumns(
            {
                "member_id": F.min("member_id").over(member_window),
                "national": F.max("national").over(member_window),
            }
        )
    )


def _find_misspellings(members: DataFrame, appearances: DataFrame) -> DataFrame:
    """Match rare spellings to the most common one per blocking key, avoiding an all-pairs comparison."""
    keyed = members.filter(F.length("spelling") >= MISSPELLING_MIN_LENGTH).select(
        *SQUAD_KEYS, F.explode(typo_keys("spelling")).alias("key"), "member_id", "rows"
    )
    most_common = F.max(F.struct("rows", "member_id")).over(
        Window.partitionBy(*SQUAD_KEYS, "key")
    )
    candidates = stash(
        keyed.withColumn("common", most_common)
        .filter(F.col("common.rows") >= MISSPELLING_RATIO * F.col("rows"))
        .groupBy("member_id")
        .agg(F.max("common")["member_id"].alias("same_as"))
    )
    rare_appearances = appearances.select("member_id", "matches_id").join(
        candidates, "member_id"
    )
    common_appearances = appearances.selectExpr(
        "member_id AS same_as", "matches_id"
    ).join(candidates, "same_as", "left_semi")
    co_occurrences = rare_appearances.distinct().join(
        common_appearances.distinct(), ["same_as", "matches_id"]
    )
    return candidates.join(co_occurrences, "member_id", "left_anti")


def _find_club_transfers(members: DataFrame, appearances: DataFrame) -> DataFrame:
    """Find members whose first spell follows one at another club that they left permanently or returned directly to."""
    club_appearances = filter_not_null(
        appearances.filter("NOT national"), "match_date"
    ).selectExpr(*NAME_KEYS, "match_date", "matches_id", "member_id AS team")
    multi_club_names = stash(
        members.filter("NOT national").groupBy(NAME_KEYS).count().filter("count > 1")
    )
    spells = stash(
        build_spells(
            club_appearances.join(multi_club_names, NAME_KEYS, "left_semi").distinct(),
            NAME_KEYS,
        )
    )
    spells_by_club = spells.groupBy(*NAME_KEYS, "team")
    arrivals = spells_by_club.agg(
        (F.min("spell_no") - 1).alias("spell_no"),
        F.min("first_date").alias("arrived"),
        F.when(F.count("*") == 1, F.max("next_team")).alias("went_on_to"),
    ).withColumnRenamed("team", "member_id")
    return (
        spells.join(arrivals, [*NAME_KEYS, "spell_no"])
        .join(
            spells_by_club.agg(F.max("spell_no").alias("last_spell")),
            [*NAME_KEYS, "team"],
        )
        .filter("last_date < arrived AND (spell_no = last_spell OR went_on_to = team)")
        .selectExpr("member_id", "team AS same_as")
    )


def _find_national_call_ups(members: DataFrame, transfers: DataFrame) -> DataFrame:
    deduplicated_members = members.join(transfers, "member_id", "left_anti")
    return (
        deduplicated_members.groupBy(NAME_KEYS)
        .agg(
            F.min("member_id").alias("member_id"),
            F.max("member_id").alias("same_as"),
            F.expr("count(*) = 2 AND count_if(national) = 1 AS unambiguous"),
        )
        .filter("unambiguous")
        .select("member_id", "same_as")
    )
