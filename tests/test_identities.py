"""Tests for roster-based player identity resolution. All names are fictional."""

from collections import Counter
from datetime import date

import pytest

from stumpline.operators.documents.flatten import to_tables
from stumpline.operators.documents.records import parse_valid_records
from stumpline.operators.players.identities import resolve_identities
from stumpline.queries import quality
from stumpline.queries.inputs import match_files, stored_tables
from tests.support.by_hand import at, raw_data
from tests.support.compare import assert_same_rows
from tests.support.messy_tables import write_stored_tables
from tests.support.sessions import sample_dir

# Ground truth: each person's stints as (spelling, team, months). Uppercase team names are national teams.
PEOPLE = {
    "spelt three ways": [
        ("É Ashdown", "Arden", [1, 2]),
        (" é ashdown", "arden ", [3]),
        ("É ASHDOWN", "Arden", [4]),
    ],
    "misspelt": [
        ("B Beechcroft", "Arden", range(1, 8)),
        ("B Beehccroft", "Arden", [8]),
        ("B Bechcroft", "Arden", [9]),
    ],
    "their relative": [("D Beechcroft", "Arden", [10])],
    "common name": [("C Oakley", "Arden", range(1, 8))],
    "similar name, picked alongside": [("C Oakey", "Arden", [3])],
    "transferred twice": [
        ("F Elm", "Arden", [1, 2]),
        ("F Elm", "Brill", [3, 4]),
        ("F Elm", "Corve", [5]),
    ],
    "on loan": [("G Fir", "Arden", [1, 2, 5]), ("G Fir", "Brill", [3, 4])],
    "namesake at one club": [("H Yew", "Arden", [1, 3, 5])],
    "namesake at another": [("H Yew", "Brill", [2, 4, 6])],
    "same day here": [("I Lime", "Arden", [1])],
    "same day there": [("I Lime", "Brill", [1])],
    "club and country": [("J Pine", "Arden", [1, 3, 5]), ("J Pine", "NORLAND", [2, 4])],
    "in the men's side": [("K Larch", "Arden", [1])],
    "in the women's side": [("K Larch", "Arden Women", [2])],
}


def test_each_synthetic_person_gets_one_unique_id(spark, tmp_path):
    team_ids, players, labels = {}, [], {}
    for person, stints in PEOPLE.items():
        for name, team, months in stints:
            for month in months:
                labels[len(players)] = person
                players.append(
                    {
                        "id": len(players),
                        "name": name,
                        "team_id": team_ids.setdefault((team, month), len(team_ids)),
                    }
                )
    teams = [
        {
            "id": key,
            "matches_id": key,
            "name": team,
            "team_type": "international" if team.isupper() else "club",
        }
        for (team, _), key in team_ids.items()
    ]
    matches = [
        {
            "id": key,
            "match_date": date(2019, month, 1),
            "gender": None if month == 7 else "female" if "Women" in team else "male",
        }
        for (team, month), key in team_ids.items()
    ]
    data_dir = write_stored_tables(
        tmp_path, {"players": players, "teams": teams, "matches": matches}
    )
    rows = quality.resolve_player_identities(spark, data_dir).collect()
    first_ids = {person: player_id for player_id, person in reversed(labels.items())}
    assert {row.player_id: row.person_id for row in rows} == {
        key: first_ids[person] for key, person in labels.items()
    }
    assert {row.person_name for row in rows} == {
        stints[0][0] for stints in PEOPLE.values()
    }


def test_every_player_row_gets_a_person_id(spark, data_dir):
    identities_df = quality.resolve_player_identities(spark, data_dir)
    assert_same_rows(
        identities_df.filter("person_id <= player_id").select("player_id", "name"),
        stored_tables(spark, data_dir).players.select("id", "name"),
    )


def test_resolved_identities_match_registry_person_ids(spark):
    data_dir = sample_dir("sf0.1")
    tables = to_tables(parse_valid_records(match_files(spark, data_dir)))
    player_docs_df = tables.players.selectExpr(
        "id AS player_id", "substr(matches_id, 6) AS doc_id"
    )
    rows = resolve_identities(tables).join(player_docs_df, "player_id").collect()
    assert {row.name.strip().lower() for row in rows if row.status == "stand_in"} == {
        "an other"
    }

    registries = {
        document.id: at(document.info, "registry", "people") or {}
        for document in raw_data(data_dir).matches
    }
    labelled = [
        (row.person_id, registry_id)
        for row in rows
        if (registry_id := registries[row.doc_id].get(row.name))
    ]

    def count_pairs(labels):
        return sum(size * (size - 1) for size in Counter(labels).values())

    true_positives = count_pairs(labelled)
    assert [
        true_positives / count_pairs(labels) for labels in zip(*labelled)
    ] == pytest.approx([1, 1], abs=0.02)
