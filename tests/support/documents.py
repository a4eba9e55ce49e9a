"""Synthetic match documents and archives for tests, many of them deliberately corrupted."""

from __future__ import annotations

import copy
import io
import json
import warnings
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from stumpline.sources.datasets import ARCHIVES_SCHEMA, FILES_SCHEMA, UPDATES_SCHEMA
from tests.support.messy_tables import write_table

ABSENT = object()


def make_ball(
    batter: str,
    bowler: str,
    non_striker: str,
    runs: int = 0,
    extra_runs: int = 0,
    **overrides,
) -> dict:
    players = {"batter": batter, "bowler": bowler, "non_striker": non_striker}
    return {**players, "runs": {"batter": runs, "extras": extra_runs}, **overrides}


def match(**info) -> dict:
    """Build a complete match document with two innings, four overs, seven balls, two wickets and three extras."""
    run_out = {
        "extras": {"noballs": 1, "byes": 1},
        "wickets": [{"player_out": "B1", "kind": "run out"}],
    }
    overs_by_team = {
        "Arden": [
            [
                make_ball("A1", "B1", "A2", 4),
                make_ball("A1", "B1", "A2", 0, 1, extras={"wides": 1}),
            ],
            [
                make_ball("A2", "B2", "A1", 6),
                make_ball(
                    "A2", "B2", "A1", wickets=[{"player_out": "A2", "kind": "bowled"}]
                ),
            ],
        ],
        "Brill": [
            [make_ball("B1", "A1", "B2", 1)],
            [
                make_ball("B1", "A2", "B2", 3),
                make_ball("B2", "A2", "B1", 0, 2, **run_out),
            ],
        ],
    }
    return {
        "meta": {"data_version": "1.0", "created": "2019-03-02", "revision": 1},
        "info": {
            "event": {"name": "Harbour Cup", "match_number": 1, "group": "A"},
            "match_type": "ODI",
            "venue": "North Oval",
            "city": "Eastport",
            "gender": "male",
            "team_type": "club",
            "overs": 50,
            "dates": ["2019-03-01"],
            "teams": ["Arden", "Brill"],
            "outcome": {"winner": "Arden", "by": {"runs": 5}},
            "players": {"Brill": ["B1", "B2"], "Arden": ["A1", "A2"]},
            "balls_per_over": 6,
            "match_type_number": 77,
            "toss": {"decision": "bat", "winner": "Arden"},
            "player_of_match": ["A2"],
            "officials": {"umpires": ["U One", "U Two"]},
            "registry": {"people": {"A1": "p1", "B1": "p2"}},
            **info,
        },
        "innings": [
            {
                "team": team,
                "overs": [
                    {"over": over_number, "deliveries": balls}
                    for over_number, balls in enumerate(overs)
                ],
            }
            for team, overs in overs_by_team.items()
        ],
    }


def make_match_json(**info) -> str:
    return json.dumps(match(**info))


def copy_with_value(document: dict, path: tuple, value: object) -> dict:
    """Return a deep copy with the value at `path` replaced, or removed if `value` is ABSENT."""
    document = parent = copy.deepcopy(document)
    for key in path[:-1]:
        parent = parent[key]
    if value is ABSENT:
        del parent[path[-1]]
    else:
        parent[path[-1]] = copy.deepcopy(value)
    return document


def paths(value: object, prefix: tuple = ()) -> Iterator[tuple]:
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield (*prefix, key)
        yield from paths(child, (*prefix, key))


EDGE_CASE_VALUES = [
    ABSENT,
    None,
    "",
    "7",
    "true",
    "[A]",
    "Brill",
    "B2",
    7,
    -1,
    2.5,
    2**31,
    True,
    [],
    {},
    [None],
    {"a": 1},
]
EDGE_CASE_DATES = [
    "2019-02-30",
    "2020-02-29",
    "2019-3-1",
    "2019-03-01 ",
    "2019-03-01T10",
    "0000-01-01",
    "0001-01-01",
    "+2019-03-0",
]
INVALID_BODIES = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "Rain stopped play.",
    "{'info': {}}",
    '{"x": NaN}',
]
VALID_EDGE_CASES = [
    {"teams": [7, "Brill", None, "Arden", "Brill", {"name": "Corve"}]},
    {
        "players": {
            "Corve": ["A1"],
            "Brill": ["A1", None, "B1", "B1"],
            "Arden": [None, "A1"],
        }
    },
    {
        "outcome": {
            "result": "tie",
            "eliminator": "Brill",
            "bowl_out": "Arden",
            "by": {"innings": 1, "wickets": 0},
        }
    },
    {"outcome": {"winner": "Brill", "method": "D/L"}},
    {
        "outcome": {
            "winner": "brill",
            "eliminator": "Corve",
            "bowl_out": "",
            "method": "D/L ",
        }
    },
    {"dates": ["2018-12-31", "2017-01-01", "soon", None]},
    {"venue": 'The "Oval"\n\\ \U0001f3cf é', "gender": "female"},
    {"registry": {"people": {"A1": "p3", "B1": "p2", "B2": "p2"}}},
]


def make_edge_case_bodies(
    seed: int = 0, num_combinations: int = 300
) -> list[str | None]:
    """Generate bodies with each edge-case value in each field, boundary-length strings and random combined mutations."""
    base = match(
        outcome={
            "winner": "Arden",
            "bowl_out": "Brill",
            "eliminator": "Arden",
            "method": "Awarded",
            "result": "tie",
            "by": {"runs": 5, "innings": 1, "wickets": 2},
        }
    )
    documents = [
        copy_with_value(base, path, value)
        for path in paths(base)
        for value in EDGE_CASE_VALUES
    ]
    documents += [match(**info) for info in VALID_EDGE_CASES] + [
        match(dates=[day]) for day in EDGE_CASE_DATES
    ]
    last_ball_path = ("innings", 1, "overs", 1, "deliveries", 1)
    for length in (10, 11, 20, 21, 50, 51, 100, 101, 150, 151):
        text = "\U0001f3cf" * (length - 1) + " "
        documents += [
            copy_with_value(base, path, text)
            for path in paths(base)
            if path[0] == "info" or path[:6] == last_ball_path
        ]
        documents.append(
            copy_with_value(
                base, (*last_ball_path, "extras"), {text: 1, text[::-1]: None}
            )
        )
    rng = Random(seed)
    for _ in range(num_combinations):
        document = match(**rng.choice(VALID_EDGE_CASES))
        for _ in range(3):
            value = rng.choice(
                [ABSENT, ABSENT, None, None, "x" * 151, *EDGE_CASE_VALUES]
            )
            document = copy_with_value(
                document, rng.choice(list(paths(document))), value
            )
        documents.append(document)
    bodies = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    return [
        *bodies,
        *INVALID_BODIES,
        make_match_json()[:-1],
        f"[{make_match_json()}]",
        f"﻿{make_match_json()}",
        f"\r\n {make_match_json()}\r\n",
    ]


def zipped(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def make_edge_case_archives(bodies: list[str | None]) -> dict[str, bytes | None]:
    valid_zip = zipped(
        (f"season/{index} é.json", body or "") for index, body in enumerate(bodies)
    )
    mixed_members = [
        ("folder/", ""),
        ("twice", "first"),
        ("_hidden", make_match_json()),
        ("twice", make_match_json(gender="female")),
    ]
    latin1_member = (
        "latin.json",
        json.dumps(match(venue="Stade é"), ensure_ascii=False).encode("latin-1"),
    )
    uncompressed_zip = zipped(
        [("a.json", make_match_json()), ("b.json", make_match_json(city="Westport"))],
        zipfile.ZIP_STORED,
    )
    return {
        "sound.zip": valid_zip,
        "copy.zip": valid_zip,
        "mixed.zip": zipped([*mixed_members, latin1_member]),
        "a!/b": zipped([("c", make_match_json())]),
        "a": zipped([("b!/c", make_match_json())]),
        "damaged.zip": uncompressed_zip.replace(b"Westport", b"Wextport"),
        "cut.zip": valid_zip[: len(valid_zip) // 2],
        "no files.zip": zipped([]),
        "text.zip": b"not an archive",
        "empty.zip": b"",
        "null.zip": None,
    }


def update(
    update_id: int, doc_id: str, body: str | None, minute: int = 0, **overrides
) -> dict:
    modified_at = datetime(2022, 1, 1, 23, 30) + timedelta(minutes=minute)
    row = {
        "update_id": update_id,
        "doc_id": doc_id,
        "sender": "desk",
        "modified_at": modified_at,
        "received_at": modified_at,
    }
    return {**row, "body": body, **overrides}


def make_edge_case_updates(bodies: list[str | None], rng: Random) -> list[dict]:
    """Generate skewed updates, a third of which target one document.

    Some are duplicated, arrive late or have a `received_at` earlier than their `modified_at`.
    """
    updates = []
    for update_id, body in enumerate(bodies):
        doc_id = rng.choice(
            ["0.json", f"{rng.randrange(60)}.json", f"new {rng.randrange(40)}"]
        )
        row = update(
            update_id,
            doc_id,
            body,
            20 * rng.randrange(6),
            sender=rng.choice(["desk", "Desk", None, "unknown", f"s{update_id}"]),
        )
        row["received_at"] += timedelta(
            seconds=rng.choice([-0.5, 0.9, 3600, 3600.000001, 500_000.7])
        )
        updates += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(updates)
    return updates


def write_raw_tables(
    folder: Path,
    bodies: list[str | None],
    archives: dict[str, bytes | None],
    updates: list[dict],
) -> str:
    files = [
        {"doc_id": f"{index}.json", "body": body} for index, body in enumerate(bodies)
    ]
    write_table(folder, "match_files", FILES_SCHEMA, files)
    write_table(
        folder,
        "match_archives",
        ARCHIVES_SCHEMA,
        [
            {"archive_name": name, "content": content}
            for name, content in archives.items()
        ],
    )
    write_table(folder, "match_updates", UPDATES_SCHEMA, updates)
    return str(folder)


def write_edge_case_raw_tables(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    bodies = make_edge_case_bodies(seed)
    sampled_bodies = (
        rng.sample(bodies, 200)
        + [make_match_json(**info) for info in VALID_EDGE_CASES] * 10
        + INVALID_BODIES
    )
    return write_raw_tables(
        folder,
        bodies,
        make_edge_case_archives(sampled_bodies),
        make_edge_case_updates(sampled_bodies, rng),
    )
