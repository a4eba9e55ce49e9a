"""Brute-force reference implementations of the raw document queries, in plain Python, one document at a time."""

from __future__ import annotations

import hashlib
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache, cached_property

import pyarrow.parquet as pq

BALL_SCHEMA = {
    **dict.fromkeys(["batter", "bowler", "non_striker"], str),
    "runs": {"batter": int, "extras": int},
    "extras": {"*": int},
    "wickets": [{"player_out": str, "kind": str}],
}
DOCUMENT_SCHEMA = {
    "info": {
        **dict.fromkeys(["match_type", "venue", "city", "gender", "team_type"], str),
        "event": {"name": str, "match_number": int},
        "outcome": {
            **dict.fromkeys(
                ["winner", "bowl_out", "eliminator", "method", "result"], str
            ),
            "by": dict.fromkeys(["runs", "innings", "wickets"], int),
        },
        "dates": [str],
        "teams": list,
        "players": {"*": [str]},
        "overs": int,
    },
    "innings": [{"team": str, "overs": [{"over": int, "deliveries": [BALL_SCHEMA]}]}],
}
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
ROLES = ("batter", "bowler", "non_striker")


def matches_schema(value: object, schema: object) -> bool:
    if value is None:
        return True
    if isinstance(schema, list):
        return type(value) is list and all(
            matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        fields = type(value) is dict and [
            (item, schema.get("*", schema.get(key))) for key, item in value.items()
        ]
        return fields is not False and all(
            matches_schema(item, subschema) for item, subschema in fields if subschema
        )
    return type(value) is schema and (schema is not int or -(2**31) <= value < 2**31)


def at(value: object, *keys: str, of: type | None = None):
    """Return the nested value at path `keys`, or None if it is missing or does not match the type `of`."""
    for key in keys:
        value = value.get(key) if type(value) is dict else None
    return value if of is None or matches_schema(value, of) else None


def items(value: object, *keys: str) -> list:
    return at(value, *keys, of=list) or []


def parse_iso_date(text: object) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except (TypeError, ValueError):
        return None


class Document:
    def __init__(self, doc_id: str, body: str | bytes | None, **update):
        self.id, self.update = doc_id, update
        try:
            self.json = json.loads(
                body.decode() if isinstance(body, bytes) else body, parse_constant=int
            )
        except (TypeError, ValueError):
            self.json = None
        self.malformed = self.json is None or not matches_schema(
            self.json, DOCUMENT_SCHEMA
        )
        self.info, self.outcome = at(self.json, "info"), at(
            self.json, "info", "outcome"
        )
        self.innings = [
            ((i,), innings) for i, innings in enumerate(items(self.json, "innings"))
        ]
        self.overs = self._under(self.innings, "overs")
        self.balls = self._under(self.overs, "deliveries")
        self.wickets = self._under(self.balls, "wickets")
        self.extras = [
            (*pos, *extra)
            for pos, ball in self.balls
            for extra in (at(ball, "extras", of=dict) or {}).items()
        ]
        self.teams = [
            (pos, team)
            for pos, team in enumerate(items(self.info, "teams"))
            if type(team) is str
        ]
        self.date = parse_iso_date((items(self.info, "dates") or [None])[0])

    @staticmethod
    def _under(parents: list, key: str) -> list:
        return [
            ((*pos, i), child)
            for pos, parent in parents
            for i, child in enumerate(items(parent, key))
        ]

    def gaps(self) -> Counter:
        required_fields = {
            "info": (
                [self.info] if self.info is not None else [],
                ["event", "outcome", "dates", "teams", "players"],
            ),
            "innings": ([innings for _, innings in self.innings], ["team"]),
            "over": ([over for _, over in self.overs], ["over"]),
            "ball": ([ball for _, ball in self.balls], [*ROLES, "runs"]),
            "ball.runs": (
                [
                    ball["runs"]
                    for _, ball in self.balls
                    if at(ball, "runs") is not None
                ],
                ["batter", "extras"],
            ),
            "wicket": ([wicket for _, wicket in self.wickets], ["player_out", "kind"]),
        }
        missing_fields = [
            f"{name}.{key}"
            for name, (records, keys) in required_fields.items()
            for record in records
            for key in keys
            if at(record, key) is None
        ]
        doc_checks = {
            "info": self.info is None,
            "innings": not self.innings,
            "info.dates": at(self.info, "dates") == [],
        }
        return Counter(
            missing_fields
            + [name for name, is_missing in doc_checks.items() if is_missing]
        )

    def violations(self) -> dict[str, tuple]:
        length_limits = {
            "match_type": 10,
            "venue": 100,
            "city": 150,
            "gender": 10,
            "team_type": 50,
        }
        checks = {
            **{
                field: (limit, [at(self.info, field)])
                for field, limit in length_limits.items()
            },
            **{
                field: (20, [at(self.outcome, field)]) for field in ("method", "result")
            },
            "event_name": (100, [at(self.info, "event", "name")]),
            "team": (150, [team for _, team in self.teams]),
            "player": (
                150,
                [
                    name
                    for names in (at(self.info, "players") or {}).values()
                    for name in names or []
                ],
            ),
            "kind": (150, [at(wicket, "kind") for _, wicket in self.wickets]),
            "extra_type": (50, [extra[3] for extra in self.extras]),
        }
        invalid_lengths = {
            field: [len(text) for text in texts if len(text or "") > limit]
            for field, (limit, texts) in checks.items()
        }
        violations = {
            field: (len(lengths), max(lengths))
            for field, lengths in invalid_lengths.items()
            if lengths
        }
        return (
            {**violations, "match_date": (1, None)}
            if items(self.info, "dates") and not self.date
            else violations
        )

    @cached_property
    def reason(self) -> str | None:
        if self.malformed:
            return "malformed_json"
        missing_fields = set(self.gaps())
        violations = self.violations()
        reasons = {
            "missing_field": missing_fields - {"info.event", "innings"},
            "missing_event": "info.event" in missing_fields,
            "no_innings": "innings" in missing_fields,
            "bad_date": "match_date" in violations,
            "too_long": violations,
        }
        return next((reason for reason, applies in reasons.items() if applies), None)

    def team_pos(self, name: object) -> int | None:
        return next((pos for pos, team in self.teams if team == name), None)

    @cached_property
    def players(self) -> list[tuple]:
        rosters = [
            (self.team_pos(team), team, names or [])
            for team, names in self.info["players"].items()
        ]
        return sorted(
            (pos, i, team, name)
            for pos, team, names in rosters
            if pos is not None
            for i, name in enumerate(names)
        )

    def ref(self, name: object) -> str | None:
        return next(
            (
                f"{team_pos}/{i}"
                for team_pos, i, _, player in self.players
                if player == name is not None
            ),
            None,
        )

    @property
    def winner(self) -> str | None:
        return (
            None
            if self.team_pos(self.outcome.get("winner")) is None
            else self.outcome["winner"]
        )

    @property
    def runs(self) -> int:
        return sum(
            ball["runs"]["batter"] + ball["runs"]["extras"] for _, ball in self.balls
        )

    def row_counts(self) -> dict[str, int]:
        tables = {
            "teams": self.teams,
            "players": self.players,
            "innings": self.innings,
            "overs": self.overs,
        }
        tables |= {
            "deliveries": self.balls,
            "wickets": self.wickets,
            "extras": self.extras,
        }
        return {
            "matches": 1,
            "outcomes": 1,
            **{table: len(rows) for table, rows in tables.items()},
        }

    def finish(self) -> tuple[list, list]:
        """Return the overs of the last innings and the deliveries of its final over."""
        overs = items(self.json["innings"][-1], "overs")
        return overs, items(overs[-1], "deliveries") if overs else []


def filter_valid_documents(documents: list[Document]) -> list[Document]:
    return [document for document in documents if document.reason is None]


def win_records(documents: list[Document]) -> list[tuple]:
    games, wins = Counter(), Counter()
    for d in documents:
        if d.info.get("gender") is not None and d.outcome.get("method") != "D/L":
            games.update((team, d.date.year, d.info["gender"]) for _, team in d.teams)
            wins[d.winner, d.date.year, d.info["gender"]] += 1
    return [
        (*key, games[key], wins[key], float(round(100 * wins[key] / games[key])))
        for key in games
        if wins[key]
    ]


def strike_rate_leaders(balls_by_document: list[tuple[Document, list]]) -> list[tuple]:
    runs_by_batter = defaultdict(list)
    for d, balls in balls_by_document:
        for ball in balls:
            if d.date.year == 2019 and d.ref(ball["batter"]):
                runs_by_batter[ball["batter"]].append(ball["runs"]["batter"])
    rows = [
        (name, 2019, sum(runs), len(runs), 100 * sum(runs) / len(runs))
        for name, runs in runs_by_batter.items()
    ]
    ranked = [(*row, 1 + sum(other[4] > row[4] for other in rows)) for row in rows]
    return sorted(ranked, key=lambda row: (row[5], row[0]))[:20]


def rows_per_year(documents: list[Document]) -> list[tuple]:
    counts = defaultdict(list)
    for d in documents:
        for table, row_count in d.row_counts().items():
            if row_count:
                counts[table, d.date.year].append(row_count)
    return [
        (*key, sum(row_counts), len(row_counts)) for key, row_counts in counts.items()
    ]


class RawData:
    """Load the three raw tables from a data directory and compute expected results, with one method per query."""

    def __init__(self, data_dir: str):
        def read_rows(table: str) -> list[dict]:
            return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

        self.files = [Document(**row) for row in read_rows("match_files")]
        self.matches = filter_valid_documents(self.files)
        updates = {row["update_id"]: row for row in read_rows("match_updates")}.values()
        self.updates = [
            Document(**row)
            for row in sorted(
                updates, key=lambda row: (row["modified_at"], row["update_id"])
            )
        ]
        self.members, self.unreadable = {}, []
        for row in read_rows("match_archives"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(row["content"]))
                files = [entry for entry in archive.infolist() if not entry.is_dir()]
                self.members |= {
                    (row["archive_name"], entry.filename): archive.read(entry)
                    for entry in files
                }
            except zipfile.BadZipFile:
                self.unreadable.append(row["archive_name"])
        self.unpacked = [
            Document(str(key), content) for key, content in self.members.items()
        ]

    def quarantine_documents(self) -> list[tuple]:
        return [
            (d.id, "rejected" if d.reason else "accepted", d.reason) for d in self.files
        ]

    def check_required_fields(self) -> list[tuple]:
        return [
            (d.id, *missing_field)
            for d in self.files
            if not d.malformed
            for missing_field in d.gaps().items()
        ]

    def check_value_limits(self) -> list[tuple]:
        return [
            (d.id, field, *stats)
            for d in self.files
            if not d.malformed
            for field, stats in d.violations().items()
        ]

    def load_summary(self) -> Iterator[tuple]:
        for source, documents in {
            "files": self.files,
            "archives": self.unpacked,
            "updates": self.updates,
        }.items():
            statuses = [d.reason or "loaded" for d in documents]
            statuses += (
                ["unreadable_archive"] * len(self.unreadable) * (source == "archives")
            )
            yield from (
                (source, status, n, n / len(statuses))
                for status, n in Counter(statuses).items()
            )

    def flatten_matches(self) -> Iterator[tuple]:
        for d in self.matches:
            event = map(d.info["event"].get, ["name", "match_number"])
            type_and_location = map(d.info.get, ["match_type", "venue", "city"])
            format_fields = map(d.info.get, ["gender", "overs", "team_type"])
            yield d.id, *event, *type_and_location, d.date, d.date.year, *format_fields, d.team_pos(
                d.winner
            )

    def flatten_teams(self) -> list[tuple]:
        return [
            (d.id, *team, d.info.get("team_type"))
            for d in self.matches
            for team in d.teams
        ]

    def flatten_outcomes(self) -> Iterator[tuple]:
        for d in self.matches:
            margins = [
                at(d.outcome, "by", unit) for unit in ("runs", "innings", "wickets")
            ]
            teams = [
                d.team_pos(d.outcome.get(role))
                for role in ("winner", "bowl_out", "eliminator")
            ]
            yield d.id, d.outcome.get("method"), d.outcome.get(
                "result"
            ), *margins, *teams

    def flatten_players(self) -> list[tuple]:
        return [(d.id, *player) for d in self.matches for player in d.players]

    def flatten_innings(self) -> list[tuple]:
        return [
            (d.id, *pos, innings["team"], d.team_pos(innings["team"]))
            for d in self.matches
            for pos, innings in d.innings
        ]

    def flatten_overs(self) -> list[tuple]:
        return [
            (d.id, *pos, over["over"], len(items(over, "deliveries")))
            for d in self.matches
            for pos, over in d.overs
        ]

    def flatten_deliveries(self) -> Iterator[tuple]:
        for d in self.matches:
            for pos, ball in d.balls:
                runs = ball["runs"]["batter"], ball["runs"]["extras"]
                yield d.id, *pos, ball["batter"], *(
                    d.ref(ball[role]) for role in ROLES
                ), *runs, sum(runs)

    def flatten_wickets(self) -> Iterator[tuple]:
        for d in self.matches:
            yield from (
                (
                    d.id,
                    *pos,
                    wicket["player_out"],
                    d.ref(wicket["player_out"]),
                    wicket["kind"],
                )
                for pos, wicket in d.wickets
            )

    def flatten_extras(self) -> list[tuple]:
        return [(d.id, *extra) for d in self.matches for extra in d.extras]

    def flatten_match_details(self) -> Iterator[tuple]:
        for d in self.matches:
            meta = at(d.json, "meta")
            toss_winner = at(d.info, "toss", "winner")
            player_of_match = (items(d.info, "player_of_match") or [None])[0]
            yield (
                *(
                    d.id,
                    at(meta, "data_version", of=str),
                    parse_iso_date(at(meta, "created")),
                    at(meta, "revision", of=int),
                ),
                *(
                    at(d.info, "balls_per_over", of=int),
                    at(d.info, "match_type_number", of=int),
                ),
                *(
                    at(d.info, "event", "group", of=str),
                    at(d.info, "toss", "decision", of=str),
                ),
                *(
                    None if d.team_pos(toss_winner) is None else toss_winner,
                    d.ref(player_of_match) and player_of_match,
                ),
                sum(
                    type(umpire) is str
                    for umpire in items(d.info, "officials", "umpires")
                ),
            )

    def build_player_registry(self) -> list[tuple]:
        match_dates = defaultdict(list)
        for d in self.matches:
            for name, person_id in (
                at(d.info, "registry", "people", of=dict) or {}
            ).items():
                if type(person_id) is str:
                    match_dates[name, person_id].append(d.date)
        ids_per_name = Counter(name for name, _ in match_dates)
        return [
            (*key, len(dates), min(dates), max(dates), ids_per_name[key[0]] - 1)
            for key, dates in match_dates.items()
        ]

    def unresolved_names(self) -> Iterator[tuple]:
        for d in self.matches:
            teams = [
                (role, d.outcome.get(role))
                for role in ("winner", "bowl_out", "eliminator")
            ]
            teams += [("innings_team", innings["team"]) for _, innings in d.innings]
            teams += [("roster_team", team) for team in d.info["players"]]
            players = [(role, ball[role]) for _, ball in d.balls for role in ROLES]
            players += [("player_out", wicket["player_out"]) for _, wicket in d.wickets]
            unresolved = [
                ref
                for ref in teams
                if ref[1] is not None and d.team_pos(ref[1]) is None
            ]
            unresolved += [ref for ref in players if not d.ref(ref[1])]
            yield from ((d.id, *ref, n) for ref, n in Counter(unresolved).items())

    def profile_document_fields(self) -> list[tuple]:
        doc_ids_by_field = defaultdict(list)
        for d in self.files:
            levels = {"top": [d.json], "info": [d.info]}
            levels |= {
                "innings": [innings for _, innings in d.innings],
                "ball": [ball for _, ball in d.balls],
            }
            for level, objects in levels.items():
                for key, value in (
                    field
                    for obj in objects
                    if type(obj) is dict
                    for field in obj.items()
                ):
                    doc_ids_by_field[
                        level, key, JSON_TYPES.get(type(value), "null")
                    ].append(d.id)
        return [
            (*key, len(ids), len(set(ids))) for key, ids in doc_ids_by_field.items()
        ]

    def document_history(self) -> Iterator[tuple]:
        histories = defaultdict(list)
        for d in filter_valid_documents(self.updates):
            histories[d.id].append(d)
        for history in histories.values():
            for version, (prev_doc, d, next_doc) in enumerate(
                zip([None, *history], history, [*history[1:], None]), 1
            ):
                winner = d.outcome.get("winner")
                changes = (
                    (winner != prev_doc.outcome.get("winner"), d.runs - prev_doc.runs)
                    if prev_doc
                    else (None, None)
                )
                yield d.update[
                    "update_id"
                ], d.id, version, next_doc and next_doc.update[
                    "update_id"
                ], winner, d.runs, *changes

    def unpack_archives(self) -> list[tuple]:
        members = [
            (*key, "ok", len(body), hashlib.sha256(body).hexdigest())
            for key, body in self.members.items()
        ]
        return members + [
            (name, "", "unreadable", None, None) for name in self.unreadable
        ]

    def archives_to_reports(self) -> Iterator[tuple]:
        valid_documents = filter_valid_documents(self.unpacked)
        records = win_records(valid_documents)
        worst_first = sorted(
            records, key=lambda row: (-row[5], -row[4], row[0]), reverse=True
        )
        yield from (
            ("team_win_records", *row, None, None, None, None) for row in records
        )
        for best_team in {
            row[2]: row for row in worst_first if row[1] == 2019
        }.values():
            yield "best_teams", *best_team, None, None, None, 1
        for row in strike_rate_leaders(
            [(d, [ball for _, ball in d.balls]) for d in valid_documents]
        ):
            yield "strike_rate_leaders", *row[:2], None, None, None, None, *row[2:]

    def load_match_folder(self) -> list[tuple]:
        return rows_per_year(self.matches)

    def load_full_schema(self) -> list[tuple]:
        row_counts = Counter()
        runs_by_player = defaultdict(list)
        for d, details in zip(self.matches, self.flatten_match_details()):
            row_counts[("meta", *details[1:4], None, None)] += 1
            umpires = [
                umpire
                for umpire in items(d.info, "officials", "umpires")
                if type(umpire) is str
            ]
            row_counts.update(
                ("officials", None, None, None, umpire, None) for umpire in umpires
            )
            for team_pos, player_pos, _, name in d.players:
                if (
                    type(
                        person_id := (
                            at(d.info, "registry", "people", of=dict) or {}
                        ).get(name)
                    )
                    is str
                ):
                    row_counts[
                        key := ("registry", None, None, None, name, person_id)
                    ] += 1
                    balls_faced = [
                        ball for _, ball in d.balls if ball["batter"] == name
                    ] * (d.ref(name) == f"{team_pos}/{player_pos}")
                    runs_by_player[key] += [
                        ball["runs"]["batter"] for ball in balls_faced
                    ]
        batting_stats = {
            key: (len(runs), sum(runs)) for key, runs in runs_by_player.items()
        }
        return [
            (*key, count, *batting_stats.get(key, (None, None)))
            for key, count in row_counts.items()
        ]

    def replace_one_year(self) -> list[tuple]:
        unchanged_matches = [d for d in self.matches if d.date.year != 2019]
        return rows_per_year(
            unchanged_matches
            + [d for d in filter_valid_documents(self.unpacked) if d.date.year == 2019]
        )

    def rows_per_match(self) -> list[tuple]:
        return [(d.id, *d.row_counts().values()) for d in self.matches]

    def closing_slice(self) -> Iterator[tuple]:
        for d in self.matches:
            overs, balls = d.finish()
            last_over = (overs or [{}])[-1]
            last_ball = (balls or [{}])[-1]
            runs, events = sum(ball["runs"]["batter"] for ball in balls), (
                last_ball.get("wickets"),
                last_ball.get("extras"),
            )
            yield d.id, len(overs), last_over.get("over"), len(
                balls
            ), runs, last_ball.get("batter"), *(
                len(entries or ()) for entries in events
            )

    def closing_strike_rate_leaders(self) -> list[tuple]:
        return strike_rate_leaders([(d, d.finish()[1]) for d in self.matches])

    def upsert_match_updates(self, from_files: bool = True) -> Iterator[tuple]:
        for d in {
            d.id: d
            for d in self.matches * from_files + filter_valid_documents(self.updates)
        }.values():
            yield d.id, d.update.get("update_id"), d.date, d.winner, len(
                d.innings
            ), len(d.balls), len(d.wickets), d.runs

    def current_win_records(self) -> list[tuple]:
        return win_records(
            list({d.id: d for d in filter_valid_documents(self.updates)}.values())
        )

    def intake(self) -> Iterator[tuple]:
        updates_by_day_and_sender = defaultdict(list)
        for d in self.updates:
            updates_by_day_and_sender[
                d.update["modified_at"].date(),
                "unknown" if d.update["sender"] is None else d.update["sender"],
            ].append(d)
        for key, documents in updates_by_day_and_sender.items():
            delays = [
                d.update["received_at"] - d.update["modified_at"] for d in documents
            ]
            late_count = sum(delay > timedelta(hours=1) for delay in delays)
            yield *key, len(documents), len(documents) - len(
                filter_valid_documents(documents)
            ), late_count, max(delays) // timedelta(seconds=1)


raw_data = cache(RawData)
