"""Load, audit and analyse ball-by-ball cricket data with Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.operators.forecasts import chase, innings_total, match_winner
from stumpline.plans import loading, reporting
from stumpline.plans.full_run import load_and_save_reports
from stumpline.plans.ledger import load_with_ledger
from stumpline.plans.training import score_with_saved_model
from stumpline.plans.views import register_tables
from stumpline.queries.catalog import all_queries
from stumpline.queries.inputs import stored_tables
from stumpline.session import build_session
from stumpline.sources.archives import members_to_documents, read_archives
from stumpline.sources.datasets import read_updates
from stumpline.sources.documents import read_documents, write_document_folder
from stumpline.sources.match_store import MatchStore
from stumpline.sources.table_folder import TableFolder
from stumpline.streaming.intake import read_intake, start_intake_monitor
from stumpline.streaming.leaders import read_leaderboard, start_leaderboard
from stumpline.streaming.match_updates import start_loading
from stumpline.streaming.plumbing import read_file_stream
from stumpline.streaming.scoreboard import read_scoreboard, start_scoreboard
from stumpline.streaming.win_records import read_win_records, start_win_records

UPDATE_STREAMS = {
    "load": start_loading,
    "win-records": start_win_records,
    "intake": start_intake_monitor,
}
STREAM_RESULTS = {
    "win-records": read_win_records,
    "intake": read_intake,
    "leaders": read_leaderboard,
    "scoreboard": read_scoreboard,
}
FORECASTS = {
    "chase": chase,
    "innings-total": innings_total,
    "match-winner": match_winner,
}

ARGUMENTS = {
    "archives": {
        "help": "a ZIP file, a folder of them, or a .parquet table of archives"
    },
    "source": {"help": "a folder of match documents, or a .parquet table of them"},
    "loose": {"help": "a folder of match documents"},
    "zips": {"help": "a folder of ZIP files"},
    "updates": {"help": "Parquet files of new and corrected documents"},
    "balls": {"help": "the folder in which Parquet files of deliveries land"},
    "wickets": {"help": "the folder in which Parquet files of wickets land"},
    "store": {"help": "the folder of the loaded tables"},
    "data": {"help": "a store, or a data folder of .parquet tables"},
    "output": {"help": "the folder for the results"},
    "model": {"help": "where a forecast query saved its model"},
    "name": {"help": "the name of a query; see the command 'queries'"},
    "table": {
        "help": "the name of a published table, such as 'quarantine' or that of a report"
    },
    "text": {"help": "one Spark SQL query"},
    "year": {"type": int},
    "job": {"choices": UPDATE_STREAMS},
    "result": {"choices": STREAM_RESULTS},
    "forecast": {"choices": FORECASTS},
    "--files": {
        "nargs": "+",
        "type": Path,
        "help": "SQL files to run in place of the standard reports",
    },
    "--zipped": {
        "action": "store_true",
        "help": "the source holds ZIP archives of documents",
    },
    "--friendlies": {
        "action": "store_true",
        "help": "also load matches that belong to no event",
    },
    "--full-schema": {
        "action": "store_true",
        "help": "also fill the tables meta, officials and registry",
    },
    "--year": {"type": int, "help": f"the year to report on, by default {REPORT_YEAR}"},
    "--load-id": {"help": "run again with the same id to resume a load that stopped"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of this many files",
    },
    "--output": {"help": "where the query puts the tables or the model that it writes"},
    "--save": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
}
OUTPUT_OPTIONS = ("--save", "--rows")
TRIGGER_OPTIONS = ("--every", "--files-per-batch")


def run(args: Namespace) -> int:
    """Extract archives, overwrite all tables, and save every report in full. Exit with status 1 if any report fails."""
    options = _get_provided_options(args, "files", "year", "load_id")
    counts, saved_reports = load_and_save_reports(
        build_session(), args.archives, args.store, **options
    )
    _print_counts(counts)
    run_log = saved_reports.notes[reporting.RUN_LOG]
    for entry in run_log:
        name = entry["report"]
        if entry["status"] == "failed":
            print(f"{name} failed: {entry['message']}")
        else:
            print(
                f"{name}: {saved_reports.notes[name]}",
                f"{entry['row_count']} rows saved in {saved_reports.location}",
                sep="\n",
            )
            saved_reports.read(name).show(args.rows, truncate=False)
    return int(any(entry["status"] == "failed" for entry in run_log))


def load(args: Namespace) -> None:
    """Overwrite all tables with the source documents."""
    spark = build_session()
    store = MatchStore(spark, args.store)
    documents = _read_source_documents(spark, args)
    options = {"require_event": not args.friendlies, "full_schema": args.full_schema}
    _print_counts(
        loading.load_documents(store, documents, args.load_id, **options).counts()
    )


def load_folders(args: Namespace) -> None:
    """Overwrite all tables from a folder of documents and a folder of ZIP files, recording every file in 'ledger'."""
    store = MatchStore(build_session(), args.store)
    _print_counts(load_with_ledger(store, args.loose, args.zips, args.load_id).counts())


def backfill(args: Namespace) -> None:
    """Overwrite one year of the tables with that year's source documents."""
    spark = build_session()
    store = MatchStore(spark, args.store)
    _print_counts(
        loading.replace_year(
            store, _read_source_documents(spark, args), args.year, args.load_id
        ).counts()
    )


def merge(args: Namespace) -> None:
    """Upsert new and corrected documents into the tables."""
    spark = build_session()
    store = MatchStore(spark, args.store)
    _print_counts(
        loading.merge_updates(
            store, read_updates(spark, args.updates), args.load_id
        ).counts()
    )


def compact(args: Namespace) -> None:
    """Compact a store into a single load and list the folders it no longer references."""
    store = MatchStore(build_session(), args.store)
    store.compact()
    print(*store.folder.unused_paths(), sep="\n")


def rejects(args: Namespace) -> None:
    """Export each quarantined document to a file named by rejection reason and document id, for return to its sender."""
    quarantine_df = MatchStore(build_session(), args.store).quarantine()
    export_df = quarantine_df.selectExpr(
        "concat_ws('-', reason, update_id, left(body_sha256, 8), doc_id) AS doc_id",
        "body",
    )
    print(f"{write_document_folder(export_df, args.output)} files written")


def stream(args: Namespace) -> None:
    """Stream match updates into a store, the win records or the intake counts."""
    updates = read_file_stream(
        build_session(), "updates", args.updates, args.files_per_batch
    )
    UPDATE_STREAMS[args.job](updates, args.output, args.every).awaitTermination()


def stream_leaders(args: Namespace) -> None:
    """Update each year's strike-rate leaderboard from a stream of deliveries."""
    spark = build_session()
    deliveries = read_file_stream(spark, "deliveries", args.balls, args.files_per_batch)
    start_leaderboard(
        deliveries, stored_tables(spark, args.data), args.output, args.every
    ).awaitTermination()


def stream_scoreboard(args: Namespace) -> None:
    """Update the score of every innings from streams of deliveries and wickets."""
    spark = build_session()
    deliveries = read_file_stream(spark, "deliveries", args.balls, args.files_per_batch)
    wickets = read_file_stream(spark, "wickets", args.wickets, args.files_per_batch)
    start_scoreboard(
        deliveries,
        wickets,
        stored_tables(spark, args.data).overs,
        args.output,
        args.every,
    ).awaitTermination()


def current(args: Namespace) -> None:
    """Show the latest result of a streaming job."""
    _save_or_show(STREAM_RESULTS[args.result](build_session(), args.output), args)


def reports(args: Namespace) -> int:
    """Run SQL reports and save the results. Exit with status 1 if any report fails."""
    spark = build_session()
    files = args.files or reporting.standard_report_files()
    output = TableFolder(spark, args.output)
    run_log = reporting.run_sql_reports(
        stored_tables(spark, args.data),
        files,
        output,
        _get_provided_options(args, "year"),
    )
    run_log.show(len(files), truncate=False)
    return 0 if run_log.filter("status = 'failed'").isEmpty() else 1


def show(args: Namespace) -> None:
    """Show a table published by a load, report or query."""
    _save_or_show(TableFolder(build_session(), args.output).read(args.table), args)


def sql(args: Namespace) -> None:
    """Run ad hoc SQL on the thirteen tables."""
    spark = build_session()
    register_tables(stored_tables(spark, args.data))
    _save_or_show(spark.sql(args.text), args)


def query(args: Namespace) -> None:
    """Run a built-in query."""
    query_fn = _get_query(args.name)
    options = _get_provided_options(args, "year", "output")
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"The query '{args.name}' takes no --{min(unsupported)}.")
    _save_or_show(query_fn(build_session(), args.data, **options), args)


def queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def describe(args: Namespace) -> None:
    """Describe a built-in query's output and business rules."""
    print(inspect.getdoc(_get_query(args.name)))


def score(args: Namespace) -> None:
    """Score all matches in the dataset with a saved forecast model."""
    tables = stored_tables(build_session(), args.data)
    _save_or_show(
        score_with_saved_model(FORECASTS[args.forecast], tables, args.model), args
    )


COMMANDS: dict[Callable[[Namespace], int | None], Sequence[str]] = {
    run: ["archives", "store", "--files", "--year", "--load-id", "--rows"],
    load: ["source", "store", "--zipped", "--friendlies", "--full-schema", "--load-id"],
    load_folders: ["loose", "zips", "store", "--load-id"],
    backfill: ["year", "source", "store", "--zipped", "--load-id"],
    merge: ["updates", "store", "--load-id"],
    compact: ["store"],
    rejects: ["store", "output"],
    stream: ["job", "updates", "output", *TRIGGER_OPTIONS],
    stream_leaders: ["balls", "data", "output", *TRIGGER_OPTIONS],
    stream_scoreboard: ["balls", "wickets", "data", "output", *TRIGGER_OPTIONS],
    current: ["result", "output", *OUTPUT_OPTIONS],
    reports: ["data", "output", "--files", "--year"],
    show: ["table", "output", *OUTPUT_OPTIONS],
    sql: ["text", "data", *OUTPUT_OPTIONS],
    query: ["name", "data", "--year", "--output", *OUTPUT_OPTIONS],
    queries: [],
    describe: ["name"],
    score: ["forecast", "model", "data", *OUTPUT_OPTIONS],
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(prog="stumpline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.command(args) or 0


def _get_provided_options(args: Namespace, *options: str) -> dict:
    return {
        option: getattr(args, option)
        for option in options
        if getattr(args, option) is not None
    }


def _get_query(name: str) -> Callable[..., DataFrame]:
    if name not in all_queries():
        raise SystemExit(
            f"There is no query '{name}'. The command 'queries' lists them."
        )
    return all_queries()[name]


def _read_source_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        members_to_documents(read_archives(spark, args.source))
        if args.zipped
        else read_documents(spark, args.source)
    )


def _print_counts(counts: loading.LoadCounts) -> None:
    print(f"{counts.loaded} documents loaded, {counts.failed} failed")


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
