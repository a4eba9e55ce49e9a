"""Run reports over the match tables and save the results. A failed report does not stop the others."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from importlib import resources
from itertools import takewhile
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import REPORT_YEAR
from stumpline.model import MatchTables
from stumpline.operators.frames import union_by_name
from stumpline.operators.players.strike_rates import batter_totals, top_batters
from stumpline.operators.teams.win_records import best_teams, sort_records, win_records
from stumpline.plans.views import register_tables
from stumpline.scale.sizing import scale_tasks_for
from stumpline.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

STANDARD_REPORTS = ("team_win_records", "best_teams", "strike_rate_leaders")
TEAM_COLUMNS = ("gender", "games", "wins", "winning_percentage")
BATTER_COLUMNS = ("runs", "atbat", "strike_rate")
DEFAULT_PARAMETERS = {"year": REPORT_YEAR, "top": 20}
# Matches everything up to the first semicolon outside quotes and comments.
FIRST_STATEMENT = re.compile(
    r"""(?:--[^\n]*|/\*.*?\*/|(["'])(?:\\.|.)*?\1|`[^`]*`|[^;])*""", re.DOTALL
)
# Notes key for the latest run log. It cannot collide with a valid report name.
RUN_LOG = "run log"
RUN_LOG_SCHEMA = pa.schema(
    {
        "report": "string",
        "position": "int32",
        "status": "string",
        "row_count": "int64",
        "message": "string",
    }
)


def build_standard_reports(
    tables: MatchTables, year: int = REPORT_YEAR
) -> dict[str, DataFrame]:
    """Build the win records for all years, and the best teams and strike-rate leaders for `year`."""
    records_df = win_records(tables)
    reports = (
        sort_records(records_df),
        best_teams(records_df, year),
        top_batters(batter_totals(tables), year),
    )
    return dict(zip(STANDARD_REPORTS, reports))


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports into one DataFrame, with a `report` column identifying each row's source."""
    combined_df = union_by_name(
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    return combined_df.select(
        "report", "name", "year", *TEAM_COLUMNS, *BATTER_COLUMNS, "rank"
    )


def standard_report_files() -> list[Path]:
    """Return the SQL files for the standard reports, which can be run directly or used as templates."""
    return [
        resources.files(__package__) / "reports" / f"{name}.sql"
        for name in STANDARD_REPORTS
    ]


def run_sql_reports(
    tables: MatchTables,
    files: Sequence[Path],
    output: TableFolder,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the first Spark SQL statement of each file, in order, and return a run log with one row per file.

    The file name is the report name and the leading comment is its description; `:name` placeholders are bound
    from `parameters`. Each result overwrites the table of that name in `output`, and the description is saved in
    the notes under the same key. A failed report publishes nothing. The run log is also saved in the notes.

    SQL statements cannot adapt to table size, so tasks are sized here, assuming a join over all deliveries.
    """
    register_tables(tables)
    entries = []
    for position, file in enumerate(files, start=1):
        entry = {"report": file.name.removesuffix(".sql"), "position": position}
        try:
            sql = file.read_text(encoding="utf-8")
            df = output.spark.sql(
                FIRST_STATEMENT.match(sql)[0],
                args={**DEFAULT_PARAMETERS, **(parameters or {})},
            )
            with scale_tasks_for(tables.deliveries):
                output.publish(
                    {entry["report"]: df},
                    notes={entry["report"]: _parse_description(sql)},
                )
            entries.append(
                {
                    **entry,
                    "status": "ok",
                    "row_count": output.read(entry["report"]).count(),
                }
            )
        except Exception as error:
            message = f"{type(error).__name__}: {error}".strip().splitlines()[0]
            log.warning("Report %s failed: %s", entry["report"], message)
            entries.append({**entry, "status": "failed", "message": message})
    output.publish(notes={RUN_LOG: entries})
    return output.spark.createDataFrame(pa.Table.from_pylist(entries, RUN_LOG_SCHEMA))


def read_saved_reports(output: TableFolder, columns_ddl: str) -> DataFrame:
    """Union the reports that the latest run saved in `output`, adding `report`, `position` and `status` columns.

    `columns_ddl` declares the columns to return, which are null where a report lacks them. A report with no saved
    rows produces one placeholder row with status 'failed' or 'empty'.
    """
    empty_df = output.spark.createDataFrame(
        [], f"report string, position int, status string, {columns_ddl}"
    ).limit(0)
    dfs = [empty_df]
    for entry in output.notes[RUN_LOG]:
        report_df = (
            output.read(entry["report"])
            if entry.get("row_count")
            else output.spark.range(1).select()
        )
        status = "empty" if entry.get("row_count") == 0 else entry["status"]
        metadata = {
            "report": entry["report"],
            "position": entry["position"],
            "status": status,
        }
        dfs.append(
            report_df.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
        )
    return union_by_name(dfs).select(empty_df.columns)


def _parse_description(sql: str) -> str:
    comment_lines = takewhile(
        lambda line: line.startswith("--"), sql.lstrip().splitlines()
    )
    return " ".join(line.removeprefix("--").strip() for line in comment_lines)
