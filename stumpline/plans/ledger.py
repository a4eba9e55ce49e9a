"""Load standalone files and ZIP archives together, recording every input in an audit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.operators.frames import union_by_name
from stumpline.plans.loading import StagedLoad, load_documents
from stumpline.sources.archives import members_to_documents, unpack_archive_files
from stumpline.sources.documents import scan_documents
from stumpline.sources.files import FileListing
from stumpline.sources.match_store import LEDGER, MatchStore

LINEAGE_COLUMNS = ["source", "path", "member"]


def load_with_ledger(
    store: MatchStore, files_path: str, archives_path: str, load_id: str | None = None
) -> StagedLoad:
    """Overwrite `store` with the documents under `files_path` and in the ZIP files under `archives_path`.

    The ledger is published in the same step. It has one row per standalone file and archive member, with `status`
    set to 'loaded' or the quarantine reason, plus an 'empty_archive' row for each valid archive with no files.
    """
    spark = store.folder.spark
    zip_files = FileListing(spark, archives_path)
    file_docs = scan_documents(spark, files_path).selectExpr(
        "*", "'files' AS source", "doc_id AS path", "'' AS member"
    )
    archive_docs = members_to_documents(
        unpack_archive_files(zip_files),
        "'archives' AS source",
        "archive_name AS path",
        "member",
    )
    documents = union_by_name([file_docs, archive_docs]).withColumn(
        "doc_id", F.concat_ws("/", "source", "doc_id")
    )

    def build_ledger(records: DataFrame) -> DataFrame:
        statuses = records.selectExpr(
            *LINEAGE_COLUMNS, "coalesce(reason, 'loaded') AS status", "doc_id"
        )
        all_archives = zip_files.entries.selectExpr(
            "'archives' AS source", "name AS path"
        )
        empty_archives = all_archives.join(
            statuses.select("source", "path").distinct(),
            ["source", "path"],
            "left_anti",
        )
        return union_by_name(
            [
                statuses,
                empty_archives.selectExpr(
                    "*", "'' AS member", "'empty_archive' AS status"
                ),
            ]
        )

    return load_documents(store, documents, load_id, ledger=build_ledger)


def ledger_with_deliveries(store: MatchStore) -> DataFrame:
    """Return the saved ledger with each document's current delivery row count."""
    tables = store.tables()
    counts_by_match = tables.deliveries.groupBy("matches_id").agg(
        F.count("*").alias("n_deliveries")
    )
    counts_by_document = tables.matches.selectExpr("id AS matches_id", "doc_id").join(
        counts_by_match, "matches_id"
    )
    ledger_with_counts = store.folder.read(LEDGER).join(
        counts_by_document, "doc_id", "left"
    )
    return ledger_with_counts.selectExpr(
        *LINEAGE_COLUMNS, "status", "coalesce(n_deliveries, 0) AS n_deliveries"
    )
