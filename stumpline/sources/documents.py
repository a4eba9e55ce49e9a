"""Read and write match documents as `doc_id, body` rows, using folders with one file per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.scale.sizing import ensure_parallelism
from stumpline.sources.datasets import FILES_SCHEMA, is_table_path
from stumpline.sources.files import FileListing, write_files


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents from a folder of files, or from a `.parquet` table of `doc_id, body`."""
    if is_table_path(location):
        return ensure_parallelism(spark.read.schema(FILES_SCHEMA).parquet(location))
    return scan_documents(spark, location)


def scan_documents(
    spark: SparkSession, folder: str, escaped_names: bool = False
) -> DataFrame:
    """Read each file under `folder` as one document, regardless of name or size, with its relative path as `doc_id`.

    The body is the file's exact text, or null if it is not valid UTF-8. Pass `escaped_names` for a folder
    written by `write_document_folder`.
    """
    name = unescape_file_name("name") if escaped_names else F.col("name")
    body = F.try_validate_utf8(F.col("content").cast("string"))
    return (
        FileListing(spark, folder)
        .read()
        .select(name.alias("doc_id"), body.alias("body"))
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return the size and SHA-256 digest of each document, for reconciliation against the source."""
    return documents.selectExpr(
        "doc_id",
        "bigint(octet_length(body)) AS n_bytes",
        "bigint(length(body)) AS n_chars",
        "sha2(body, 256) AS sha256",
    )


def write_document_folder(documents: DataFrame, folder: str) -> int:
    """Write each non-empty body as a UTF-8 file in a new `folder`, and return the number of files written.

    Used to return documents, such as quarantined ones, to their senders.
    """
    file_columns = escape_file_name("doc_id").alias("name"), F.col("body").cast(
        "binary"
    ).alias("content")
    return write_files(documents.filter("body <> ''").select(*file_columns), folder)


def escape_file_name(column: str) -> Column:
    """Percent-encode characters that are unsafe in a file name, and a leading `.` or `_` that would hide the file."""

    def escape_character(character: Column, position: Column) -> Column:
        is_unsafe = character.rlike(r"[%/:\x00-\x1f]") | (
            (position == 0) & character.isin(".", "_")
        )
        return F.when(is_unsafe, F.concat(F.lit("%"), F.hex(character))).otherwise(
            character
        )

    return F.array_join(F.transform(F.split(column, ""), escape_character), "")


def unescape_file_name(column: str) -> Column:
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))
