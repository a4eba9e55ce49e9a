"""Tests for document folders, ZIP archives and published tables."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stumpline import TableFolder
from stumpline.sources.archives import (
    members_to_documents,
    read_archives,
    unpack_archives,
    unpack_archive_files,
)
from stumpline.sources.datasets import ARCHIVES_SCHEMA, FILES_SCHEMA
from stumpline.sources.documents import (
    read_documents,
    scan_documents,
    write_document_folder,
)
from stumpline.sources.files import FileListing, Storage, write_files
from tests.support.by_hand import RawData
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import (
    make_match_json,
    make_edge_case_archives,
    write_raw_tables,
    zipped,
)

EDGE_CASE_NAMES = [
    "a.json",
    "no extension",
    "é (révisé).JSON",
    "_first",
    ".dot",
    "a+b%20c",
    "x:y",
    "../up",
    "[*]?{#}",
    "f.gz",
    "a._COPYING_",
]


def test_document_folder_round_trip(spark, tmp_path):
    documents = [(name, f"﻿ {name}\r\n\n\x00\U0001f3cf ") for name in EDGE_CASE_NAMES]
    folder = str(tmp_path / "inbox é #1")
    num_written = write_document_folder(
        spark.createDataFrame(
            [*documents, ("empty", ""), ("null", None)], FILES_SCHEMA
        ),
        folder,
    )
    assert num_written == len(documents)
    assert_same_rows(scan_documents(spark, folder, escaped_names=True), documents)


def test_writing_documents_to_non_empty_folder_raises(spark, tmp_path):
    (tmp_path / "a").write_text("precious")
    with pytest.raises(FileExistsError):
        write_document_folder(
            spark.createDataFrame([("a", "new")], FILES_SCHEMA), str(tmp_path)
        )


def test_documents_are_read_recursively(spark, tmp_path):
    (tmp_path / "2019").mkdir()
    (tmp_path / "a%20b.json").write_text("top")
    (tmp_path / "2019" / "a.json").write_text("nested")
    (tmp_path / "latin").write_bytes(b"caf\xe9")
    assert_same_rows(
        read_documents(spark, str(tmp_path)),
        [("a%20b.json", "top"), ("2019/a.json", "nested"), ("latin", None)],
    )


def test_empty_folder_has_no_documents_or_archives(spark, tmp_path):
    assert (
        read_documents(spark, str(tmp_path)).count()
        == read_archives(spark, str(tmp_path)).count()
        == 0
    )


def test_pickled_storage_opens_without_library_installed(tmp_path):
    pickled_storage = cloudpickle.dumps(Storage(tmp_path.as_uri()))
    worker_script = "import pickle, sys; sys.modules['stumpline'] = None; pickle.load(sys.stdin.buffer).open()"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_storage,
        cwd=tmp_path,
        check=True,
    )


def test_reading_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(tmp_path / "typo"))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not the name of a file"):
        write_files(
            spark.createDataFrame([("../up", b"")], "name string, content binary"),
            str(tmp_path / "inbox"),
        )


@pytest.mark.parametrize(
    ("share_bytes", "held_bytes"),
    [(10**9, 10**9), (10**9, 0), (700, 10**9), (100, 10**9)],
)
def test_unpacked_members_do_not_depend_on_split_size(
    spark, tmp_path, monkeypatch, share_bytes, held_bytes
):
    archives = make_edge_case_archives(
        [make_match_json(city=str(i)) for i in range(12)]
    )
    archives |= {
        name: archives["mixed.zip"] for name in ("_2019.zip", ".partial/2020.zip")
    }
    reference = RawData(write_raw_tables(tmp_path, [], archives, []))
    assert sorted(reference.unreadable) == [
        "cut.zip",
        "damaged.zip",
        "empty.zip",
        "null.zip",
        "text.zip",
    ]
    expected = [(*key, "ok", content) for key, content in reference.members.items()]
    expected += [(name, "", "unreadable", None) for name in reference.unreadable]
    for name, content in archives.items():
        (tmp_path / "downloads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "downloads" / name).write_bytes(content or b"")

    monkeypatch.setattr("stumpline.sources.archives.MOST_SHARE_BYTES", share_bytes)
    monkeypatch.setattr("stumpline.sources.archives.MOST_HELD_BYTES", held_bytes)
    assert_same_rows(
        unpack_archive_files(
            FileListing(spark, str(tmp_path / "downloads")), share_bytes
        ),
        expected,
    )
    assert_same_rows(
        unpack_archives(
            spark.createDataFrame(archives.items(), ARCHIVES_SCHEMA), share_bytes
        ),
        expected,
    )


@pytest.mark.parametrize("small_archives", [0, 20])
def test_large_archive_is_split_across_tasks(spark, tmp_path, small_archives):
    (tmp_path / "all.zip").write_bytes(
        zipped((f"{i}.json", make_match_json()) for i in range(400))
    )
    for i in range(small_archives):
        (tmp_path / f"{i}.zip").write_bytes(zipped([("a.json", make_match_json())]))
    documents = members_to_documents(
        unpack_archive_files(FileListing(spark, str(tmp_path)), least_share_bytes=2000)
    )
    doc_ids, partition_ids = zip(
        *collect_rows(documents.select("doc_id", F.spark_partition_id()))
    )
    assert sorted(doc_ids)[small_archives:] == sorted(
        f"all.zip!/{i}.json" for i in range(400)
    )
    assert (
        max(Counter(partition_ids).values())
        <= 1.5 * len(doc_ids) / spark.sparkContext.defaultParallelism
    )


def test_publish_overwrites_appends_and_drops_tables_atomically(spark, tmp_path):
    folder = TableFolder(spark, tmp_path).publish(
        {name: spark.range(2) for name in "abc"}, notes={"first": 1}
    )
    old_snapshot = TableFolder(spark, tmp_path)
    folder.publish(
        {"a": spark.range(0)},
        append={"b": spark.range(3)},
        drop=["c"],
        notes={"second": 2},
    )
    new_snapshot = TableFolder(spark, tmp_path)
    assert (
        new_snapshot.read("a").count(),
        new_snapshot.read("b").count(),
        "c" in new_snapshot,
    ) == (0, 5, False)
    assert new_snapshot.notes == {"first": 1, "second": 2}
    assert spark.read.parquet(*new_snapshot.paths("b")).count() == 5
    assert [old_snapshot.read(name).count() for name in "abc"] == [2, 2, 2]
    assert new_snapshot.unused_paths() == old_snapshot.paths("a") + old_snapshot.paths(
        "c"
    )


def test_new_reader_sees_latest_version(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    for version in range(1, 20):
        folder.publish(notes={"latest": version})
        assert TableFolder(spark, tmp_path).notes == {"latest": version}


def test_publish_preserves_arbitrary_column_names(spark, tmp_path):
    df = spark.range(1).selectExpr("id * 1.5", "2 AS `a``b`", "3 AS version")
    published_df = TableFolder(spark, tmp_path).publish({"odd": df}).read("odd")
    assert (published_df.columns, published_df.collect()) == (df.columns, df.collect())


def test_failed_write_publishes_nothing(spark, tmp_path):
    folder = TableFolder(spark, tmp_path).publish({"a": spark.range(2)})
    with pytest.raises(Exception, match="disk full"):
        folder.publish(
            {
                "a": spark.range(9),
                "b": spark.range(9).filter("raise_error('disk full') IS NULL"),
            }
        )
    assert TableFolder(spark, tmp_path).read("a").count() == 2
    assert "b" not in TableFolder(spark, tmp_path)


def test_publish_rejects_stale_writer(spark, tmp_path):
    stale_writer = TableFolder(spark, tmp_path)
    TableFolder(spark, tmp_path).publish({"a": spark.range(2)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": spark.range(9)})


def test_publish_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        TableFolder(spark, tmp_path).publish({"../a": spark.range(1)})
