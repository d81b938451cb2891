"""Tests for the text file reader and StoredTable."""

import gzip
import os
from contextlib import nullcontext

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from soilbreath.sources import stored_table, text_reader
from soilbreath.sources.filesystem import publish_text
from soilbreath.sources.stored_table import ConcurrentWriteError, StoredTable
from soilbreath.sources.text_reader import read_folder

LINE_COLUMNS = ["file_name", "line_no", "line_text"]
EXPECTED_LINES = [(0, "one"), (1, "two")]


def read_lines_by_file(folder):
    lines_by_file = {}
    for line in folder.lines.join(folder.files, "id").orderBy("line_no").collect():
        lines_by_file.setdefault(line.file_name, []).append(line.line_text)
    return lines_by_file


def test_preserves_line_order_across_input_splits(spark, tmp_path, monkeypatch):
    files = {
        "7.log": [""] * 3000 + [f"line {i}" * (i % 4) for i in range(2000)],
        "8.log": ["a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    monkeypatch.setattr(text_reader, "_WHOLE_FILE_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    folder = read_folder(session, str(tmp_path), "id")
    assert read_lines_by_file(folder) == files
    line_numbers = {row.line_no for row in folder.lines.filter("id = 7").collect()}
    assert min(line_numbers) == 0
    assert max(line_numbers) > len(line_numbers) == len(files["7.log"])


def test_file_id_uses_unique_numeric_name_or_falls_back_to_path(spark, tmp_path):
    for name in [
        "12.csv",
        "a/tray.csv",
        "b/tray.csv",
        "2025.11.08.dat",
        "a/1.csv",
        "b/1.csv",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"one\r\ntwo\r\n")
    (tmp_path / "13.log.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    lines_df, files_df = read_folder(spark, str(tmp_path), "id")
    names_by_id = dict(files_df.select("id", "file_name").collect())
    assert (len(names_by_id), names_by_id[12], names_by_id[13]) == (
        7,
        "12.csv",
        "13.log.gz",
    )
    assert not {1, 2025} & names_by_id.keys()
    assert [row.named_id for row in files_df.filter("shares_number").collect()] == [
        1,
        1,
    ]
    assert sorted(lines_df.collect()) == [
        (i, *line) for i in sorted(names_by_id) for line in EXPECTED_LINES
    ]


def test_every_file_is_read_or_reports_read_error(spark, tmp_path):
    # The last two files are deliberately malformed: 2.gz is not gzipped and 3.gz is truncated.
    contents = {
        "_x.log": b"hidden\r\nname",
        ".attic/old 100%.log": b"hidden folder\n",
        "empty.log": b"",
        "at 09:30.log": b"colon",
        "2.gz": b"plain text\n",
        "3.gz": gzip.compress(os.urandom(100_000).hex().encode())[:-5000],
    }
    (tmp_path / ".attic/nothing").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    folder = read_folder(spark, str(tmp_path), "id")
    expected_lines = {
        "_x.log": ["hidden", "name"],
        "old 100%.log": ["hidden folder"],
        "2.gz": ["plain text"],
    }
    expected_lines["at 09:30.log"] = ["colon"]
    expected_errors = {"empty.log": "empty_file", "3.gz": "unreadable_file"}
    assert read_lines_by_file(folder) == expected_lines
    errors = dict(folder.files.select("file_name", "read_error").collect())
    assert errors == dict.fromkeys(expected_lines) | expected_errors
    assert read_folder(spark, str(tmp_path / "_x.log"), "id").lines.count() == 2
    assert read_folder(spark, str(tmp_path / ".attic/*.log"), "id").lines.count() == 1
    assert read_folder(spark, str(tmp_path / ".attic/nothing"), "id").files.isEmpty()


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "1.log").write_bytes("21°C\nnext\n".encode("latin-1"))
    folder = read_folder(spark, str(tmp_path), "id")
    assert read_lines_by_file(folder) == {
        "1.log": ["21\N{REPLACEMENT CHARACTER}C", "next"]
    }


def test_stored_table_applies_commits_in_order(spark, tmp_path):
    def create_df(*pairs):
        return spark.createDataFrame(list(pairs), "key INT, value STRING")

    def read_stored_rows():
        return sorted(map(tuple, StoredTable(spark, str(tmp_path)).read().collect()))

    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    snapshot_df = table.replace_all(create_df((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.replace(
        create_df((1, ""), (3, "")).select("key"), create_df((1, "e"), (4, "f"))
    )
    table.append(create_df((1, "g")), label="batch-0")
    table.append(create_df((1, "g")), label="batch-0")
    expected = [(1, "e"), (1, "g"), (2, "c"), (4, "f")]
    assert read_stored_rows() == expected
    assert snapshot_df.count() == 4

    failing_keys_df = create_df((2, "")).select(
        F.raise_error("made to fail").cast("int").alias("key")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_keys_df, create_df((2, "never committed")))
    assert read_stored_rows() == expected

    assert len(table.compact()) == 3
    assert read_stored_rows() == expected


def test_version_file_can_be_published_only_once(spark, tmp_path):
    results = [
        publish_text(spark, str(tmp_path / "1.json"), text)
        for text in ("first", "second")
    ]
    assert results == [True, False]
    assert [path.read_text() for path in tmp_path.glob("1*")] == ["first"]


@pytest.mark.parametrize(
    "slow, quick", [("compact", "append"), ("append", "compact"), ("append", "append")]
)
def test_concurrent_writes_commit_or_raise_on_conflict(
    spark, tmp_path, monkeypatch, slow, quick
):
    def open_table():
        return StoredTable(spark, str(tmp_path))

    def write(operation):
        return (
            open_table().compact()
            if operation == "compact"
            else open_table().append(spark.range(2, 3))
        )

    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        write(quick)
        return publish_text(*args)

    open_table().append(spark.range(2))
    monkeypatch.setattr(stored_table, "publish_text", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError) if slow == quick else nullcontext():
        write(slow)
    assert sorted(row.id for row in open_table().read().collect()) == [0, 1, 2]


def test_auto_compaction_merges_commits_into_fewer_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_PARTS_PER_FOLD", 2)
    table = StoredTable(spark, str(tmp_path), folds_itself=True)
    expected = {}
    for commit in range(14):
        upserted_key = commit % 9
        deleted_key = commit * 5 % 9
        keys_df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit([upserted_key, deleted_key]))
        )
        table.replace(keys_df, keys_df.limit(1).withColumn("commit", F.lit(commit)))
        expected.pop(deleted_key, None)
        expected[upserted_key] = commit
    result_df = StoredTable(spark, str(tmp_path)).read()
    assert sorted(result_df.collect()) == sorted(expected.items())
    assert (
        len(
            {
                os.path.dirname(file)
                for file in result_df.inputFiles()
                if "/rows/" in file
            }
        )
        == 3
    )
    assert table.last_added().collect() == [(4, 13)]
