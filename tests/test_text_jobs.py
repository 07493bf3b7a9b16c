"""Tests for text file I/O and word count jobs."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import split, udf

from tallyport.plans import text_jobs
from tallyport.queries import text
from tallyport.sources.memory import from_lines, from_rows
from tallyport.sources.store import TableStore
from tallyport.sources.text import read_lines, write_lines
from tests.rows import bag, make_bag, write_parquet_file


def test_reads_files_recursively_without_merging_lines(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.txt").write_bytes(b"one\r\n\nlone\rcr\nopen")
    (tmp_path / "in/deep/b.txt.gz").write_bytes(gzip.compress(b"one\n"))
    copied_df = text_jobs.copy_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert bag(copied_df) == make_bag(
        ("one",), ("",), ("lone\rcr",), ("open",), ("one",)
    )
    assert read_lines(spark, str(tmp_path / "in/*.txt")).count() == 4


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = ["\ufeffa", "\ufeff", "\ufeffb"]
    write_lines(from_lines(spark, lines).coalesce(2), str(tmp_path / "out"))
    assert bag(read_lines(spark, str(tmp_path / "out"))) == make_bag(*zip(lines))


@pytest.mark.parametrize(
    "split_bytes", [1 << 20, 16], ids=["whole files", "split files"]
)
def test_copy_preserves_first_and_last_characters_of_file(spark, tmp_path, split_bytes):
    lines_by_content = {
        "abc\r": ["abc\r"],
        "abc\r\n": ["abc"],
        "\ufeff": ["\ufeff"],
        "\ufeff\r": ["\ufeff\r"],
        "\ufeff\n\ufeffx\r\n": ["\ufeff", "\ufeffx"],
        "\ufeff" + "same\r\n" * 20 + "same\r": ["\ufeffsame", *["same"] * 19, "same\r"],
    }
    (tmp_path / "in").mkdir()
    for index, content in enumerate(lines_by_content):
        (tmp_path / f"in/{index}.txt").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    copied_df = text_jobs.copy_lines(
        session, str(tmp_path / "in"), str(tmp_path / "out")
    )
    output = b"".join(
        part.read_bytes() for part in (tmp_path / "out").glob("part-*")
    ).decode()
    expected = sorted(line for lines in lines_by_content.values() for line in lines)
    assert sorted(output.split("\n")[:-1]) == expected and bag(copied_df) == make_bag(
        *zip(expected)
    )


@pytest.mark.parametrize("name", ["_c.txt", "deep/.c.txt", "_drafts/c.txt"])
def test_hidden_files_raise_unless_skip_hidden_is_set(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    for relative_path in (name, "a.txt"):
        (tmp_path / relative_path).write_text("line")
    with pytest.raises(ValueError, match=name.removesuffix("/c.txt")):
        read_lines(spark, str(tmp_path))
    assert read_lines(spark, str(tmp_path), skip_hidden=True).count() == 1


def test_custom_splitter_is_applied_per_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        text, "letter_runs", lambda line: F.slice(split(line, " "), 1, 1)
    )
    write_parquet_file(
        tmp_path / "text_files.parquet", [("a b\r\na c\nd",)], {"body": pa.string()}
    )
    counts_df = text.word_count_custom_splitter(spark, str(tmp_path))
    assert bag(counts_df, "word", "n") == make_bag(("a", 2), ("d", 1))


def test_writes_counts_as_text_without_overwriting_output(spark, tmp_path):
    (tmp_path / "in.txt").write_text("b a\nb\n")
    paths = str(tmp_path / "in.txt"), str(tmp_path / "out")
    text_jobs.count_text_files(spark, *paths)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        text_jobs.count_text_files(spark, *paths)
    output = "".join(part.read_text() for part in (tmp_path / "out").glob("part-*"))
    assert sorted(output.splitlines()) == ["a\t1", "b\t2"]


def test_retried_or_backdated_file_is_counted_once(spark, tmp_path, monkeypatch):
    def make_files_df(*rows):
        dated_rows = [
            (file_id, datetime(2025, 1, day, tzinfo=UTC), body)
            for file_id, day, body in rows
        ]
        return from_rows(
            spark, dated_rows, "file_id long, added_at timestamp, body string"
        )

    def fail_commit(store):
        raise OSError("storage is gone")

    location = str(tmp_path)
    all_files_df = make_files_df((1, 5, "a b"), (2, 1, "b c"))
    assert text_jobs.update_word_totals(make_files_df((1, 5, "a b")), location, 1) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_commit)
        text_jobs.update_word_totals(all_files_df, location, 2)
    assert text_jobs.update_word_totals(all_files_df, location, 2) == 1
    assert text_jobs.update_word_totals(all_files_df, location, 3) == 0
    totals_df = text_jobs.read_word_totals(TableStore(spark, location))
    assert bag(totals_df) == make_bag(("a", 1, 1, 1), ("b", 2, 1, 2), ("c", 1, 2, 2))


def test_each_new_file_body_is_read_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_body(file_id):
        read_count.add(1)
        return f"word{file_id}"

    for run_no in (1, 2):
        metadata_df = spark.range(50 * run_no).selectExpr(
            "id file_id", "timestamp_seconds(id) added_at"
        )
        files_df = metadata_df.withColumn("body", read_body("file_id"))
        assert text_jobs.update_word_totals(files_df, str(tmp_path), run_no) == 50
    assert read_count.value == 100
