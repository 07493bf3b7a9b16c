"""Tests for TableStore transactions and catalog publishing."""

import random
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from tallyport.sources import store as store_module
from tallyport.sources.buckets import Bucketing
from tallyport.sources.catalog import publish, republish, open_backing_store
from tallyport.sources.memory import from_rows
from tallyport.sources.store import ConcurrentCommitError, TableStore
from tests.rows import bag, make_bag


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_rows(spark, rows, "k long, v string").coalesce(1)


def reopen_store(store):
    return TableStore(store.spark, store.location)


def test_writes_and_marks_commit_atomically(store, pairs):
    store.replace("a", pairs((1, "x")))
    store.append("b", pairs((2, "y")))
    store.marks["seen"] = 7
    assert list(reopen_store(store)) == []
    store.commit()
    assert list(reopen_store(store)) == ["a", "b"]
    assert reopen_store(store).marks == {"seen": 7}


def test_reading_missing_table_raises_without_fallback_schema(store):
    assert store.read("t", if_absent="k long").collect() == []
    with pytest.raises(KeyError):
        store.read("t")


def test_concurrent_commit_is_rejected(store, pairs):
    other_writer = reopen_store(store)
    store.replace("t", pairs((1, "first")))
    other_writer.replace("t", pairs((1, "second")))
    store.commit()
    with pytest.raises(ConcurrentCommitError):
        other_writer.commit()
    assert bag(reopen_store(store).read("t")) == make_bag((1, "first"))
    assert [Path(p).name for p in store.unused_folders()] == [
        Path(other_writer.folders("t")[0]).name
    ]


def test_failed_write_leaves_table_unchanged(store, pairs):
    store.upsert("t", pairs((1, "kept")), ["k"])
    with pytest.raises(Exception, match="null key"):
        store.upsert("t", pairs((1, "lost"), (None, "no key")), ["k"])
    store.commit()
    assert bag(reopen_store(store).read("t")) == make_bag((1, "kept"))


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 20], ids=["steady", "growing"])
def test_upserts_match_reference_dict(spark, tmp_path, monkeypatch, bucket_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    store = TableStore(session, str(tmp_path))
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", bucket_bytes)

    def make_df(*rows):
        return from_rows(session, rows, "k long, v string")

    rng, expected = random.Random(5), {key: ["old"] for key in range(8)}
    store.replace("t", make_df(*((key, "old") for key in expected)))
    for step in range(6):
        keys = rng.sample(range(10), 4)
        updates = {
            key: [f"{step}-{n}" for n in range(rng.randrange(3))] for key in keys
        }
        rows = [
            (key, value)
            for key, values in updates.items()
            for value in values or [None]
        ]
        store.upsert("t", make_df(*rows), ["k"], delete_where=isnull("v"))
        expected |= updates
        assert bag(store.read("t")) == make_bag(
            *((k, v) for k in expected for v in expected[k])
        )
        assert len(store.folders("t")) <= 3


def numbers(spark, num_rows):
    return spark.range(num_rows).selectExpr("id as k", "string(id) as v")


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, store, pairs):
    original_files = set(
        store.replace("t", numbers(spark, 800), key=["k"]).inputFiles()
    )
    bucket_df = store.read_by_key("t", spark.sql("select int(2) as k"))
    assert (2, "2") in bag(bucket_df) and bucket_df.count() < 150
    assert store.upsert("t", pairs((2, "new")), ["k"]).count() == 1
    assert len(original_files - set(store.read("t").inputFiles())) == 1
    for df in (store.read("t"), store.read_by_key("t")):
        assert df.count() == 800 and bag(df.filter("k = 2")) == make_bag((2, "new"))


def test_stored_rows_are_never_shuffled(at_scale, tmp_path, monkeypatch, capsys):
    def explain_and_write(bucketing, df, path):
        df.explain()
        original_write(bucketing, df, path)

    store = TableStore(at_scale, str(tmp_path))
    original_write = Bucketing.write
    store.replace("t", numbers(at_scale, 800), key=["k"])
    monkeypatch.setattr(Bucketing, "write", explain_and_write)
    for size in (3, 100):
        store.upsert("t", numbers(at_scale, size), ["k"])
        updates_plan, stored_plan, keys_plan, _ = capsys.readouterr().out.split(
            "FileScan"
        )
        assert "Exchange" in updates_plan and "Exchange" in keys_plan
        assert "LeftAnti" in stored_plan and "Exchange" not in stored_plan
    store.read("t").explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_table_can_be_emptied_and_repopulated(spark, store, pairs):
    dataset = f"d_{uuid.uuid4().hex}"
    store.upsert("t", pairs((1, "a")), ["k"])
    store.delete("t", pairs((1, "a")).select("k"))
    publish(store, dataset)
    assert spark.table(f"{dataset}.t").isEmpty()
    store.upsert("t", pairs((2, "b")), ["k"])
    assert bag(store.read("t")) == make_bag((2, "b"))


def test_store_opens_latest_version_regardless_of_hint(spark, store):
    for _ in range(3):
        store.commit()
    assert {TableStore(spark, store.location, hint).version for hint in (1, 3, 9)} == {
        3
    }


def test_log_row_count_never_decreases_during_publish(spark, store, pairs, monkeypatch):
    def run_sql_and_record_count(statement):
        result = original_sql(statement)
        row_counts.append(spark.table(f"{dataset}.log").count())
        return result

    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    dataset = f"d_{uuid.uuid4().hex}"
    row_counts = []
    original_sql = spark.sql
    for num_appends in (3, 1, 4):
        for _ in range(num_appends):
            store.append("log", pairs((1, "x")))
        publish(store, dataset)
        monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    assert row_counts == sorted(row_counts) and set(row_counts) == {3, 4, 8}


def test_location_can_contain_glob_characters(spark, tmp_path, pairs):
    store = TableStore(spark, str(tmp_path / "[old] {a,b}*"))
    for value in ("first", "second"):
        store.upsert("t", pairs((1, value)), ["k"])
        store.commit()
    assert bag(reopen_store(store).read("t")) == make_bag((1, "second"))


def test_appends_are_compacted_to_max_parts(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    for key in range(6):
        store.append("log", pairs((key, "x")))
    assert len(store.folders("log")) <= 3
    assert bag(store.read("log")) == make_bag(*((key, "x") for key in range(6)))


def test_upsert_merges_nested_schemas_by_name(spark, store):
    store.replace(
        "t", spark.sql("select id as k, 'a' as old, struct(1 as x) as s from range(2)")
    )
    store.upsert(
        "t", spark.sql("select struct(2 as y) as s, true as new, 1 as k"), ["k"]
    )
    rows = bag(store.read("t"), "k", "old", "s.x", "s.y", "new")
    assert rows == make_bag((0, "a", 1, None, None), (1, None, None, 2, True))
    with pytest.raises(ValueError, match="do not fit"):
        store.upsert("t", spark.sql("select 1 as k, struct(0.5D as x) as s"), ["k"])


def test_republish_refreshes_catalog_tables(spark, store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    dataset = f"d_{uuid.uuid4().hex}"
    store.replace("t", pairs((1, "a"), (2, "b")))
    for key in range(3):
        store.append("log", pairs((key, "x")))
    store.commit()
    publish(store, dataset)
    store.upsert("t", pairs((2, "c")).withColumn("extra", lit(5)), ["k"])
    store.append("log", pairs((3, "x")))
    store.commit()
    assert bag(spark.table(f"{dataset}.t")) == make_bag((1, "a"), (2, "b"))
    republish(open_backing_store(spark, f"{dataset}.t")[0])
    assert bag(spark.table(f"{dataset}.t")) == make_bag((1, "a", None), (2, "c", 5))
    assert bag(spark.table(f"{dataset}.log"), "k") == make_bag((0,), (1,), (2,), (3,))


def test_publish_rejects_table_owned_by_another_store(spark, tmp_path, pairs):
    dataset = f"d_{uuid.uuid4().hex}"
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("first", "second")]
    for key, table_store in enumerate(stores):
        table_store.replace("t", pairs((key, "x")))
        table_store.commit()
    publish(stores[0], dataset)
    with pytest.raises(ValueError, match="does not belong"):
        publish(stores[1], dataset)
    assert bag(spark.table(f"{dataset}.t")) == make_bag((0, "x"))
