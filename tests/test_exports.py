"""Tests for on-disk export output and lossless flattening."""

from pathlib import Path

import pytest

from tallyport.operators.flatten import flatten_to_tables
from tallyport.plans import exports
from tallyport.schema import LAST_MODIFIED
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tests.compare import to_records
from tests.rows import bag, make_bag


def test_repeated_export_overwrites_all_partitions(spark, awkward_dir, tmp_path):
    snapshot_df = read_table(spark, awkward_dir, "shipment_snapshot")
    null_timestamp_df = snapshot_df.filter(f"{LAST_MODIFIED} is null")
    exports.export_by_day(snapshot_df, str(tmp_path))
    exports.export_by_day(null_timestamp_df, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    (folder,) = map(Path, store.folders(exports.DAILY_EXPORT_TABLE))
    assert list(folder.glob("*/*/day=*")) == [folder / "year=0/month=0/day=0"]
    exported_df = store.read(exports.DAILY_EXPORT_TABLE)
    assert exported_df.count() == null_timestamp_df.count() and set(
        exported_df.columns
    ) > set(snapshot_df.columns)


def test_every_row_is_either_validated_or_rejected(spark, awkward_dir, tmp_path):
    landing_df = read_table(spark, awkward_dir, "shipment_landing")
    store = exports.split_by_validity(landing_df, str(tmp_path))
    valid_df = store.read(exports.VALIDATED_TABLE)
    rejected_df = store.read(exports.REJECTED_TABLE)
    assert bag(valid_df, "record_id") + bag(rejected_df, "record_id") == bag(
        landing_df, "record_id"
    )
    assert dict(valid_df.dtypes) == dict(landing_df.dtypes) | {
        LAST_MODIFIED: "timestamp"
    }
    assert dict(rejected_df.dtypes) == dict(landing_df.dtypes) | {"reason": "string"}


@pytest.mark.parametrize(
    ("export", "link"),
    [(exports.export_flat, "_row_id"), (exports.export_files_flat, "_source_row")],
    ids=["generated ids", "places in the file"],
)
def test_nested_records_can_be_rebuilt_from_flat_tables(
    spark, awkward_dir, tmp_path, export, link
):
    nested_df = read_table(spark, awkward_dir, "shipment_landing").select(
        "destination", "packages"
    )
    export(nested_df, "r", str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    tables = {name: to_records(store.read(name).toArrow()) for name in store}
    packages = {(p[link], p["packages_no"]): p for p in tables["r_packages"]}
    entries = {
        (e[link], e["packages_no"], e["contents_no"]): e
        for e in tables["r_packages_contents"]
    }

    def rebuild_array(child_table, parent_key, length, build_element):
        children = [
            child_table[(*parent_key, index + 1)] for index in range(length or 0)
        ]
        return (
            None
            if length is None
            else [build_element(c) if c["present"] else None for c in children]
        )

    def rebuild_entry(row):
        return {name: row[name] for name in ("sku", "quantity", "unit_price")}

    def rebuild_package(row):
        key = row[link], row["packages_no"]
        contents = rebuild_array(entries, key, row["contents_count"], rebuild_entry)
        return {
            "barcode": row["barcode"],
            "weight_kg": row["weight_kg"],
            "contents": contents,
        }

    def rebuild_record(row):
        destination = {
            name: row[f"destination_{name}"] for name in ("depot", "city", "postcode")
        }
        return {
            "destination": destination if row["destination_present"] else None,
            "packages": rebuild_array(
                packages, (row[link],), row["packages_count"], rebuild_package
            ),
        }

    rebuilt = [rebuild_record(row) for row in tables["r"]]
    assert sorted(map(repr, rebuilt)) == sorted(
        map(repr, to_records(nested_df.toArrow()))
    )


def test_flatten_handles_maps_nested_arrays_and_name_collisions(spark):
    df = spark.sql("""select 7 as id, struct(1 as b) as a, 2 as `A.b`, 3 as `1st`,
                  array(array(5), null) as grid, map('k', array('v')) as tags""")
    tables = {table.name: table for table in flatten_to_tables(df, "t", "id")}
    assert {name: table.parent for name, table in tables.items()} == {
        "t": None,
        "t_grid": "t",
        "t_grid_items": "t_grid",
        "t_tags": "t",
        "t_tags_value": "t_tags",
    }
    assert tables["t"].rows.first().asDict() == dict(
        id=7, a_present=True, a_b=1, a_b_2=2, c_1st=3, grid_count=2, tags_count=1
    )
    assert bag(tables["t_grid"].rows) == make_bag((7, 1, 1), (7, 2, None))
    assert bag(tables["t_grid_items"].rows) == make_bag((7, 1, 1, 5))
    assert bag(tables["t_tags_value"].rows) == make_bag((7, 1, 1, "v"))
