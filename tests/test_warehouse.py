import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rotunda.plans import adhoc
from rotunda.sinks import exports, scratch
from rotunda.sinks import warehouse as storage
from rotunda.sinks.folders import Location
from tests.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, n int")


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(
    spark, warehouse, pairs
):
    before = warehouse.replace("t", pairs(("a", 1)))
    after = warehouse.replace("t", spark.range(2))
    assert (after.columns, after.count()) == (["id"], 2)
    assert_same_rows(before, [("a", 1)])


def test_failed_write_preserves_previous_version(spark, warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert_same_rows(warehouse.read("t"), [("a", 1)])


def test_latest_of_many_versions_is_current(warehouse, pairs):
    files = warehouse.write("t", pairs())
    for version in range(12):
        warehouse.replace("t", files, label=str(version))
        assert warehouse.has_label("t", str(version))


def test_patch_replaces_or_deletes_all_rows_for_a_key(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    base_folders = warehouse.folders("t")
    warehouse.patch("t", pairs(("a", 6), (None, 7)), ["key"])
    covered_keys = warehouse.write("keys", pairs(("a", 0), ("b", 0)))
    warehouse.patch("t", pairs(("a", 8), ("a", 8)), ["key"], covering=covered_keys)
    assert_same_rows(warehouse.read("t"), [("a", 8), ("a", 8), ("c", 4), (None, 7)])
    assert warehouse.folders("t")[:1] == base_folders


def test_patches_are_compacted_into_one_folder(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LAYERS", 3)
    for key, n in ("a1", "b2", "a3"):
        warehouse.patch("t", pairs((key, int(n))), ["key"])
    assert len(warehouse.folders("t")) == 1
    assert_same_rows(warehouse.read("t"), [("a", 3), ("b", 2)])


def test_small_patches_are_compacted_without_rewriting_large_base(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_LAYERS", 3)
    bulk_rows = [("z", n) for n in range(50)]
    warehouse.replace("t", pairs(("a", 1), ("b", 2), *bulk_rows))
    base_folders = warehouse.folders("t")
    warehouse.patch(
        "t", pairs(), ["key"], covering=warehouse.write("keys", pairs(("a", 0)))
    )
    for n in (3, 4):
        warehouse.patch("t", pairs(("b", n)), ["key"])
    assert warehouse.folders("t")[:-2] == base_folders
    assert_same_rows(warehouse.read("t"), [("b", 4), *bulk_rows])


def test_appends_are_compacted_into_one_folder(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LAYERS", 3)
    for n in range(3):
        warehouse.append("t", pairs(("a", n)))
    assert len(warehouse.folders("t")) == 1
    assert_same_rows(warehouse.read("t"), [("a", 0), ("a", 1), ("a", 2)])


def test_small_appends_are_compacted_without_rewriting_large_base(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_LAYERS", 3)
    bulk_rows = [("z", n) for n in range(50)]
    warehouse.append("t", pairs(*bulk_rows))
    base_folders = warehouse.folders("t")
    for n in range(3):
        warehouse.append("t", pairs(("z", n)))
    assert warehouse.folders("t")[:-1] == base_folders
    assert_same_rows(warehouse.read("t"), bulk_rows + bulk_rows[:3])


def test_key_lookup_reads_one_bucket_of_one_layer(warehouse, pairs, capsys):
    df = pairs(*zip("abcdefgh", range(8)))
    warehouse.replace("t", warehouse.write("t", df, bucket_by=["key"]))
    covered_keys = warehouse.write("keys", pairs(("a", 0), ("b", 0)))
    patch_files = warehouse.write("t", pairs(("a", 9)), bucket_by=["key"])
    warehouse.patch("t", patch_files, ["key"], covering=covered_keys)
    for key, expected in {"a": [("a", 9)], "b": [], "c": [("c", 2)], "z": []}.items():
        assert_same_rows(warehouse.read_key("t", {"key": key}), expected)
    warehouse.read_key("t", {"key": "c"}).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(key_bucket" in plan and "Join" not in plan


def test_uncompacted_patches_never_rewrite_other_keys(warehouse, pairs):
    warehouse.replace("t", pairs(("base", 0)))
    folder_by_key = {"base": warehouse.folders("t")[0]}
    for n, key in enumerate("abcdefghijklmnopqaaa"):
        warehouse.patch("t", pairs((key, n)), ["key"], compact=False)
        folder_by_key[key] = warehouse.folders("t")[-1]
    assert sorted(warehouse.folders("t")) == sorted(folder_by_key.values())
    assert_same_rows(
        warehouse.read("t").filter("key < 'c'"), [("a", 19), ("b", 1), ("base", 0)]
    )


def test_only_folders_of_old_versions_expire(warehouse, pairs):
    shared_files = warehouse.write("t", pairs(("a", 1)))
    for name in ("t", "other"):
        warehouse.replace(name, shared_files)
    warehouse.replace("t", pairs(("a", 2)))
    v2_folders = warehouse.folders("t")
    warehouse.replace("t", pairs(("a", 3)))
    warehouse.write("t", pairs(("unpublished", 4)))
    assert (warehouse.expired_folders(1), warehouse.expired_folders(2)) == (
        v2_folders,
        [],
    )


def test_concurrent_write_conflict_aborts_commit(spark, warehouse, pairs, monkeypatch):
    concurrent_writer = storage.Warehouse(spark, warehouse.root.uri)

    def write_after_concurrent_commit(table, df):
        concurrent_writer.append(table, pairs(("quick", 1)))
        return concurrent_writer.write(table, df)

    monkeypatch.setattr(warehouse, "write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        warehouse.append("t", pairs(("slow", 2)))
    assert_same_rows(warehouse.read("t"), [("quick", 1)])


def test_labelled_append_is_idempotent(warehouse, pairs):
    for label in ("first", "first", "second", "second"):
        warehouse.append("t", pairs((label, 1)), label)
    assert_same_rows(warehouse.read("t"), [("first", 1), ("second", 1)])


def test_invalid_operations_raise(spark, warehouse, pairs):
    with pytest.raises(LookupError):
        warehouse.read("t")
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../t", pairs())
    warehouse.replace("t", pairs())
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("t", spark.range(1))
    warehouse.patch("t", pairs(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="kept by"):
        warehouse.patch("t", pairs(("a", 1)), ["n"])
    with pytest.raises(ValueError, match="kept by"):
        warehouse.append("t", pairs(("a", 1)))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "note"
    location.create_text("première")
    with pytest.raises(FileExistsError):
        location.create_text("second")
    assert location.read_text() == "première"


def test_partition_values_remain_strings(warehouse, pairs):
    df = pairs(("007", 1), ("20232024", 2), ("a/b", 3))
    assert_same_rows(
        warehouse.replace("t", warehouse.write("t", df, partition_by=["key"])), df
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = Location(
            spark, scratch.materialize(spark.range(3)).inputFiles()[0]
        )
        assert spark.conf.get("spark.checkpoint.dir") in scoped_file.uri
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_json_export_replaces_previous_export(warehouse, pairs):
    exports.export_json(warehouse, "out", pairs(("old", 1)))
    folder = exports.export_json(warehouse, "out", pairs(("", None)))
    lines = [
        line
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"key": "", "n": None}]


def test_csv_export_writes_standard_csv(spark, warehouse):
    title = ' A "quoted",\ntitle '
    df = spark.createDataFrame(
        [(title, datetime(2024, 1, 2))], "title string, at timestamp_ntz"
    )
    (file,) = Path(exports.export_csv(warehouse, "out", df.coalesce(1))).glob("part-*")
    with file.open(newline="") as csv_file:
        assert list(csv.DictReader(csv_file)) == [
            {"title": title, "at": "2024-01-02T00:00:00.000000"}
        ]


def test_replace_table_as_select_can_read_target_table(spark, warehouse, pairs):
    tables = {"t": warehouse.replace("t", pairs(("a", 1), ("a", 2)))}
    query = (
        "WITH s AS (SELECT sum(n) AS total FROM t) SELECT '{x}' AS tag, total FROM s; "
    )
    assert_same_rows(
        adhoc.replace_table_as_select(warehouse, "t", query, tables), [("{x}", 3)]
    )
    with pytest.raises(PySparkException):
        adhoc.replace_table_as_select(warehouse, "t", "SELECT missing FROM t", tables)
    assert warehouse.read("t").columns == ["tag", "total"]
    assert not spark.catalog.tableExists("t")


@pytest.mark.parametrize(
    ("limit", "size"), [({}, 1000), ({"limit": 0}, 1200), ({"limit": 5}, 5)]
)
def test_read_rows_applies_limit_unless_zero(spark, limit, size):
    assert adhoc.read_rows(spark.range(1200), **limit).count() == size
    ordered_df = adhoc.read_rows(spark.range(1200), [F.desc("id")], **limit)
    assert_same_rows(
        ordered_df, [(position, 1200 - position) for position in range(1, size + 1)]
    )


def test_read_rows_handles_existing_position_column(spark):
    df = spark.createDataFrame(
        [(7, float("nan")), (5, 1.0)], "position int, score double"
    )
    for limit in (0, 2):
        actual = adhoc.read_rows(df, ["position"], limit)
        assert_same_rows(actual, [(1, 5, 1.0), (2, 7, None)])
