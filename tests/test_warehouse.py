from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmart.storage import warehouse as warehouse_module
from reelmart.storage.scratch import scratch_scope, shared_folder, write_scratch
from reelmart.storage.warehouse import (
    PARTS,
    CleanupResult,
    TableExistsError,
    Warehouse,
    WarehouseError,
)
from tests.support import assert_rows_equal


def on_disk(snapshot) -> bool:
    return all(Path(urlparse(folder).path).exists() for folder in snapshot.folders)


def read_table_by_name(warehouse, table):
    return warehouse.spark.table(f"{warehouse.database}.{table}")


def test_written_rows_are_visible_only_after_publish(spark, warehouse):
    snapshot = warehouse.write("numbers", spark.range(3))
    assert not spark.catalog.listTables(warehouse.database)
    with pytest.raises(WarehouseError):
        warehouse.read("numbers")
    warehouse.publish({"numbers": snapshot})
    assert read_table_by_name(warehouse, "numbers").count() == snapshot.row_count == 3


def test_overwrite_requires_flag_and_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.save("numbers", spark.range(3))
    with pytest.raises(TableExistsError):
        warehouse.save("numbers", spark.range(5))
    warehouse.save("numbers", original_df.union(original_df), overwrite=True)
    assert (original_df.count(), read_table_by_name(warehouse, "numbers").count()) == (
        3,
        6,
    )
    warehouse.save("numbers", original_df.toDF("renamed"), overwrite=True)
    assert read_table_by_name(warehouse, "numbers").columns == ["renamed"]


def test_appends_preserve_base_files_and_compact_at_folder_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 4)
    warehouse.save("numbers", spark.range(1))
    (first_folder,) = warehouse.tables["numbers"].folders
    for number in range(1, 7):
        increment = warehouse.write("numbers", spark.range(number, number + 1))
        warehouse.publish({"numbers": warehouse.appended("numbers", increment)})
        assert_rows_equal(
            read_table_by_name(warehouse, "numbers"),
            [(value,) for value in range(number + 1)],
        )
    snapshot = warehouse.tables["numbers"]
    assert (
        snapshot.folders[0] == first_folder
        and len(snapshot.folders) <= 4
        and snapshot.row_count == 7
    )


def test_database_is_restored_from_storage_alone(spark, warehouse):
    for step in range(12):
        warehouse.publish({}, notes={"step": -step})
    warehouse.publish(
        {"numbers": warehouse.write("numbers", spark.range(3))}, notes={"step": 2}
    )
    reopened = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    assert reopened.notes == {"step": 2}
    assert read_table_by_name(reopened, "numbers").count() == 3


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.database)
    warehouse.save("numbers", spark.range(3))
    with pytest.raises(WarehouseError, match="another job"):
        concurrent_writer.save("letters", spark.range(3))


def test_drop_deletes_only_files_from_current_run(spark, warehouse):
    warehouse.save("earlier", spark.range(1))
    later_run = Warehouse(spark, warehouse.database)
    later_run.save("own", spark.range(1))
    snapshots = dict(later_run.tables)
    later_run.drop(["earlier", "own", "never_made"])
    assert not spark.catalog.listTables(warehouse.database)
    assert on_disk(snapshots["earlier"]) and not on_disk(snapshots["own"])
    assert later_run.unused_folders() == list(snapshots["earlier"].folders)


def test_cleanup_deletes_only_expired_snapshots(spark, warehouse):
    warehouse.save("replaced", spark.range(1))
    warehouse.save("dropped", spark.range(1))
    old_snapshots = dict(warehouse.tables)
    unpublished = warehouse.write("unpublished", spark.range(1))
    untracked_folder = (
        Path(urlparse(warehouse.location).path) / "dropped_0123456789abcdef"
    )
    untracked_folder.mkdir()
    later_job = Warehouse(spark, warehouse.database)
    later_job.save("replaced", spark.range(2), overwrite=True)
    later_job.drop(["dropped"])

    cleanup_job = Warehouse(spark, warehouse.database)
    assert cleanup_job.clean_up(timedelta(hours=1)) == CleanupResult([], [])
    assert cleanup_job.clean_up(timedelta(0)) == CleanupResult(
        sorted(table.folders[0] for table in old_snapshots.values()), []
    )
    assert cleanup_job.clean_up(timedelta(0)) == CleanupResult([], [])
    assert (
        not any(map(on_disk, old_snapshots.values()))
        and on_disk(unpublished)
        and untracked_folder.exists()
    )
    assert read_table_by_name(warehouse, "replaced").count() == 2


def test_cleanup_reports_folders_from_other_runs_without_deleting_them(
    spark, warehouse, monkeypatch
):
    warehouse.save("numbers", spark.range(1))
    old_snapshot = warehouse.tables["numbers"]
    warehouse.save("numbers", spark.range(2), overwrite=True)
    monkeypatch.setattr(warehouse_module, "_made_in_this_run", {})
    assert Warehouse(spark, warehouse.database).clean_up(timedelta(0)) == CleanupResult(
        [], list(old_snapshot.folders)
    )
    assert on_disk(old_snapshot)


def test_rewrites_only_partitions_containing_changed_keys(spark, warehouse):
    warehouse.save("numbers", spark.range(200), part_key="id")
    before = warehouse.tables["numbers"]
    assert warehouse.rewritten("numbers", spark.range(0), lambda _: 1 / 0) == before
    after = warehouse.rewritten(
        "numbers", spark.range(7, 8), lambda df: df.filter("id <> 7")
    )
    warehouse.publish({"numbers": after})
    assert_rows_equal(
        read_table_by_name(warehouse, "numbers"),
        [(number,) for number in range(200) if number != 7],
    )
    assert (
        after.row_count == 199
        and len(set(after.folders) & set(before.folders)) == PARTS - 1
    )
    assert warehouse.clean_up(timedelta(0)).removed == list(
        set(before.folders) - set(after.folders)
    )
    assert Warehouse(spark, warehouse.database).read("numbers").count() == 199


def test_release_preserves_partitions_shared_with_newer_version(spark, warehouse):
    warehouse.save("numbers", spark.range(200), part_key="id")
    versions = [warehouse.tables["numbers"]]
    for keys_df in (spark.range(1), spark.range(200)):
        versions.append(warehouse.rewritten("numbers", keys_df, lambda df: df))
        warehouse.publish({"numbers": versions[-1]})
    warehouse.release(versions[:1], spare=versions[1:2])
    assert not on_disk(versions[0]) and versions[1].read(spark).count() == 200


def test_read_only_warehouse_does_not_modify_catalog(spark, warehouse):
    warehouse.save("numbers", spark.range(3))
    reader = Warehouse(
        spark, f"{warehouse.database}_reader", warehouse.location, read_only=True
    )
    assert reader.read("numbers").count() == 3
    assert not spark.catalog.databaseExists(reader.database)
    with pytest.raises(WarehouseError, match="reading only"):
        reader.drop(["numbers"])


def test_untracked_table_is_not_overwritten_or_dropped(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(TableExistsError):
        warehouse.save("theirs", spark.range(1), overwrite=True)
    warehouse.drop(["theirs"])
    assert read_table_by_name(warehouse, "theirs").count() == 3


def test_validates_database_name_and_location(spark, warehouse, tmp_path):
    with pytest.raises(WarehouseError):
        Warehouse(spark, "films; DROP DATABASE other")
    with pytest.raises(WarehouseError, match="already lies at"):
        Warehouse(spark, warehouse.database, str(tmp_path / "elsewhere"))
    special_chars_warehouse = Warehouse(
        spark, f"{warehouse.database}_odd", str(tmp_path / "it's here")
    )
    special_chars_warehouse.save("numbers", spark.range(3))
    assert read_table_by_name(special_chars_warehouse, "numbers").count() == 3


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_snapshot = write_scratch(spark.range(1), "kept")
    with scratch_scope():
        inner_snapshot = write_scratch(spark.range(1), "passing")
        assert on_disk(inner_snapshot) and inner_snapshot.folders[0].startswith(
            shared_folder(spark)
        )
    assert on_disk(outer_snapshot) and not on_disk(inner_snapshot)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
