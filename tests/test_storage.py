from datetime import datetime, timedelta, timezone
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException

from tests.helpers import parse_datetime, with_failing_filter, collect_sorted_rows
from tillhouse.operators.reports import create_literal_df
from tillhouse.session import new_scratch_dir, get_checkpoint_dir
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import Batch
from tillhouse.sources.warehouse import Warehouse

JANUARY = parse_datetime("2024-01-31 23:59:59")
FEBRUARY = parse_datetime("2024-02-01 00:00")
LEAP_DAY = parse_datetime("2024-02-29 12:00")


def make_events_df(spark, *rows):
    return create_literal_df(spark, rows, "time timestamp_ntz, value long")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="simulated failure"):
        warehouse.store(
            "numbers", spark.range(9).union(with_failing_filter(spark.range(1)))
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]


def test_reader_has_snapshot_isolation_from_overwrite(spark, warehouse):
    previous_df = warehouse.store("numbers", spark.range(3))
    warehouse.store("numbers", previous_df.where("id > 1"))
    assert (previous_df.count(), warehouse.read("numbers").count()) == (3, 1)
    (unused_folder,) = warehouse.table("numbers").unused_folders()
    assert all(unused_folder in file for file in previous_df.inputFiles())


def test_draft_is_invisible_and_cannot_overwrite_newer_version(spark, warehouse):
    table = warehouse.table("numbers")
    draft = table.draft(spark.range(5))
    assert warehouse.table_names() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(draft)


def test_batch_is_applied_exactly_once_per_job(spark, warehouse):
    table = warehouse.table("numbers")
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 1),
    ):
        table.append(spark.range(1), batch)
    with pytest.raises(ValueError, match="already has its batch 1"):
        table.append(spark.range(1), Batch("a", 0))
    assert table.read().count() == 3


def test_append_preserves_existing_types_and_allows_new_columns(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(create_literal_df(spark, [(1, "x")], "id long, old string"))
    table.append(create_literal_df(spark, [("y", 2)], "new string, id int"))
    assert collect_sorted_rows(table.read()) == [(1, "x", None), (2, None, "y")]


@pytest.mark.parametrize("grain", ["day", "month", "year"])
def test_replace_days_preserves_other_days(spark, tmp_path, grain):
    table = Warehouse(spark, str(tmp_path), grain).dated_table("events", "time")
    table.replace(
        make_events_df(spark, (JANUARY, 1), (FEBRUARY, 2), (LEAP_DAY, 3), (None, 4))
    )
    table.replace_days(make_events_df(spark, (None, 5)), {FEBRUARY.date(), None})
    assert collect_sorted_rows(table.read()) == [(None, 5), (JANUARY, 1), (LEAP_DAY, 3)]
    table.replace_days(make_events_df(spark), {JANUARY.date()})
    assert collect_sorted_rows(table.read()) == [(None, 5), (LEAP_DAY, 3)]


def test_other_partitions_are_neither_read_nor_rewritten(spark, warehouse):
    table = warehouse.dated_table("events", "time")
    table.replace(make_events_df(spark, (JANUARY, 1), (FEBRUARY, 2)))
    (january_file,) = table.read_days({JANUARY.date()}).inputFiles()
    table.replace_keys(
        make_events_df(spark, (LEAP_DAY, 3)), make_events_df(spark, (FEBRUARY, 2))
    )
    assert january_file in table.read().inputFiles()
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (LEAP_DAY, 3)]


def test_unpartitioned_table_is_partitioned_on_rewrite_and_keeps_its_grain(
    spark, warehouse
):
    warehouse.store(
        "events", make_events_df(spark, (JANUARY, 1), (FEBRUARY, 2), (LEAP_DAY, 3))
    )
    warehouse.dated_table("events", "time").replace_days(
        make_events_df(spark), {JANUARY.date()}
    )
    daily_table = Warehouse(spark, warehouse.location, "day").dated_table(
        "events", "time"
    )
    daily_table.replace_days(make_events_df(spark), {FEBRUARY.date()})
    assert collect_sorted_rows(daily_table.read()) == [(LEAP_DAY, 3)]
    assert list(daily_table.current().folders) == ["2024-02"]


def test_compaction_preserves_rows_partitions_and_batch_ids(spark, warehouse):
    for batch_id in range(3):
        warehouse.dated_table("events", "time").append(
            make_events_df(spark, (JANUARY, batch_id)), Batch("job", batch_id)
        )
    table = warehouse.table("events")
    table.compact(max_folders=2)
    assert len(table.read(["2024-01"]).inputFiles()) == 1
    assert (table.read().count(), table.last_batch("job")) == (3, 2)


def test_append_auto_compacts_only_fragmented_partition(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.tables.MAX_APPENDS", 2)
    table = warehouse.dated_table("events", "time")
    table.append(make_events_df(spark, (FEBRUARY, 9)))
    february_folders = table.current().folders["2024-02"]
    for batch_id in range(7):
        table.append(make_events_df(spark, (JANUARY, batch_id)), Batch("job", batch_id))
        assert len(table.current().folders["2024-01"]) <= 2
    assert (table.read().count(), table.current().folders["2024-02"]) == (
        8,
        february_folders,
    )


def test_as_of_lookup_ignores_incomplete_snapshots(spark, warehouse):
    snapshots = warehouse.snapshots("numbers")
    snapshots.write("20250101_0800", spark.range(1))
    with pytest.raises(PySparkException, match="simulated failure"):
        snapshots.write("20250102_0800", with_failing_filter(spark.range(2)))
    assert snapshots.id_as_of(datetime(2030, 1, 1)) == "20250101_0800"
    assert (
        snapshots.id_as_of(
            datetime(2025, 1, 1, 8, 30, tzinfo=timezone(timedelta(hours=1)))
        )
        is None
    )
    with pytest.raises(ValueError, match="cannot name"):
        snapshots.write("../elsewhere", spark.range(1))


def test_snapshot_is_plain_parquet_and_only_overwritten_by_successful_rerun(
    spark, warehouse
):
    snapshots = warehouse.snapshots("numbers")
    folder = f"{warehouse.location}/raw/numbers"
    snapshots.write("20250101_0800", spark.range(1))
    older_files = snapshots.read("20250101_0800").inputFiles()
    for df in (spark.range(9), spark.range(5, 7)):
        snapshots.write("20250102_0800", df)
    with pytest.raises(PySparkException, match="simulated failure"):
        snapshots.write(
            "20250102_0800", spark.range(9).union(with_failing_filter(spark.range(1)))
        )

    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/snapshot_id=20250102_0800")
    ) == [(5,), (6,)]
    assert collect_sorted_rows(spark.read.parquet(folder)) == [
        (0, "20250101_0800"),
        (5, "20250102_0800"),
        (6, "20250102_0800"),
    ]
    assert spark.read.parquet(folder, recursiveFileLookup=True).count() == 3
    assert snapshots.read("20250101_0800").inputFiles() == older_files
    snapshots.write("20250102_0800", spark.range(0))
    assert snapshots.read("20250102_0800").isEmpty()


def test_snapshot_overwrite_rolls_back_when_move_fails(spark, warehouse):
    snapshots = warehouse.snapshots("numbers")
    original_move = Folder.move
    snapshots.write("20250101_0800", spark.range(2))

    def fail_on_draft_move(folder, name, target):
        if name.startswith("draft-"):
            raise OSError("simulated failure")
        original_move(folder, name, target)

    with patch.object(Folder, "move", fail_on_draft_move), pytest.raises(
        OSError, match="simulated failure"
    ):
        snapshots.write("20250101_0800", spark.range(5))
    assert collect_sorted_rows(snapshots.read("20250101_0800")) == [(0,), (1,)]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.sparkContext.getCheckpointDir())
    assert new_scratch_dir(spark) != new_scratch_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
