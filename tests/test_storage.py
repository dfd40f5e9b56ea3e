"""Tables, scratch space and concurrent actions."""

import os
from pathlib import Path
from unittest import mock

import pytest

from logwarden.concurrency import run_concurrently
from logwarden.jobs.appending import append_new_rows
from logwarden.storage import tables
from logwarden.storage.catalog import TABLES, open_table
from logwarden.storage.folders import Folder, OwnFolder
from logwarden.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from logwarden.storage.tables import MicroBatch, KeyedTable, Table
from tests.support import Stopped, assert_rows, stopping_before

SCHEMA = "key bigint, value string"


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, output):
    return Table(Folder(spark, output) / "things", SCHEMA)


def test_every_catalog_table_reads_as_empty_before_its_first_load(spark, output):
    assert all(open_table(spark, output, name).read().isEmpty() for name in TABLES)


@pytest.fixture
def eager_upkeep():
    """Merge and expire after a few loads instead of some dozens."""
    with mock.patch.multiple(tables, MAX_SMALL_PARTS=3, GRACE_LOADS=1):
        yield


def test_only_the_same_cycle_of_the_same_writer_is_passed_over(table, frame):
    table.append(frame((0, "backfill")))
    table.append(frame((1, "first")), MicroBatch("stream", 0))
    table.append(frame((2, "other")), MicroBatch("new stream", 0))
    assert_rows(
        table.append(frame((3, "again")), MicroBatch("stream", 0)), [(1, "first")]
    )
    assert_rows(table.read(), [(0, "backfill"), (1, "first"), (2, "other")])


@pytest.mark.usefixtures("eager_upkeep")
def test_the_number_of_folders_does_not_grow_with_the_loads(spark, table):
    table.append(spark.range(5_000).selectExpr("-1 - id AS key", "uuid() AS value"))
    large_files = set(table.read().inputFiles())
    for key in range(20):
        table.append(spark.range(key, key + 1, numPartitions=1).toDF("key"))
        assert len(table.folder.names()) <= 7
    assert large_files < set(table.read().inputFiles())
    assert_rows(table.read_numbered(1), [(key, None, key + 1) for key in range(20)])


def test_a_day_of_loads_keeps_few_parts_and_rewrites_each_row_only_a_few_times(table):
    parts, n_rewritten, n_loads = [], 0, 17_280
    for load in range(n_loads):
        merged = table._due_for_merging(parts)
        carried = sum(part.n_bytes for part in merged)
        parts = [
            *(part for part in parts if part not in merged),
            tables._Part(load, "", 1 + carried),
        ]
        n_rewritten += carried
        assert len(parts) <= tables.MAX_SMALL_PARTS
    assert n_rewritten <= 10 * n_loads


@pytest.mark.usefixtures("eager_upkeep")
@pytest.mark.parametrize("step", ["move_to", "remove"])
def test_a_merge_that_is_stopped_half_way_loses_nothing(table, frame, step):
    n_stops = 0
    for key in range(7):
        try:
            with mock.patch.object(
                Folder if step == "move_to" else OwnFolder, step, side_effect=Stopped
            ):
                table.append(frame((key, "kept")), MicroBatch("test", key))
        except Stopped:
            n_stops += 1
        table.append(frame((key, "kept")), MicroBatch("test", key))
        assert_rows(table.read(), [(stored, "kept") for stored in range(key + 1)])
    assert n_stops


def test_superseded_parts_are_removed_only_by_the_run_that_made_them(table, frame):
    with mock.patch.dict(tables._own_folders):
        table.replace(frame((1, "of an earlier run")))
    table.replace(frame((2, "superseded")))
    table.replace(frame((3, "current")))
    table.expire()
    assert sorted(table.folder.names()) == ["load=0", "load=2"]
    assert table.superseded() == [(table.folder / "load=0").path]


def test_a_late_row_opens_only_its_own_day(spark, output):
    def alerts_of(*days):
        return spark.createDataFrame(
            [("web", 86_400 * day) for day in days], ["host", "second"]
        )

    alerts = open_table(spark, output, "cpu_alerts")
    alerts.append(alerts_of(0, 1, 2))
    [day_between] = Path(output).rglob("part=1970-01-02")
    for path in day_between.glob("*.parquet"):
        path.write_text("made unreadable for the test")
    assert_rows(
        append_new_rows(alerts, alerts_of(0, 2, 3), ["second"], "second").select(
            "second"
        ),
        [(3 * 86_400,)],
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_a_stopped_write_leaves_the_table_as_it_was(table, frame, write):
    table.append(frame((1, "kept")))
    with stopping_before("things"):
        write(table, frame((2, "lost")))
    assert_rows(table.read(), [(1, "kept")])


def test_replacing_does_not_disturb_an_earlier_reader(table, frame):
    table.append(frame((1, "old"), (2, "old")))
    earlier = table.read()
    table.replace(earlier.filter("key = 2"))
    table.append(frame((3, "new")))
    assert_rows(table.read(), [(2, "old"), (3, "new")])
    assert_rows(earlier, [(1, "old"), (2, "old")])


def test_unseen_rows_are_found_with_and_without_a_clustering_value(table, frame):
    table.append(frame((1, "a"), (None, "b"), (9, "c")))
    added = append_new_rows(
        table, frame((1, "a"), (None, "b"), (2, "d")), ["value"], clustered_by="key"
    )
    assert_rows(added, [(2, "d")])


@pytest.mark.parametrize("max_parts", [2, 64])
def test_upserts_and_deletions_give_the_same_rows_with_or_without_merging(
    spark, output, frame, max_parts, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_PARTS", max_parts)
    table = KeyedTable(Folder(spark, output), SCHEMA, ["key"])
    table.upsert(frame((1, "a"), (2, "b"), (3, "c")))
    table.upsert(frame((1, "A")), deleted=frame((2, None)))
    table.upsert(frame((4, "d")), MicroBatch("test", 0), deleted=frame((3, None)))
    table.upsert(frame((4, "repeated cycle")), MicroBatch("test", 0))
    table.upsert(frame((2, "back")))
    assert_rows(table.read(), [(1, "A"), (2, "back"), (4, "d")])


def test_scratch_data_lies_in_the_shared_folder(spark):
    assert scratch_folder(spark, "test").path.startswith(shared_root(spark))


def test_a_cluster_must_name_its_shared_folder():
    cluster = mock.Mock()
    cluster.conf.get.return_value = (
        cluster.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster)


def test_a_scope_removes_its_own_scratch_data_and_no_other(spark):
    outside = materialize(spark.range(3))
    with scratch_scope(spark):
        [inside] = run_concurrently(
            spark, lambda: scratch_folder(spark, "test").create()
        )
        assert os.path.isdir(inside.path.removeprefix("file:"))
    assert not inside.exists()
    assert outside.count() == 3


def test_concurrent_actions_keep_their_order_and_pass_errors_on(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
