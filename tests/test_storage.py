"""Tests that table writes are atomic and never modify or delete existing files."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from ridelake.operators.joins import Lookup
from ridelake.session import (
    ADAPTIVE_EXECUTION,
    rebind_to_session,
    run_concurrently,
    clone_session,
    session_settings,
)
from ridelake.storage import files
from ridelake.storage.compaction import compact
from ridelake.storage.scratch import new_scratch_folder, spooling
from ridelake.storage.table import StoredTable
from tests.support.compare import assert_same_rows, get_file_mtimes
from tests.support.faults import Stopped, stop_before_publishing


@pytest.fixture
def table(warehouse) -> StoredTable:
    return warehouse.table("numbers", partition_by="day")


def create_numbers_df(table: StoredTable, *rows: tuple[int | None, int]) -> DataFrame:
    dated_rows = [(day and date(2025, 1, day), number) for day, number in rows]
    return table.spark.createDataFrame(dated_rows, "day date, number int")


def assert_table_rows(table: StoredTable, *rows: tuple[int | None, int]) -> None:
    for actual_df in (table.read(), table.spark.sql(table.as_sql())):
        assert actual_df.dtypes == [("day", "date"), ("number", "int")]
        assert_same_rows(actual_df, create_numbers_df(table, *rows))


def test_append_replace_and_drop_partitions(table):
    table.replace(
        create_numbers_df(table, (1, 10), (2, 20), (None, 30)),
        batch_id=0,
        owner="first",
    )
    initial_mtimes = get_file_mtimes(table.location)
    initial_snapshot_df = table.read()

    table.append(create_numbers_df(table, (1, 11), (3, 31)), batch_id=1)
    assert_table_rows(table, (1, 10), (1, 11), (2, 20), (None, 30), (3, 31))
    assert table.notes == {"batch_id": 1, "owner": "first"}

    affected_partitions = table.partitions_of(
        create_numbers_df(table, (1, 0), (None, 0))
    )
    table.replace_partitions(create_numbers_df(table, (1, 12)), affected_partitions)
    assert_table_rows(table, (1, 12), (2, 20), (3, 31))
    assert {
        name.rpartition("=")[2] for name in table.unused_folders()
    } == affected_partitions

    table.replace(create_numbers_df(table, (None, 40)))
    assert_table_rows(table, (None, 40))
    assert len(table.unused_folders()) == 3
    assert initial_mtimes.items() <= get_file_mtimes(table.location).items()
    assert initial_snapshot_df.count() == 3


def test_matching_rows_are_replaced(table, either_join):
    table.replace(
        create_numbers_df(
            table, (1, 10), (1, 11), (2, 10), (3, 10), (None, 10), (None, 12)
        )
    )
    key_lookup = Lookup(create_numbers_df(table, (1, 10)).select("number"), ["number"])
    affected_partitions = table.partitions_of(
        create_numbers_df(table, (1, 0), (2, 0), (4, 0), (None, 0))
    )
    table.replace_matches(
        key_lookup, create_numbers_df(table, (1, 13), (4, 14)), affected_partitions
    )
    assert_table_rows(table, (1, 11), (1, 13), (3, 10), (4, 14), (None, 12))


def test_reads_latest_table_version(table):
    for number in range(1, 11):
        table.append(create_numbers_df(table, (1, number)), batch_id=number)
        assert table.notes == {"batch_id": number}
    assert table.read().count() == 10


def test_compaction_rewrites_only_fragmented_partitions(table):
    table.replace(create_numbers_df(table, (1, 10), (2, 20), (None, 30)))
    table.append(create_numbers_df(table, (1, 11), (None, 31), (3, 40)), batch_id=7)
    unfragmented_files = set(table.read({"2025-01-02", "2025-01-03"}).inputFiles())

    assert compact(table) == table.partitions_of(
        create_numbers_df(table, (1, 0), (None, 0))
    )
    assert_table_rows(table, (1, 10), (1, 11), (2, 20), (None, 30), (None, 31), (3, 40))
    assert len(table.read().inputFiles()) == 4
    assert unfragmented_files < set(table.read().inputFiles())
    assert table.notes == {"batch_id": 7}
    assert compact(table) == set()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, table, adaptive):
    day_expr = "date_add(DATE '2025-01-01', CAST(if(id % 3 = 0, 0, id % 40 + 1) AS INT)) AS day"
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        day_expr, "hash(id) AS number"
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    with session_settings(
        spark, {ADAPTIVE_EXECUTION: adaptive, **small_partition_conf}
    ):
        table.replace(skewed_df)
    assert len(table.read({"2025-01-01"}).inputFiles()) > 1
    assert len(table.read().inputFiles()) < 41 * 4
    assert table.read().count() == 60_000


def test_empty_table_is_readable_once_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_numbers_df(table))
    assert_table_rows(table)


def test_uncommitted_write_is_not_visible(table):
    table.replace(create_numbers_df(table, (1, 10)), batch_id=0)
    with stop_before_publishing("numbers"), pytest.raises(Stopped):
        table.append(create_numbers_df(table, (1, 11)), batch_id=1)
    assert_table_rows(table, (1, 10))
    assert table.notes == {"batch_id": 0}


def test_append_rejects_schema_mismatch(table):
    table.replace(create_numbers_df(table, (1, 10)))
    with pytest.raises(ValueError, match="columns"):
        table.append(
            create_numbers_df(table, (1, 11)).withColumnRenamed("number", "other")
        )


def test_second_writer_cannot_overwrite_existing_version(spark, tmp_path):
    location = str(tmp_path / "1.json")
    files.write_new_text(spark, location, "première", "a.draft")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, location, "second", "b.draft")
    assert files.read_text(spark, location) == "première"


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark, "x").startswith(checkpoint_dir)
    with spooling(spark) as spool:
        assert all(
            checkpoint_dir in path for path in spool(spark.range(3)).inputFiles()
        )


def test_spooling_context_cleans_up_only_its_own_files(spark):
    with spooling(spark) as outer_spool:
        outer_df = outer_spool(spark.range(3))
        with pytest.raises(Stopped), spooling(spark) as inner_spool:
            inner_paths = inner_spool(outer_df).inputFiles()
            raise Stopped
        assert not any(files.exists(spark, path) for path in inner_paths)
        assert outer_df.count() == 3


def test_session_settings_are_restored(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    original_values = [spark.conf.get(key, None) for key in keys]
    with pytest.raises(Stopped), session_settings(spark, dict.fromkeys(keys, "3")):
        raise Stopped
    assert [spark.conf.get(key, None) for key in keys] == original_values


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = clone_session(spark, {ADAPTIVE_EXECUTION: "false"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [
        session.conf.get(ADAPTIVE_EXECUTION) for session in (cloned_session, spark)
    ] == ["false", "true"]
    rebound_df = rebind_to_session(spark, cloned_session.range(3))
    assert (rebound_df.sparkSession, rebound_df.count()) == (spark, 3)


def test_run_concurrently_waits_for_all_steps_before_raising(spark, table):
    def fail() -> None:
        raise Stopped

    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(Stopped):
        run_concurrently(
            spark, fail, lambda: table.replace(create_numbers_df(table, (1, 10)))
        )
    assert_table_rows(table, (1, 10))
