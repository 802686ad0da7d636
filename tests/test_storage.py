from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from revloom.session import literal_rows, run_concurrently
from revloom.storage.files import Folder
from revloom.storage.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    Steps,
    materialize,
    materialized,
    new_folder,
)
from revloom.storage.tables import PeriodPartitioning
from tests.building import day
from tests.comparing import get_physical_plan, collect_sorted_rows

JANUARY = day("2024-01-05")
FEBRUARY = day("2024-02-05")
MARCH = day("2024-03-05")


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, values, "id int, day date, v int")


@pytest.fixture
def table(store, rows):
    table = store.table("facts", PeriodPartitioning("day", "month"))
    table.replace(
        rows((1, JANUARY, 1), (2, FEBRUARY, 1), (3, None, 1)), {"run": "first"}
    )
    return table


def test_failed_write_preserves_table_data_and_metadata(table, rows):
    rows_before = collect_sorted_rows(table.read())
    failing_df = rows((1, JANUARY, 2)).withColumn(
        "v", raise_error(lit("outage")).cast("int")
    )
    with pytest.raises(Exception, match="outage"):
        table.replace(failing_df, {"run": "second"})
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        rows_before,
        {"run": "first"},
    )


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(rows())
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        3,
        0,
        ["id", "day", "v"],
    )
    assert table.unused_folders() == sorted(old_folders)


def test_upsert_moves_keys_without_rewriting_unaffected_partitions(table, rows):
    folders_before = set(table.folders())
    table.upsert(rows((2, MARCH, 2), (3, MARCH, 2), (4, JANUARY, 2)), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, JANUARY, 1),
        (2, MARCH, 2),
        (3, MARCH, 2),
        (4, JANUARY, 2),
    ]
    assert [Path(folder).name for folder in folders_before & set(table.folders())] == [
        "part=2024-01-01"
    ]


def test_upsert_is_idempotent(table, rows):
    for _ in range(2):
        table.upsert(rows((1, JANUARY, 5), (1, MARCH, 6)), ["id", "day"])
        assert collect_sorted_rows(table.read()) == [
            (1, JANUARY, 5),
            (1, MARCH, 6),
            (2, FEBRUARY, 1),
            (3, None, 1),
        ]


def test_upsert_evolves_schema_for_added_removed_and_retyped_columns(spark, store):
    table = store.table("facts")
    table.replace(
        literal_rows(
            spark,
            [(1, "gone", "1.25"), (2, "gone", "2")],
            "id int, name string, x decimal(18,2)",
        )
    )
    batch_df = literal_rows(
        spark, [("new", 2, "2.0001")], "kind string, id int, x decimal(20,4)"
    )
    for _ in range(2):
        table.upsert(batch_df, ["id"])
        assert table.read().dtypes == batch_df.dtypes
        assert collect_sorted_rows(table.read()) == [
            (None, 1, Decimal("1.25")),
            ("new", 2, Decimal("2.0001")),
        ]


def test_upsert_rejects_mismatched_partitioning(store, table, rows):
    with pytest.raises(ValueError, match="month of day"):
        store.table("facts").upsert(rows((1, JANUARY, 2)), ["id"])
    assert table.version() == 1


def test_replace_keys_can_empty_a_partition(table, rows):
    table.replace_keys(rows((1, None, None)).select("id"), rows())
    assert collect_sorted_rows(table.read().select("id")) == [(2,), (3,)]


def test_keep_latest_ignores_older_versions(table, rows):
    table.keep_latest(
        rows((1, MARCH, 0), (2, MARCH, 2), (2, JANUARY, 3)), ["id"], ["v"]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, JANUARY, 1),
        (2, JANUARY, 3),
        (3, None, 1),
    ]


def test_merge_rewrites_only_folders_with_superseded_rows(table, rows):
    table.append(rows((4, JANUARY, 1), (5, JANUARY, 1)))
    *initial_folders, _ = table.folders()
    table.keep_latest(
        rows((1, JANUARY, 1), (2, FEBRUARY, 0), (4, JANUARY, 2), (6, FEBRUARY, 1)),
        ["id"],
        ["v"],
    )
    assert table.folders()[:3] == initial_folders and len(table.folders()) == 5
    assert collect_sorted_rows(table.read().select("id", "v")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 1),
    ]


def test_small_batch_does_not_shuffle_stored_history(spark, store, configure):
    history = store.table("history")
    history.replace(spark.range(100_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = history.matching(spark.range(99_999, 100_001))
    assert collect_sorted_rows(matched_df) == [
        (99_999,)
    ] and "Exchange hashpartitioning" not in get_physical_plan(matched_df)
    assert collect_sorted_rows(
        history.not_stored(spark.range(99_999, 100_001), ["id"])
    ) == [(100_000,)]


def test_large_batch_is_not_broadcast(table, rows, configure, monkeypatch):
    monkeypatch.setattr("revloom.operators.skew.MAX_BROADCAST_BYTES", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = table.matching(rows((1, None, None)).select("id"))
    assert collect_sorted_rows(matched_df) == [
        (1, JANUARY, 1)
    ] and "Broadcast" not in get_physical_plan(matched_df)


def test_compaction_bounds_folder_count_across_batches(
    spark, store, table, rows, monkeypatch
):
    monkeypatch.setattr("revloom.storage.tables.MAX_FOLDERS", 2)
    monkeypatch.setattr("revloom.storage.tables.REPLAYABLE_BATCHES", 2)
    log = store.table("log")
    for batch_id in range(10, 19):
        table.append(rows((batch_id, JANUARY, 1)))
        log.put_batch(rows((batch_id, None, 1)), f"batch-{batch_id}")
        assert len(table.folders()) <= 4 and len(log.folders()) <= 4
    log.put_batch(rows((18, None, 1)), "batch-18")
    assert (
        collect_sorted_rows(log.read().select("id"))
        == collect_sorted_rows(table.read().select("id"))[3:]
        == [(n,) for n in range(10, 19)]
    )


def test_concurrent_batches_all_commit_and_replay_overwrites_only_its_batch(
    spark, store, rows
):
    log = store.table("log")
    run_concurrently(
        spark,
        [lambda n=n: log.put_batch(rows((n, None, 1)), f"batch-{n}") for n in range(5)],
    )
    log.put_batch(rows((0, None, 2)), "batch-0")
    assert collect_sorted_rows(log.read().select("id", "v")) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert log.version() == 6


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "ours")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "theirs")
    assert folder.read_text("1.json") == "ours"


def test_materialization_uses_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_steps_clean_up_all_but_retained_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Steps(spark) as steps, Steps(spark) as inner_steps:
        retained_df = steps.store(
            inner_steps.store(spark.range(3)), replacing=steps.store(spark.range(1))
        )
        steps.keep(retained_df)
    assert (
        retained_df.count() == 3
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(cluster_session, "scratch")
