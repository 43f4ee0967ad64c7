"""Tests for atomic multi-table commits and scratch storage of intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from meterlake.plans.merging import append_unseen, build_slot_range_filter, upsert
from meterlake.sources.scratch import materialize, get_scratch_root, staged
from meterlake.sources.store import ConcurrentWriteError, TableLayout, TableStore
from tests.building import make_df
from tests.comparing import assert_rows

DAILY_LAYOUT = TableLayout(partition_by="day")
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def store(spark, out) -> TableStore:
    return TableStore(spark, out)


def days(spark, *rows: tuple):
    return make_df(spark, "day date, key string, value int", rows)


def test_uncommitted_writes_are_invisible_and_snapshots_are_isolated(spark, store):
    first_snapshot = store.publish({"a": spark.range(1), "b": spark.range(1)})
    with store.transaction() as txn:
        txn.replace("a", spark.range(2))
        assert (txn.read("a").count(), store.snapshot().read("a").count()) == (2, 1)
        txn.replace("b", spark.range(2))
    assert [store.snapshot().read(name).count() for name in "ab"] == [2, 2]
    assert [first_snapshot.read(name).count() for name in "ab"] == [1, 1]


def test_failed_write_rolls_back_and_deletes_only_its_own_files(spark, store, out):
    store.publish({"a": spark.range(1)})
    Path(out, "a", "notes.txt").write_text("not ours")
    files_before = {path for path in Path(out).rglob("*") if path.is_file()}
    with pytest.raises(Exception, match="out of luck"):
        store.publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).selectExpr(
                    "string(raise_error('out of luck')) AS x"
                ),
            }
        )
    assert store.versions() == [1]
    assert {path for path in Path(out).rglob("*") if path.is_file()} == files_before


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        store.publish({"a": spark.range(2)})
    assert store.snapshot().read("a").count() == 2


def test_unknown_table_raises_and_empty_table_keeps_schema(spark, store):
    snapshot = store.publish({"a": days(spark)}, DAILY_LAYOUT)
    assert snapshot.read("a").dtypes == days(spark).dtypes
    with pytest.raises(LookupError, match="no table 'b'"):
        snapshot.read("b")


def test_append_rejects_schema_mismatch(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot add"), store.transaction() as txn:
        txn.append("a", days(spark))


def test_upsert_rewrites_only_affected_partitions(spark, store):
    before = store.publish(
        {"a": days(spark, (MONDAY, "k", 1), (TUESDAY, None, 1), (TUESDAY, "k", 1))},
        DAILY_LAYOUT,
    )
    with store.transaction() as txn:
        upsert(
            txn,
            "a",
            days(spark, (TUESDAY, None, 2), (None, "k", 2)),
            DAILY_LAYOUT,
            ["day", "key"],
        )
    after = store.snapshot()
    assert_rows(
        after.read("a"),
        [(MONDAY, "k", 1), (TUESDAY, None, 2), (TUESDAY, "k", 1), (None, "k", 2)],
    )
    assert after.paths("a", [str(MONDAY)]) == before.paths("a", [str(MONDAY)])
    assert store.superseded_paths() == before.paths("a", [str(TUESDAY)])
    assert store.superseded_paths(keep_versions=2) == []


def test_compaction_merges_earlier_loads_while_appending_to_same_partition(
    spark, store
):
    for key in "aab":
        with store.transaction() as txn:
            append_unseen(
                txn,
                "a",
                days(spark, (MONDAY, key, 1), (None, key, 1)),
                DAILY_LAYOUT,
                ["key"],
            )
    with store.transaction() as txn:
        txn.append("a", days(spark, (MONDAY, "c", 1)), DAILY_LAYOUT)
        txn.compact(2)
    compacted = store.snapshot()
    assert (len(compacted.paths("a")), len(compacted.paths("a", [str(MONDAY)]))) == (
        3,
        2,
    )
    assert sorted(row.key for row in compacted.read("a").collect()) == list("aabbc")
    with store.transaction() as txn:
        txn.compact(2)
    assert store.snapshot().paths("a") == compacted.paths("a")


def test_cleanup_deletes_only_current_run_superseded_dirs_after_grace_period(
    spark, store, monkeypatch
):
    previous_run_paths = store.publish({"a": spark.range(1)}).paths("a")
    monkeypatch.setattr("meterlake.sources.store._own_folders", {})
    current_run_paths = store.publish({"a": spark.range(2)}).paths("a")
    store.publish({"a": spark.range(3)})
    store.free_replaced()
    assert store.superseded_paths() == sorted(previous_run_paths + current_run_paths)
    store.free_replaced(grace_seconds=0)
    assert (
        store.superseded_paths() == previous_run_paths
        and store.snapshot().read("a").count() == 3
    )


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.transaction():
            pass
        assert store.snapshot().version == version


def test_reading_90_daily_partitions_runs_no_listing_job(spark, store, configure):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    configure({conf_key: 32})
    snapshot = store.publish(
        {"a": spark.range(90).selectExpr("date_from_unix_date(int(id)) AS day", "id")},
        DAILY_LAYOUT,
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    assert len(snapshot.read("a").inputFiles()) == 90
    assert max(get_job_ids()) == last_job_id and spark.conf.get(conf_key) == "32"


def test_slot_range_filter_covers_input_slots_and_skips_gaps(spark):
    slots_df = spark.range(100).selectExpr("id * id * 20 AS slot")
    filtered_df = (
        spark.range(200_000).toDF("slot").filter(build_slot_range_filter(slots_df))
    )
    assert (
        slots_df.join(filtered_df, "slot", "left_anti").isEmpty()
        and filtered_df.count() < 100_000
    )


def test_intermediate_tables_use_scratch_root_and_staged_files_are_deleted(spark):
    scratch_root = urlparse(get_scratch_root(spark)).path
    assert urlparse(materialize(spark.range(3)).inputFiles()[0]).path.startswith(
        scratch_root
    )
    with staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(scratch_root) and staged_df.count() == 3
    assert not file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.com:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///c"
