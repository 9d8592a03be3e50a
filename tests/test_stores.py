"""Tests for table storage, topic replay slicing and the shared workspace directory."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.sources.frames import create_empty_df
from rotorwatch.sources.replay import compute_slice_boundaries, slice_index
from rotorwatch.sources.stores import AppendTable, VersionedTable
from rotorwatch.sources.workspace import materialise, get_shared_root
from tests.support import at, table, collect_sorted_tuples

ROW_SCHEMA = "key STRING, event_time TIMESTAMP_NTZ, value INT"


def test_repeated_load_overwrites_only_its_own_rows(spark, tmp_path):
    store = AppendTable(
        spark, str(tmp_path / "table"), ROW_SCHEMA, dated_by="event_time"
    )
    assert store.read().count() == 0
    for load_id in ("first", "second", "first"):
        store.write(
            table(spark, ROW_SCHEMA, [(load_id, at()), (load_id, at(days=1))]), load_id
        )
    assert (
        collect_sorted_tuples(store.read(), "key")
        == [("first",)] * 2 + [("second",)] * 2
    )
    second_day_df = store.scan([date(2025, 3, 11), "1999-01-01"])
    assert collect_sorted_tuples(second_day_df, "event_time") == [(at(days=1),)] * 2


def test_upsert_rewrites_only_affected_partitions_once_per_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, event_date())
    store.write(
        table(
            spark, ROW_SCHEMA, [("a", at(), 1), ("b", at(), 1), ("c", at(days=1), 1)]
        ),
        0,
    )
    for value in (2, 3):
        store.upsert(table(spark, ROW_SCHEMA, [("a", at(), value)]), ["key"], 1)
    assert collect_sorted_tuples(store.read(), "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert collect_sorted_tuples(store.read(before=1), "value") == [(1,)] * 3
    assert [path.name for path in tmp_path.glob("version=1-*/part=*")] == [
        "part=2025-03-10"
    ]
    with pytest.raises(ValueError, match="cannot go back"):
        store.write(create_empty_df(spark, ROW_SCHEMA), 0)


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ROW_SCHEMA)
    store.write(table(spark, ROW_SCHEMA, [("old",)]), 0)
    uncommitted_writer = table(spark, ROW_SCHEMA, [("torn",)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "version=1-torn"))
    assert collect_sorted_tuples(store.read(), "key") == [("old",)]
    store.write(create_empty_df(spark, ROW_SCHEMA), 1)
    assert collect_sorted_tuples(store.read()) == []


def test_prunes_only_superseded_versions_from_current_run(spark, tmp_path):
    previous_run_store = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, event_date())
    previous_run_store.write(table(spark, ROW_SCHEMA, [("a", at())]), 0)
    store = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, event_date())
    store.VERSIONS_KEPT = 2
    for version, day in enumerate([1, 0, 0, 0, 0], 1):
        store.write(table(spark, ROW_SCHEMA, [("a", at(days=day), version)]), version)
    assert list(store.versions()) == [0, 1, 4, 5]
    assert collect_sorted_tuples(store.read(before=5), "value") == [(1,), (4,)]


def test_slices_are_contiguous_and_cover_all_rows(spark):
    values = [2**62 + n for n in range(30)] + [5] * 20
    df = table(spark, "seq LONG", [(value,) for value in values])
    grouped = df.groupBy(slice_index("seq", compute_slice_boundaries(df, "seq", 4)))
    slices = [
        sorted(seqs)
        for _, seqs in collect_sorted_tuples(grouped.agg(F.collect_list("seq")))
    ]
    assert len(slices) == 4
    assert sum(slices, []) == sorted(values)


def test_materialise_writes_to_shared_directory(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(shared_uri) for file in materialise(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_root_raises_on_cluster_without_shared_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    local_warehouse_conf = {"spark.sql.warehouse.dir": "file:/srv/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(
            SimpleNamespace(conf=local_warehouse_conf, sparkContext=spark_context)
        )
