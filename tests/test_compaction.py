"""Tests for small-file compaction and the I/O cost of a small batch on a large date partition."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rotorwatch.schemas import ARRIVAL_SCHEMA, LOG_SCHEMA, READING_SCHEMA
from rotorwatch.sources.history import HistoryTable
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.stores import VersionedTable
from rotorwatch.sources.tables import stream_arrivals
from rotorwatch.streaming.quality import Deduplicator
from rotorwatch.streaming.windows import EscalationWatch, OverheatWatch, RunTracker
from tests.support import at, table, collect_sorted_tuples


def data_files(directory: Path) -> set[Path]:
    return set(directory.glob("**/event_date=*/*/*.parquet"))


def test_compaction_preserves_rows_across_failures_replays_and_reruns(
    spark, tmp_path, monkeypatch
):
    def write_batch(batch_id):
        rows = [
            (batch_id, "A", 1, 2, at()),
            (10 + batch_id, "A", 1, 2, at(days=1 + batch_id)),
        ]
        LogTable(spark, str(tmp_path)).write(
            table(spark, LOG_SCHEMA, rows), f"stream-{batch_id}"
        )

    def fail_write(*_):
        raise OSError("interrupted")

    log = LogTable(spark, str(tmp_path))
    write_batch(0)
    write_batch(1)
    rows = collect_sorted_tuples(log.read())
    original_files = data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(VersionedTable, "write", fail_write)
        log.compact()
    assert collect_sorted_tuples(log.read()) == rows

    assert log.compact() == ["2025-03-10"]
    assert original_files < data_files(tmp_path) and log.superseded_files().count() == 2
    write_batch(1)
    assert log.compact() == [] and collect_sorted_tuples(log.read()) == rows
    write_batch(2)
    assert log.compact() == ["2025-03-10"]
    assert collect_sorted_tuples(log.read(), "id") == [
        (n,) for n in (0, 1, 2, 10, 11, 12)
    ]


@pytest.mark.parametrize(
    "job_type", [Deduplicator, EscalationWatch, OverheatWatch, RunTracker]
)
def test_small_late_batch_does_not_rewrite_existing_partition(
    spark, tmp_path, uncut, job_type
):
    initial_rows = [(n, 0, f"M{n % 50}", 0, 86 + n % 7, at(n)) for n in range(2000)]
    job = job_type(spark, str(tmp_path / "job"))
    files_by_run = []
    for rows in (initial_rows, [(2000, 1, "late", 0, 95, at(hours=-9))]):
        table(spark, ARRIVAL_SCHEMA, rows).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        job.run(stream_arrivals(spark, str(tmp_path / "in")))
        files_by_run.append(data_files(tmp_path))
    assert files_by_run[0] < files_by_run[1]
    added_df = spark.read.parquet(*map(str, files_by_run[1] - files_by_run[0]))
    assert set(collect_sorted_tuples(added_df, "machine_id")) == {("late",)}


def test_history_lookup_scans_fraction_of_partition(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), "machine_id STRING, event_time TIMESTAMP_NTZ"
    )
    full_day_df = spark.range(0, 432_000, numPartitions=1).select(
        (F.col("id") % 100).cast("string").alias("machine_id"),
        F.expr("TIMESTAMP_NTZ '2025-03-10' + id * INTERVAL 0.2 SECONDS").alias(
            "event_time"
        ),
    )
    history.write(full_day_df, "day")
    matched_df = history.near(table(spark, READING_SCHEMA, [("0", 0, 0, at())]))
    assert ("0", at()) in {row[:2] for row in matched_df.collect()}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 432_000 / 10
