"""Tests that stateful streaming jobs are idempotent when a micro-batch is reprocessed."""

import pytest
from pyspark.errors import StreamingQueryException

from rotorwatch.plans import live, quality
from rotorwatch.sources.replay import replay
from rotorwatch.sources.tables import read_table
from rotorwatch.streaming.monitors import MachineStatus
from rotorwatch.streaming.ordered import AlertThrottle
from rotorwatch.streaming.quality import Deduplicator
from rotorwatch.streaming.windows import OverheatWatch
from tests.support import assert_same_table, query_duckdb

# One job per state mechanism: state store, state table, output table and merged aggregates.
RECOVERY_CASES = {
    MachineStatus: (
        lambda job: job.status.read(),
        live.MACHINE_STATUS_UPSERT_STREAM_SQL,
    ),
    AlertThrottle: (
        lambda job: job.notifications.read(),
        live.ALERT_THROTTLE_STREAM_SQL,
    ),
    Deduplicator: (lambda job: job.firsts.read(), quality.DEDUPLICATE_STREAM_SQL),
    OverheatWatch: (lambda job: job.overheated(), live.SUSTAINED_OVERHEAT_STREAM_SQL),
}


@pytest.mark.parametrize("job_type", RECOVERY_CASES)
def test_recovers_from_crash_between_batch_write_and_commit(
    spark, small_dir, tmp_path, uncut, job_type
):
    class CrashingJob(job_type):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            raise RuntimeError("crash before progress is saved")

    job_dir = str(tmp_path)
    slices = replay(read_table(spark, small_dir, "sensor_readings"), "seq", 2)
    job_type(spark, job_dir).run(next(slices))
    stream = next(slices)
    with pytest.raises(StreamingQueryException, match="crash before progress"):
        CrashingJob(spark, job_dir).run(stream)
    read_result, expected_sql = RECOVERY_CASES[job_type]
    recovered_job = job_type(spark, job_dir).run(stream)
    assert_same_table(
        read_result(recovered_job).toArrow(), query_duckdb(small_dir, expected_sql)
    )
