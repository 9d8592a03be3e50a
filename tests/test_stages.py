"""Tests for individual stages whose output cannot be checked against reference SQL."""

import pytest

from rotorwatch.plans import stages
from rotorwatch.sources.tables import read_table


@pytest.mark.parametrize("job", [stages.stamped_readings, stages.defaulted_readings])
def test_processed_at_is_constant_within_run(spark, awkward_dir, job):
    ((processed_at, row_count),) = (
        job(spark, awkward_dir).groupBy("processed_at").count().collect()
    )
    assert (
        processed_at is not None
        and row_count == read_table(spark, awkward_dir, "sensor_readings").count()
    )


def test_batch_sizes_sum_to_topic_message_count(spark, awkward_dir):
    batch_sizes = [
        row.messages for row in stages.batch_ledger(spark, awkward_dir).collect()
    ]
    assert len(batch_sizes) >= 3
    assert (
        sum(batch_sizes) == read_table(spark, awkward_dir, "sensor_telemetry").count()
    )
