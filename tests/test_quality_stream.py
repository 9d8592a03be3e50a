"""Tests for the cumulative quality score when its metrics span multiple partitions."""

from rotorwatch.schemas import ARRIVAL_SCHEMA
from rotorwatch.streaming.quality import QualityScore
from tests.support import at, table, collect_sorted_tuples


def test_totals_accumulate_across_partitions_without_rewriting_old_ones(
    spark, tmp_path, uncut
):
    job = QualityScore(spark, str(tmp_path), batches_per_page=10)
    input_dir = str(tmp_path / "inbox")
    input_batches = [
        [(0, 5, 60), (1, 15, 60), (2, 15, 999), (3, 25, 60), (4, 55, 60)],
        [(5, 41, 999), (6, 55, 60), (7, 70, 60)],
    ]
    for input_batch in input_batches:
        rows = [
            (seq, batch_id, "A", 0, temperature, at(seq))
            for seq, batch_id, temperature in input_batch
        ]
        table(spark, ARRIVAL_SCHEMA, rows).write.mode("append").parquet(input_dir)
        job.run(spark.readStream.schema(ARRIVAL_SCHEMA).parquet(input_dir))
    assert collect_sorted_tuples(
        job.metrics.read(), "batch_id", "total_records", "total_passed"
    ) == [
        (5, 1, 1),
        (15, 3, 2),
        (25, 4, 3),
        (41, 5, 3),
        (55, 7, 5),
        (70, 8, 6),
    ]
    first_version = job.metrics.versions()[0]
    assert [
        partition
        for partition, version in job.metrics.parts().items()
        if version == first_version
    ] == ["0", "1"]
