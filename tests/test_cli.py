"""Tests for the CLI, run against the shared test SparkSession."""

import pytest
from pyspark.errors import StreamingQueryException

from rotorwatch import cli
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import ARRIVAL_SCHEMA, READING_SCHEMA
from rotorwatch.sources.database import get_jdbc_log_table
from tests.support import at, query_duckdb, table, collect_sorted_tuples


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_ingest_writes_published_samples_to_log_and_database(
    spark, awkward_dir, tmp_path, command
):
    topic_args = ("--topic", tmp_path / "topic")
    target_args = ("--target", tmp_path / "ingest")
    jdbc_args = (
        "--jdbc-url",
        get_jdbc_log_table(spark, str(tmp_path / "database")).url,
    )
    command(
        "publish", *topic_args, "--samples", f"{awkward_dir}/analog_samples.parquet"
    )
    command(
        "publish", *topic_args, "--samples", f"{awkward_dir}/analog_samples.parquet"
    )
    command("ingest", *topic_args, *target_args, *jdbc_args, "--temp-critical", 55)

    accepted_count = query_duckdb(
        awkward_dir, f"FROM ({sql.DIGITISED_SAMPLES}) WHERE {sql.IS_ACCEPTED}"
    ).num_rows
    assert int(command("count", *target_args)) == 2 * accepted_count
    assert int(command("count", *jdbc_args)) == 2 * accepted_count
    log_df = spark.read.parquet(str(tmp_path / "ingest" / "log"))
    assert set(collect_sorted_tuples(log_df, "anomaly_level")) == {("CRITICAL",)}


def test_watch_rejects_readings_without_seq(spark, tmp_path, command):
    table(spark, READING_SCHEMA, [("A", 0, 95, at())]).write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(StreamingQueryException, match="has no seq"):
        command(
            "watch",
            "alert_throttle",
            "--readings",
            tmp_path / "in",
            "--target",
            tmp_path,
        )


def test_watch_resumes_from_checkpoint(spark, tmp_path, command):
    for seq, minute in [(0, 5), (1, 4), (-7, 9)]:
        arrival_df = table(
            spark, ARRIVAL_SCHEMA, [(seq, 0, "A", 0, 60, at(minutes=minute))]
        )
        arrival_df.write.mode("append").parquet(str(tmp_path / "in"))
        command(
            "watch",
            "sequence_check",
            "--readings",
            tmp_path / "in",
            "--target",
            tmp_path,
        )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "late")), "seq", "seconds_behind"
    ) == [(1, 60)]
