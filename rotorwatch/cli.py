"""Ingest, publish and analyse machine sensor readings."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from rotorwatch.functions.grading import Limits
from rotorwatch.operators.codec import digitise_samples, encode
from rotorwatch.plans import all_jobs
from rotorwatch.schemas import MACHINE_SCHEMA, SAMPLE_SCHEMA
from rotorwatch.session import build_session
from rotorwatch.sources.database import DatabaseLog
from rotorwatch.sources.tables import INGEST_CONF_KEY, stream_arrivals
from rotorwatch.sources.topics import FolderTopic, KafkaTopic, Start, Topic, open_topic
from rotorwatch.streaming import monitors, ordered, quality, sinks, windows
from rotorwatch.streaming.feeds import topic_alerts
from rotorwatch.streaming.ingest import Ingest
from rotorwatch.streaming.lag import LagMonitor
from rotorwatch.streaming.runner import append_to_table
from rotorwatch.streaming.timings import TimedIngest

logger = logging.getLogger("rotorwatch")

PASSWORD_VARIABLE = "ROTORWATCH_JDBC_PASSWORD"

SINKS = {
    "log": sinks.LogSink,
    "quarantine": sinks.quarantine_sink,
    "alerts": sinks.alert_sink,
    "arrivals": sinks.ArrivalSink,
    "ledger": sinks.LedgerSink,
    "console": lambda spark, folder: sinks.ConsoleSink(),
}
WATCHES = {
    job.name: job
    for job in (
        quality.Deduplicator,
        quality.QualityScore,
        ordered.SequenceCheck,
        ordered.TemperatureSmoother,
        ordered.AlertThrottle,
        monitors.MachineStatus,
        monitors.FloodWatch,
        windows.OverheatWatch,
        windows.RunTracker,
        windows.EscalationWatch,
    )
}
REGISTER_WATCHES = {
    job.name: job for job in (monitors.SilenceWatch, windows.LevelCounts)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An interrupt stops a stream, and its next start resumes from there."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(args)
    except KeyboardInterrupt:
        logger.info("interrupted")
        raise SystemExit(130) from None


def ingest(args: argparse.Namespace) -> None:
    """Stream a topic into the log."""
    spark = _create_session(args)
    outlets = [SINKS[name](spark, args.target) for name in args.sinks]
    if args.jdbc_url:
        outlets.append(sinks.DatabaseSink(_create_database_log(spark, args)))
    if args.monitor:
        job = args.monitor(spark, args.target, outlets, _thresholds_from_args(args))
    else:
        job = Ingest(args.target, outlets, _thresholds_from_args(args))
    messages = open_topic(
        spark, _create_topic(args), args.target, args.start, args.max_per_batch
    )
    job.run(messages, args.follow)


def watch(args: argparse.Namespace) -> None:
    """Run a stateful job over a folder to which decoded readings are added as they arrive."""
    spark = _create_session(args)
    if args.job in REGISTER_WATCHES:
        if not args.machines:
            raise SystemExit(f"{args.job} needs --machines")
        machines = spark.read.schema(MACHINE_SCHEMA).parquet(args.machines)
        job = REGISTER_WATCHES[args.job](machines, args.target)
    else:
        job = WATCHES[args.job](spark, args.target)
    job.run(
        stream_arrivals(spark, args.readings, args.max_bytes_per_batch), args.follow
    )


def publish(args: argparse.Namespace) -> None:
    """Publish a table of raw measurements to a topic."""
    samples = _create_session(args).read.schema(SAMPLE_SCHEMA).parquet(args.samples)
    _create_topic(args).publish(encode(digitise_samples(samples), "sample_id"))


def compact(args: argparse.Namespace) -> None:
    """Merge the small files of an ingest's log, and list the files that it no longer reads."""
    log = sinks.LogSink(_create_session(args), args.target).table
    logger.info("%d dates compacted", len(log.compact()))
    for file in log.superseded_files().toLocalIterator():
        print(file.file_path)


def feed(args: argparse.Namespace) -> None:
    """Stream the alerts of a sensor topic and a vehicle topic into one table."""
    spark = _create_session(args)
    limits = _thresholds_from_args(args)
    sensors, vehicles = (
        open_topic(
            spark, _create_topic(args, name), f"{args.target}/{kind}", args.start
        )
        for kind, name in (("sensors", args.topic), ("vehicles", args.vehicle_topic))
    )
    alerts = topic_alerts(sensors, vehicles, limits, args.speed_limit)
    append_to_table(alerts, "topic_alerts", args.target, args.follow)


def count(args: argparse.Namespace) -> None:
    """Print the number of rows in the log of an ingest or of a database."""
    spark = _create_session(args)
    if args.jdbc_url:
        print(_create_database_log(spark, args).count())
    else:
        print(sinks.LogSink(spark, args.target).table.read().count())


def jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name:31}{job.__doc__.splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a job over a folder of tables, and print or store its result."""
    spark = _create_session(args)
    if args.ingest:
        spark.conf.set(INGEST_CONF_KEY, args.ingest)
    result = all_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rotorwatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="K=V"
        )
        options.set_defaults(command=command)
        return options

    options = add(ingest)
    _add_topic_options(options)
    _add_stream_options(options)
    options.add_argument(
        "--sinks", nargs="+", choices=SINKS, default=["log", "quarantine"]
    )
    options.add_argument("--jdbc-url", help="also append to the log in this database")
    _add_database_options(options)
    _add_threshold_options(options)
    options.add_argument(
        "--max-per-batch", type=int, help="cap on the messages in one batch"
    )
    monitor = partial(
        options.add_mutually_exclusive_group().add_argument, action="store_const"
    )
    monitor(
        "--timings",
        dest="monitor",
        const=TimedIngest,
        help="record the time of each phase",
    )
    monitor(
        "--lag", dest="monitor", const=LagMonitor, help="record each message's latency"
    )

    options = add(watch)
    _add_stream_options(options)
    options.add_argument("job", choices=WATCHES | REGISTER_WATCHES)
    options.add_argument("--readings", required=True, help="such as <ingest>/arrivals")
    options.add_argument(
        "--max-bytes-per-batch", type=int, help="by default 128 MB per core"
    )
    options.add_argument("--machines", help="Parquet table of the register")

    options = add(publish)
    _add_topic_options(options)
    options.add_argument(
        "--samples", required=True, help="Parquet table of measurements"
    )

    options = add(compact)
    options.add_argument(
        "--target", required=True, help="folder of an ingest that is not running"
    )

    options = add(feed)
    _add_topic_options(options)
    _add_stream_options(options)
    _add_threshold_options(options)
    options.add_argument(
        "--vehicle-topic", required=True, help="a folder or Kafka topic, as --topic"
    )
    options.add_argument("--speed-limit", type=int, default=120)

    options = add(count)
    log = options.add_mutually_exclusive_group(required=True)
    log.add_argument("--target", help="folder of an ingest")
    log.add_argument("--jdbc-url", help="database that holds the log")
    _add_database_options(options)

    add(jobs)

    options = add(run)
    options.add_argument("job", choices=all_jobs(), metavar="job")
    options.add_argument("data_dir", help="folder of the input tables")
    options.add_argument(
        "--ingest", help="take the log and the arrivals from this ingest's folder"
    )
    options.add_argument("--output", help="new Parquet table for the whole result")
    return parser


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--target", required=True, help="folder for the tables and the progress"
    )
    options.add_argument(
        "--follow", action="store_true", help="keep waiting for new input"
    )


def _add_threshold_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--start",
        type=_start,
        default="earliest",
        help='earliest, latest or {"partition": offset}',
    )
    for field in fields(Limits):
        options.add_argument(
            f"--{field.name.replace('_', '-')}", type=int, default=field.default
        )


def _add_topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="a folder, or with --servers a Kafka topic"
    )
    options.add_argument("--servers", help="Kafka bootstrap servers")
    options.add_argument(
        "--messages-per-file", type=int, help="size limit of a folder's files"
    )


def _add_database_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--jdbc-table", default="maintenance_logs")
    options.add_argument("--jdbc-time-column", default="event_time")
    options.add_argument(
        "--jdbc-user", help=f"the password is read from ${PASSWORD_VARIABLE}"
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _start(text: str) -> Start:
    return text if text in ("earliest", "latest") else dict(json.loads(text))


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _thresholds_from_args(args: argparse.Namespace) -> Limits:
    return Limits(**{field.name: getattr(args, field.name) for field in fields(Limits)})


def _create_topic(args: argparse.Namespace, name: str | None = None) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, name or args.topic)
    return FolderTopic(name or args.topic, args.messages_per_file)


def _create_database_log(spark: SparkSession, args: argparse.Namespace) -> DatabaseLog:
    given = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_VARIABLE)}
    credentials = {name: value for name, value in given.items() if value}
    return DatabaseLog(
        spark,
        args.jdbc_url,
        args.jdbc_table,
        credentials,
        time_column=args.jdbc_time_column,
    )
