"""Batch jobs that add rows to the log: imports, backfills and rebuilds from the archived topic."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date, parse_time
from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits, alert_counts
from rotorwatch.operators.codec import decode
from rotorwatch.operators.constraints import (
    accepted,
    validate,
    with_defaults,
    with_fresh_ids,
    with_message_ids,
)
from rotorwatch.operators.grading import classify_readings, with_processed_at
from rotorwatch.schemas import READING_COLUMNS
from rotorwatch.sources.database import DatabaseLog
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.stores import (
    AppendTable,
    get_distinct_dates,
    generate_load_name,
)
from rotorwatch.sources.workspace import cached, materialise

ARCHIVE_LOAD = "archive"


def classify_messages(
    messages: DataFrame, thresholds: Limits = FLEET_THRESHOLDS
) -> DataFrame:
    """Convert messages to classified log rows with `reasons`; only rejected rows keep `payload`."""
    validated = validate(decode(messages.drop("msg_key")))
    validated = validated.withColumn("payload", F.when(~accepted(), F.col("payload")))
    return with_message_ids(classify_readings(with_processed_at(validated), thresholds))


def quarantine_messages(messages: DataFrame, quarantine: AppendTable) -> None:
    """Quarantine messages that fail validation and verify that all others are accepted."""
    observation = Observation()
    validated = classify_messages(messages).observe(
        observation, F.count_if(accepted()).alias("accepted")
    )
    quarantine.write(validated.filter(~accepted()), ARCHIVE_LOAD)
    rejected_count = quarantine.scan().filter(F.col("load") == ARCHIVE_LOAD).count()
    unaccounted_count = messages.count() - observation.get["accepted"] - rejected_count
    if unaccounted_count:
        raise RuntimeError(
            f"{unaccounted_count} messages are neither accepted nor quarantined"
        )


def reconcile_delivery(
    published: DataFrame, log: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile per-machine row counts across topic, log and quarantine; fail on a mismatch."""
    found_in = F.col("found_in")
    sources = {
        "published": published.select("machine_id"),
        "logged": log.select("machine_id", "anomaly_level"),
        "quarantined": decode(quarantine).select("machine_id"),
    }
    tagged = (
        df.withColumn("found_in", F.lit(source)) for source, df in sources.items()
    )
    counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
        .groupBy("machine_id")
        .agg(
            *(F.count_if(found_in == source).alias(source) for source in sources),
            *alert_counts(),
        )
    )
    counts_match = F.col("published") == F.col("logged") + F.col("quarantined")
    error_message = F.concat_ws(
        " ", F.lit("messages were lost or repeated for"), "machine_id"
    )
    return counts.filter(F.assert_true(counts_match, error_message).isNull())


def rebuild(
    archive: DataFrame,
    log: LogTable,
    quarantine: AppendTable,
    thresholds: Limits = FLEET_THRESHOLDS,
) -> None:
    """Rebuild the log from archived messages, deduplicating readings.

    Each row takes the minimum id and broker time of its duplicates, so the result is deterministic.
    """
    with cached(
        classify_messages(archive, thresholds).drop("alert_message")
    ) as classified:
        quarantine.write(classified.filter(~accepted()), ARCHIVE_LOAD)
        _deduplicate_and_load(classified.filter(accepted()), log, thresholds)


def rebuild_dates(
    archive: DataFrame,
    log: LogTable,
    dates: Collection[date],
    thresholds: Limits = FLEET_THRESHOLDS,
) -> None:
    """Rebuild the log for the given event dates, leaving other date partitions untouched."""
    valid_readings = classify_messages(archive, thresholds).filter(
        accepted() & event_date().isin(list(dates))
    )
    _deduplicate_and_load(valid_readings, log, thresholds)


def load_database(
    readings: DataFrame,
    log: DatabaseLog,
    quarantine: AppendTable,
    thresholds: Limits = FLEET_THRESHOLDS,
) -> None:
    """Classify a batch of decoded readings and append it to a database log.

    Batches are identified by content hash, so reloading one is idempotent, while a different batch
    with the same `seq` values is still loaded.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    row_count, digest = readings.agg(F.count("*"), F.hex(F.bit_xor(row_hash))).first()
    load_name = f"delivery-{row_count}x{digest}"
    validated = validate(readings)
    quarantine.write(validated.filter(~accepted()), load_name)
    log.create_if_absent()
    log.append(
        classify_readings(with_processed_at(validated.filter(accepted())), thresholds),
        load_name,
    )


def import_uploads(uploads: DataFrame, log: LogTable, quarantine: AppendTable) -> str:
    """Append valid uploads, unclassified and with the log's defaults, and return the load name."""
    load_name = generate_load_name("import")
    valid_uploads = with_defaults(
        _validate_and_quarantine_uploads(uploads, quarantine, load_name)
    )
    log.bulk_load(materialise(with_fresh_ids(valid_uploads, log.read())), load_name)
    return load_name


def backfill(
    uploads: DataFrame,
    log: LogTable,
    quarantine: AppendTable,
    thresholds: Limits = FLEET_THRESHOLDS,
) -> DataFrame:
    """Classify and insert uploaded readings missing from the log; return them with `upload_id`.

    Only dates present in the uploads are compared, and only new rows are written.
    """
    load_name = generate_load_name("backfill")
    valid_uploads = _validate_and_quarantine_uploads(uploads, quarantine, load_name)
    deduplicated = valid_uploads.groupBy(*READING_COLUMNS).agg(
        F.min("upload_id").alias("upload_id")
    )
    existing = log.scan(get_distinct_dates(valid_uploads))
    new_readings = deduplicated.join(
        existing.select(*READING_COLUMNS).distinct(), READING_COLUMNS, "left_anti"
    )
    inserted = materialise(
        with_fresh_ids(
            classify_readings(with_processed_at(new_readings), thresholds), log.read()
        )
    )
    log.bulk_load(inserted, load_name)
    return inserted


def _validate_and_quarantine_uploads(
    uploads: DataFrame, quarantine: AppendTable, load_name: str
) -> DataFrame:
    validated = validate(
        uploads.withColumn("event_time", parse_time(F.col("time_text")))
    )
    quarantine.write(validated.filter(~accepted()), load_name)
    return validated.filter(accepted()).select("upload_id", *READING_COLUMNS)


def _deduplicate_and_load(
    readings: DataFrame, log: LogTable, thresholds: Limits
) -> None:
    deduplicated = readings.groupBy(*READING_COLUMNS).agg(
        F.min("id").alias("id"), F.min("broker_time").alias("processed_at")
    )
    log.bulk_load(classify_readings(deduplicated, thresholds), ARCHIVE_LOAD)
