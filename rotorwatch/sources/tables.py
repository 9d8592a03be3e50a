"""Read input tables from `<data_dir>/<name>.parquet`, either a single file or a directory.

If `spark.rotorwatch.ingest` points to an ingest output directory, `maintenance_logs` is read from
its log sink and `sensor_readings` from its arrivals sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.schemas import ARRIVAL_SCHEMA, POSITION_COLUMNS, TABLE_SCHEMAS
from rotorwatch.sources import files
from rotorwatch.sources.log_table import LogTable

INGEST_CONF_KEY = "spark.rotorwatch.ingest"
BATCH_BYTES_PER_CORE = 128 << 20

# Spark's minimum file split is 4 MB, but that much compressed JSON takes seconds to parse.
MIN_SPLIT_BYTES = 4 << 20
MESSAGE_BYTES_PER_TASK = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if path := _get_ingest_path(spark, name):
        if name == "maintenance_logs":
            return LogTable(spark, path).read()
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            path, recursiveFileLookup=True
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    if name == "sensor_readings" and (path := _get_ingest_path(spark, name)):
        return stream_arrivals(spark, path)
    glob = f"{data_dir}/{{{name}.parquet}}"  # The file source only accepts a single file as a glob.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    return reader.parquet(glob)


def read_topic(
    spark: SparkSession, data_dir: str, name: str = "sensor_telemetry"
) -> DataFrame:
    """Read a message table, repartitioning if needed for parallel decoding."""
    return _repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def stream_topic(
    spark: SparkSession, data_dir: str, name: str = "sensor_telemetry"
) -> DataFrame:
    """Stream a message table, repartitioning if needed for parallel decoding."""
    return _repartition_if_small(
        stream_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def stream_arrivals(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream decoded readings from a directory in micro-batches of up to about `max_bytes`.

    A row with a null `seq` fails the query, because its arrival order is undefined.
    """
    options = {
        "maxBytesPerTrigger": max_bytes or get_max_batch_bytes(spark),
        "recursiveFileLookup": True,
    }
    arrivals_df = (
        spark.readStream.schema(ARRIVAL_SCHEMA).options(**options).parquet(path)
    )
    null_seq_error = F.raise_error(
        f"a reading in {path} has no seq; the arrivals sink writes one"
    )
    return arrivals_df.filter(F.when(F.isnull("seq"), null_seq_error).otherwise(True))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, so a large backlog is not loaded at once."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _get_ingest_path(spark: SparkSession, name: str) -> str | None:
    ingest_dir = spark.conf.get(INGEST_CONF_KEY, None)
    sink = {"maintenance_logs": "log", "sensor_readings": "arrivals"}.get(name)
    if not (ingest_dir and sink):
        return None
    if not files.exists(spark, f"{ingest_dir}/{sink}"):
        raise FileNotFoundError(f"the ingest in {ingest_dir} has written no {sink}")
    return f"{ingest_dir}/{sink}"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small for Spark to split; return larger ones unchanged."""
    size_bytes = files.size(df.sparkSession, path)
    num_tasks = min(
        size_bytes // MESSAGE_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, *POSITION_COLUMNS)
        if num_tasks > 2 * num_splits
        else df
    )
