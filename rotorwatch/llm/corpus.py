"""Shared helpers for corpus operators: input tables, row keys, sampling and materialisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorwatch.sources.workspace import generate_scratch_path

TABLE_SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "benchmark": "item_id LONG, text STRING",
    "conversations": "conv_id LONG, turn LONG, role STRING, text STRING",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def sanitise_text(col_name: str = "text") -> Column:
    """Cast a column to string, convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a sanitised non-null `text` and any `extra_cols`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_text(), *extra_cols
    )


def text_hash() -> Column:
    """Hash `text` to distinguish rows whose `doc_id` is null or duplicated."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def select_chosen_rows(docs_df: DataFrame, chosen_df: DataFrame) -> DataFrame:
    """Return one row of `docs_df` for each `(doc_id, text_hash)` key in `chosen_df`.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first.
    """
    tiebreaker = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    keys_df = chosen_df.select(F.struct("doc_id", "text_hash").alias("key"))
    matched_df = docs_df.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        keys_df, "key", "left_semi"
    )
    return matched_df.withColumn("turn", row_number).filter("turn = 1").select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(rows: DataFrame, size: int, sample_hash: Column) -> DataFrame:
    """Return up to `size` rows with the lowest `sample_hash`, a uniform 64-bit hash."""
    # Pre-filter to keep the candidate count across all partitions to a small multiple of `size`.
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


def stored(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet table, by default in shared scratch space, and read it back.

    Upstream shuffle files are cleaned up immediately, so only one step's are on disk at a time.
    """
    spark = rows.sparkSession
    path = path or generate_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
