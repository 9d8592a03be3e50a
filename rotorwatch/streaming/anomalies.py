"""Score the live stream with the recurrent sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models.sequences import (
    SEGMENT_LENGTH,
    SequenceModel,
    aggregate_segments,
    assign_segments,
)
from rotorwatch.schemas import MIN_SEQ, READING_SCHEMA
from rotorwatch.sources.stores import AppendTable, VersionedTable
from rotorwatch.streaming.runner import Batch, StreamJob

SCORED_SEGMENT_SCHEMA = (
    "machine_id STRING, first_seq BIGINT, last_seq BIGINT, started_at TIMESTAMP_NTZ, "
    "ended_at TIMESTAMP_NTZ, readings INT, score DOUBLE, verdict STRING, is_unusual BOOLEAN"
)


class SegmentAnomalyMonitor(StreamJob):
    """Scores each closed segment of a machine's non-null readings and appends it to `rated`.

    Readings in open segments are buffered in `waiting`. Each machine's last scored reading is also
    stored there, with `seq` set to `MIN_SEQ`, as context for the next segment.
    """

    name = "stretch_watch"

    def __init__(self, spark: SparkSession, base_dir: str, model: SequenceModel):
        super().__init__(base_dir)
        self.model = model
        self.waiting = VersionedTable(
            spark, f"{base_dir}/waiting", f"seq BIGINT, {READING_SCHEMA}"
        )
        self.rated = AppendTable(spark, f"{base_dir}/rated", SCORED_SEGMENT_SCHEMA)

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.select(*self.waiting.columns).dropna()

    def handle(self, df: DataFrame, batch: Batch) -> None:
        state_df = self.waiting.read(before=batch.number)
        segments_df = batch.hold(_build_segments(df.union(state_df)))
        latest_df = segments_df.groupBy("machine_id").agg(
            F.max("stretch").alias("stretch")
        )
        partial_df = segments_df.filter(F.size("readings") < SEGMENT_LENGTH)
        open_df = batch.hold(partial_df.join(latest_df, latest_df.columns, "left_semi"))
        closed_df = segments_df.join(
            open_df.select(latest_df.columns), latest_df.columns, "left_anti"
        )
        self.rated.write(self._rate(closed_df), batch.load)

        last_readings_df = closed_df.select(
            "machine_id", F.inline(F.slice("readings", -1, 1))
        )
        context_df = (
            last_readings_df.drop("place")
            .unionByName(state_df.filter(F.col("seq") == MIN_SEQ))
            .groupBy("machine_id")
            .agg(
                F.max_by(
                    F.struct("event_time", "rpm", "bearing_temperature"), "seq"
                ).alias("last")
            )
            .select("machine_id", "last.*", F.lit(MIN_SEQ).alias("seq"))
        )
        pending_df = open_df.select("machine_id", F.inline("readings")).drop("place")
        self.waiting.write(pending_df.unionByName(context_df), batch.number)

    def verdicts(self) -> DataFrame:
        """Return all scored segments, plus a provisional score for each machine's open segment."""
        return self.rated.read().unionByName(
            self._rate(_build_segments(self.waiting.read()))
        )

    def _rate(self, segments_df: DataFrame) -> DataFrame:
        return self.model.rate(segments_df).select(
            "machine_id",
            F.array_min("readings.seq").alias("first_seq"),
            F.array_max("readings.seq").alias("last_seq"),
            F.array_min("readings.event_time").alias("started_at"),
            F.array_max("readings.event_time").alias("ended_at"),
            F.size("readings").alias("readings"),
            "score",
            "verdict",
            F.col("verdict").isin("erratic", "frozen").alias("is_unusual"),
        )


def _build_segments(readings_df: DataFrame) -> DataFrame:
    return aggregate_segments(
        assign_segments(readings_df, ["seq"], F.col("seq") > MIN_SEQ), "seq"
    )
