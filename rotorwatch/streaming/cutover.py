"""Start consuming a live topic at its latest offsets, then backfill the earlier messages."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.sources.topics import Start, Topic, is_from, pinned_start
from rotorwatch.streaming.ingest import Ingest
from rotorwatch.streaming.runner import supervise_queries
from rotorwatch.streaming.sinks import Sink


class IngestCutover:
    """Splits a topic between a live and a backfill ingest job that write to the same sinks.

    The cutover offsets are persisted under `base_dir`. Each job has its own checkpoint, so either
    can be stopped and resumed without gaps or duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        base_dir: str,
        sinks: Sequence[Sink],
        thresholds: Limits = FLEET_THRESHOLDS,
    ):
        self.spark = spark
        self.topic = topic
        self.folder = base_dir
        self._live = Ingest(f"{base_dir}/live", sinks, thresholds)
        self._backfill = Ingest(f"{base_dir}/backfill", sinks, thresholds)

    def run_live(self, follow: bool = False) -> str:
        """Ingest from the cutover offsets and return the query id, which prefixes its load names."""
        query = self._live.start(self.topic.stream(self.spark, self._split()), follow)
        supervise_queries([query], follow)
        return query.id

    def backfill(self, max_per_batch: int | None = None) -> None:
        """Ingest the messages before the cutover offsets."""
        messages_df = self.topic.stream(self.spark, "earliest", max_per_batch)
        self._backfill.run(messages_df.filter(~is_from(self._split())))

    def _split(self) -> Start:
        return pinned_start("latest", self.topic.read(self.spark), self.folder)
