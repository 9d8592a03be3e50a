"""A date-partitioned table that supports small-file compaction while batches are being appended.

A date's batches are rewritten as the load `merged-<generation>`. A single metadata commit then
records the high-water mark (last compacted batch) per date and stream. Readers switch over at that
commit, so an interruption cannot lose or duplicate data. Replays of compacted batches are skipped.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.sources import files
from rotorwatch.sources.frames import create_empty_df, create_small_df
from rotorwatch.sources.stores import AppendTable, Dates, VersionedTable

TARGET_FILE_BYTES = 128 << 20
COMPACTED_LOAD = "merged"

# A load named `<stream>-<number>` is a micro-batch of that stream. Other loads are not compacted.
_BATCH_LOAD_PATTERN = r"^(.+)-(\d{1,18})$"
_FILE_PATH_PATTERN = r"/event_date=([^/]+)/load=([^/]+)/[^/]+$"


class CompactableTable(AppendTable):
    """A date-partitioned `AppendTable` that supports compaction.

    Once compacted, the table must be read through this class. `condense` can aggregate rows
    during compaction, for example by combining partial sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema, dated_by)
        self.condense = condense
        self.file_order = [dated_by]
        self._marks = VersionedTable(
            spark, f"{path}/_merged", "stream_on_date STRING, last BIGINT"
        )
        self._newest_marks: tuple[int, dict[str, int]] = (0, {})
        self._written_here: set[str] = set()

    def write(self, df: DataFrame, load: str) -> None:
        """Write a load, skipping date partitions where it has already been compacted."""
        super().write(
            df.filter(self._is_current(event_date(self.dated_by), F.lit(load))), load
        )
        self._written_here.add(load)

    def scan(self, dates: Dates | None = None) -> DataFrame:
        return (
            super()
            .scan(dates)
            .filter(self._is_current(F.col("event_date"), F.col("load")))
        )

    def data_files(self) -> DataFrame:
        """Return the `event_date`, `load`, `file_path` and `file_size` of each active data file."""
        return self._all_files().filter(
            self._is_current(F.col("event_date"), F.col("load"))
        )

    def superseded_files(self) -> DataFrame:
        """List files replaced by compaction and awaiting expiry, in the `data_files` schema."""
        return self._all_files().filter(
            ~self._is_current(F.col("event_date"), F.col("load"))
        )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, min_growth: float = 0
    ) -> list[str]:
        """Compact partitions that have more files than their size requires, and return their dates.

        A partition is recompacted only when its new batches exceed `min_growth` times its
        compacted size. Superseded directories are deleted only if this instance wrote them.
        """
        loads_by_date = defaultdict(list)
        files_by_load = self.data_files().groupBy(
            F.col("event_date").cast("string"), "load"
        )
        load_stats = files_by_load.agg(
            F.count("*").alias("files"), F.sum("file_size").alias("size")
        )
        for load in (
            load_stats.select("*", *_parse_load_name(F.col("load"))).dropna().collect()
        ):
            loads_by_date[load.event_date].append(load)

        target_file_counts = {}
        for date, loads in loads_by_date.items():
            total_bytes = sum(load.size for load in loads)
            new_bytes = sum(
                load.size for load in loads if load.stream != COMPACTED_LOAD
            )
            target_count = math.ceil(total_bytes / target_bytes)
            if (
                new_bytes > min_growth * (total_bytes - new_bytes)
                and sum(load.files for load in loads) > target_count
            ):
                target_file_counts[date] = target_count
        if target_file_counts:
            self._merge(
                [load for date in target_file_counts for load in loads_by_date[date]],
                target_file_counts,
            )
        return sorted(target_file_counts)

    def _merge(self, loads: list, target_file_counts: dict[str, int]) -> None:
        generation, high_water_marks = self._current_marks()
        load_paths = [
            f"{self.path}/event_date={load.event_date}/load={load.load}"
            for load in loads
        ]
        df = self.condense(self.spark.read.schema(self.schema).parquet(*load_paths))
        date = event_date(self.dated_by)
        bucket = F.pmod(
            F.hash(*self.columns),
            _to_map_literal(target_file_counts)[date.cast("string")],
        )
        sorted_df = df.repartition(date, bucket).sortWithinPartitions(
            date, *self.file_order
        )
        super().write(sorted_df, f"{COMPACTED_LOAD}-{generation}")
        self._written_here.add(f"{COMPACTED_LOAD}-{generation}")

        sorted_loads = sorted(loads, key=lambda load: load.number)
        high_water_marks = high_water_marks | {
            f"{load.stream}@{load.event_date}": load.number for load in sorted_loads
        }
        high_water_marks |= {
            f"{COMPACTED_LOAD}@{date}": generation for date in target_file_counts
        }
        entries = [
            {"stream_on_date": key, "last": last_batch_id}
            for key, last_batch_id in high_water_marks.items()
        ]
        self._marks.write(
            create_small_df(self.spark, entries, self._marks.schema).coalesce(1),
            generation,
        )
        for load, load_path in zip(loads, load_paths):
            if load.load in self._written_here:
                files.delete_owned_dir(self.spark, load_path)

    def _is_current(self, date: Column, load: Column) -> Column:
        """Return whether a load is the date's latest committed compaction or is uncompacted."""
        _, high_water_marks = self._current_marks()
        if not high_water_marks:
            return ~load.startswith(f"{COMPACTED_LOAD}-")
        stream, batch_id = _parse_load_name(load)
        last_batch_id = _to_map_literal(high_water_marks)[
            F.concat_ws("@", stream, date.cast("string"))
        ]
        return F.when(
            stream == COMPACTED_LOAD, batch_id.eqNullSafe(last_batch_id)
        ).otherwise(last_batch_id.isNull() | (batch_id > last_batch_id))

    def _current_marks(self) -> tuple[int, dict[str, int]]:
        generation = self._marks.next_version()
        if generation != self._newest_marks[0]:
            self._newest_marks = generation, dict(
                self._marks.read(before=generation).collect()
            )
        return self._newest_marks

    def _all_files(self) -> DataFrame:
        """List all of the table's data files without opening them."""
        files_df = create_empty_df(self.spark, "path STRING, length LONG")
        if self.dates():
            files_df = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        return files_df.select(
            F.regexp_extract("path", _FILE_PATH_PATTERN, 1)
            .cast("date")
            .alias("event_date"),
            F.regexp_extract("path", _FILE_PATH_PATTERN, 2).alias("load"),
            F.col("path").alias("file_path"),
            F.col("length").alias("file_size"),
        )


def _parse_load_name(load: Column) -> tuple[Column, Column]:
    batch_id = F.regexp_extract(load, _BATCH_LOAD_PATTERN, 2).try_cast("long")
    return F.regexp_extract(load, _BATCH_LOAD_PATTERN, 1).alias(
        "stream"
    ), batch_id.alias("number")


def _to_map_literal(mapping: dict[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(mapping)), "MAP<STRING, BIGINT>")
