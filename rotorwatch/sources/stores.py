"""Parquet tables with idempotent writes.

Spark replays uncommitted micro-batches, and users rerun batch jobs. Both table types give each
write its own directory, so repeating a write does not create duplicates.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwatch.functions.clock import event_date
from rotorwatch.sources import files
from rotorwatch.sources.frames import create_empty_df

# Dates read from data are passed as strings: a faulty clock can exceed Python's year range.
Dates = Collection[date | str]


def get_distinct_dates(df: DataFrame, time_col: str = "event_time") -> list[str]:
    """Collect the distinct dates in `time_col`.

    The result size is bounded by the time span, not the row count.
    """
    return _collect_partition_values(df, event_date(time_col))


def generate_load_name(prefix: str) -> str:
    """Generate a unique load name, so that no earlier load is overwritten."""
    return f"{prefix}-{uuid.uuid4().hex}"


class AppendTable:
    """A table appended to in named loads: `<path>/[event_date=<date>/]load=<name>/`.

    Rewriting a load overwrites only that load's partitions for the dates written. If `dated_by`
    is set, the table is also partitioned by the date of that timestamp column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names

    def write(self, df: DataFrame, load: str) -> None:
        """Write the table's columns from `df` under the load name `load`."""
        partition_cols = {"load": F.lit(load)}
        if self.dated_by:
            partition_cols = {"event_date": event_date(self.dated_by), **partition_cols}
        writer = (
            df.select(*self.columns)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def scan(self, dates: Dates | None = None) -> DataFrame:
        """Read rows with their partition columns (`load`, `event_date`), optionally for `dates`."""
        schema = (
            f"{self.schema}, {'event_date DATE, ' if self.dated_by else ''}load STRING"
        )
        if dates is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            existing_dates = sorted(set(map(str, dates)).intersection(self.dates()))
            paths = [f"{self.path}/event_date={day}" for day in existing_dates]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def read(self) -> DataFrame:
        """Read all rows, without the partition columns."""
        return self.scan().select(*self.columns)

    def dates(self) -> list[str]:
        """List the date partitions, oldest first."""
        return _list_partition_values(self.spark, self.path, "event_date")


class VersionedTable:
    """A table updated in numbered versions: `<path>/version=<n>-<attempt>/[part=<value>/]`.

    A version is a full snapshot or, if the table is partitioned by `part` (e.g. a date), only the
    partitions that changed. It is committed once Spark writes its `_SUCCESS` marker, so readers
    never see a partial write. A committed version is never rewritten.
    """

    VERSIONS_KEPT = 5

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self.columns = StructType.fromDDL(schema).names
        self._written_here: dict[int, str] = {}
        self._known_complete: set[str] = set()

    def versions(self) -> dict[int, str]:
        """Map each committed version to its path, oldest first."""
        committed = {}
        for attempt in _list_partition_values(self.spark, self.path, "version"):
            path = f"{self.path}/version={attempt}"
            if path in self._known_complete or files.exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                committed[int(attempt.partition("-")[0])] = path
        self._known_complete = set(committed.values())
        return dict(sorted(committed.items()))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def parts(self, before: int | None = None) -> dict[str | None, str]:
        """Map each partition to its latest version path. Unpartitioned tables use the key None."""
        latest_paths = {}
        for version, path in self.versions().items():
            if before is None or version < before:
                partitions = (
                    [None]
                    if self.part is None
                    else _list_partition_values(self.spark, path, "part")
                )
                latest_paths.update(dict.fromkeys(partitions, path))
        return latest_paths

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one `before` a version, optionally for `partitions`."""
        paths = [
            path if part is None else f"{path}/part={part}"
            for part, path in self.parts(before).items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version that replaces the whole table, or only the partitions present in `df`."""
        latest = self.next_version() - 1
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot go back to {version}"
            )
        if version == latest:
            return
        path = f"{self.path}/version={generate_load_name(str(version))}"
        partition_cols = {} if self.part is None else {"part": self.part}
        writer = (
            df.select(*self.columns)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._written_here[version] = path
        self._drop_superseded()

    def merge(
        self,
        updates_df: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write `merge_fn(target_df, updates_df)`, reading and replacing only affected partitions."""
        partitions = (
            None
            if self.part is None or version == 0
            else _collect_partition_values(updates_df, self.part)
        )
        self.write(merge_fn(self.read(version, partitions), updates_df), version)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], version: int) -> None:
        """Insert `updates_df`, replacing existing rows that match on `keys`."""

        def replace_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            unchanged_df = target_df.join(
                source_df.select(*keys), list(keys), "left_anti"
            )
            return unchanged_df.unionByName(source_df).hint("rebalance")

        self.merge(updates_df.select(*self.columns), version, replace_by_key)

    def _drop_superseded(self) -> None:
        """Delete old versions written by this instance that no retained snapshot references."""
        owned_versions = list(self._written_here)
        if len(owned_versions) > self.VERSIONS_KEPT:
            referenced_paths = self.parts(
                before=owned_versions[-self.VERSIONS_KEPT] + 1
            ).values()
            for version in owned_versions[: -self.VERSIONS_KEPT]:
                if self._written_here[version] not in referenced_paths:
                    files.delete_owned_dir(self.spark, self._written_here.pop(version))


def write_version(df: DataFrame, path: str, part: Column | None = None) -> DataFrame:
    """Write `df` as the next version of the table at `path` and return the updated table."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    table = VersionedTable(df.sparkSession, path, schema, part)
    table.write(df, table.next_version())
    return table.read()


def _collect_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    return [
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    ]


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    prefix = f"{column}="
    names = files.children(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
