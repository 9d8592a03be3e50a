"""Ordered work per key that stays parallel when one key holds a large share of the rows.

A window partitioned by machine sends the busiest machine to a single task. A `Series` cuts such
keys into consecutive chunks and runs the window per chunk. What a row needs from other chunks
comes from a table with one summary row per chunk, so results are exact wherever the cuts fall.

    Series.of(log, ["machine_id"], ["event_time", "id"]).before(
        position=total(F.lit(1)), previous_rpm=nearest(F.col("rpm"))
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import starmap
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rotorwatch.operators.skew import (
    SPLIT_POINT_JSON_OPTIONS,
    SplitPoint,
    find_split_points,
    is_hot_key,
    key_hash,
)

CHUNK = "_chunk"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed in parts; `combine` takes the nearer part first."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column) -> RunningAggregate:
    """The sum, 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda near, far: _coalesce_zero(near) + _coalesce_zero(far)
    )


def count(condition: Column | None = None) -> RunningAggregate:
    """The number of rows, or of those that meet `condition`."""
    return total(F.lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> RunningAggregate:
    """The maximum, null if there are no values."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """The minimum, null if there are no values."""
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """The closest non-null value: a lag when looking before, a lead when looking after."""
    return RunningAggregate(
        value, lambda column: F.last(column, ignorenulls=True), F.coalesce, True
    )


@dataclass(frozen=True)
class ChunkedSeries:
    """Rows grouped by `keys`, ordered by `order` and cut into chunks.

    The order columns must be non-null and unique within a key. Null keys form a group like any
    other. `hot` tells the rows of keys that were cut, and is None if no key was.
    """

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: Column | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Sample `rows`, or a cheaper table `like` it, and cut the keys that are too large."""
        cuts = find_split_points(rows if like is None else like, keys, order)
        # Counting chunks up from the key's hash lets the sort tell keys apart by one number.
        first_chunk = F.shiftright(key_hash(keys), 34).cast("int")
        if not cuts:
            return cls(rows.withColumn(CHUNK, first_chunk), keys, order, None)
        hot = is_hot_key(keys, cuts)
        placed = _assign_chunks(
            rows, F.when(hot, F.struct(key_hash(keys), *order)), cuts
        )
        return cls(
            placed.withColumn(CHUNK, first_chunk + F.col(CHUNK)), keys, order, hot
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.chunked.drop(CHUNK)

    @property
    def hot_rows(self) -> DataFrame:
        """The chunked rows of the keys that were cut."""
        return self.chunked.filter(F.lit(False) if self.hot is None else self.hot)

    @property
    def within_chunk(self) -> WindowSpec:
        """The window over one chunk, in order."""
        return Window.partitionBy(CHUNK, *self.keys).orderBy(*self.order)

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter rows or add columns between two passes; the passes share one shuffle."""
        return replace(self, chunked=step(self.chunked))

    def before(self, **columns: RunningAggregate) -> Self:
        """Add aggregates over all earlier rows of the key, the row itself excluded."""
        return self.around(before=columns, after={})

    def after(self, **columns: RunningAggregate) -> Self:
        """Add aggregates over all later rows of the key, the row itself excluded."""
        return self.around(before={}, after=columns)

    def around(
        self, before: dict[str, RunningAggregate], after: dict[str, RunningAggregate]
    ) -> Self:
        """Add aggregates over earlier and over later rows, with one summary table for both."""
        columns = before | after

        def over_passed(
            name: str, value: Column, groups: Sequence[str], order: Sequence[str]
        ):
            direction = F.asc if name in before else F.desc
            ordered = Window.partitionBy(*groups).orderBy(*map(direction, order))
            frame = ordered.rowsBetween(Window.unboundedPreceding, -1)
            return columns[name].aggregate(value).over(frame).alias(name)

        def of_chunk(name: str, run: RunningAggregate) -> Column:
            if not run.needs_order:
                return run.aggregate(run.value).alias(name)
            place = F.when(run.value.isNotNull(), F.struct(*self.order))
            return (F.max_by if name in before else F.min_by)(run.value, place).alias(
                name
            )

        chunk = [CHUNK, *self.keys]
        near = [
            over_passed(name, run.value, chunk, self.order)
            for name, run in columns.items()
        ]
        scanned = self.transform(lambda rows: rows.select("*", *near))
        far = dict.fromkeys(columns, F.lit(None))
        if self.hot is not None:
            summaries = self.hot_rows.groupBy(*chunk).agg(
                *starmap(of_chunk, columns.items())
            )
            carried = (
                over_passed(name, F.col(name), self.keys, [CHUNK]) for name in columns
            )
            scanned = scanned.attach(
                summaries.select(*chunk, F.struct(*carried).alias("_far"))
            )
            far = {name: F.col("_far")[name] for name in columns}
        whole = {
            name: run.combine(F.col(name), far[name]) for name, run in columns.items()
        }
        return scanned.transform(lambda rows: rows.withColumns(whole).drop("_far"))

    def over_previous(self, length: int, **aggregates: Column) -> Self:
        """Add any aggregates over the `length` rows just before each row."""
        frame = self.within_chunk.rowsBetween(-length, -1)
        rows = self.chunked.withColumn("_own", F.lit(True))
        if self.hot is not None:
            rows = rows.unionByName(
                self._lead_in(length).withColumn("_own", F.lit(False))
            )
        framed = rows.withColumns(
            {name: value.over(frame) for name, value in aggregates.items()}
        )
        return replace(self, chunked=framed.filter("_own").drop("_own"))

    def attach(self, per_chunk: DataFrame) -> Self:
        """Add the columns of a table with one row per chunk of `hot_rows`; null for other rows.

        The table is broadcast: the number of cuts bounds its size, whatever the size of the data.
        """
        renamed = {name: f"_of_{name}" for name in (*self.keys, CHUNK)}
        same_chunk = [
            F.col(name).eqNullSafe(F.col(other)) for name, other in renamed.items()
        ]
        summaries = F.broadcast(per_chunk.withColumnsRenamed(renamed))
        joined = self.chunked.join(summaries, same_chunk, "left")
        return replace(self, chunked=joined.drop(*renamed.values()))

    def _lead_in(self, length: int) -> DataFrame:
        """For each chunk, copies of at least the `length` rows that precede it."""
        backwards = Window.partitionBy(CHUNK, *self.keys).orderBy(
            *map(F.desc, self.order)
        )
        tails = (
            self.hot_rows.withColumn("_from_end", F.row_number().over(backwards))
            .filter(F.col("_from_end") <= length)
            .groupBy(CHUNK, *self.keys)
            .agg(F.collect_list(F.struct(*self.rows.columns)).alias("_tail"))
        )
        earlier = Window.partitionBy(*self.keys).orderBy(CHUNK).rowsBetween(-length, -1)
        copies = tails.withColumn(
            "_rows", F.flatten(F.collect_list("_tail").over(earlier))
        )
        return copies.select(CHUNK, F.inline("_rows"))


def machine_series(log: DataFrame) -> ChunkedSeries:
    """The log rows of each machine by time, ties in insert order."""
    return ChunkedSeries.of(log, ["machine_id"], ["event_time", "id"])


def with_row_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's position in the whole table, from 0."""
    return ChunkedSeries.of(rows, [], order).before(**{name: count()}).rows


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _assign_chunks(
    rows: DataFrame, place: Column, cuts: Sequence[SplitPoint]
) -> DataFrame:
    """Set `CHUNK` to the number of cuts at or before `place`; 0 where that is null.

    This is a binary search with one projection per bit of the answer, which keeps it inside
    generated code. Each projection holds the cuts of its level of the search tree as a constant.
    """
    ((_, place_type),) = rows.select(place).dtypes
    rows = rows.withColumns({"_place": place.cast(place_type), CHUNK: F.lit(0)})
    next_bit = F.expr(f"2 * {CHUNK} + if(get(_level, {CHUNK}) <= _place, 1, 0)")
    for bit in reversed(range(len(cuts).bit_length())):
        level = ",".join(cut.place for cut in cuts[2**bit - 1 :: 2 ** (bit + 1)])
        constant = F.from_json(
            F.lit(f"[{level}]"), f"array<{place_type}>", SPLIT_POINT_JSON_OPTIONS
        )
        rows = rows.withColumn("_level", constant).withColumn(CHUNK, next_bit)
    return rows.drop("_place", "_level")
