"""Deduplicate repeated runs of lines, such as menus, footers and licence blocks.

Each line is hashed to a 128-bit id, turning each document into a sequence of ids. In their suffix
array, an interval of adjacent suffixes with long common prefixes (an LCP interval) lists all
occurrences of one run, whose length is the interval's minimum LCP. The first occurrence is kept.
No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.llm.corpus import stored, select_texts
from rotorwatch.llm.suffix_array import (
    POSITION_COLUMNS,
    with_preceding_aggregate,
    build_suffix_array,
)
from rotorwatch.operators.series import running_max

MIN_LINES = 1


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove every run of `min_lines` or more lines that also starts at an earlier position.

    Positions are ordered by `doc_id` and then by line, so duplicates within a document count, and a
    periodic range collapses to one period. Lines are split on line feeds and must match exactly.
    Blank lines are ignored when matching and are only dropped inside a removed range.

    Returns one row per input row with `doc_id`, the cleaned `text` (empty for null), `n_lines`,
    `removed_lines` and `removed`, the deleted line ranges as zero-based [`start`, `end`).
    Rows with the same id and text are treated as one document and get the same result. Other rows
    that share an id are ordered by text hash. Rows with a null id are excluded from matching and
    pass through unchanged.
    """
    texts = _with_start_position(docs)
    # The ranges grow with the corpus, so force a sort-merge join to prevent a broadcast.
    ranges = stored(_merge_duplicate_ranges(find_repeated_runs(docs, min_lines))).hint(
        "merge"
    )
    lines = F.col("lines")
    indices = F.col("numbers")
    removed = F.col("removed")
    # Use a generator so the line numbers are evaluated once per text rather than once per range.
    non_blank = F.explode(
        F.array(F.when(F.isnotnull("cuts"), _non_blank_line_numbers(lines)))
    )

    def to_line_range(span: Column) -> Column:
        return F.struct(
            indices[span.start].alias("start"), (indices[span.end - 1] + 1).alias("end")
        )

    retained_slices = F.zip_with(
        F.array_prepend(removed.end, 0),
        F.array_append(removed.start, F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return (
        texts.join(ranges, ["doc_id", "origin"], "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("numbers", non_blank)
        .withColumn(
            "removed", F.transform(F.coalesce("cuts", F.array()), to_line_range)
        )
        .select(
            "doc_id",
            F.when(F.isnull("cuts"), F.col("text"))
            .otherwise(F.array_join(F.flatten(retained_slices), "\n"))
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.aggregate(
                removed, F.lit(0), lambda acc, span: acc + span.end - span.start
            )
            .cast("long")
            .alias("removed_lines"),
            "removed",
        )
    )


def find_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return each duplicate run's `doc_id`, `place`, `length` and first occurrence (`source`).

    The low 32 bits of `place` index the non-blank lines of a text.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    suffix_array = build_suffix_array(
        stored(_line_ids(_with_start_position(docs))), ["line", "check"]
    )
    entries = stored(suffix_array.entries)

    extends_interval = F.col("lcp") >= min_lines
    start_rank = F.when(~extends_interval, F.col("rank"))
    bucket = F.floor(F.col("rank") / suffix_array.bucket_width)
    scanned = with_preceding_aggregate(
        entries, ["head"], bucket, ["rank"], "opened", running_max(start_rank)
    )
    members = stored(scanned.withColumn("interval", F.coalesce(start_rank, "opened")))
    intervals = (
        members.groupBy("interval")
        .agg(
            F.sum("size").alias("copies"),
            F.min("first").alias("source"),
            F.coalesce(
                F.min(F.when(extends_interval, F.col("lcp"))), F.min("length")
            ).alias("length"),
        )
        .filter((F.col("copies") > 1) & (F.col("length") >= min_lines))
    )
    runs = members.select("rank", "interval").join(stored(intervals), "interval")
    duplicates = suffix_array.suffixes.join(runs, "rank").filter(
        F.struct(*POSITION_COLUMNS) != F.col("source")
    )
    return duplicates.select(*POSITION_COLUMNS, "length", "source")


def _with_start_position(docs: DataFrame) -> DataFrame:
    """Add `origin`, a hash-based start position that distinguishes texts sharing a `doc_id`."""
    return select_texts(docs).withColumn("origin", F.shiftleft(F.xxhash64("text"), 32))


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v")) != ""


def _non_blank_line_numbers(lines: Column) -> Column:
    return F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_non_blank(line), index))
    )


def _line_ids(texts: DataFrame) -> DataFrame:
    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("line"), F.xxhash64(F.lit(1), line).alias("check")
        )

    ids = F.transform(F.filter(F.split("text", "\n"), _is_non_blank), hash_line)
    sequences = texts.filter("doc_id IS NOT NULL").select(
        "doc_id", "origin", ids.alias("ids")
    )
    return (
        sequences.distinct()
        .select("doc_id", "origin", F.posexplode("ids"))
        .select("doc_id", (F.col("origin") + F.col("pos")).alias("place"), "col.*")
    )


def _merge_duplicate_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent duplicate ranges into a sorted `cuts` array per text."""
    origin = F.shiftleft(F.shiftright("place", 32), 32)
    start = F.col("start")
    end = F.col("start") + F.col("length")
    window = Window.partitionBy("doc_id", "origin").orderBy("start")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        duplicates.withColumns(
            {"origin": origin, "start": (F.col("place") - origin).cast("int")}
        )
        .withColumn("after_gap", start > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "origin", "stretch")
        .agg(
            F.struct(F.min(start).alias("start"), F.max(end).alias("end")).alias("cut")
        )
        .groupBy("doc_id", "origin")
        .agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    )
