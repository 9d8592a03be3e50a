"""Tests for the suffix array and line deduplication against naive reference implementations."""

from os.path import commonprefix
from random import Random

import pytest

from rotorwatch.llm.jobs import repeated_line_runs
from rotorwatch.llm.line_dedup import remove_repeated_lines
from rotorwatch.llm.suffix_array import build_suffix_array
from tests.llm.samples import documents, sort_rows, make_edge_case_rows
from tests.support import table, collect_sorted_tuples


def reference_line_dedup(rows: list[tuple], min_lines: int) -> list[tuple]:
    seen, cleaned = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        lines = (text or "").split("\n")
        non_blank = (
            [n for n, line in enumerate(lines) if line.strip()]
            if doc_id is not None
            else []
        )
        duplicates = set()
        for start in range(len(non_blank) - min_lines + 1):
            run = tuple(lines[n] for n in non_blank[start : start + min_lines])
            if run in seen:
                duplicates.update(range(start, start + min_lines))
            seen.add(run)
        removed = {non_blank[n] for n in duplicates}
        removed.update(
            *(
                range(non_blank[n], non_blank[n + 1])
                for n in duplicates
                if n + 1 in duplicates
            )
        )
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        cleaned[doc_id, text] = (doc_id, cleaned_text, len(lines), len(removed))
    return sort_rows(cleaned[row] for row in rows)


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark):
    rng = Random(1)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 7)) for _ in range(25)]
    sequences += [[1] * 7, [1, 2, 99, 1, 2]]
    rows = [
        (n, *entry)
        for n, symbols in enumerate(sequences)
        for entry in enumerate(symbols)
    ]
    suffix_array = build_suffix_array(
        table(spark, "doc_id LONG, place LONG, symbol LONG", rows), ["symbol"]
    )

    tails = {
        (n, pos): [*sequences[n][pos:], 99] for n, pos, symbol in rows if symbol != 99
    }
    suffixes = {position: tail[: tail.index(99)] for position, tail in tails.items()}
    sorted_suffixes = sorted(suffixes.values())
    assert collect_sorted_tuples(suffix_array.suffixes) == sorted(
        (*pos, sorted_suffixes.index(s)) for pos, s in suffixes.items()
    )
    assert collect_sorted_tuples(suffix_array.entries, "rank", "size", "lcp") == [
        (rank, sorted_suffixes.count(suffix), len(commonprefix([previous, suffix])))
        for rank, (previous, suffix) in enumerate(
            zip([[], *sorted_suffixes], sorted_suffixes)
        )
        if previous != suffix
    ]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_removes_duplicate_line_runs_after_first_occurrence(spark, uncut, min_lines):
    rng = Random(min_lines)
    lines = [*"abcde", "A", "", " ", "é😀"]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 12)))
        for n in range(60)
    ]
    rows = [
        *enumerate([*texts, "x\n" * 7, "p\n\nq\nr\ns", "p\nq\n\nr\nt"], -3),
        *make_edge_case_rows(),
    ]
    rows.append((None, "p\nq\nr"))
    result = remove_repeated_lines(documents(spark, rows), min_lines)
    expected = reference_line_dedup(rows, min_lines)
    assert (
        collect_sorted_tuples(result, "doc_id", "text", "n_lines", "removed_lines")
        == expected
    )
    assert sum(row[3] for row in expected) > 50


def test_job_removes_single_duplicate_lines(spark, tmp_path):
    rows = [(1, "menu\nfirst"), (2, "second\nmenu\nthird"), (3, "own\nother\nown")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_line_runs(spark, str(tmp_path))
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        rows[0],
        (2, "second\nthird"),
        (3, "own\nother"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
