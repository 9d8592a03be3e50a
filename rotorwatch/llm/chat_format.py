"""Render conversations as training text, with round-trip validation of every turn.

    chat := BEGIN turn*
    turn := OPEN(role) content CLOSE(role) | OTHER_ROLE content OTHER_TEXT content OTHER_END

Each turn is rendered, parsed and compared with its input. On a mismatch it is retried at a stricter
escape level, so text that needs no escaping is left unchanged. Escaping inserts a backslash after
the first character of a control string, so a tokenizer cannot match any control string inside the
content.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, permutations
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.llm.arrays import BLOCK_BYTES, blocks
from rotorwatch.llm.corpus import sanitise_text

ESCAPE = "\\"

# Opening and closing control strings for each standard role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escaped_turns": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "escaped_turns": pa.int64(),
    }
)


class GrammarError(ValueError):
    """Raised when text does not match the template grammar."""


class ParsedTurn(NamedTuple):
    """A parsed turn. `start` and `end` locate its escaped content in the rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renderer and deterministic parser for a chat format defined by its control strings.

    A role with no markers of its own is written by name between the first two `fallback_markers`.
    """

    def __init__(
        self,
        begin: str = "<s>",
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        fallback_markers: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]"),
    ):
        self.begin = begin
        self.role_marks = dict(role_markers)
        self.other_marks = fallback_markers
        self.controls = {
            begin,
            *fallback_markers,
            *(m for pair in role_markers.values() for m in pair),
        }
        self._role_of = {markers[0]: role for role, markers in role_markers.items()}
        if (
            len({*self._role_of, fallback_markers[0]}) <= len(role_markers)
            or any(len(control) < 2 or ESCAPE in control for control in self.controls)
            or any(a.startswith(b) for a, b in permutations(self.controls, 2))
        ):
            raise ValueError(
                "these control strings cannot be told apart or cannot be escaped"
            )
        any_control = "|".join(map(re.escape, sorted(self.controls)))
        first_char = (
            "["
            + re.escape("".join(sorted({marker[0] for marker in self.controls})))
            + "]"
        )
        self._control = re.compile(any_control)
        self._escape = re.compile(f"(?<={first_char}){re.escape(ESCAPE)}")
        # Escape levels: none, complete control strings, then any character that could start one.
        self._strengths = [
            re.compile(pattern)
            for pattern in ("(?!)", f"(?={any_control}){first_char}", first_char)
        ]

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse rendered text into turns, left to right and without backtracking."""
        if not rendered.startswith(self.begin):
            raise GrammarError(f"expected {self.begin} at 0")
        turns, pos = [], len(self.begin)
        while pos < len(rendered):
            opening = self._control.match(rendered, pos)
            if opening and opening[0] in self._role_of:
                role = self._role_of[opening[0]]
                start = opening.end()
                close_marker = self.role_marks[role][1]
            elif opening and opening[0] == self.other_marks[0]:
                role, separator = self._content(
                    rendered, opening.end(), self.other_marks[1]
                )
                start = separator.end()
                close_marker = self.other_marks[2]
            else:
                raise GrammarError(f"expected the start of a turn at {pos}")
            text, closing = self._content(rendered, start, close_marker)
            turns.append(ParsedTurn(role, text, start, closing.start()))
            pos = closing.end()
        return turns

    def unescape(self, content: str) -> str:
        """Recover the original text from a turn's escaped content."""
        return self._escape.sub("", content) if ESCAPE in content else content

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[ParsedTurn]]:
        """Render `(role, text)` turns, verify the round trip, and return the text and its parse."""
        rendered = self.begin + "".join(self._render_turn(*turn) for turn in turns)
        parsed = self.parse(rendered)
        if [turn[:2] for turn in parsed] != list(turns):
            raise GrammarError("the turns read back one by one, but not together")
        return rendered, parsed

    def _render_turn(self, role: str, text: str) -> str:
        for pattern in self._strengths:
            escape = partial(pattern.sub, lambda match: match[0] + ESCAPE)
            if role in self.role_marks:
                rendered = escape(text).join(self.role_marks[role])
            else:
                open_marker, separator, close_marker = self.other_marks
                rendered = (
                    open_marker + escape(role) + separator + escape(text) + close_marker
                )
            try:
                if [turn[:2] for turn in self.parse(self.begin + rendered)] == [
                    (role, text)
                ]:
                    return rendered
            except GrammarError:
                continue
        raise GrammarError("a fully escaped turn does not read back")

    def _content(
        self, rendered: str, start: int, close_marker: str
    ) -> tuple[str, re.Match]:
        closing = self._control.search(rendered, start)
        if closing is None or closing[0] != close_marker:
            raise GrammarError(
                f"expected {close_marker} as the first control string after {start}"
            )
        return self.unescape(rendered[start : closing.start()]), closing


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Render rows of `(conv_id, turn, role, text)` as `text`, with the `loss_spans` to train on.

    A conversation normally produces one row. To avoid fitting a long one into a single task, each
    `section` of `section_turns` turn numbers is rendered separately, and a new `part` starts once
    `part_chars` is reached. Every row is a complete chat. Spans are end-exclusive, in code points.

    Turns are ordered by number (nulls last), then role and text. Duplicate rows are preserved. A
    null role or text is treated as empty; rows with a null `conv_id` form one conversation.
    """
    turn = F.col("turn").cast("long")
    normalised_df = turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        turn.alias("turn"),
        sanitise_text("role"),
        sanitise_text(),
        F.call_function("div", F.greatest(turn, F.lit(0)), F.lit(section_turns)).alias(
            "section"
        ),
    )
    last_sections_df = (
        normalised_df.where("section > 0")
        .groupBy("conv_id")
        .agg(F.max("section").alias("last"))
    )
    unnumbered_df = (
        normalised_df.where("turn IS NULL")
        .join(
            last_sections_df.toDF("of", "last"),
            F.col("conv_id").eqNullSafe(F.col("of")),
            "left",
        )
        .withColumn("section", F.coalesce("last", "section"))
        .drop("of", "last")
    )
    render = partial(
        _render_sections, template or ChatTemplate(), set(loss_roles), part_chars
    )
    return (
        normalised_df.where("turn IS NOT NULL")
        .unionByName(unnumbered_df)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(
            lambda batches: _to_record_batches(
                render(_iter_records(batches)), _FORMATTED_SCHEMA
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def summarise_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums per conversation.

    `turns_sha256` covers each turn's role and text, both newline-terminated. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Parts are hashed incrementally.
    """
    summarise = partial(_summarise_conversations, template or ChatTemplate())
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(
            lambda batches: _to_record_batches(
                summarise(_iter_records(batches)), _SUMMARY_SCHEMA
            ),
            from_arrow_schema(_SUMMARY_SCHEMA),
        )
    )


def _render_sections(
    template: ChatTemplate, loss_roles: set[str], part_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, section), section_rows in groupby(
        rows, itemgetter("conv_id", "section")
    ):
        for part, part_rows in enumerate(_chunk_by_chars(section_rows, part_chars)):
            text, turns = template.render(
                [(row["role"], row["text"]) for row in part_rows]
            )
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "text": text,
                "loss_spans": [
                    (turn.start, turn.end) for turn in turns if turn.role in loss_roles
                ],
                "escaped_turns": sum(
                    turn.end - turn.start > len(turn.text) for turn in turns
                ),
            }


def _summarise_conversations(
    template: ChatTemplate, rows: Iterator[dict]
) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "escaped_turns"], 0
        )
        for part in parts:
            for turn in template.parse(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                totals["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(part["text"])
            totals["escaped_turns"] += part["escaped_turns"]
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id} | totals | digests


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for block in blocks(batches) for row in block.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_by_chars(rows, BLOCK_BYTES)
    )


def _chunk_by_chars(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Yield a chunk whenever its text length plus a fixed row overhead reaches `target_chars`."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("text", "")) + 64
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
