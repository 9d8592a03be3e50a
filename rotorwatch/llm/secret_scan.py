"""Detect credentials using fixed regex patterns and token formats learned from examples.

A probabilistic automaton over character classes is fitted for each credential label and for
ordinary tokens. Every candidate token is scored under all automata and flagged as a secret if it is
far more likely under a credential format than as ordinary text. This detects keys even when they
are not preceded by a keyword such as "password".
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.llm.arrays import Words, blocks
from rotorwatch.llm.automata import Automaton, infer_automaton
from rotorwatch.llm.corpus import bounded_sample, stored, select_texts
from rotorwatch.sources.workspace import scratch_folder

# Maps each kind of secret to its regex and the minimum length of the value (the last group).
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Character classes used to describe token formats. A candidate token is a run of these characters.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "+/",
    "-",
    "_",
)
MIN_CANDIDATE_CHARS = 8
ORDINARY_LABEL = "ordinary"

_ALPHABET = "".join(CHAR_CLASSES).encode()
_CHAR_TO_CLASS = bytes.maketrans(
    _ALPHABET, bytes(n for n, chars in enumerate(CHAR_CLASSES) for _ in chars)
)
_TO_UPPERCASE_CLASS = bytes.maketrans(
    b"az".translate(_CHAR_TO_CLASS), b"AZ".translate(_CHAR_TO_CLASS)
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "log_odds": pa.float64(),
}
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "secrets": pa.list_(pa.struct(_SPAN_FIELDS))}
)


@dataclass(frozen=True)
class TokenFormats:
    """Automata for ordinary tokens (original and uppercased) and for each credential label."""

    ordinary: list[Automaton]
    credentials: dict[str, Automaton]


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 20_000,
    max_example_chars: int = 128,
    significance: float = 0.05,
) -> TokenFormats:
    """Learn token formats from the corpus and optional `(label, text)` rows in `credentials`.

    In the corpus, values matched by a base pattern are labelled with its kind and all other
    candidates as ordinary. Each of the few labels is fitted on a uniform sample of at most
    `max_examples` distinct tokens of up to `max_example_chars` characters. Tasks emit only token
    shapes (character class sequences) and hashes, never the raw tokens.
    """
    sample_partition = partial(_sample_shapes, max_examples, max_example_chars)
    texts = select_texts(docs).select(F.lit(None).cast("string").alias("label"), "text")
    if credentials is not None:
        texts = texts.union(credentials.select("label", "text").dropna())
    sampled = texts.mapInArrow(
        sample_partition, "label STRING, draw LONG, shape BINARY"
    ).distinct()

    examples = defaultdict(Counter)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sampled = stored(sampled, scratch_dir)
        label_samples = [
            bounded_sample(
                sampled.where(F.col("label") == label), max_examples, F.col("draw")
            )
            for (label,) in sampled.select("label").distinct().collect()
        ]
        shape_counts = (
            reduce(DataFrame.union, label_samples, sampled.limit(0))
            .groupBy("label", "shape")
            .count()
        )
        for label, shape, count in shape_counts.collect():
            examples[label][bytes(shape)] = count
    infer = partial(
        infer_automaton, alphabet_size=len(CHAR_CLASSES), significance=significance
    )
    ordinary = examples.pop(ORDINARY_LABEL, Counter())
    # Uppercase words are too rare to keep their own states and would be misclassified as keys.
    uppercase = Counter(
        shape.translate(_TO_UPPERCASE_CLASS) for shape in ordinary.elements()
    )
    credential_formats = {label: infer(examples[label]) for label in sorted(examples)}
    return TokenFormats([infer(ordinary), infer(uppercase)], credential_formats)


def scan_secrets(
    docs: DataFrame, formats: TokenFormats, min_log_odds: float = 5.0
) -> DataFrame:
    """Return `doc_id` and an array of `secrets` for every row, including duplicates and null ids.

    Each secret has a `kind` and a half-open `[start, end)` range in code points. Base matches are
    leftmost and do not overlap within a kind. Any other candidate is reported as `like_<label>` if
    its `log_odds`, the log10 likelihood ratio of its best format to ordinary text, is at least
    `min_log_odds`. Secrets are sorted by start, with ties in `BASE_PATTERNS` order. An empty text
    yields an empty array.
    """
    scan_partition = partial(_scan_batches, formats, min_log_odds)
    return select_texts(docs).mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


class _Match(NamedTuple):
    row: int
    kind: str
    start: int
    value_start: int
    end: int


class _Candidates:
    """Candidate tokens and base pattern matches for a block of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts, _ALPHABET)
        self.numbers = np.flatnonzero(words.ends - words.starts >= MIN_CANDIDATE_CHARS)
        self.starts, self.ends = words.starts[self.numbers], words.ends[self.numbers]
        self.rows = words.text_of(self.numbers)
        self.symbols = np.frombuffer(
            words.data.tobytes().translate(_CHAR_TO_CLASS), np.uint8
        )
        self.matches = list(_find_base_matches(texts))

        continuations = np.flatnonzero(words.data >> 6 == 2)
        self._text_chars = words.text_starts - np.searchsorted(
            continuations, words.text_starts
        )
        self._start_chars = self.starts - np.searchsorted(continuations, self.starts)
        self._end_chars = self._start_chars + self.ends - self.starts

    def overlapping(self, row: int, start: int, end: int) -> slice:
        """Return the slice of candidates that overlap a code point range in the text at `row`."""
        first = np.searchsorted(self._end_chars, self._text_chars[row] + start, "right")
        return slice(
            first, np.searchsorted(self._start_chars, self._text_chars[row] + end)
        )

    def span(self, index: int) -> tuple[int, int]:
        """Return a candidate's start and end offsets within its text, in code points."""
        text_offset = self._text_chars[self.rows[index]]
        return int(self._start_chars[index] - text_offset), int(
            self._end_chars[index] - text_offset
        )


def _find_base_matches(texts: pa.Array) -> Iterator[_Match]:
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        # Arrow's regex engine is much faster but returns no offsets, so use it only as a prefilter.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                value_start, end = match.span(match.lastindex)
                if end - value_start >= min_length:
                    yield _Match(row, kind, match.start(), value_start, end)


def _sample_shapes(
    size: int, max_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shapes of the `size` tokens with the lowest hashes per label in this partition."""
    samples = defaultdict(dict)
    for block in blocks(batches):
        candidates = _Candidates(block["text"])
        labels = (
            block["label"]
            .fill_null(ORDINARY_LABEL)
            .to_numpy(zero_copy_only=False)[candidates.rows]
        )
        for match in candidates.matches:
            if not block["label"][match.row].is_valid:
                labels[
                    candidates.overlapping(match.row, match.value_start, match.end)
                ] = match.kind
        hashes = candidates.words.hashes()[candidates.numbers].view(np.int64)
        for label in set(labels):
            shapes = samples[label]
            eligible = (labels == label) & (
                candidates.ends - candidates.starts <= max_chars
            )
            if len(shapes) == size:
                eligible &= hashes < max(shapes)
            eligible = np.flatnonzero(eligible)
            for i in eligible[np.unique(hashes[eligible], return_index=True)[1][:size]]:
                shapes[int(hashes[i])] = candidates.symbols[
                    candidates.starts[i] : candidates.ends[i]
                ].tobytes()
            samples[label] = dict(sorted(shapes.items())[:size])
    for label, shapes in samples.items():
        if shapes:
            columns = [[label] * len(shapes), list(shapes), list(shapes.values())]
            yield pa.record_batch(columns, ["label", "draw", "shape"])


def _scan_batches(
    formats: TokenFormats, min_log_odds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    kinds = [f"like_{label}" for label in formats.credentials]
    automata = [*formats.credentials.values(), *formats.ordinary]
    for block in blocks(batches):
        candidates = _Candidates(block["text"])
        ranges = candidates.symbols, candidates.starts, candidates.ends
        scores = np.array(
            [automaton.log_likelihoods(*ranges) for automaton in automata]
        )
        secret_scores, ordinary_scores = np.split(scores, [len(kinds)])
        log_odds = secret_scores.max(axis=0, initial=-np.inf) - ordinary_scores.max(
            axis=0
        )
        is_flagged = log_odds >= min_log_odds

        secrets = [[] for _ in range(len(block))]
        for row, kind, start, _, end in candidates.matches:
            covered = candidates.overlapping(row, start, end)
            is_flagged[covered] = False
            secrets[row].append(
                (kind, start, end, max(log_odds[covered], default=None))
            )
        for i in np.flatnonzero(is_flagged):
            kind = kinds[secret_scores[:, i].argmax()]
            secrets[candidates.rows[i]].append((kind, *candidates.span(i), log_odds[i]))
        sorted_secrets = [sorted(spans, key=lambda span: span[1]) for spans in secrets]
        yield pa.record_batch(
            [block["doc_id"], sorted_secrets], schema=_FINDINGS_SCHEMA
        )
