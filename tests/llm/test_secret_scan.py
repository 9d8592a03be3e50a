"""Tests for automaton state merging and secret scanning. All credentials are synthetic."""

import re
import string
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from rotorwatch.llm.arrays import sizes_to_offsets
from rotorwatch.llm.automata import infer_automaton
from rotorwatch.llm.secret_scan import BASE_PATTERNS, learn_formats, scan_secrets
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def probabilities(automaton, strings: list[bytes]) -> np.ndarray:
    offsets = sizes_to_offsets([len(s) for s in strings])
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    return 10 ** automaton.log_likelihoods(symbols, offsets[:-1], offsets[1:])


def test_state_merging_recovers_loop_and_generalises_to_longer_strings():
    automaton = infer_automaton({b"\0\1" * n: 2 ** (12 - n) for n in range(13)}, 2)
    unseen_prob, mismatch_prob = probabilities(automaton, [b"\0\1" * 20, b"\1\0" * 20])
    assert len(automaton.successors) == 3
    assert (
        unseen_prob == pytest.approx(0.5**21, rel=0.1)
        and mismatch_prob < unseen_prob / 1e6
    )


def test_automaton_probabilities_sum_to_one():
    rng = Random(1)
    examples = Counter(
        bytes(rng.choices([0, 1], k=rng.randint(0, 2))) for _ in range(500)
    )
    strings = [
        bytes(symbols) for size in range(13) for symbols in product([0, 1], repeat=size)
    ]
    assert probabilities(infer_automaton(examples, 2), strings).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_learned_formats_add_matches_and_preserve_base_matches(spark):
    rng, hex_digits = Random(2), "0123456789abcdef"
    labelled = [
        f'{generate_text(rng, 40)} token = "{random_string(rng, hex_digits, 40)}"'
        for _ in range(60)
    ]
    edge_cases = [
        "é😀 PassWord':  'abc.def=' secret=short api_key:x toKen=123456",
        "token=ab token=token=abcdef toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
        "AKIA" + "Z" * 15 + " xAKIA" + "Z9" * 8 + " " + "a" * 23 + " g" + "0" * 24,
    ]
    unlabelled_secret = random_string(rng, hex_digits, 22)
    rows = [
        *enumerate([f"é😀 {unlabelled_secret}, and", *labelled, *edge_cases]),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)

    result = scan_secrets(docs, learn_formats(docs)).collect()
    spans = sort_rows(
        (doc_id, [secret[:3] for secret in secrets]) for doc_id, secrets in result
    )
    base_spans = [
        (n, [span for span in doc_spans if span[0] in BASE_PATTERNS])
        for n, doc_spans in spans
    ]
    assert base_spans == sort_rows(
        (doc_id, find_reference_spans(text or "")) for doc_id, text in rows
    )
    learned_spans = {
        (n, *span[1:])
        for n, doc_spans in spans
        for span in doc_spans
        if "like_" in span[0]
    }
    one_character_short = {(63, 0, 19), (63, 42, 65)}
    assert learned_spans == {(0, 3, 25)} | one_character_short


def test_format_learned_from_examples_detects_held_out_credentials(spark):
    rng = Random(3)
    keys = [
        f"zz_{random_string(rng, string.ascii_letters + string.digits, 30)}"
        for _ in range(300)
    ]
    examples_df = table(
        spark, "label STRING, text STRING", [("zz", key) for key in keys[:280]]
    )
    clean_rows = [(n, generate_text(rng, 50).title()) for n in range(100)]
    formats = learn_formats(documents(spark, clean_rows), examples_df)

    secret_rows = [(n, f"see {key} there") for n, key in enumerate(keys[280:], 100)]
    result = scan_secrets(documents(spark, clean_rows + secret_rows), formats).collect()
    spans = {(doc_id, *secret[:3]) for doc_id, secrets in result for secret in secrets}
    assert spans == {(doc_id, "like_zz", 4, 37) for doc_id, _ in secret_rows}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, learn_formats(docs)).count() == 0
