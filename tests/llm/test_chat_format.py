"""Round-trip tests for rendering and parsing conversations. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotorwatch.llm.chat_format import (
    ChatTemplate,
    GrammarError,
    format_chats,
    summarise_formatted_chats,
)
from rotorwatch.llm.corpus import TABLE_SCHEMAS
from tests.support import table, collect_sorted_tuples

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*sorted(TEMPLATE.controls), *"<[\\/s>é \n", "INST]"])
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=4))
def test_turns_round_trip_with_control_tokens_escaped(turns):
    rendered, _ = TEMPLATE.render(turns)
    parsed = TEMPLATE.parse(rendered)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    for turn in parsed:
        assert not any(
            token in rendered[turn.start : turn.end] for token in TEMPLATE.controls
        )


@pytest.mark.parametrize(
    "text, content",
    [
        ("a < b [1] \\n", "a < b [1] \\n"),
        ("[1] </s>", "[1] <\\/s>"),
        ("[1] <\\", "[\\1] <\\\\"),
    ],
)
def test_render_applies_minimal_escaping(text, content):
    assert TEMPLATE.render([("user", text)])[0] == f"<s>[INST]{content}[/INST]"


@pytest.mark.parametrize(
    "broken", ["", "<s>x", "<s>[INST]x", "<s>[INST]x</s>", "<s>[/INST]"]
)
def test_parse_rejects_malformed_input(broken):
    with pytest.raises(GrammarError):
        TEMPLATE.parse(broken)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate(begin="[INST")


@pytest.mark.parametrize("sizes", [{}, {"section_turns": 4, "part_chars": 150}])
def test_conversations_round_trip_in_order_regardless_of_chunking(spark, sizes):
    long_conversation = [
        ("assistant" if n % 2 else "user", f"é😀 {n}</s>") for n in range(30)
    ]
    rows = [
        *((1, n, role, text) for n, (role, text) in enumerate(long_conversation)),
        (1, None, "assistant", "last"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
        (2, -9, None, "x" * 300_000),
        (2, 2, "assistant", None),
        (None, 0, "tool", ""),
    ]
    turns_df = table(spark, TABLE_SCHEMAS["conversations"], rows[::-1]).withColumn(
        "section", F.lit("extra")
    )
    formatted_df = format_chats(turns_df, **sizes)
    second_conversation = [
        ("", "x" * 300_000),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]
    assert collect_sorted_tuples(
        summarise_formatted_chats(formatted_df), *DIGEST_COLUMNS
    ) == [
        compute_digests(1, [*long_conversation, ("assistant", "last")]),
        compute_digests(2, second_conversation),
        compute_digests(None, [("tool", "")]),
    ]
    assert formatted_df.count() > 15 if sizes else formatted_df.count() == 3


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarise_formatted_chats(
            format_chats(table(spark, TABLE_SCHEMAS["conversations"], []))
        ).count()
        == 0
    )
