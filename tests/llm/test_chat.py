"""Formatting conversations, and reading them back from the training text."""

import hashlib

import pytest

from sweetledger.llm.chat import INSTRUCTIONS, Template, chat_digests, format_chats, read_turns

# Conversations made up for these tests.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (1, 2, "assistant", "Hello é"),
    (1, 3, "user", None),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", r"[\INST] [\\/INST] <\s> [ROLE] \ <"),
    (3, 0, "assistant", "I start"),
    (4, 0, None, "no role"),
    (4, 1, "[TEXT]tool", "42"),
    (5, 1, "assistant", "b"),
    (5, 0, "user", "a"),
    (5, 1, "assistant", "b"),
    (None, None, "user", "[INST]" * 20000),
]


@pytest.fixture(scope="module")
def chats(spark):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, said string, state int")
    return format_chats(turns.repartition(3))


def told(conv_id):
    return sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in TURNS if c == conv_id)


def test_every_turn_is_read_back(chats):
    found = {r.conv_id: r for r in read_turns(chats).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    for conv_id, row in found.items():
        assert [tuple(t) for t in row.turns] == [(r, x) for _, r, x in told(conv_id)]
        assert row.formatted == "".join(s.text for s in row.segments)


def test_texts_hold_no_control_string(chats):
    for row in chats.collect():
        for segment in row.segments[1::3]:
            assert not any(c in segment.text for c in INSTRUCTIONS.controls)


def test_states_follow_the_machine(chats):
    states = {r.conv_id: r.state for r in chats.collect()}
    assert states == {1: "asked", 2: "answered", 3: None, 4: None, 5: None, None: "asked"}


def test_digests_are_of_the_original_texts(chats):
    for row in chat_digests(chats).collect():
        turns = told(row.conv_id)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(format_chats(none)).count() == 0


def test_a_template_of_ones_own(spark):
    plain = Template(
        marks={"q": ("<q>", "</q>"), "a": ("<a>", "</a>")}, other=("<r>", "<t>", "</r>"), moves={("start", "q"): "asked", ("asked", "a"): "start"}, learned=frozenset({"a", "q"})
    )
    turns = spark.createDataFrame([(1, 0, "q", "<a>"), (1, 1, "a", "y")], "conv_id long, turn long, role string, text string")
    row = read_turns(format_chats(turns, plain), plain).first()
    assert row.formatted == r"<q><\a></q><a>y</a>" and row.state == "start"
    assert [s.loss for s in row.segments] == [False, True, False] * 2
    with pytest.raises(ValueError):
        Template(marks={"q": ("<<q>", "</q>")}, other=("<r>", "<t>", "</r>"), moves={}, learned=frozenset())
