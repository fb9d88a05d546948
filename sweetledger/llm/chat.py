"""Chat conversations as training text, with a mark on every piece that is to be learned.

A template declares the strings that open and close each role's turn, a finite-state machine
over the roles, and the roles whose texts are learned. A conversation becomes a list of
segments (text, loss); joined, they are its training text, and the loss flag tells the trainer
which of them to learn. Control strings inside a turn's text are escaped, so nobody can open or
close a turn by writing one, and ``read_turns`` gets every turn back as it was.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """``marks``: role to (opening, closing) string. ``other`` marks any other role, whose name
    stands between the first two strings. ``moves``: (state, role) to the next state; a turn
    without a move is out of order. ``learned``: roles whose texts carry the loss flag.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    moves: dict[tuple[str, str], str]
    learned: frozenset[str]
    start: str = "start"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        controls = tuple(dict.fromkeys([s for pair in self.marks.values() for s in pair] + list(self.other)))
        firsts = {s[0] for s in controls}
        if any(firsts & set(s[1:]) or ESCAPE in s for s in controls):
            raise ValueError("no control string may repeat the first character of one, or hold the escape character")
        object.__setattr__(self, "controls", controls)

    @property
    def _head(self) -> str:
        return "([" + re.escape("".join(sorted({s[0] for s in self.controls}))) + "])"

    @property
    def _tail(self) -> str:
        rest = "|".join(sorted({re.escape(s[1:]) for s in self.controls}))
        return rf"(?=\\*(?:{rest}))"

    def escaped(self, text: Column) -> Column:
        """One more backslash after the first character of everything like a control string."""
        return F.regexp_replace(text, F.lit(self._head + self._tail), F.lit(r"$1\\"))

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._head + r"\\" + self._tail), F.lit("$1"))


#: A system text first, if any; then user and assistant in turn. "asked" awaits an answer.
INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    moves={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    learned=frozenset({"assistant"}),
)


def format_chats(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """(conv_id, segments array<struct<text, loss>>, state), one row for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    ``turn``, nulls first, and equal ones by role and text. Null texts and null roles count as
    empty. ``state`` is where the last turn leaves the template's machine, and null if any turn
    is out of order; such conversations are formatted all the same, so that the caller decides.
    Rows without conv_id are one conversation. An empty table gives an empty result. A whole
    conversation is one row, so it must stay below Spark's 2 GB for a cell.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    opening = F.concat(F.lit(template.other[0]), template.escaped(role), F.lit(template.other[1]))
    closing = F.lit(template.other[2])
    for name, (before, after) in template.marks.items():
        opening = F.when(role == name, before).otherwise(opening)
        closing = F.when(role == name, after).otherwise(closing)
    marked = turns.select(
        "conv_id",
        F.struct(
            "turn", role.alias("role"), text.alias("raw"), opening.alias("opening"), template.escaped(text).alias("text"), closing.alias("closing")
        ).alias("said"),
    )
    chats = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    def segments(said: Column) -> Column:
        learned = said["role"].isin(*template.learned)
        return F.array(segment(said["opening"], F.lit(False)), segment(said["text"], learned), segment(said["closing"], F.lit(False)))

    moves = F.create_map(*[F.lit(x) for (state, name), to in template.moves.items() for x in (f"{state} {name}", to)])
    state = F.aggregate("said", F.lit(template.start), lambda at, said: F.try_element_at(moves, F.concat(at, F.lit(" "), said["role"])))
    return chats.select("conv_id", F.flatten(F.transform("said", segments)).alias("segments"), state.alias("state"))


def read_turns(chats: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Add ``formatted``, the joined training text, and ``turns`` array<struct<role, text>>,
    read back from that text alone."""
    openings = [pair[0] for pair in template.marks.values()] + [template.other[0]]
    starts = "|".join(re.escape(s) for s in openings)

    def inner(piece: Column, before: str, after: str) -> Column:
        return F.substring(piece, F.lit(len(before) + 1), F.length(piece) - len(before) - len(after))

    def turn(piece: Column) -> Column:
        named = inner(piece, template.other[0], template.other[2])
        name = F.substring_index(named, template.other[1], 1)
        role, text = name, F.substring(named, F.length(name) + len(template.other[1]) + 1, F.length(named))
        for known, (before, after) in template.marks.items():
            here = piece.startswith(F.lit(before))
            role = F.when(here, known).otherwise(role)
            text = F.when(here, inner(piece, before, after)).otherwise(text)
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text"))

    joined = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    return joined.withColumn("turns", F.transform(F.split("formatted", f"(?={starts})"), turn))


def chat_digests(chats: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What each formatted conversation holds, read back from it: the number of turns and their
    SHA-256 (role, newline, text, newline each), the length and SHA-256 of all text under the
    loss flag, the formatted length in characters, and the machine's state."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"]))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_turns(chats, template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.aggregate(learned, F.lit(0).cast("long"), lambda n, t: n + F.length(t)).alias("loss_chars"),
        F.sha2(F.array_join(learned, ""), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "state",
    )
