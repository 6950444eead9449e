"""Chat formatting: turns to one training text with loss flags, by a declarative template.

A finite-state machine over the roles tells whether the turns come in a valid
order.  Control strings inside texts are escaped with a backslash after their
first character, so that no text can open or close a turn; :func:`read_turns`
takes it back out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One backslash in a pattern or replacement.
SLASH = "\\\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which of them are learnt.

    ``transitions`` maps a state to the roles allowed there and the state
    after each; a conversation is valid if it ends in one of ``final``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    #: Control strings of common chat formats that no text may contain unescaped.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learnt_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    transitions: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        controls = self.controls
        if any(len(c) < 2 or "\\" in c or d[0] in c[1:] for c in controls for d in controls):
            raise ValueError("control strings need two characters or more, no backslash, "
                             "and no first character of one inside another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.after_role, self.closing, *self.reserved)

    def _split_controls(self, added: str) -> str:
        """Pattern of the place behind a control string's first character, if ``added`` follows."""
        return "|".join(f"(?<={re.escape(c[0])}){added}(?={SLASH}*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._split_controls(""), SLASH)

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._split_controls(SLASH), "")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` and ``valid``.

    ``segments`` are (text, loss) pieces in order; ``formatted`` is their
    texts joined.  Turns are ordered by number, then role and text, so ties
    have one order; repeated rows stay.  A null role or text counts as empty,
    a null turn number comes first, and null conversation ids are one
    conversation.  An invalid order of roles only clears ``valid``.  Other
    columns are ignored; an empty table gives no row.
    """
    t = template or ChatTemplate()
    said = turns.select(turns[conversation].alias("conv_id"), F.struct(
        turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text")).alias("said"))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    moves = F.create_map(*[F.lit(x) for state, after in t.transitions.items()
                           for name, to in after.items() for x in (f"{state}>{name}", to)])
    state = F.aggregate("turns", F.lit(t.start), lambda s, x: F.coalesce(
        F.element_at(moves, F.concat(s, F.lit(">"), x["role"])), F.lit("")))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        F.struct(F.concat(F.lit(t.opening), t.escape(x["role"]), F.lit(t.after_role)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t.escape(x["text"]).alias("text"), x["role"].isin(*t.learnt_roles).alias("loss")),
        F.struct(F.lit(t.closing).alias("text"), F.lit(False).alias("loss")))))
    return chats.select("conv_id", segments.alias("segments"), state.isin(*t.final).alias("valid")) \
        .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) turns that a formatted text holds, unescaped."""
    t = template or ChatTemplate()
    parts = F.split(formatted, re.escape(t.closing))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        t.unescape(F.substring_index(F.substring(p, len(t.opening) + 1, 2**31 - 1), t.after_role, 1)).alias("role"),
        t.unescape(F.substring_index(p, t.after_role, -1)).alias("text")))


def learnt_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss flags, unescaped piece by piece and joined."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: t.unescape(s["text"])), "")
