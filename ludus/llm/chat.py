"""Chat formatting with DataFrame functions only.

A declarative template names the control strings, the roles whose texts are learned and the
moves of a finite-state machine over roles.  Formatting gives text segments with a loss flag
each; control strings inside texts are escaped, so that the formatted text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``begin`` role ``middle`` text ``end``.

    ``moves`` maps a state to the roles that may follow and the state each leads to; a
    conversation is valid if it ends in one of ``accepted``.
    """

    begin: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    accepted: tuple[str, ...] = ("answered",)
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "ready", "user": "asked"},
        "ready": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    def __post_init__(self) -> None:
        controls = (self.begin, self.middle, self.end)
        for a in controls:
            if len(a) < 2 or "\\" in a or any(a in b[1:] or a[0] in b[1:] for b in controls):
                raise ValueError(f"{a!r}: control strings need two characters, no backslash, and a first one that no control string repeats")

    def _places(self, between: str) -> str:
        """Pattern of the places behind the first character of a control string, escaped or not."""
        return "|".join(rf"(?<={re.escape(c[0])}){between}(?=\\*{re.escape(c[1:])})" for c in (self.begin, self.middle, self.end))

    def escape(self, text: Column) -> Column:
        """One more backslash behind the first character of each control string."""
        return F.regexp_replace(text, self._places(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Exactly the text that was escaped."""
        return F.regexp_replace(text, self._places(r"\\"), "")


def format_conversations(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, segments, formatted, valid), one row per conversation of rows (conv_id, turn, role, text).

    Turns are in ascending order, null turns first; equal ones by role, then text, and
    repeated rows stay.  Null roles and texts count as empty.  ``segments`` are (text, loss);
    ``formatted`` is their text in one string; ``valid`` tells whether the machine accepts the
    roles.  Conversations out of order are formatted all the same.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = df.select("conv_id", F.struct(F.col("turn").alias("turn"), empty("role").alias("role"), empty("text").alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.begin), template.escape(t.role), F.lit(template.middle)), F.lit(False)),
        segment(template.escape(t.text), t.role.isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))

    moves = F.create_map(*[F.lit(x) for state, to in template.moves.items() for role, then in to.items()
                           for x in (f"{state} {role}", then)])
    state = F.aggregate("turns", F.lit(template.start), lambda s, t: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", s, t.role)), F.lit(INVALID)))
    out = turns.select("conv_id", segments.alias("segments"), state.isin(*template.accepted).alias("valid"))
    return out.select("conv_id", "segments", F.concat_ws("", F.col("segments.text")).alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.split(formatted, re.escape(template.end), -1)
    def turn(piece: Column) -> Column:
        halves = F.split(piece, re.escape(template.middle), 2)
        return F.struct(template.unescape(F.substring(halves[0], len(template.begin) + 1, 1 << 30)).alias("role"),
                        template.unescape(halves[1]).alias("text"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flag, as it was before escaping."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescape(s.text)))


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format every conversation and read it back: its turns, learned text and lengths as digests."""
    out = format_conversations(df).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    spelled = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
