"""Formatting of conversations for training, from a declarative template.

A template says how each turn opens and closes, which role's texts are learned, and
which role may follow which. Control strings inside texts are escaped, so a text can
neither end its own turn nor start another, and the output can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, `open_turn` role `open_text` text `close_turn`, and the rules for roles."""

    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "<|end|>"
    # Further strings that a model may treat as marks, and which texts must not hold either.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    # The role that may follow each role; the empty string stands before the first turn.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def escaped(self, text: Column) -> Column:
        """Double every backslash, then put one after the first character of each control string."""
        marks = (self.open_turn, self.open_text, self.close_turn, *self.reserved)
        control = "|".join(re.escape(m) for m in marks)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{control}))(.)", r"$1\\")

    @staticmethod
    def unescaped(text: Column) -> Column:
        """Undo `escaped`."""
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format `conversations` (conv_id, turn, role, text), one row per conversation.

    Returns conv_id; segments, an array of (text, loss) whose texts joined are the
    formatted conversation and whose `loss` marks what is learned; and valid, whether
    the roles follow the template's order from start to end. Turns are ordered by
    number, equal numbers by role and text. A null role or text is empty. Unknown
    roles are formatted like others, but make the order invalid. Rows with a null
    conv_id are one conversation; repeated rows are repeated turns; other columns are
    ignored; an empty table gives no rows.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.open_turn), template.escaped(t["role"]), F.lit(template.open_text))
        parts = [(head, F.lit(False)), (template.escaped(t["text"]), t["role"].isin(*template.learned_roles)), (F.lit(template.close_turn), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    # The machine's state is the last role; a step outside the table leads to null, which no step leaves.
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, after in template.follows.items() for b in after])
    last = F.aggregate(
        F.transform("turns", lambda t: t["role"]),
        F.lit("").cast("string"),
        lambda state, role: F.when(F.array_contains(steps, F.struct(state.alias("a"), role.alias("b"))), role),
    )
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(last.isin(*template.final_roles), F.lit(False)).alias("valid"),
    )


def read_back(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Recover the turns of formatted conversations from their joined text alone.

    Adds formatted, the joined text; turns, an array of (role, text); and learned, the
    original text of all segments under the loss mask.
    """
    template = template or ChatTemplate()
    whole = F.concat_ws("", F.transform("segments", lambda s: s["text"]))
    close, open_turn, open_text = (re.escape(m) for m in (template.close_turn, template.open_turn, template.open_text))

    def turn(part: Column) -> Column:
        fields = F.split(F.regexp_replace(part, f"^{open_turn}", ""), open_text, 2)
        return F.struct(template.unescaped(fields[0]).alias("role"), template.unescaped(fields[1]).alias("text"))

    learned = F.filter("segments", lambda s: s["loss"])
    return (
        formatted.withColumn("formatted", whole)
        .withColumn("turns", F.transform(F.filter(F.split("formatted", close), lambda p: p != ""), turn))
        .withColumn("learned", F.concat_ws("", F.transform(learned, lambda s: template.unescaped(s["text"]))))
    )
