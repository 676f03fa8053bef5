"""Turning conversations into training examples, one per assistant reply, with built-in functions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, role, `role_end`, text, `turn_end`.

    Within roles and texts, backslashes are doubled, and one is put after the first character of
    each marker and `reserved` string. No text can then pose as a turn, and nothing is lost.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls()
        openers = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or openers & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no opening character inside"
            )
        if sum(one.startswith(other) for one in controls for other in controls) > len(
            controls
        ):
            raise ValueError("No control string may begin with another")

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """`text` without any control string."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self._controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of unescaped `role` and `text`."""

        def turn(written: Column) -> Column:
            parts = F.split(
                written, f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""), turn
        )


def build_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per assistant turn of a table with `conv_id`, `turn`, `role` and `text`.

    An example's `text` holds the first `n_turns` turns of its conversation, up to and including
    the reply. Only that reply's escaped text is trainable: `loss_length` code points from the
    0-based `loss_start`. With `keep_unanswered`, a conversation that does not end in a reply also
    gets one example of all its turns with nothing to train on, so that no turn is lost.

    Null roles and texts are empty, and rows without a `conv_id` form one conversation. Turns go by
    `turn`, null last, then by role and text; repeated rows are repeated turns. An empty table
    gives no examples. A conversation must fit in a row, as its last example has to.
    """
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )

    def render(turn: Column) -> Column:
        body = template.escape(turn["text"])
        is_reply = turn["role"] == ASSISTANT
        start, middle, end = map(
            F.lit, (template.turn_start, template.role_end, template.turn_end)
        )
        written = F.concat(start, template.escape(turn["role"]), middle, body, end)
        return F.struct(
            written.alias("written"),
            F.when(is_reply, F.length(body)).alias("reply_length"),
        )

    conversations = turns.groupBy("conv_id").agg(
        F.transform(ordered, render).alias("turns")
    )
    cuts = conversations.select(
        "conv_id", "turns.written", "turns.reply_length"
    ).select("conv_id", "written", F.posexplode("reply_length").alias("last", "reply"))
    is_unanswered_end = F.lit(keep_unanswered) & (
        F.col("last") == F.size("written") - 1
    )
    examples = cuts.filter(F.col("reply").isNotNull() | is_unanswered_end).select(
        "conv_id",
        (F.col("last") + 1).alias("n_turns"),
        F.array_join(F.slice("written", 1, F.col("last") + 1), "").alias("text"),
        F.zeroifnull("reply").alias("loss_length"),
    )
    loss_start = F.length("text") - len(template.turn_end) - F.col("loss_length")
    return examples.select(
        "conv_id", "n_turns", "text", loss_start.alias("loss_start"), "loss_length"
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """What the loss mask of an example covers, unescaped."""
    return template.unescape(
        F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    )
