"""Chat formatting that treats the template as a black box.

A template is any function from turns to a string. Successive prefixes of a
conversation are rendered and each output is compared with the one before: what is
new is the turn's span, and an output that does not continue the last one shows that
the template rewrites history. Where the text lies in its span is told by rendering
the same turn with two other texts.

Conversations stream through the tasks one by one. Prefixes begin anew every
``WINDOW_TURNS`` turns with the last turn as context, so a long conversation takes time
in proportion to its turns. At its end it is rendered once as a whole. If that is not what
the spans add up to, or the template refuses a prefix that begins in the middle, the
template looks further back, and the conversation is done again with full prefixes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_TURNS = 16
TRAINED_ROLE = "assistant"
ROWS_AT_ONCE = 10_000
Turn = tuple[str, str]
Span = tuple[str, int, int, bool]


def escape(text: str) -> str:
    """Add a backslash inside every ``<|``, so that no text forms a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render_turns(turns: list[Turn]) -> str:
    """The default template: ``<|im_start|>role``, a new line, the text, ``<|im_end|>``."""
    return "".join(
        f"<|im_start|>{escape(role).replace(chr(10), '<|line|>')}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


def parse_turn(formatted: str) -> Turn:
    """Role and text of one turn written by the default template."""
    head, _, rest = formatted.removeprefix("<|im_start|>").partition("\n")
    return unescape(head.replace("<|line|>", "\n")), unescape(rest.removesuffix("<|im_end|>\n"))


class TurnSpans:
    """Locates the spans of one conversation's turns, in order. Only the last ``window``
    turns are rendered with each, or all before it if that is None."""

    def __init__(self, render: Callable[[list[Turn]], str], window: int | None = WINDOW_TURNS):
        self.render, self.window = render, window
        self.turns: list[Turn] = []
        self.output = ""

    def add(self, role: str, text: str) -> Span:
        """The turn's new output, where its text lies in it, and whether the output
        before it was rewritten."""
        if len(self.turns) == self.window:
            self.turns = self.turns[-1:]
            self.output = self.render(self.turns)
        output = self.render([*self.turns, (role, text)])
        rewritten = not output.startswith(self.output)
        begin = len(os.path.commonprefix([output, self.output])) if rewritten else len(self.output)
        one, other = (self.render([*self.turns, (role, letter)]) for letter in "ab")
        start = len(os.path.commonprefix([one, other]))
        stop = len(output) - (len(one) - start - 1)
        self.turns.append((role, text))
        self.output = output
        return output[begin:], max(0, start - begin), max(0, stop - begin), rewritten


def conversation_spans(render: Callable[[list[Turn]], str], turns: list[Turn]) -> list[Span]:
    """The spans of all turns, as rendering every prefix of the conversation gives them."""
    if len(turns) > WINDOW_TURNS:
        spans = TurnSpans(render)
        try:
            found = [spans.add(*turn) for turn in turns]
        except Exception:  # a template may raise anything for a conversation that begins in the middle
            found = []
        if found and not any(span[3] for span in found) and "".join(span[0] for span in found) == render(turns):
            return found
    spans = TurnSpans(render, None)
    return [spans.add(*turn) for turn in turns]


def format_conversations(
    turns: DataFrame,
    render: Callable[[list[Turn]], str] = render_turns,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per turn: ``conversation_col``, position, formatted, loss_start,
    loss_stop and rewritten.

    The formatted strings of a conversation, in order of position, are its whole
    output; characters from loss_start to loss_stop are under the loss mask, which
    covers the texts of assistants. Rows lie in order, a conversation in one
    partition. NULL roles and texts are empty, turns with a NULL or equal number are
    ordered by role and text, repeated rows are turns of their own, and rows with a
    NULL conversation are one conversation. Other columns are not read.
    """
    key = F.col(conversation_col).cast("string")
    rows = turns.select(
        key.alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    schema = "conversation string, position long, formatted string, loss_start int, loss_stop int, rewritten boolean"

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conversation", "position", "formatted", "loss_start", "loss_stop", "rewritten"]
        rows = (
            row for batch in batches for row in zip(batch["conversation"], batch["role"], batch["text"], strict=True)
        )
        found = []
        for conversation, its_rows in groupby(rows, key=lambda row: row[0]):
            turns = [(role, text) for _, role, text in its_rows]
            for position, (formatted, start, stop, rewritten) in enumerate(conversation_spans(render, turns)):
                if turns[position][0] != TRAINED_ROLE:
                    start = stop = 0
                found.append((conversation, position, formatted, start, stop, rewritten))
                if len(found) == ROWS_AT_ONCE:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
        yield pd.DataFrame(found, columns=columns)

    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    kind = turns.schema[conversation_col].dataType
    return ordered.mapInPandas(locate, schema).select(
        F.col("conversation").cast(kind).alias(conversation_col), *[c.split()[0] for c in schema.split(", ")[1:]]
    )


def conversation_digests(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Counts and digests of every conversation, read back from the output of
    ``format_conversations`` with the default template, whose row order it relies on."""
    kind = formatted.schema[conversation_col].dataType
    schema = T.StructType([
        T.StructField("conversation", T.StringType()), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType()),
    ])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[tuple] = []
        current: str | None = None
        state: list = []
        close = lambda: (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            for conversation, position, output, start, stop in batch.itertuples(index=False):
                if position == 0:
                    if state:
                        done.append(close())
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(output)
                trained = unescape(output[start:stop])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(trained)
                state[3].update(trained.encode("utf-8", "surrogatepass"))
                state[4] += len(output)
            yield pd.DataFrame(done, columns=schema.names)
            done = []
        if state:
            yield pd.DataFrame([close()], columns=schema.names)

    rows = formatted.select(
        F.col(conversation_col).cast("string").alias("conversation"), "position", "formatted", "loss_start", "loss_stop"
    )
    return rows.mapInPandas(digest, schema).withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed(
        "conversation", conversation_col
    )
