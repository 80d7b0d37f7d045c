"""Structure repair of conversations: the cheapest edits that make user and assistant alternate.

A well-formed conversation is empty, or an optional system message followed by user and
assistant in turn. Rows may be kept, given another role or deleted, and empty messages may be
inserted. Which edits are cheapest is found as Knuth's lightest derivation. Its items say
that the rows from some position on can complete a conversation in a certain state. An item
follows from the row at that position and an item derived before, and costs the edit that
joins them. Items are popped from an agenda, lightest first, until the goal is final: all rows,
with nothing said before them.

Only a row's role and faults matter for that, so texts stay out of it. They are read once,
afterwards, when each conversation streams through a task together with its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import store

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
#: What was said last. A conversation may end at the start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept role, by the role's initial. Others can't be kept there.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a new or changed message, which can only be a user's or an assistant's.
ANSWERED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
SPACES = " \t\n\v\f\r"
ROWS_AT_ONCE = 5000


def _deductions(initials: Sequence[str], faults: Sequence[str], position: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """What follows from the item (position, state): position and state of the item it
    completes, the edit between them and its cost."""
    for before, after in ANSWERED.items():
        if after == state:
            yield position, before, INSERT, INSERT_COST
    if not position:
        return
    row = position - 1
    yield row, state, DELETE, DELETE_COST
    if faults[row] in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if faults[row] == TRUNCATED else 0
    for before, after in ANSWERED.items():
        if after == state:
            yield row, before, REROLE, REROLE_COST + extra
        if KEPT.get((before, initials[row])) == state:
            yield row, before, KEEP, extra


def lightest_repair(initials: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, of equally cheap ones the first in ASCII order.

    ``initials`` and ``faults`` have one entry a row. In a given state an edit leads to one
    state only, so of two repairs with equal cost the first differing edit decides. Items with
    fewer rows left to add come later on the agenda than those they follow from, so all
    equally light derivations of an item are known when it is popped.
    """
    rows = len(initials)
    best: dict[tuple[int, int], tuple[int, str, int]] = {(rows, s): (0, "", s) for s in (START, ASSISTANT)}
    agenda = [(0, 0, START), (0, 0, ASSISTANT)]
    final = set()
    while (0, START) not in final:
        cost, added, state = heappop(agenda)
        item = (rows - added, state)
        if item in final:
            continue
        final.add(item)
        for position, before, edit, price in _deductions(initials, faults, *item):
            known = best.get((position, before))
            if known is None or (cost + price, edit) < known[:2]:
                best[position, before] = cost + price, edit, state
                heappush(agenda, (cost + price, rows - position, before))
    edits, position, state = [], 0, START
    while (found := best[position, state])[1]:
        edits.append(found[1])
        position, state = position + (found[1] != INSERT), found[2]
    return best[0, START][0], "".join(edits)


#: Puts rows in order without carrying whole texts: only texts that begin alike fall back on a digest.
ORDER = ["turn", "role", "opening", "digest"]


def _rows(turns: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    missing = F.lit(" ")
    role, text = F.coalesce(F.col(role_col), missing), F.coalesce(F.col(text_col), missing)
    return turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        text.alias("text"), F.left(text, F.lit(32)).alias("opening"), F.unhex(F.md5(text)).alias("digest"),
    )


def _tuples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(batch[c] for c in batch), strict=True) for batch in batches)


def _named(found: DataFrame, turns: DataFrame, conversation_col: str) -> DataFrame:
    """Conversations travel through Python as text, which holds any id and NULL."""
    kind = turns.schema[conversation_col].dataType
    return found.withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed("conversation", conversation_col)


def _batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=columns)


def plan_repairs(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conversation_col``, gaps, blank, duplicate, truncated, illegal, cost
    and audit.

    ``gaps`` counts turn numbers left out between the first and the last. A row's first fault
    counts: blank without a visible character, duplicate if role and text came before, truncated
    if the last visible character ends no sentence. ``illegal`` counts neighbouring rows whose
    roles may not follow each other. ``audit`` has the initials of the edits in order: keep, rerole,
    delete, insert.

    Rows are ordered by turn, NULL turns first, then by role and text. NULL roles and texts are one
    space. Rows with a NULL conversation are one conversation. An empty table has none.
    """
    rows = _rows(turns, conversation_col, turn_col, role_col, text_col)
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn")) > 1
    rest = F.rtrim("text", F.lit(SPACES))
    narrow = rows.select(
        "conversation", *ORDER, F.left("role", F.lit(1)).alias("initial"), (rest == "").alias("blank"),
        (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    fault = F.when(F.col("blank"), BLANK).when(seen, DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    marked = narrow.withColumn("fault", fault).repartition("conversation").sortWithinPartitions("conversation", *ORDER)
    schema = T.StructType([
        T.StructField("conversation", T.StringType()),
        *[T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        T.StructField("audit", T.StringType()),
    ])

    def plans(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, its_rows in groupby(_tuples(batches), key=lambda row: row[0]):
            _, turns, numbered, initials, faults = zip(*its_rows, strict=True)
            known = [turn for turn, has_number in zip(turns, numbered, strict=True) if has_number]
            gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            found = (faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED))
            yield conversation, gaps, *found, illegal, *lightest_repair(initials, faults)

    columns = marked.select(
        F.col("conversation").cast("string"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("numbered"), "initial", "fault",
    )
    return _named(columns.mapInPandas(lambda batches: _batches(plans(batches), schema.names), schema), turns, conversation_col)


def apply_repairs(
    turns: DataFrame,
    plans: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The repaired conversations: ``conversation_col``, position, role, text and edit of each message.

    ``plans`` is what ``plan_repairs`` found for the same rows. A conversation lies in one
    partition, its messages in order; one without messages left has no rows.
    """
    rows = _rows(turns, conversation_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(conversation_col).alias("conversation"), "audit")
    ordered = (
        heads.unionByName(rows, allowMissingColumns=True).repartition("conversation")
        .sortWithinPartitions("conversation", F.col("audit").isNull(), *ORDER)
        .select(F.col("conversation").cast("string"), "audit", "role", "text")
    )
    schema = T.StructType([
        T.StructField("conversation", T.StringType()),
        T.StructField("position", T.LongType()), T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()), T.StructField("edit", T.StringType()),
    ])

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, its_rows in groupby(_tuples(batches), key=lambda row: row[0]):
            audit = next(its_rows)[1]
            position, state = 0, START
            for edit in audit:
                role, text = ("", "") if edit == INSERT else next(its_rows)[2:]
                if edit == DELETE:
                    continue
                state = KEPT[state, role[:1]] if edit == KEEP else ANSWERED[state]
                yield conversation, position, role if edit == KEEP else ROLE_OF[state], text, edit
                position += 1

    return _named(ordered.mapInPandas(lambda batches: _batches(repaired(batches), schema.names), schema), turns, conversation_col)


def message_digests(repaired: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` messages, joined by new lines. Relies on the row
    order of ``apply_repairs``."""
    schema = "conversation string, sha256 string"

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conversation, messages in groupby(_tuples(batches), key=lambda row: row[0]):
            running = hashlib.sha256()
            for _, position, role, text in messages:
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conversation, running.hexdigest()

    columns = repaired.select(F.col(conversation_col).cast("string").alias("conversation"), "position", "role", "text")
    found = columns.mapInPandas(lambda batches: _batches(digests(batches), ["conversation", "sha256"]), schema)
    return _named(found, repaired, conversation_col)


def repair_report(turns: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """``plan_repairs`` of every conversation with repaired_sha256, the digest of what it becomes."""
    plans = store(plan_repairs(turns, conversation_col), "repair-plans")
    digests = message_digests(apply_repairs(turns, plans, conversation_col), conversation_col)
    found = digests.select(F.col(conversation_col).alias("repaired"), "sha256")
    return plans.join(found, plans[conversation_col].eqNullSafe(found["repaired"]), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")
    )
