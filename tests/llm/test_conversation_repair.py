"""Conversation repair against all possible edits of small conversations."""

import hashlib
import itertools
import random
import re

from cardlake.llm import repair

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(initials, faults):
    """Tries every list of edits with up to two insertions."""
    found = []
    for edits in itertools.product("KRD", repeat=len(initials)):
        cost = 0
        for edit, fault in zip(edits, faults, strict=True):
            if edit != "D" and fault in "bd":
                break
            cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (edit != "D" and fault == "t")
        else:
            for places in itertools.chain.from_iterable(
                itertools.combinations_with_replacement(range(len(edits) + 1), n) for n in range(3)
            ):
                audit, roles = "", [""]
                for at in range(len(edits) + 1):
                    audit += "I" * places.count(at)
                    roles = [r + x for r in roles for x in itertools.product("ua", repeat=places.count(at)) for x in ["".join(x)]]
                    if at < len(edits):
                        audit += edits[at]
                        roles = [r + x for r in roles for x in {"K": initials[at], "R": "ua", "D": [""]}[edits[at]]]
                if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                    found.append((cost + 5 * len(places), audit))
    return min(found)


def test_lightest_repair_matches_all_edits():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.randint(0, 5)
        initials, faults = (["".join(draw.choice(c) for _ in range(size)) for c in ("suax", "---tbd")])
        assert repair.lightest_repair(initials, faults) == cheapest(initials, faults), (initials, faults)


def test_report_of_odd_conversations(spark):
    """Made-up turns: faults, NULLs, ties, gaps, repeated rows and clashing columns."""
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!\n"), (1, 5, "assistant", "Hello!\n"), (1, 6, "user", "\t "),
        (2, None, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "And how"), (2, 4, None, "So."),
        (3, None, None, None), (None, 1, "user", "One."), (None, 1, "assistant", "Two."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS + ", audit string, conversation int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns).collect()}

    def digest(*messages):
        return hashlib.sha256("\n".join(messages).encode()).hexdigest()

    assert got == {
        1: (2, 1, 1, 0, 1, 0 + 2 + 2, "KKDD", digest("user:Hi.", "assistant:Hello!\n")),
        2: (0, 0, 0, 1, 2, 3, "KDKR", digest("system:Be kind.", "user:Why?", "assistant:So.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 2, "RR", digest("user:Two.", "assistant:One.")),
    }


def test_long_and_empty_conversations(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    plans = repair.plan_repairs(spark.createDataFrame(turns, TURNS))
    assert [r["audit"] for r in plans.collect()] == ["K" * 3000]
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_repaired_messages(spark):
    """Made-up rows: a lone system message goes, and of two users in a row the earlier one."""
    rows = [(1, 0, "system", "Rule."), (2, 0, "system", "Rule."), (2, 1, "user", "Go."), (2, 2, "user", "Now."), (2, 3, "bot", "Ok.")]
    turns = spark.createDataFrame(rows, TURNS)
    kept = repair.apply_repairs(turns, repair.plan_repairs(turns)).collect()
    assert [tuple(r) for r in kept] == [
        (2, 0, "system", "Rule.", "K"), (2, 1, "user", "Now.", "K"), (2, 2, "assistant", "Ok.", "R"),
    ]
