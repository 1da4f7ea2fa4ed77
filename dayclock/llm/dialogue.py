"""Repair conversations: find faulty turns, then the cheapest edits that leave a proper one.

A proper conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted or inserted. The cheapest
edits come from dynamic programming from the last turn back to the first. Its cost vectors
are stored only at checkpoints, about as many as the square root of the number of turns.
Walking forward from one checkpoint to the next, the vectors in between are computed again,
and the edits are read off them.

Tasks gather two letters for each turn of a conversation, never its texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from dayclock.llm.common import Workspace, place_in_order

RETITLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: A character that is not white space, and a text whose last such character ends a sentence.
SOLID = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

# What a conversation holds so far: nothing, a system turn, or a last turn by user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The turn that may be inserted next.
MISSING = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
REPAIR = StructType().add("cost", LongType()).add("edits", ArrayType(
    StructType().add("edit", StringType()).add("turn_no", IntegerType()).add("role", StringType())))


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs when up to two turns may be inserted first; more never pay."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[MISSING[state]]) for state, c in enumerate(costs)]
    return costs


#: Cheapest way to the end of a conversation that has no more turns.
END = _with_inserts([0, inf, inf, 0])


def _steps(initial: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """For each state: edits of a turn, in alphabetical order, with cost and next state."""
    extra = TRUNCATED if fault == "t" else 0
    found = []
    for state in range(4):
        steps = [("D", DELETE, state)]
        if fault not in "bd":
            if state in AFTER.get(initial, {}):
                steps.append(("K", extra, AFTER[initial][state]))
            steps.append(("R", RETITLE + extra, MISSING[state]))
        found.append(steps)
    return found


STEPS = {(i, f): _steps(i, f) for i in "sua-" for f in "bdt-"}


def _before(steps: list, costs: list[float]) -> list[float]:
    return _with_inserts([min(cost + costs[then] for _, cost, then in steps[state]) for state in range(4)])


def cheapest_edits(initials: str, faults: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Cost and edits (letter, number of the turn, new role) of one conversation.

    ``initials`` has the first letter of each turn's role (``-`` if no proper role has it),
    ``faults`` is b, d, t or ``-`` for blank, duplicate, truncated or sound turns. Among the
    cheapest edits those come first whose letters do in the alphabet.
    """
    steps = [STEPS[pair] for pair in zip(initials, faults)]
    width = isqrt(len(steps)) + 1
    costs, checkpoints = END, {len(steps): END}
    for i in reversed(range(len(steps))):
        costs = _before(steps[i], costs)
        if i % width == 0:
            checkpoints[i] = costs
    total, state, edits = costs[NOTHING], NOTHING, []
    for begin in range(0, len(steps), width):
        end = min(begin + width, len(steps))
        block = [checkpoints[end]]
        for i in reversed(range(begin, end)):
            block.append(_before(steps[i], block[-1]))
        for i in range(begin, end):
            after, now = block[end - i - 1], block[end - i]
            deleted = DELETE + after[state] == now[state]
            while not deleted and INSERT + now[MISSING[state]] == now[state]:
                state = MISSING[state]
                edits.append(("I", None, ROLES[state]))
                deleted = DELETE + after[state] == now[state]
            edit, _, state = next(s for s in steps[i][state] if s[1] + after[s[2]] == now[state])
            edits.append((edit, i, ROLES[state] if edit == "R" else None))
    while END[state] > 0:
        state = MISSING[state]
        edits.append(("I", None, ROLES[state]))
    return int(total), edits


@F.pandas_udf(REPAIR)
def _repairs(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(*pair) for pair in zip(initials, faults)]
    return pd.DataFrame({"cost": [c for c, _ in found],
                         "edits": [[{"edit": e, "turn_no": i, "role": r} for e, i, r in edits] for _, edits in found]})


@dataclass
class Repair:
    """``report`` has a row for each conversation: conv_id, gaps (turn numbers left out),
    blank, duplicate and truncated turns, illegal (neighbours whose roles don't follow each
    other), cost, and audit: the letters of the edits Keep, Rerole, Delete and Insert.
    ``turns`` has the repaired turns: conv_id, nth, role, text."""

    report: DataFrame
    turns: DataFrame


def repair(work: Workspace, turns: DataFrame) -> Repair:
    """Repair ``turns`` (conv_id, turn, role, text; other columns are left out).

    Turns follow ``turn``, null first; equal numbers follow role and text. A turn's first
    fault counts: blank (also a null text), duplicate (the same role and text came before)
    or truncated. Turns without a conv_id form one conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = place_in_order(work, turns.select(*order), order, "place", "turns")
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new"))
    initial, text = F.left("role", F.lit(1)), F.col("text")
    fault = (F.when(~F.coalesce(text.rlike(SOLID), F.lit(False)), "b").when(F.col("new").isNull(), "d")
             .when(~text.rlike(ENDED), "t").otherwise("-"))
    letters = placed.join(firsts, "place", "left").select(
        "conv_id", "turn", F.struct("place", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"),
                                    fault.alias("fault")).alias("letter"))
    joined = lambda part: F.array_join(F.transform("letters", lambda x: x[part]), "")
    talks = letters.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("letter")).alias("letters"),
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps")).select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), F.col("letters")[0]["place"].alias("first"),
        joined("initial").alias("initials"), joined("fault").alias("faults"))
    talks = work.save(talks.withColumn("repair", _repairs("initials", "faults")), "repairs")
    count = lambda letter: F.regexp_count("faults", F.lit(letter)).cast("long")
    proper = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    report = talks.select(
        "conv_id", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        (F.length("initials") - 1 - proper).cast("long").alias("illegal"), F.col("repair.cost").alias("cost"),
        F.array_join("repair.edits.edit", "").alias("audit"))
    steps = talks.select("conv_id", "first", F.posexplode("repair.edits").alias("nth", "e")).where("e.edit != 'D'")
    steps = steps.select("conv_id", "nth", (F.col("first") + F.col("e.turn_no")).alias("place"), F.col("e.role").alias("new_role"))
    repaired = steps.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "nth", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, repaired)
