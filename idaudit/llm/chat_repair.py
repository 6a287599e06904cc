"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn followed
by pairs of a user and an assistant turn.  Each turn can be kept, given
another role or deleted, and empty turns can be inserted.  All ways to edit a
conversation are the paths of a graph.  The weight of a path is one large
integer: its high digits are the cost, and its low digits are the letters of
the edits, one digit for each in a fixed number of places, with zeros after
the last.  The smallest integer is therefore the cheapest repair, and the
first in alphabetical order of those that cost the same.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Digits of the edits in alphabetical order; 0 pads the end.
LETTERS = "_DIKR"
DIGIT_BITS = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may follow in a well-formed conversation: nothing yet (""), or the initial of the last role.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation well-formed.

    ``turns`` has one character for each turn: the initial of its role (any
    but s, u and a stands for other roles), in upper case if the text is
    truncated, or ``-`` if the turn must be deleted.

    ``best`` holds, for each role that may have come last, the smallest weight
    of all edits from a turn on; it is worked out from the last turn to the
    first, and a letter set before others moves them on by one place.
    """
    # Deleting everything is always a repair, so the cheapest one can't have more insertions than that would pay for.
    width = DIGIT_BITS * (len(turns) + (DELETE * len(turns)) // INSERT + 4)
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        return (((rest >> width) + cost << width) + (LETTERS.index(letter) << width - DIGIT_BITS)
                + ((rest & letters) >> DIGIT_BITS))

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        # More than two insertions in a row never pay: without a pair of them, what follows still fits.
        for _ in range(2):
            best = {last: min(best[last], *(edit("I", INSERT, best[role]) for role in FOLLOWS[last] if role != "s"))
                    for last in FOLLOWS}
        return best

    # Ending at any other role would cost more than any repair.
    best = with_insertions({last: 0 if last in COMPLETE else len(turns) * DELETE + 4 * INSERT << width for last in FOLLOWS})
    for turn in reversed(turns):
        late = TRUNCATED if turn.isupper() else 0
        best = with_insertions({last: min(
            [edit("D", DELETE, best[last])]
            + [edit("K", late, best[role]) for role in FOLLOWS[last] if role == turn.lower()]
            + [edit("R", REROLE + late, best[role]) for role in FOLLOWS[last] if role != "s" and turn != "-"])
            for last in FOLLOWS})
    digits = best[""] & letters
    audit = (LETTERS[digits >> place & 7] for place in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return best[""] >> width, "".join(audit).rstrip("_")


def edited_turns(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that the edits leave: place of the old turn (none if inserted) and new role (none if kept)."""
    out, place, last = [], 0, ""
    for letter in audit:
        if letter == "K":
            last = turns[place].lower()
            out.append((place, None))
        elif letter != "D":
            last = FOLLOWS[last][-1]
            out.append((place if letter == "R" else None, ROLES[last]))
        place += letter != "I"
    return out


def _repair(turns: pd.Series) -> pd.DataFrame:
    rows = [(*cheapest_edits(t), t) for t in turns]
    return pd.DataFrame({"cost": [cost for cost, _, _ in rows], "audit": [audit for _, audit, _ in rows],
                         "turns": [[{"place": p, "role": r} for p, r in edited_turns(t, audit)] for _, audit, t in rows]})


def last_character(text: Column) -> Column:
    """The last character of a text that isn't ASCII white space; empty if there is none."""
    return F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)


def repaired_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Check and repair every conversation of ``turns`` (``key, turn, role, text``).

    A turn's first fault counts: it is *blank*, a *duplicate* of an earlier
    turn with the same role and text, or *truncated*, which is when its text
    doesn't end in one of ``.!?``.  Blank and duplicate turns are always deleted.

    Returns one row per conversation: ``key``; ``gaps`` (turn numbers missing
    between the smallest and the largest); the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, and of ``illegal`` neighbours,
    whose roles can't follow each other; ``cost`` and ``audit`` of the repair
    (a letter for each edit: Keep, Rerole, Delete, Insert); and ``turns``, the
    repaired conversation as ``role, text``.

    Turns are ordered by ``turn``, null first, then by role and text.  Null
    roles and texts count as one space, so that such texts are blank.  Rows
    without a key form one conversation, and other columns are ignored.  A
    conversation is held in one row, as its result is.
    """
    rows = turns.select(F.col(key).alias("key"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    same = Window.partitionBy("key", "role", "text").orderBy("turn")
    last = last_character(F.col("text"))
    fault = (F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    known = F.when(initial.isin(*ROLES), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    whole = (rows.withColumns({"at": F.row_number().over(order), "fault": fault,
                               "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
             .groupBy("key")
             .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
                  *count.values(), F.count_if("illegal").alias("illegal"),
                  F.sort_array(F.collect_list(F.struct("at", code.alias("code"), "role", "text"))).alias("old")))
    repair = F.pandas_udf(_repair, "cost long, audit string, turns array<struct<place int, role string>>")
    fixed = whole.withColumn("repair", repair(F.array_join("old.code", "")))
    return fixed.select(
        F.col("key").alias(key), "gaps", *count, "illegal", "repair.cost", "repair.audit",
        F.transform("repair.turns", lambda t: F.struct(
            F.coalesce(t["role"], F.get("old.role", t["place"])).alias("role"),
            F.coalesce(F.get("old.text", t["place"]), F.lit("")).alias("text"))).alias("turns"))


def repair_report(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repair of every conversation that ``conversations`` names, with a hash in place of its turns.

    ``repaired_sha256`` is the hash of the lines ``role:text``.  A conversation
    without any turn has zeros, an empty ``audit`` and the hash of an empty text.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    repaired = repaired_conversations(turns, key).withColumn("lines", lines)
    named = conversations.select(F.col(key).alias("named")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (named.join(repaired, F.col("named").eqNullSafe(F.col(key)), "left")
            .select(F.col("named").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("lines", F.lit("")).cast("binary"), 256).alias("repaired_sha256")))
