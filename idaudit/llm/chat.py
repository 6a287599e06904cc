"""Training conversations from reply trees.

A reply tree has one message at its root and any number of replies to each
message.  Every path from the root to a leaf is a branch.  Branches are
ranked by score and each chosen one is written as a single text in which
marks separate the turns.  Inside texts and roles, a backslash breaks up
every string that a model could take for a mark, so a conversation can be
read back exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idaudit.session import reliable_checkpoint

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates in common use reserve for themselves.
CONTROL = (r"<(?=\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?SYS>>|(start|end)_of_turn>|(bos|eos|pad|unk)>)"
           r"|\[(?=/?(INST|SYSTEM_PROMPT|AVAILABLE_TOOLS|TOOL_CALLS|TOOL_RESULTS)\])")
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: backslashes are doubled, then one follows each string's first character."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every reply tree by mean score.

    ``messages`` has ``message`` (never null, no value twice), ``parent``
    (null at a root), ``score``, and any other columns.  Returns these with
    ``branch`` (the leaf's message), ``rank`` and ``depth`` (0 at the root),
    which take the place of columns of these names, one row for each message
    of each chosen branch.  A null score counts as
    0, ties go to the smaller leaf, and a reply whose parent is missing
    begins a tree of its own.

    A message has a place only on a path from a root, so replies that go
    round in a circle are left out.

    Each round joins the jumps from a message to an ancestor with the jumps
    from there, which doubles their reach, so a tree of depth n takes about
    log2(n) rounds.  A message that has reached its root takes no part in
    later rounds, so one very deep tree costs the others nothing.  The same
    jumps then lead from the chosen leaves to all messages above them.  All
    these tables grow with the messages, so none is broadcast.
    """
    known = messages.select(F.col("message").alias("parent"), F.lit(True).alias("known"))
    jumps = reliable_checkpoint(
        messages.select("message", "parent", F.coalesce("score", F.lit(0)).cast("double").alias("total"))
        .join(known, "parent", "left")
        .select("message", F.when(F.col("known"), F.col("parent")).alias("to"), "total",
                F.lit(1).alias("length"), F.col("message").alias("top")))
    rounds = math.ceil(math.log2(max(jumps.count(), 1))) + 1
    climbing, arrived = [jumps.filter("to is not null")], jumps.filter("to is null")
    while len(climbing) <= rounds and not climbing[-1].isEmpty():
        here = climbing[-1]
        above = arrived.unionByName(here).select(
            F.col("message").alias("to"), F.col("to").alias("next"), F.col("total").alias("more"),
            F.col("length").alias("further"), F.col("top").alias("higher"))
        jumped = reliable_checkpoint(
            here.join(above.hint("merge"), "to").select(
                "message", F.col("next").alias("to"), (F.col("total") + F.col("more")).alias("total"),
                (F.col("length") + F.col("further")).alias("length"), F.col("higher").alias("top")))
        climbing.append(jumped.filter("to is not null"))
        arrived = arrived.unionByName(jumped.filter("to is null"))
    leaves = (arrived.join(climbing[0].select(F.col("to").alias("message")), "message", "left_anti")
              .withColumn("rank", F.row_number().over(Window.partitionBy("top").orderBy(
                  F.desc(F.col("total") / F.col("length")), "message")))
              .filter(F.col("rank") <= best))
    path = reliable_checkpoint(
        leaves.select(F.col("message").alias("branch"), "rank", "message", (F.col("length") - 1).alias("depth")))
    for i in range(len(climbing) - 2, -1, -1):
        step = climbing[i].select("message", "to")
        higher = path.join(step.hint("merge"), "message").select(
            "branch", "rank", F.col("to").alias("message"), (F.col("depth") - 2**i).alias("depth"))
        # Each step uses the path twice, so it is written to keep the plan small.
        path = reliable_checkpoint(path.unionByName(higher))
    return messages.drop("branch", "rank", "depth").join(path.hint("merge"), "message")


def format_turns(turns: DataFrame, key: str) -> DataFrame:
    """Write the turns of each ``key`` in order of ``depth`` as one text.

    Returns ``key, formatted, learned``: ``learned`` lists the start and
    length, in code points, of the stretches that a model learns from, which
    are the texts of assistant turns.  Null roles and texts are empty.
    """
    written = turns.select(key, F.struct(
        "depth", F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned")).alias("turn"))
    grouped = written.groupBy(key).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # The running length gives each turn's place; a conversation has few enough turns to hold them in one row.
    return grouped.select(
        key, F.expr(f"array_join(transform(turns, t -> concat(t.head, t.body, '{END}')), '')").alias("formatted"),
        F.expr(f"""aggregate(turns, struct(0 as at, cast(array() as array<struct<start:int,length:int>>) as spans),
            (a, t) -> struct(a.at + char_length(t.head) + char_length(t.body) + {len(END)} as at,
                if(t.learned, array_append(a.spans, struct(a.at + char_length(t.head) as start,
                                                           char_length(t.body) as length)), a.spans) as spans),
            a -> a.spans)""").alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|turn\|>")) - 1, F.lit(0)))

    def turn(written: Column) -> Column:
        role = F.substring_index(written, TEXT, 1)
        body = F.substring(written, F.char_length(role) + len(TEXT) + 1,
                           F.char_length(written) - F.char_length(role) - len(TEXT) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text that a model learns from, read from a formatted conversation."""
    return F.array_join(F.transform(learned, lambda x: unescape(F.substring(formatted, x["start"] + 1, x["length"]))), "")


def threads_as_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees without forks, each turn a reply to the one before it.

    Turns of a ``conv_id`` follow each other by ``turn``; equal or null turn
    numbers are ordered by role and text, and repeated rows are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
            .select("conv_id", "role", "text", F.struct("conv_id", "at").alias("message"),
                    F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent"),
                    F.lit(0.0).alias("score")))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (of role and text, each with a
    line feed), ``loss_chars, loss_sha256`` (of the text to learn from) and
    ``formatted_chars``.
    """
    branches = reply_branches(threads_as_trees(conversations))
    read = (format_turns(branches, "branch")
            .select(F.col("branch.conv_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
                    learned_text(F.col("formatted"), F.col("learned")).alias("loss")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
