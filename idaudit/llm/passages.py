"""Passages that repeat across documents, also with small changes, by chaining shared seeds.

Seeds are six-word stretches.  Of every ``WINDOW`` neighbouring stretches the
one with the smallest hash is taken, so equal passages have equal seeds.
Each seed is matched with its first occurrence in the corpus, which gives
one match for each place however often a passage repeats.  The seeds of a
passage may first occur apart from each other, in texts that share only parts
of it; so stretches of ``MIN_WORDS`` words are taken and matched in the same way,
whose first occurrence holds a whole passage.  The matches of
two documents are chained in order, with a cost for gaps.  A chain may hold
several passages, so the words around each match that no passage covers yet
are aligned to find where its passage begins and ends and how many of its
words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.llm.textarrays import shingle_hashes, text_slices, word_hashes
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

SEED_WORDS = 6
WINDOW = 12
MIN_WORDS = 50
MIN_LIKENESS = 0.8
# Chains over fewer words aren't aligned: the rest of a long enough passage would have more seeds.
MIN_CHAIN = 20
GAP_COST = 0.2
SEED_GAIN = 12.0
BLOCK = 128
# Changed words that an alignment steps over at once, and equal words that it needs to go on.
MAX_CHANGE, RESUME = 24, 3
# Marks the matches of a chain among the blocks of its two texts, which are sides 0 and 1.
CHAIN = 2


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield words[a:b]


def seed_places(words: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds of ``size`` words; a text too short for a passage has none.

    Two texts that share ``size + WINDOW - 1`` words in a row have a seed there in common.
    """
    if len(words) < max(MIN_WORDS, size):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = shingle_hashes(words, size)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return at, hashes[at].view(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = list(text_words(batch.column("text")))
        for size in (SEED_WORDS, MIN_WORDS):
            found = [seed_places(words, size) for words in texts]
            rows = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(rows)),
                "at": pa.array(np.concatenate([np.zeros(0, np.int64), *(at for at, _ in found)]).astype(np.int32)),
                "seed": pa.array(np.concatenate([np.zeros(0, np.int64), *(code for _, code in found)])),
                "whole": pa.array(np.full(len(rows), size == MIN_WORDS))})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words as 16-bit hashes in blocks of ``BLOCK``: enough to align two passages that seeds have matched."""
    for batch in batches:
        rows, numbers, words = [], [], []
        for row, text in enumerate(text_words(batch.column("text"))):
            if len(text) >= MIN_WORDS:
                short = (text >> np.uint64(48)).astype("<u2")
                for first in range(0, len(short), BLOCK):
                    rows.append(row)
                    numbers.append(first // BLOCK)
                    words.append(short[first:first + BLOCK].tobytes())
        yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(pa.array(rows, pa.int64())),
                                          "block": pa.array(numbers, pa.int32()), "words": pa.array(words, pa.binary())})


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Best chains of matches that rise in both texts, each match in one chain at most.

    A match gains ``SEED_GAIN`` and a gap costs ``GAP_COST`` for each word in
    either text.  A Fenwick tree over the places in the second text keeps the
    best chain that ends before a place.
    """
    matches = sorted(matches)
    rank = {b: i + 1 for i, b in enumerate(sorted({b for _, b in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    scores, previous = [], []
    for i, (a, b) in enumerate(matches):
        best, at = (GAP_COST * (a + b), -1), rank[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        scores.append(SEED_GAIN + best[0] - GAP_COST * (a + b))
        previous.append(best[1])
        at, value = rank[b], (scores[i] + GAP_COST * (a + b), i)
        while at < len(tree):
            tree[at] = max(tree[at], value)
            at += at & -at
    used, out = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = previous[i]
        if chain:
            out.append(chain[::-1])
    return out


def _chain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, spans = [], []
        for row, matches in enumerate(batch.column("matches").to_pylist()):
            # A text that repeats a few words over and over matches one place many times: its best chain is short.
            for i, chain in enumerate(chains([(m["at"], m["source_at"]) for m in matches])):
                if i == 0 or chain[-1][0] + SEED_WORDS - chain[0][0] >= MIN_CHAIN:
                    rows.append(row)
                    spans.append((*chain[0], *chain[-1], np.array(chain, "<i4").tobytes()))
        columns = zip(*spans) if spans else [[]] * 5
        yield pa.RecordBatch.from_pydict(
            {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "source_id")}
            | {c: pa.array(x, pa.binary() if c == "chain" else pa.int32()) for c, x in zip(
                ("at", "source_at", "end", "source_end", "chain"), columns)})


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Align two word sequences from their starts: words covered in each, and how many agree.

    Where they differ, the alignment goes on at the nearest place with
    ``RESUME`` equal words, and ends if there is none within ``MAX_CHANGE`` words.
    """
    i = j = equal = 0
    end = (0, 0)
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + n] != b[j:j + n])
        run = int(differ[0]) if len(differ) else n
        i, j, equal = i + run, j + run, equal + run
        if run:
            end = (i, j)
        left, right = (np.lib.stride_tricks.sliding_window_view(x, RESUME) if len(x) >= RESUME else np.zeros((0, RESUME))
                       for x in (a[i:i + MAX_CHANGE], b[j:j + MAX_CHANGE]))
        same = np.argwhere((left[:, None] == right[None]).all(axis=2))
        if not len(same):
            return *end, equal
        di, dj = same[same.sum(axis=1).argmin()]
        i, j = i + int(di), j + int(dj)


def chain_passages(words: np.ndarray, source: np.ndarray, chain: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """All passages along a chain: first word and number of words in each text, and the share that agrees."""
    found: list[tuple[int, int, int, int, float]] = []
    covered = 0
    for at, source_at in chain.tolist():
        if at < covered:
            continue
        before, source_before, equal = extend(words[:at][::-1], source[:source_at][::-1])
        after, source_after, more = extend(words[at:], source[source_at:])
        covered = at + max(after, 1)
        length = max(before + after, source_before + source_after)
        if before + after >= MIN_WORDS and equal + more >= MIN_LIKENESS * length:
            # Backwards, the alignment may step over a change that stopped it before: then this passage holds the last ones.
            while found and found[-1][0] >= at - before:
                found.pop()
            found.append((at - before, before + after, source_at - source_before, source_before + source_after,
                          (equal + more) / length))
    return found


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, blocks in enumerate(batch.column("blocks").to_pylist()):
            sides, first = [], []
            for side in (0, 1):
                own = sorted((x["block"], x["words"]) for x in blocks if x["side"] == side)
                sides.append(np.frombuffer(b"".join(w for _, w in own), "<u2"))
                first.append(own[0][0] * BLOCK)
            chain = np.frombuffer(next(x["words"] for x in blocks if x["side"] == CHAIN), "<i4").reshape(-1, 2)
            for at, n, source_at, source_n, agree in chain_passages(*sides, chain - first):
                rows.append(row)
                found.append((at + first[0], n, source_at + first[1], source_n, agree))
        columns = list(zip(*found)) if found else [[]] * 5
        yield pa.RecordBatch.from_pydict(
            {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "source_id")}
            | {c: pa.array(x, pa.int64()) for c, x in zip(("first_word", "n_words", "source_word", "source_words"), columns)}
            | {"likeness": pa.array(columns[4], pa.float64())})


def repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that a document shares with an earlier one.

    Returns ``id_col, first_word, n_words, source_id, source_word,
    likeness``: the passage's place in words, the document that has it first
    and its place there, and the share of words that agree.  A document that
    has a passage first has a row for it too, with itself as source.
    Documents without such a passage don't appear, nor do texts of fewer than
    ``MIN_WORDS`` words or null.  Every exact repeat of ``MIN_WORDS + WINDOW - 1``
    words is found; shorter and changed ones are unless all their seeds first
    occur in other texts, each with too little of the passage.  Rows without an id can't be named in the
    result and are left out; rows that repeat an id count as one document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    seeds = texts.mapInArrow(_seeds, f"id {id_type}, at int, seed long, whole boolean")
    # Written out so that the join can split a seed that very many texts have.
    first = reliable_checkpoint(
        seeds.groupBy("seed").agg(F.min(F.struct("id", "at")).alias("source"), F.max("id").alias("last"))
        .filter("last <> source.id").drop("last"))
    # A stretch as long as a passage counts as two seeds in it, which is enough for a chain.
    inside = F.explode(F.when(F.col("whole"), F.array(F.lit(0), F.lit(MIN_WORDS // 2))).otherwise(F.array(F.lit(0))))
    matches = (seeds.join(first, "seed").filter("id <> source.id")
               .select("id", F.col("source.id").alias("source_id"), "at", F.col("source.at").alias("source_at"), inside.alias("inside"))
               .groupBy("id", "source_id")
               .agg(F.collect_set(F.struct((F.col("at") + F.col("inside")).alias("at"),
                                           (F.col("source_at") + F.col("inside")).alias("source_at"))).alias("matches"),
                    (F.max(F.col("at") + F.col("inside")) - F.min("at") + SEED_WORDS).alias("reach"))
               .filter(F.col("reach") >= MIN_CHAIN).drop("reach"))
    found = reliable_checkpoint(
        matches.mapInArrow(_chain_pairs, f"id {id_type}, source_id {id_type}, at int, source_at int, end int, "
                                         "source_end int, chain binary"))

    def sides(own: str, begin: str, end: str, side: int) -> DataFrame:
        return found.select("id", "source_id", "at", "source_at", F.lit(side).alias("side"), F.col(own).alias("of"),
                            F.explode(F.expr(f"sequence(greatest(0, {begin} div {BLOCK} - 1), {end} div {BLOCK} + 1)"))
                            .alias("block"))

    blocks = texts.mapInArrow(_blocks, f"id {id_type}, block int, words binary").withColumnRenamed("id", "of")
    aligned = reliable_checkpoint(
        sides("id", "at", "end", 0).unionByName(sides("source_id", "source_at", "source_end", 1))
        .join(blocks, ["of", "block"]).drop("of")
        .unionByName(found.select("id", "source_id", "at", "source_at", F.lit(CHAIN).alias("side"), F.lit(0).alias("block"),
                                  F.col("chain").alias("words")))
        .groupBy("id", "source_id", "at", "source_at")
        .agg(F.collect_list(F.struct("side", "block", "words")).alias("blocks"))
        .mapInArrow(_align, f"id {id_type}, source_id {id_type}, first_word long, n_words long, source_word long, "
                            "source_words long, likeness double"))
    later = (aligned.groupBy("id", "source_id", "first_word", "n_words")
             .agg(F.min("source_word").alias("source_word"), F.max("likeness").alias("likeness")))
    # Later repeats of one passage begin at about the same word of its first document.
    origin = (aligned.groupBy(F.col("source_id").alias("id"), F.floor(F.col("source_word") / MIN_WORDS))
              .agg(F.min("source_word").alias("first_word"),
                   F.max(F.col("source_word") + F.col("source_words")).alias("end"))
              .select("id", F.col("id").alias("source_id"), "first_word", (F.col("end") - F.col("first_word")).alias("n_words"),
                      F.col("first_word").alias("source_word"), F.lit(1.0).alias("likeness")))
    return (later.unionByName(origin)
            .select(F.col("id").alias(id_col), "first_word", "n_words", "source_id", "source_word", "likeness"))


def documents_with_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every long passage that a document shares with an earlier one."""
    return repeated_passages(read_table(spark, folder, "documents"))
