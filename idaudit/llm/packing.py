"""Packing tokenised documents into fixed windows with every source in proportion.

Deficit round-robin: in each round every source queue is granted a share of
one window, and sends whole documents as long as its grants cover them; what
is left is carried on.  Grants follow target weights, or else the sizes of the
sources.  Document number i of a queue thus leaves in the first
round whose grants reach the queue's tokens up to and including i, which a
running total gives without going through the rounds.  All documents in the
order of their rounds form one stream, which is cut into windows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idaudit.llm.mixing import source_queue
from idaudit.llm.running import running_total, shuffled_stretch, stretch_of
from idaudit.llm.textarrays import span_hashes, text_slices, word_spans
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Pieces of text whose ids a Python worker remembers.
REMEMBERED = 600_000
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "'"]] = True
# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES_AS_TEXT = {x: chr(x) for x in _PRINTABLE} | {
    x: chr(256 + i) for i, x in enumerate(x for x in range(256) if x not in _PRINTABLE)}


class WordEncoder:
    """Token ids of whole texts, for byte-level vocabularies that drop white space and ignore case.

    Texts are cut where no token can run across: at white space, and between
    an ASCII letter and ASCII punctuation other than an apostrophe.  Each
    distinct piece, told apart by a 64-bit hash, is tokenised once, since
    words repeat.  Special tokens may hold such a cut, so a text with one is
    tokenised whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece.  A plain word goes straight to the model: normalising and splitting leave it whole."""
        word = piece.lower()
        if word.isascii() and word.isalpha():
            return [t.id for t in self.model.tokenize(word)]
        if piece.isalpha() and word.isalpha() and len(word) == len(piece) and is_normalized("NFC", piece) and "\u03a3" not in piece:
            return [t.id for t in self.model.tokenize("".join(map(_BYTES_AS_TEXT.__getitem__, word.encode())))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of UTF-8 texts, and where those of each text begin (one more at the end)."""
        whole = data.tobytes()
        if any(x in whole for x in self.special):
            texts = [self.tokenizer.encode(whole[a:b].decode(), add_special_tokens=False).ids
                     for a, b in zip(offsets[:-1], offsets[1:])]
            return (np.array([x for ids in texts for x in ids], np.uint32),
                    np.concatenate([[0], np.cumsum([len(ids) for ids in texts])]))
        if len(self.places) > REMEMBERED:
            self.forget()
        letter, mark = _LETTER[data], _MARK[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        begins, ends = word_spans(data, offsets, cuts)
        distinct, first, which = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        codes = distinct.tolist()
        for code, a, b in zip(codes, begins[first].tolist(), ends[first].tolist()):
            if code not in self.places:
                self.places[code] = len(self.places)
                self.ids.extend(self.encode_piece(whole[a:b].decode()))
                self.starts.append(len(self.ids))
        at = np.fromiter(map(self.places.__getitem__, codes), np.int64, len(codes))[which]
        starts = np.frombuffer(self.starts, np.int64)
        begin, length = starts[at], starts[at + 1] - starts[at]
        done = np.concatenate([[0], np.cumsum(length)])
        known = np.frombuffer(self.ids, np.uint32) if self.ids else np.zeros(0, np.uint32)
        return known[np.repeat(begin - done[:-1], length) + np.arange(done[-1])], done[np.searchsorted(begins, offsets)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def id_width(vocabulary: str) -> str:
    """Number format that holds every id of a vocabulary."""
    return "<u2" if Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"


def tokenised(docs: DataFrame, vocabulary: str, text_col: str = "text", source_col: str = "source",
              id_col: str = "doc_id", seed: int = 11) -> DataFrame:
    """Token ids of every document, written once: ``row, id, queue, place, tokens, ids``.

    ``ids`` holds 16-bit numbers, or 32-bit ones for a vocabulary that needs
    them, and ends with the end-of-document id.  ``row`` tells repeated rows apart.
    """
    width = id_width(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, edges = word_encoder(vocabulary).encode_slice(data, offsets)
                ids = np.insert(ids, edges[1:], END_OF_DOCUMENT).astype(width)
                edges = edges + np.arange(len(edges))
                packed = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                    None, pa.py_buffer((edges * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                rows = batch.slice(first, len(edges) - 1)
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "queue": rows.column("queue"),
                                                  "tokens": pa.array(np.diff(edges)), "ids": packed})

    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = (docs.select(F.col(id_col).alias("id"), source_queue(F.col(source_col)).alias("queue"),
                           F.col(text_col).alias("text"))
               .mapInArrow(encode, f"id {id_type}, queue string, tokens long, ids binary"))
    return reliable_checkpoint(encoded.withColumn("row", F.monotonically_increasing_id())
                               .withColumn("place", F.xxhash64("id", F.lit(seed))))


# Share of each window for sources without a target weight, if those with one claim all of it.
LEAST_SHARE = 1e-6


def stream_offsets(tokens: DataFrame, window: int = WINDOW, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Where each document begins in the packed stream: ``row, start_at`` (see ``pack`` for ``weights``)."""
    shares = {"1" if source is None else f"0{source}": share for source, share in (weights or {}).items()}
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("target weights must be above 0 and add up to 1 at most")
    # Sources without a weight are one group: they share what is left by size, and so end in the same round.
    group = F.when(F.col("queue").isin(*shares), F.col("queue")).otherwise(F.lit("")) if shares else F.lit("")
    shares[""] = max(1 - sum(shares.values()), LEAST_SHARE)
    queues = tokens.groupBy("queue").agg(F.sum("tokens").alias("queue_tokens")).withColumn("group", group)
    # One row for each weight, and one for all other sources.
    sizes = {name: size for name, size in queues.groupBy("group").agg(F.sum("queue_tokens")).collect()} or {"": 1}
    rounds = F.create_map(*[x for name, size in sizes.items() for x in (F.lit(name), F.lit(size / (shares[name] * window)))])
    # The share of all tokens that is sent before a round.
    before = sum((F.least((F.col("round") - 1) * (shares[name] * window), F.lit(float(size))) for name, size in sizes.items()),
                 F.lit(0.0)) / sum(sizes.values())
    sent = (running_total(tokens.select("row", "queue", "place", "tokens")
                          .withColumn("stretch", shuffled_stretch(F.col("place"))),
                          "tokens", "stretch", ["place", "row"], within=["queue"], name="sent").drop("stretch")
            .join(queues, "queue")
            .withColumn("round", F.ceil(F.col("sent") * rounds[F.col("group")] / F.col("queue_tokens"))))
    stream = running_total(sent.withColumn("stretch", stretch_of(before)), "tokens", "stretch",
                           ["round", "queue", "place", "row"], name="end_at")
    return stream.select("row", (F.col("end_at") - F.col("tokens")).alias("start_at"))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, text_col: str = "text",
         source_col: str = "source", id_col: str = "doc_id", with_ids: bool = True,
         weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens.

    ``weights`` gives sources their share of the tokens of every window, as
    long as they last (None is the null source).  The other sources share the
    rest by size, which is also the rule without weights.

    Returns one row per piece of a document: ``id_col, start`` (its
    document's tokens before it), ``length, ids`` (token ids, unless
    ``with_ids`` is false), ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence).  Every token lies in exactly one
    piece, and all sequences but the last are full.  Null texts are empty:
    their documents have the end-of-document token alone.  Null sources form
    a queue of their own, and repeated rows are packed as often as they
    stand there.
    """
    tokens = tokenised(docs, vocabulary, text_col, source_col, id_col)
    width = np.dtype(id_width(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, edges, data = batch.column("ids").buffers()
            edges = np.frombuffer(edges, np.int32)[batch.column("ids").offset:][:len(batch) + 1] // width.itemsize
            ids = np.frombuffer(data, width, edges[-1]).astype("<u4")
            begin, end = edges[:-1].astype(np.int64), edges[1:].astype(np.int64)
            at = batch.column("start_at").to_numpy()
            pieces = (at + end - begin - 1) // window - at // window + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // window + number
            starts = np.maximum(sequence * window - at[row], 0)
            stops = np.minimum((sequence + 1) * window - at[row], (end - begin)[row])
            cuts = np.append(begin[row] + starts, edges[-1])
            raw = memoryview(ids).cast("B")
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row)), "start": pa.array(starts), "length": pa.array(stops - starts),
                **({"ids": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.view(np.int32)))}
                   if with_ids else {}),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())],
                                      pa.int64()),
                "doc_tokens": pa.array((end - begin)[row]), "sequence_id": pa.array(sequence),
                "offset": pa.array((at[row] + starts) % window)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (stream_offsets(tokens, window, weights).join(tokens.select("row", "id", "ids"), "row")
            .select("id", "start_at", "ids")
            .mapInArrow(cut, f"id {id_type}, start long, length long, {'ids array<int>, ' if with_ids else ''}"
                             "ids_crc32 long, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces in the packed sequences, with a checksum in place of their ids.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    read; by default ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(read_table(spark, folder, "documents"), vocabulary, with_ids=False)
