import os
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from idaudit.llm.packing import END_OF_DOCUMENT, VOCABULARY, pack

SCHEMA = "doc_id long, text string, source string, offset int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_every_token_lies_in_one_piece(spark, vocabulary):
    rows = [(i, f"It's word{i}, said A{i}'s friend... " * (i % 17), "abc"[i % 3] if i % 7 else None, i) for i in range(120)]
    # Made-up texts: odd letters, a special token's string, a very long word.
    rows += [(200, None, "a", 0), (201, "", "a", 0), (202, "ÉCOLE é́. Σας ½.² <|endoftext|> x", None, 0),
             (203, "x" * 5000 + " y", "b", 0), (204, "same", "b", 0), (204, "same", "b", 0), (None, "no id", "b", 0)]
    got = pack(spark.createDataFrame(rows, SCHEMA), vocabulary, window=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = sorted([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, END_OF_DOCUMENT] for r in rows)

    stream = sorted(got, key=lambda r: (r.sequence_id, r.offset))
    documents, windows = [], defaultdict(int)
    for piece in stream:
        assert len(piece.ids) == piece.length > 0
        assert piece.offset == windows[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece.ids))
        windows[piece.sequence_id] += piece.length
        if piece.start == 0:
            documents.append([])
        assert piece.start == len(documents[-1])
        documents[-1] += piece.ids
        if piece.start + piece.length == piece.doc_tokens:
            assert documents[-1][-1] == END_OF_DOCUMENT
    assert sorted(documents) == want
    assert [windows[i] for i in range(len(windows) - 1)] == [64] * (len(windows) - 1)


def test_windows_hold_sources_in_proportion(spark, vocabulary):
    rows = [(i, "one two three " * 3, "large" if i % 4 else "small", 0) for i in range(400)]
    got = pack(spark.createDataFrame(rows, SCHEMA), vocabulary, window=200)
    small = {r[0] for r in rows if r[2] == "small"}
    shares = defaultdict(lambda: [0, 0])
    for piece in got.collect():
        shares[piece.sequence_id // 4][piece.doc_id in small] += piece.length
    assert all(0.15 < b / (a + b) < 0.35 for a, b in shares.values())


def test_windows_follow_target_weights(spark, vocabulary):
    sources = ["large", "large", "large", "small", None]
    rows = [(i, "one two three " * 3, sources[i % 5], 0) for i in range(600)]
    got = pack(spark.createDataFrame(rows, SCHEMA), vocabulary, window=200, weights={"small": 0.5, None: 0.25}).collect()
    assert sum(p.length for p in got) == 600 * got[0].doc_tokens
    # The small source ends after 120 of its documents, which fill half of the windows up to there.
    last = 120 * got[0].doc_tokens * 2 // 200
    shares = defaultdict(lambda: defaultdict(int))
    for piece in got:
        shares[piece.sequence_id // 4][sources[piece.doc_id % 5]] += piece.length
    for part in range(last // 4):
        whole = sum(shares[part].values())
        assert abs(shares[part]["small"] / whole - 0.5) < 0.1 and abs(shares[part][None] / whole - 0.25) < 0.1
    assert shares[max(shares)]["small"] == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame(rows, SCHEMA), vocabulary, weights={"small": 1.5})


def test_empty_table(spark, vocabulary):
    assert pack(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
