import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from idaudit.llm import language_id
from idaudit.operators import components
from idaudit.operators.components import connected_components
from idaudit.llm.exact_dedup import exact_duplicates
from idaudit.llm.fingerprints import anchors, edited_fingerprints, fingerprint, likeness
from idaudit.llm.language_id import predict_languages
from idaudit.llm.line_dedup import without_repeated_lines
from idaudit.llm.mixing import mixed_rows, mixture
from idaudit.llm.near_dedup import near_duplicates, parity
from idaudit.llm.passages import chains, repeated_passages
from idaudit.session import reliable_checkpoint

# Extra columns take names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, node int, size int, _id int"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(10**6)) for _ in range(n)]


def documents(spark, texts, ids=None):
    rows = [(i, t, "en", "abc"[n % 3] if n % 5 else None, 0, 0, 0)
            for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Made-up rows with nulls, repeats, empty texts and a very long one."""
    texts = [None, "", " \n ", "one", "one", " ".join(words(1, 60_000)), "é" * 30, None, "same", "same"]
    return documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, None, 8, 8])


OPERATORS = [exact_duplicates, edited_fingerprints, predict_languages, without_repeated_lines, mixture, near_duplicates]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_odd_rows_and_empty_tables(spark, operator):
    odd = odd_documents(spark)
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, i) for i in range(501, 560)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {x: find(x) for x in root} and len(got) == len(root)


def test_finished_groups_leave_the_rounds(spark, monkeypatch):
    written = []

    def counted(df, files=None):
        written.append(reliable_checkpoint(df, files))
        return written[-1]

    monkeypatch.setattr(components, "reliable_checkpoint", counted)
    # Many groups of three, and a chain that takes several rounds.
    links = [(3 * i, 3 * i + j) for i in range(1000) for j in (1, 2)] + [(i, i + 1) for i in range(5000, 5040)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == {**{i: i // 3 * 3 for i in range(3000)}, **{i: 5000 for i in range(5000, 5041)}}
    assert sum(df.count() for df in written) < 4 * len(links)


def test_exact_duplicates(spark):
    texts = ["hot"] * 500 + [f"t{i % 90}" for i in range(200)] + [None, ""]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for r in exact_duplicates(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_mixture_meets_targets(spark):
    texts = [" ".join(["w"] * (1 + i % 9)) for i in range(3000)]
    docs = documents(spark, texts)
    got = mixture(docs).collect()
    taken, target, size = defaultdict(int), {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in got:
        assert r.size == len(texts[r.doc_id].split()) and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) < 40 for s in target)
    # Weights 5, 2, 1, 5 for a, b, c and null: what is over two passes is shared again until no target is above.
    weights, budget, want = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(size.values()), {}
    while full := [s for s in weights if s not in want
                   and budget * weights[s] / sum(w for x, w in weights.items() if x not in want) > 2 * size[s]]:
        budget -= sum(2 * size[s] for s in full)
        want |= {s: 2 * size[s] for s in full}
    left = {s: w for s, w in weights.items() if s not in want}
    want |= {s: budget * w / sum(left.values()) for s, w in left.items()}
    assert all(abs(target[s] - want[s]) < 1e-6 * want[s] for s in want)
    assert mixture(docs).agg(F.sum("taken")).first()[0] == sum(taken.values())
    assert mixed_rows(docs).count() == sum(r.passes for r in got)


@pytest.mark.parametrize("budget", [0.02, 0.3, 1.5])
def test_mixture_cuts_the_order_at_the_budget(spark, budget):
    # Made-up sources: one with a very long text, one whose rows mostly repeat an id.
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(400)] + [(900, "w " * 700, "a")] + [(901, "w w", "c")] * 150
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture(docs, budget=budget).collect()
    place = dict(docs.select("doc_id", F.xxhash64("doc_id", F.lit(7))).distinct().collect())
    source, words = {r[0]: r[2] for r in rows}, defaultdict(int)
    for r in got:
        words[r.doc_id] += r.size
    facts = {source[r.doc_id]: (r.source_size, r.target) for r in got}
    finish, queued = {}, defaultdict(int)
    for i in sorted(words, key=place.get):
        queued[source[i]] += words[i]
        size, target = facts[source[i]]
        finish |= {(i, n): (n * size + queued[source[i]]) / target for n in range(2)}
    mixed, want = 0, defaultdict(int)
    for i, n in sorted(finish, key=finish.get):
        mixed += words[i]
        if mixed > budget * sum(words.values()):
            break
        want[i] += 1
    assert {r.doc_id: r.passes for r in got} == {i: want[i] for i in words}


@pytest.mark.parametrize("similarity", [85, 80])
def test_near_duplicates_match_brute_force(spark, similarity):
    texts = []
    for group in range(6):
        base = words(group, 200)
        for copy in range(30):
            changed, rng = list(base), random.Random(100 * group + copy)
            for _ in range(rng.randrange(8)):
                changed[rng.randrange(200)] = f"x{rng.random()}"
            texts.append(" ".join(changed).upper() if copy % 7 == 0 else " ".join(changed))
    texts += ["a b", "A  b", "", None]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), similarity=similarity).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(x) for x in sets]


def test_the_least_similarity_can_be_set(spark):
    base = words(1, 200)
    # Four changes leave 176 of 196 shingles, so 176 of 216 in all: 0.81.
    texts = [" ".join(base), " ".join(f"x{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(base))]
    docs = documents(spark, texts)
    assert near_duplicates(docs, similarity=80).filter("kept").count() == 1
    assert near_duplicates(docs, similarity=85).filter("kept").count() == 2


def test_repeated_lines_go(spark):
    line = "a line that many documents have in common"
    texts = [f"first\n{line}\nx\ny", f"second\n\n{line}\nx\nz", f"{line}\n{line}", "yes\nno", "yes\nno", None]
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("second\n\nz", 2), 2: ("", 2), 3: ("yes\nno", 0), 4: ("yes\nno", 0), 5: (None, 0)}


def test_only_whole_runs_of_lines_are_repeats(spark):
    short = [f"item {i}" for i in range(8)]
    texts = [f"Yes.\nthe {i}th long line, which no other text has" for i in range(12)]
    # Each line of the list occurs alone before the list does.
    texts += [f"{line}\n{' '.join(words(i, 9))}" for i, line in enumerate(short)]
    texts += ["\n".join(["menu of one text", *short]), "\n".join(["and of the next", *short, "end"])]
    texts += ["\n".join(["ha"] * 12), "\n".join(["ho"] * 30)]
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [*texts[:-3], "and of the next\nend", texts[-2], "\n".join(["ho"] * 10)]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = ["a", "bb", "cc c", "seven c", "eleven char", "line of 19 characte", "this line has over 20 characters", "and so has this other line"]
    texts = ["\n".join(rng.choices(lines[:3] if i % 5 else lines, k=rng.randrange(12)) + [f"own {i}"] + rng.choices(lines, k=3))
             for i in range(60)]
    seen, want = set(), []
    for text in texts:
        own = text.split("\n")
        # All stretches of lines that reach 20 characters, by their end: what ended before a stretch begins can repeat in it.
        stretches = [(b, a, tuple(own[a:b])) for a in range(len(own)) for b in range(a + 1, len(own) + 1)
                     if sum(map(len, own[a:b])) >= 20]
        gone = {i for b, a, lines_ in stretches for i in range(a, b)
                if lines_ in seen or any(e <= a and lines_ == other for e, _, other in stretches)}
        seen |= {lines_ for _, _, lines_ in stretches}
        want.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want and want != texts


def test_equal_rows_keep_their_lines(spark):
    texts = ["a line that stands in two equal rows\nand another one of more than 20 characters"] * 3
    got = without_repeated_lines(documents(spark, texts, [1, 1, 2])).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, texts[0]), (1, texts[0]), (2, "")]


def test_passages_are_found_and_clean_texts_left_alone(spark):
    passage = words(50, 70)
    fuzzy = [w if i % 25 else "other" for i, w in enumerate(passage, 1)]
    texts = [" ".join(words(i, 150) + (passage if i in (3, 8) else fuzzy if i == 11 else []) + words(i + 99, 90))
             for i in range(20)]
    got = repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == {3, 8, 11} and {r.source_id for r in got} == {3}
    assert all(r.first_word == 150 and r.n_words == 70 for r in got if r.doc_id != 3)
    assert repeated_passages(odd_documents(spark)).count() == 0


def test_all_passages_of_two_documents_are_found(spark):
    header, fragment, footer = words(1, 80), words(2, 30), words(3, 120)
    texts = [" ".join(header + words(10 + i, 60) + fragment + words(20 + i, 70) + footer) for i in range(2)]
    got = repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.source_id, r.source_word) for r in got) == [
        (i, at, n, 0, at) for i in range(2) for at, n in ((0, 80), (240, 120))]


def test_passages_whose_parts_occur_earlier(spark):
    passage = words(1, 100)
    texts = [" ".join(words(10 + i, 60) + passage[30 * i:30 * i + 40] + words(20 + i, 60)) for i in range(3)]
    texts += [" ".join(words(30 + i, 70) + passage + words(40 + i, 50)) for i in range(2)]
    got = repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.source_id) for r in got) == [(3, 70, 100, 3), (4, 70, 100, 3)]


def test_every_exact_repeat_is_found_and_most_changed_ones(spark):
    rng = random.Random(6)
    source = [words(100 + i, 400) for i in range(20)]
    texts, exact, changed = [" ".join(t) for t in source], [], []
    for i in range(160):
        # Copies of overlapping parts, so that the seeds of one passage first occur in several texts.
        text, n = source[i % 20], rng.randrange(61, 120)
        at = rng.randrange(400 - n)
        part = list(text[at:at + n])
        if i % 2:
            for k in rng.sample(range(n), n // 12):
                part[k] = f"x{rng.random()}"
        (changed if i % 2 else exact).append(len(texts))
        texts.append(" ".join(words(1000 + i, 30) + part + words(2000 + i, 30)))
    clean = [len(texts) + i for i in range(20)]
    texts += [" ".join(words(3000 + i, 200)) for i in range(20)]
    order = rng.sample(range(len(texts)), len(texts))
    got = {r.doc_id for r in repeated_passages(documents(spark, [texts[i] for i in order], order)).collect()}
    assert got >= set(exact) and not got & set(clean)
    assert len(got & set(changed)) >= 0.9 * len(changed)


def test_chains_rise_in_both_texts():
    found = chains([(i, i + 100) for i in range(0, 50, 5)] + [(7, 3), (500, 120)])
    assert found[0] == [(i, i + 100) for i in range(0, 50, 5)] and sum(map(len, found)) == 12


def test_fingerprints(spark):
    texts = [" ".join(words(i, 30 + 40 * i)) for i in range(30)]
    texts[7] = texts[3]
    got = {r.doc_id: r for r in edited_fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        moved, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - moved] + following[:moved]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].near_edited > 0.5 > 0.1 > got[i].near_next
    assert got[7].fingerprint == got[3].fingerprint
    assert likeness("", "") == 1 and likeness("", got[3].fingerprint) == 0


def test_anchors_of_a_shared_passage(spark):
    shared = " ".join(words(1, 60))
    texts = ["é " + " ".join(words(2, 500)) + shared, shared + " ".join(words(3, 20)), None, "short", ""]
    found = defaultdict(dict)
    for r in anchors(documents(spark, texts)).collect():
        found[r.doc_id][r.code] = r.at
    common = found[0].keys() & found[1].keys()
    begin = texts[0].encode().index(shared.encode())
    assert {found[0][c] - found[1][c] for c in common} == {begin} and set(found) == {0, 1}
    assert common == {c for c, at in found[1].items() if at + 20 <= len(shared)}
    assert anchors(documents(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_many_languages_share_the_landmarks(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANDMARKS", 60)
    # Made-up languages, each with its own words.
    rows = [(n, " ".join(random.Random(n).choices(words(n % 30, 40), k=30)), f"l{n % 30}") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes, sums = [], language_id.kernel_sums
    monkeypatch.setattr(language_id, "kernel_sums", lambda *a: sizes.append(len(a[1])) or sums(*a))
    got = predict_languages(docs).join(docs, "doc_id").filter("held_out")
    assert got.filter("lang = lang_pred").count() > 0.95 * got.count() > 100 and sizes == [60]


def test_no_language_is_left_out(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_TEXTS", 400)
    # Made-up languages with ten texts each, more of them than the model once held.
    rows = [(n, " ".join(random.Random(n).choices(words(n % 250, 12), k=30)), f"l{n % 250}") for n in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert predict_languages(docs).select("lang_pred").distinct().count() == 250


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for shared, own in ((0, 1), (40, 3), (3000, 500), (0, 5000)):
        sets = rng.integers(0, 2**63, shared + 2 * own, dtype=np.uint64)
        a, b = sets[:shared + own], np.concatenate([sets[:shared], sets[shared + own:]])
        differing = sum(int(x).bit_count() for x in (parity(a) ^ parity(b)).view(np.uint64))
        assert differing <= 2 * own
