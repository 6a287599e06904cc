import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from idaudit.llm.chat import format_turns, formatted_conversations, read_turns, reply_branches
from idaudit.llm.url_filter import RULES, filter_urls, rule_table


def test_rules_match_brute_force(spark):
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "org", "com", ""]
    paths = ["", "/", "/en/", "/en/a?b=/es/", "/en", "/es/x#y", "/fr/", "/enx/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "no scheme", "://com/", "a://b://c/en/"]
    rules = [*RULES, ("allow", "example.com/en/a"), ("block", "x.net")]
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark, rules))
    for r in got.collect():
        url = urls[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(rule), rule, verdict) for verdict, rule in rules
                if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith(rule[len(rule.partition("/")[0]):])]
        want = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, want[1], want[2]), url
    assert got.count() == len(urls)


def test_best_branch_of_a_tree(spark):
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 3, 1.0), (5, 3, 2.0), (6, 5, None), (9, 77, 1.0)]
    # Two extra columns have names that the result uses itself.
    messages = spark.createDataFrame([(*r, 0, 0) for r in rows], "message long, parent long, score double, rank int, depth int")
    got = reply_branches(messages, best=2).collect()
    paths = {}
    for r in sorted(got, key=lambda r: r.depth):
        paths.setdefault((r.rank, r.branch), []).append(r.message)
    assert paths == {(1, 4): [1, 3, 4], (2, 6): [1, 3, 5, 6], (1, 9): [9]}


def test_deep_trees_and_circles_of_replies(spark):
    rows = [(i, i - 1 if i else None, 0.0) for i in range(70)] + [(100, 101, 1.0), (101, 100, 1.0), (102, 101, 1.0)]
    got = reply_branches(spark.createDataFrame(rows, "message long, parent long, score double")).collect()
    assert sorted((r.depth, r.message, r.branch) for r in got) == [(i, i, 69) for i in range(70)]


# Made-up texts full of pieces of control strings.
PIECES = st.lists(st.sampled_from(["<|", "|>", "turn", "text", "end", "</s>", "<s>", "[INST]", "[/INST]", "<|x_1|>", "<eos>", "<start_of_turn>", "[TOOL_CALLS]", "\\", "$1", "\n",
                                   "<", "[", "é", " "]), max_size=12).map("".join)


def test_turns_read_back(spark):
    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(PIECES, PIECES), min_size=1, max_size=40))
    def check(turns):
        rows = [(0, i, role, text) for i, (role, text) in enumerate(turns)]
        written = format_turns(spark.createDataFrame(rows, "chat int, depth int, role string, text string"), "chat")
        row = written.select(read_turns(written.formatted).alias("turns"), "formatted").first()
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.formatted.count("<|turn|>") == len(turns)
        assert not any(mark in row.formatted for mark in ("</s>", "<|x_1|>", "<eos>", "<start_of_turn>", "[TOOL_CALLS]"))

    check()


def test_conversations_with_nulls_and_repeats(spark):
    # Made-up turns.
    rows = [(1, 0, "user", None), (1, 1, "assistant", "</s>yes"), (1, 1, "assistant", "</s>yes"), (2, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatted_conversations(frame).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, 14) and got[2].n_turns == 1
    assert got[1].loss_sha256 == hashlib.sha256(b"</s>yes</s>yes").hexdigest()
    assert formatted_conversations(frame.limit(0)).count() == 0
