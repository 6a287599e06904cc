import hashlib
import random
import re

from idaudit.llm.chat_repair import cheapest_edits, edited_turns, repair_report, repaired_conversations


def brute_force(turns, insertions=2):
    """The least (cost, letters) of all edits, tried one by one."""
    if not turns and not insertions:
        return [("", 0, "")]
    found = [("", 0, "")] if not turns else []
    if insertions:
        found += [(r + out, cost + 5, "I" + audit) for out, cost, audit in brute_force(turns, insertions - 1) for r in "ua"]
    if turns:
        late = 5 if turns[0].isupper() else 0
        for out, cost, audit in brute_force(turns[1:], insertions):
            found.append((out, cost + 2, "D" + audit))
            if turns[0] != "-":
                found.append((turns[0].lower() + out, cost + late, "K" + audit))
                found += [(r + out, cost + 1 + late, "R" + audit) for r in "ua"]
    return found


def test_cheapest_edits_match_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        turns = "".join(rng.choice("suauaoSUAO-") for _ in range(rng.randrange(5)))
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == min((c, a) for out, c, a in brute_force(turns) if re.fullmatch("(s?(ua)+)?", out)), turns
        left = "".join(role[0] if role else turns[place].lower() for place, role in edited_turns(turns, audit))
        assert re.fullmatch("(s?(ua)+)?", left)


def test_very_long_conversation():
    cost, audit = cheapest_edits("s" + "ua" * 2000 + "u")
    assert (cost, audit) == (2, "K" * 4001 + "D")


# Made-up turns: conversation, turn, role, text.
TURNS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!"),
    (2, 0, "user", "One?"), (2, 3, "user", "Two."),
    (3, 5, "user", "Same."), (3, 5, "user", "Same."), (3, None, "tool", "x."), (3, 9, "assistant", "cut of"),
    (4, None, None, None), (None, 1, "assistant", "Alone."),
    (5, 1, "", "No role. \n"), (5, 2, "assistant", "Fine.\t"),
]


def test_repaired_conversations(spark):
    frame = spark.createDataFrame([(*row, 0, 0) for row in TURNS], "conv_id long, turn long, role string, text string, at int, old int")
    got = {r.conv_id: r for r in repaired_conversations(frame).collect()}
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 0, 1, 1, "KR"), 3: (3, 0, 1, 1, 2, 6, "RRDD"),
        4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 1, 1, "RK")}
    assert [tuple(t) for t in got[2].turns] == [("user", "One?"), ("assistant", "Two.")]
    assert [tuple(t) for t in got[5].turns] == [("user", "No role. \n"), ("assistant", "Fine.\t")]
    assert repaired_conversations(frame.limit(0)).count() == 0


def test_report_names_conversations_without_turns(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(1,), (1,), (77,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, named).collect()}
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest()),
                   77: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()),
                   None: (0, 0, 0, 0, 0, 2, "D", hashlib.sha256(b"").hexdigest())}
