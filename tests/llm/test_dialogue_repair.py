"""Conversation repair against trying all edits. All chat turns are made up for the test."""

import hashlib
import random
from functools import lru_cache

import pytest

from martforge.llm import dialogue_repair
from martforge.llm.dialogue_repair import cheapest_edits, repair_report, repaired_turns


def all_edits(turns):
    """(cost, edits) of the best repair, found by trying every edit at every turn."""
    @lru_cache(None)
    def rest(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        other = "a" if last == "u" else "u"
        if inserted < 3:
            options.append((5, "I", i, other, inserted + 1))
        if i < len(turns):
            turn = turns[i]
            options.append((2, "D", i + 1, last, inserted))
            if turn not in "-=":
                extra = 5 * turn.isupper()
                options.append((1 + extra, "R", i + 1, other, inserted))
                if turn.lower() == other or turn.lower() == "s" and last == "":
                    options.append((extra, "K", i + 1, turn.lower(), inserted))
        out = []
        for cost, edit, *step in options:
            if step:
                more, edits = rest(*step)
                cost, edit = cost + more, edit + edits
            out.append((cost, edit))
        return min(out, default=(1 << 30, ""))

    return rest(0, "", 0)


def test_search_finds_the_least_of_all_cheapest_edits():
    rng = random.Random(3)
    for length in range(9):
        for _ in range(250):
            turns = "".join(rng.choices("suaxSUAX-=", k=length))
            assert cheapest_edits(turns) == all_edits(turns), turns


def test_long_conversations_take_the_same_path():
    rng = random.Random(4)
    turns = "".join(rng.choices("uaUA-s", k=900))
    assert cheapest_edits(turns) == all_edits_in_a_row(turns)


def all_edits_in_a_row(turns):
    """As all_edits, from the end to the start, for long conversations."""
    best = {last: (0, "") if last in ("", "a") else (5, "I") for last in ("", "s", "u", "a")}
    best["s"] = (10, "II")
    for turn in reversed(turns):
        now = {}
        for last in best:
            other = "a" if last == "u" else "u"
            extra = 5 * turn.isupper()
            options = [(best[last][0] + 2, "D" + best[last][1])]
            if turn not in "-=":
                options.append((best[other][0] + 1 + extra, "R" + best[other][1]))
                if turn.lower() == other or turn.lower() == "s" and last == "":
                    options.append((best[turn.lower()][0] + extra, "K" + best[turn.lower()][1]))
            now[last] = min(options)
        before = dict(now)
        for last in now:
            other = "a" if last == "u" else "u"
            now[last] = min(now[last], (before[other][0] + 5, "I" + before[other][1]))
        best = now
    return best[""]


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "assistant", "Yes and"), (2, 5, "assistant", "Two!"),
    (3, None, None, None), (3, None, "user", " \n"),
    (None, 2, "user", "Who?"), (None, None, "assistant", "Me. "),
]


@pytest.mark.parametrize("held", [dialogue_repair.HELD_BYTES, 1])
def test_report_and_turns(spark, monkeypatch, held):
    monkeypatch.setattr(dialogue_repair, "HELD_BYTES", held)
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, kind int")
    rows = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi.\nassistant:Hello.")),
        2: (3, 0, 1, 1, 2, 4, "KDDK", sha("user:One?\nassistant:Two!")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        None: (0, 0, 0, 0, 0, 2, "RR", sha("user:Me. \nassistant:Who?")),
    }
    left = {(r["conv_id"], r["position"]): (r["edit"], r["role"], r["text"]) for r in repaired_turns(turns).collect()}
    assert left[None, 0] == ("R", "user", "Me. ") and left[2, 1] == ("K", "assistant", "Two!") and len(left) == 7


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).collect() == [] and repaired_turns(empty).collect() == []
