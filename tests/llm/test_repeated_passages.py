"""Removal of repeated passages and suffix sorting against brute force."""

from collections import Counter

import numpy as np
import pytest

from martforge.llm import repeated_passages, suffix_order
from martforge.llm.repeated_passages import without_repeats
from martforge.llm.suffix_order import sorted_suffixes


@pytest.mark.parametrize("memory, names, block", [(1 << 20, 1 << 20, 1 << 20), (16, 2, 3)])
def test_suffixes_are_sorted_with_their_common_prefixes(monkeypatch, memory, names, block):
    """Also when queues go to disk and names are sorted by induction again."""
    monkeypatch.setattr(suffix_order, "BLOCK", block)
    rng = np.random.default_rng(5)
    for trial in range(150):
        limit = int(rng.integers(1, 12))
        text = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 50)), 1 + trial % 3).astype(np.uint8)
        at, common = map(np.concatenate, zip(*list(sorted_suffixes(text, limit, memory, names))[::-1]))
        heads = [text[i: i + limit].tobytes() for i in at]
        assert sorted(at) == list(range(len(text))) and heads == sorted(heads)
        shared = [next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y))) for x, y in zip(heads, heads[1:])]
        assert common.tolist() == [0, *shared]


def left_over(texts, length):
    """(kept, runs) of each text, with every string of the corpus in one table."""
    raws = [(t or "").encode() for t in texts]
    times = Counter(r[i: i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 2, bool)
        for i in range(len(raw) - length + 1):
            if times[raw[i: i + length]] > 1:
                gone[i + 1: i + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((bytes(b for b, g in zip(raw, gone[1:]) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up_texts():
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, copy = prose(40), prose(60)
    texts = [None, "", "short", "short", copy, copy, copy, "a" * 900, "ab" * 300, f"{copy}!", copy[3:]]
    texts += [f"{prose(int(n))} {passage[int(n) % 7:]} {prose(5)}" for n in rng.integers(0, 60, 25)]
    return texts + [f"{passage}{passage}", prose(3000), prose(20) + "\0" + prose(20)]


@pytest.mark.parametrize("length, at_once", [(50, 16 << 20), (50, 500), (7, 16 << 20)])
def test_removed_bytes_match_a_table_of_all_strings(spark, monkeypatch, length, at_once):
    monkeypatch.setattr(repeated_passages, "SORTED_AT_ONCE", at_once)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = [(r["doc_id"], bytes(r["kept"]), [tuple(run) for run in r["removed"]]) for r in without_repeats(docs, length).collect()]
    expected = [(i if i % 9 else None, *found) for i, found in enumerate(left_over(texts, length))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(rows, key=order) == sorted(expected, key=order)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 250), (1, "x" * 250), (2, "y" * 200)], "doc_id long, text string")
    assert {(r["doc_id"], len(r["kept"]), r["n_bytes"]) for r in without_repeats(docs).collect()} == {(1, 0, 250), (2, 200, 200)}
    assert without_repeats(docs.limit(0)).collect() == []
