"""Token alignment against a plain reading of whole texts, byte by byte."""

import hashlib
import os
from collections import Counter

import pytest

from martforge.llm import token_alignment
from martforge.llm.token_alignment import TokenPair, align_tokens

TEXTS = [
    None, "", "a  b", "a   b", " x", "x ", "x\n  y\n z", "héllo 世界 \U0001F9FF <s> a  b", "<|endoftext|> </s>", "a ▁ b", "\t a\x00b \x1c c",
    "don't 'S we 've 've", "   ", "\n", "x\r\n y  ", "ﬁ ① Ⅷ", "a  b   c", "1 234 , 5 !? x", "the the the " * 50, "é" * 400, "one two", "one two",
]


def plain_alignment(pair, texts):
    """Per text (n_a, n_b, groups, links) from the tokens' decoded bytes, read text by text."""
    out = []
    for text in texts:
        whole = f" {text or ''}".encode()
        readings = []
        for ids, table in ((pair.a.encode(f" {text or ''}", add_special_tokens=False).ids, pair.of_a[0]), (pair.b.encode(text or ""), pair.of_b[0])):
            at, tokens = 0, []
            for i in ids:
                tokens.append((i, at, at + len(table[i])))
                at += len(table[i])
            readings.append(tokens if b"".join(table[i] for i in ids) == whole else None)
        a, b = readings
        if not text or a is None or b is None:
            out.append((0, 0, [], []))
            continue
        links = [(i, k) for i, x, y in a for k, u, v in b if x < v and u < y]
        cuts = sorted({y for *_, y in a} & {y for *_, y in b})
        within = lambda tokens, low, high: ",".join(str(i) for i, x, y in tokens if low <= x and y <= high)
        out.append((len(a), len(b), [f"{within(a, low, high)}|{within(b, low, high)}" for low, high in zip([0, *cuts], cuts)], links))
    return out


@pytest.mark.parametrize("at_once, held", [(4_000_000, 400_000), (20, 5)])
def test_alignment_matches_whole_texts(spark, monkeypatch, at_once, held):
    """Also with counts in several blocks and few stretches remembered."""
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "STRETCHES_HELD", held)
    aligned = plain_alignment(TokenPair(os.environ["TOKENIZER_DIR"]), TEXTS)
    times = Counter(link for *_, links in aligned for link in links)
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    expected = {
        i: (a, b, len(groups), len(links), sum(times[k] == most[k[1]] for k in links), sum(times[k] for k in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(aligned)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int")
    assert {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs).collect()} == expected
    assert sum(not groups for _, _, groups, _ in aligned) == 3  # null, empty, and the text with the mark that stands for a space


def test_no_texts(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
