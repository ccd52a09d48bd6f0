"""Mixtures of capped, wordless and overlapping sources; articles in parts and next to comments; training samples."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from martforge.llm import html_text, language, mixing, samples


def sourced(spark, rows):
    """rows: (doc_id, words, source), with texts made up for the test."""
    return spark.createDataFrame([(i, " ".join(["word"] * n), s) for i, n, s in rows], "doc_id long, text string, source string")


def test_small_and_wordless_sources(spark):
    """Source a stops at three times its size, b has no words, and c gets the rest."""
    docs = sourced(spark, [(i, 10, "a") for i in range(4)] + [(10, 0, "b")] + [(20 + i, 5, "c") for i in range(200)])
    rows = mixing.plan_mixture(docs).collect()
    target = {r["source"]: r["target"] for r in rows}
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and len(r["shards"]) * r["size"] == r["taken"]
    assert target == {"a": 120.0, "b": 0.0, "c": 920.0}
    assert taken["a"] == 120 and taken["b"] == 0 and taken["c"] == pytest.approx(920, abs=5)
    assert mixing.plan_mixture(docs.limit(0)).collect() == []


def test_sources_that_share_identifiers_meet_their_targets(spark):
    docs = sourced(spark, [(i, 4, "a") for i in range(60)] + [(i, 10, "b") for i in range(60)])
    words = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        words[r["source"]] += len(r["text"].split())
    assert words["a"] == pytest.approx(600, abs=4) and words["b"] == pytest.approx(240, abs=10)


STORY = "<p>The story, told at some length, with commas, and more.</p>"
TOLD = "The story, told at some length, with commas, and more."
TALK = "<p>I have, as a reader, quite a lot to say, and I do.</p>" * 40


@pytest.mark.parametrize("page, text", [
    (f'<article>{STORY}</article><div class="comments">{TALK}</div>', TOLD),
    (f'<div id="post">{STORY}</div><section id="disqus_thread-1" class="post-comments">{TALK}</section>', TOLD),
    (f'<article>{STORY}<div class="replies">{TALK}</div></article>', TOLD),
    (f'<article>{STORY}</article><ol><li><article class="comment">{TALK}</article></ol>', TOLD),
    (f'<div class="story-with-comments">{STORY}</div>', TOLD),
    (f"<article>{STORY * 9}</article><article><p>Short end.</p></article>", "\n".join([TOLD] * 9 + ["Short end."])),
    (f"<section><article>{STORY * 9}</article></section><section><article><p>Short end.</p></article></section>", "\n".join([TOLD] * 9 + ["Short end."])),
    (f'<article>{STORY}</article><div class="related"><article><p>Another story.</p></article></div>', TOLD),
])
def test_articles_and_comments(page, text):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == text


def test_training_texts_are_whole_and_bounded_in_number(spark):
    rows = [(i, ("x" * 20_000) + str(i)) for i in range(900)] + [(5, "a second text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)] + [(1, None), (None, 1)], "doc_id long, label int")
    found = samples.labelled_texts(docs, labels, 50)
    assert Counter(label for label, _ in found) == {0: 50, 1: 50} and min(len(t) for _, t in found if t != "a second text") > 20_000
    assert found == samples.labelled_texts(docs.repartition(5), labels.repartition(3), 50)


def test_dictionaries_learn_from_all_places_of_texts():
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(list("abcdef"), 5)) for _ in range(4000)) for _ in range(40)]
    found = language.train_dictionaries([("x", t) for t in texts] + [("y", "short text")])
    assert found["y"] == b"short text" and language.DICTIONARY_BYTES - 100 < len(found["x"]) <= language.DICTIONARY_BYTES
    assert found["x"].startswith(texts[0][:1000].encode()) and found["x"].endswith(texts[-1][-1000:].encode())
