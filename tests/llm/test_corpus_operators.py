"""Corpus operators against SQL, brute force, round trips and held-out labels."""

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from martforge.llm import (
    decontaminate, exact_dedup, html_text, language, mixing, ngram_join, quality, queries, url_filter, warc, words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n", "one", "ONE", "one two three four", "a b c d e", "A  b\tc d e", "a b c d e f", "é" * 3, "x " * 3000]


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def near_copies(texts):
    """Smallest row number reachable by links, by comparing all pairs."""
    sets, low = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and min(len(sets[i]), len(sets[j])) * 100 >= 75 * max(len(sets[i]), len(sets[j]))
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return sets, low


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def made_up_family(rng, size, copies, changes):
    """Texts made up for the test: one text and copies of it with some words replaced."""
    base = [f"w{i}" for i in rng.integers(0, 5000, size)]
    out = [" ".join(base)]
    for _ in range(copies):
        own = list(base)
        for at in rng.integers(0, size, changes):
            own[at] = f"n{rng.integers(0, 10**6)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_sql(spark, data_dir, folder):
    found = queries.exact_duplicates(spark, f"{data_dir}/{folder}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{folder}/documents.parquet')")
    expected = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected, key=key)


def test_frequent_text_is_spread_and_still_one_group(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", 0.5)
    docs = documents(spark, ["the same text"] * 300 + [f"text {i % 40}" for i in range(100)] + ODD_TEXTS)
    assert exact_dedup.frequent_texts(docs, 8)
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(r["keep_id"], r["group_size"]) for i, r in rows.items() if i < 300} == {(0, 300)}
    assert [i for i in range(300) if rows[i]["kept"]] == [0]
    assert rows[400]["group_size"] == 2 and rows[401]["keep_id"] == 400  # null and empty are equal


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = list(ODD_TEXTS)
    for size, copies, changes in ((8, 6, 1), (30, 8, 1), (60, 40, 2), (60, 20, 4), (200, 12, 9), (900, 5, 30)):
        texts += made_up_family(rng, size, copies, changes)
    common = " ".join(f"c{i}" for i in range(50))  # a passage that many different texts share
    texts += [f"{common} {' '.join(f'u{i}_{k}' for k in range(4 + i % 30))}" for i in range(60)]
    sets, low = near_copies(texts)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert rows == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, low))}


def test_prefix_entries_meet_for_every_linked_pair():
    """Sets at the limit of similarity share an entry whatever shingles count as frequent."""
    rng = np.random.default_rng(2)
    for size in (4, 9, 33, 40, 75, 300):
        for share in (0.3, 0.8, 1.0):
            pool = rng.integers(0, 1 << 63, 3 * size, dtype=np.uint64)
            frequent = np.sort(pool[rng.random(len(pool)) < share])
            order = rng.permutation(len(frequent))
            for _ in range(20):
                cut = int(rng.integers(0, size // 7 + 1))
                a, b = np.sort(pool[:size]), np.sort(np.concatenate((pool[cut:size], pool[2 * size: 2 * size + cut])))
                both = len(np.intersect1d(a, b))
                if 100 * both < 75 * (len(a) + len(b) - both):
                    continue
                x, y = (ngram_join.signatures(s, frequent, order, cut * 5) for s in (a, b))
                assert any(len(np.intersect1d(p, q)) for p, q in zip(x, y)), (size, share, cut)


def test_entries_of_one_node_are_left_out_without_python(spark):
    rows = [
        (1, 0, 10, 5), (2, 0, 10, 5), (2, 0, 10, 5),  # one node, once and repeated
        (3, 0, 11, 6), (3, 0, 10, 5), (3, 0, 11, 6), (3, 0, -4, 7),  # three nodes, one of them repeated
        (4, 1, 10, 5), (4, 2, 11, 6), (4, 2, 11, 6),  # spread by a salt, so a group does not show all nodes
    ]
    entries = spark.createDataFrame(rows, "entry long, salt int, node long, n int")
    shared = ngram_join._shared_entries(entries)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, shared.collect())) == [(3, -4, 7), (3, 10, 5), (3, 11, 6), (4, 10, 5), (4, 11, 6)]
    assert ngram_join._shared_entries(entries.limit(0)).count() == 0


def test_differences_from_a_hub_meet_for_every_linked_pair():
    """Two sets that link, of which one does not link with the hub, share a difference that the join looks up."""
    rng = np.random.default_rng(3)
    none, seen = np.zeros(0, np.uint64), 0
    for _ in range(4000):
        size = int(rng.integers(5, 120))
        hub, pool = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (size, 2 * size))
        first = np.union1d(rng.permutation(hub)[: size - int(rng.integers(0, size // 2))], pool[: int(rng.integers(0, size // 2))])
        other = np.union1d(rng.permutation(first)[: len(first) - int(rng.integers(0, len(first) // 5 + 1))], pool[-int(rng.integers(1, size // 6 + 2)):])
        one, two = (ngram_join.differences(x, hub, none, none) for x in (first, other))
        if not ngram_join._link(len(first), len(other), len(np.intersect1d(first, other))) or not (one[1] or two[1]):
            continue
        seen += 1
        a, b = (one, two) if one[1] else (two, one)
        common = [(i, j) for j, x in enumerate(b[2][: b[3]]) for i in np.flatnonzero(a[2] == x) if not b[1] or i < a[3]]
        least = 350 * min(min(a[0] - i, b[0] - j) for i, j in common[:1])
        assert common and least >= 175 * (a[0] + b[0]) - 25 * (len(first) + len(other))
    assert seen > 200


def test_large_family_is_compared_in_few_pairs(spark, monkeypatch):
    """Copies of one text made up for the test, many of them changed too much to link with it."""
    rng = np.random.default_rng(4)
    base = [f"b{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(240):
        words_of = list(base)
        for at in rng.choice(150, 2 + i % 7, replace=False):
            words_of[at] = f"x{i}_{at}"
        texts.append(" ".join(words_of))
        if i % 24 == 6:  # links with the copy before it, not with the first text
            texts.append(" ".join([*words_of[:-1], "end"]))
    compared = []
    plain = ngram_join._compared

    def counted(docs, nodes, pairs, *how):
        compared.append(pairs.count())
        return plain(docs, nodes, pairs, *how)

    monkeypatch.setattr(ngram_join, "_compared", counted)
    rows = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert rows == dict(enumerate(near_copies(texts)[1]))
    assert len(set(rows.values())) > 20 and sum(compared) < 8 * len(texts)


def test_word_hashing_matches_a_plain_reading():
    texts = [*ODD_TEXTS, "Ab ab AB", "a b c d e a b c d e", "ß É é\x0bz"]
    got = [len(s) for _, s in words.shingle_sets(pa.array(texts, pa.string()))]
    assert got == [len(shingles(t)) for t in texts]


def test_quality_network_reads_every_window_with_one_set_of_tables(monkeypatch):
    rng = np.random.default_rng(6)
    texts = [*ODD_TEXTS, "x" * 400, "x" * 401, "".join(map(chr, rng.integers(32, 300, 9000))), None]
    network, built = quality.ByteNetwork.fresh(), []
    tables = network.tables()
    expected = []
    for text in texts:
        raw = (text or "").encode()
        size, padded = max(1, len(raw)), np.frombuffer(raw + bytes(quality.WIDTH), np.uint8)
        seen = np.array([sum(tables[k, padded[i + k]] for k in range(quality.WIDTH)) for i in range(size)])
        odds = network.chunk_odds(np.array([seen[i: i + quality.CHUNK].max(0) for i in range(0, size, quality.CHUNK)]))
        expected.append((odds.mean(), odds.min()))
    monkeypatch.setattr(quality.ByteNetwork, "tables", lambda self: built.append(1) or tables)
    slices = list(words.text_slices(pa.array(texts, pa.string())))
    found = np.concatenate([quality.document_odds(network, raw, at) for _, raw, at in slices])
    assert np.allclose(found, expected, rtol=1e-4, atol=1e-5)
    assert len(built) == len(slices)


def test_benchmark_passages_are_found(spark):
    rng = np.random.default_rng(3)
    items = [" ".join(f"q{x}" for x in rng.integers(0, 900, n)) for n in (16, 30, 59, 3)]
    filler = lambda n: " ".join(f"f{x}" for x in rng.integers(0, 900, n))
    bent = items[2].split()
    bent[10] = "changed"
    texts = [f"{filler(200)} {items[0]} {filler(90)}", f"{filler(5)} {' '.join(bent)}", filler(400), items[3], None, "",
             f"{items[1].upper()} {items[0]}", " ".join(items[2].split()[:20]) + filler(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 2), (3, 3), (6, 1), (6, 0)}
    assert all(r["similarity"] >= 0.75 for r in found)
    assert next(r for r in found if r["doc_id"] == 0)["first_shingle"] == 200
    assert decontaminate.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leak_search_matches_comparing_every_window():
    """Texts made up for the test hold items with ever more words changed, down to and below the least similarity."""
    rng = np.random.default_rng(6)
    items = [[f"q{x}" for x in rng.integers(0, 5000, n)] for n in rng.integers(12, 90, 60)]
    index = decontaminate.ItemIndex([(i, " ".join(x)) for i, x in enumerate(items)])
    grams = lambda w: [" ".join(w[i: i + 5]) for i in range(len(w) - 4)]
    bags = [Counter(grams(x)) for x in items]
    expected, found = {}, {}
    for d in range(240):
        held = list(items[d % 60])
        for at in rng.choice(len(held), int(rng.integers(0, 1 + len(held) // 15)), replace=False):
            held[at] = "changed"
        text = [*(f"f{x}" for x in rng.integers(0, 900, 40)), *held, *(f"f{x}" for x in rng.integers(0, 900, 25))]
        own = grams(text)
        set_of_own = set(own)
        for i, bag in enumerate(bags):
            if not bag.keys() & set_of_own:  # nothing in common in any window
                continue
            size = bag.total()
            best = max(decontaminate.weighted_similarity(Counter(own[k: k + size]), bag) for k in range(max(1, len(own) - size + 1)))
            if best >= 0.75:
                expected[d, i] = round(best, 9)
        raw = np.frombuffer(" ".join(text).encode(), np.uint8)
        hashes, _ = words.shingle_hashes(*words.word_hashes(raw, np.array([0, len(raw)])))
        shared = index.shared(hashes)
        found |= {(d, i): round(best, 9) for i, (best, _) in index.matches(hashes, shared).items()} if len(shared) else {}
    assert set(found) <= set(expected) and len(expected) > 100
    assert sum(found.get(k) == v for k, v in expected.items()) >= 0.98 * len(expected)


def test_mixture_meets_its_targets(spark, data_dir):
    rows = queries.mixed_sources(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(rows) == 1000 and (rows["taken"] <= 3 * rows["size"]).all()
    assert (rows["taken"] == rows["size"] * rows["shards"].map(len)).all()
    by_source = rows.groupby("source", dropna=False)
    assert (by_source["size"].sum() == by_source["source_size"].first()).all()
    gap = (by_source["taken"].sum() - by_source["target"].first()).abs()
    assert (gap <= by_source["size"].max()).all()
    again = queries.mixed_sources(spark, f"{data_dir}/sf0.01").toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == rows.sort_values("doc_id")["taken"].tolist()


def test_targets_stop_at_the_most_a_source_can_give():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 190], [5, 2, 1]) == pytest.approx([30, 180, 90])
    assert mixing.targets([0, 0], [5, 2]) == [0, 0] and mixing.targets([], []) == []


def test_mixture_rows_and_quotas(spark):
    docs = documents(spark, ["a b c", None, "d e", ""]).selectExpr("*", "if(doc_id > 1, null, 'x') source", "1 mixture_shard", "2 shard")
    rows = mixing.mixture(docs, blocks=4, shards=3).collect()
    assert sum(len(WORD.findall(r["text"])) for r in rows) in (4, 5, 6, 7) and {r["shard"] for r in rows} == {2}
    quotas = np.array(list(mixing.split_quotas(np.array([70, 20, 11]), 7, 5)))
    assert quotas.sum(0).tolist() == [70, 20, 11] and set(quotas.sum(1)) <= {14, 15}
    assert mixing.mixture(docs.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, lots of them, everywhere.</p></div>
<div id=content><h1>Fish &amp; chips</h1><p>First  paragraph,\n with <b>bold</b>, and more, of everything.<br>Next line
<p>Second &#233;t&eacute; paragraph, which is long enough to count, really.<ul><li>One<li>Two</ul></div>
<div class="comments"><p>Great article, thanks, bye, see you, and so on, for ever and ever.</p></div>
<form><label>Mail</label></form><footer>&copy; me</footer></body></html>"""


def test_near_duplicates_through_texts_without_identifier(spark):
    words = [f"w{i}" for i in range(100)]  # a text made up for the test; only neighbours of its three parts link
    texts = [" ".join(words[i: i + 80]) for i in (0, 10, 20)]
    rows = [(7, texts[0]), (None, texts[1]), (9, texts[2]), (None, "alone " * 9), (None, None)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter([(7, 7), (None, 7), (9, 7), (None, None), (None, None)])


def test_ranked_shingles_have_a_bound_at_any_count(spark):
    counts = [5] * 10 + [1500] * 40 + [25_000] * 20 + [3_000_000] * 5
    recurring = spark.createDataFrame(list(enumerate(counts)), "shingle long, documents long")
    for room, ranked in ((100, 75), (70, 65), (30, 25), (24, 5), (4, 0)):
        assert recurring.filter(recurring["documents"] >= ngram_join.least_ranked(recurring, room)).count() == ranked


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Fish & chips\nFirst paragraph, with bold, and more, of everything. Next line\n"
        "Second été paragraph, which is long enough to count, really.\nOne\nTwo")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "<![x[<b>", "<div>" * 5000 + "deep")] == ["", "", "", "plain", "", "deep"]


def test_main_text_in_parts_named_like_others():
    body = "<p>The story, told at some length, with commas, and more.</p><p>Its end.</p>"
    text = "The story, told at some length, with commas, and more.\nIts end."
    for name in ("layout has-sidebar", "post comments-open", "sidebar", "widget"):
        assert html_text.main_text(f'<div class="{name}"><article>{body}</article></div><div class="comments">Nice</div>') == text
        assert html_text.main_text(f'<div class="{name}">{body}</div><div class="comments">Nice</div>') == text
    assert html_text.main_text(f'<form id="page"><main>{body}<div class="share">Share</div></main></form>') == text
    assert html_text.main_text(f'<article>{body}</article><div class="comments"><p>{"Long, long comment. " * 50}</div>') == text


def test_main_text_after_parts_without_end_tags():
    for start in ('<p class="notice">Note', "<p hidden>Note", '<p><span class="share">Share', '<ul><li class="share">Share<li>One</ul>'):
        one = "One\n" if "One" in start else ""
        for article in ("article", "main", "div"):
            assert html_text.main_text(f"<{article}>{start}<p>Body text<p>that goes on</{article}>") == one + "Body text\nthat goes on"
    assert html_text.main_text("<head><title>Name</title><body><article><p>Body text</article>") == "Body text"


def test_main_text_of_pages_without_article_elements():
    long, short = "Long text, " * 10 + "x" * 290, "Short text, " * 2 + "x" * 176
    menu = '<div><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div><div><a href="/a">About</a></div>'
    page = (f"<div>{menu}<h1>Heading</h1><section><p>{long}</p></section><section><h2>Next</h2><p>{short}</p></section>"
            f"<ul><li>One<li>Two</ul>Loose end</div><div><div><p>Last <a>words</a> of it</p></div></div>")
    assert html_text.main_text(page).split("\n") == ["Heading", long, "Next", short, "One", "Two", "Loose end", "Last words of it"]


def test_main_texts_are_the_articles(spark, data_dir):
    pages = duckdb.sql(f"SELECT page_id, html FROM '{data_dir}/odd/pages.parquet'").fetchall()
    article = {i: html_text._SPACE.sub("", html_text.main_text((h or "").partition("<article>")[2].partition("</article>")[0])) for i, h in pages}
    rows = queries.main_texts(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert all(re.sub(r"\s", "", r["text"]) == article[r["page_id"]] for r in rows)


def test_archive_round_trip(spark, tmp_path):
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # a record made up inside a payload
    html = [None, "", "x" * 1000, "x" * 1000, "short", "short", f"a{inner}b", inner * 3, "é\r\n\r\nWARC/1.1\r\n", "WARC/1.1\r\n" * 5]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), f"{tmp_path}/a")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = warc.read_archive(spark, f"{tmp_path}/a").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {int(re.search(r"Record-ID: <urn:page:(\d+)>", r["header"])[1]): r for r in rows}
    assert len(rows) == len(html) == len(found)
    assert "revisit" in found[2]["header"] and "WARC-Refers-To: <urn:page:3>" in found[2]["header"]
    assert {i: bytes(r["payload"]).decode() for i, r in found.items() if i != 2} == {i: h or "" for i, h in enumerate(html) if i != 2}


def test_url_rules_and_reputation(spark):
    urls = [None, "no address", "http://WWW.Example.com/en/a?b", "http://shop.example.com/en/", "http://example.com", "https://x.net/fr/1#t",
            "http://bad.org/p", "http://new.org/p", "http://good.org/p", "http://example.company/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [("new.org", 1)] * 2, "host string, bad int")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, outcomes, queries.URL_RULES).collect()}
    assert [(rows[i]["host"], rows[i]["path"]) for i in (0, 1, 2, 4)] == [("", ""), ("", ""), ("www.example.com", "/en/a"), ("example.com", "")]
    assert [rows[i]["rule"] for i in range(6)] == [None, None, "www.example.com/en/", "example.com/en/", None, "net/fr/"]
    assert [rows[i]["verdict"] for i in (2, 3, 5, 6, 7, 8)] == ["allow", "block", "block", "block", "allow", "allow"]
    assert url_filter.judge_urls(pages, outcomes.limit(0), []).filter("verdict = 'allow'").count() == len(urls)


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = duckdb.sql(f"SELECT doc_id, quality, toxic FROM '{folder}/labels.parquet'").df().set_index("doc_id")
    for query, label, least in ((queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.97)):
        rows = query(spark, folder).toPandas()
        assert len(rows) == 10_000 and rows["score"].between(0, 1).all()
        own = rows[rows["held_out"]].join(labels, on="doc_id", how="inner")
        assert (own["predicted"] == own[label]).mean() > least
    known = duckdb.sql(f"SELECT doc_id, lang FROM '{folder}/documents.parquet'").df().set_index("doc_id")
    rows = queries.languages(spark, folder).toPandas()
    own = rows[rows["held_out"]].join(known, on="doc_id")
    assert (own["lang_pred"] == own["lang"]).mean() > 0.97


def test_languages_of_odd_texts(spark):
    docs = documents(spark, [None, "", "12 34 !!", "the cat sat on the mat", "le chat est sur la table"])
    known = spark.createDataFrame([(3, "en"), (4, "fr"), (0, "fr"), (1, None)], "doc_id long, lang string")
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, known).collect()}
    assert rows == {0: "und", 1: "und", 2: "und", 3: "en", 4: "fr"}


@pytest.mark.parametrize("name", [
    "mixed_sources", "near_duplicates", "toxicity_scores", "quality_scores", "main_texts", "archived_pages", "languages",
    "judged_urls", "exact_duplicates", "benchmark_leaks"])
def test_queries_on_odd_and_empty_tables(spark, data_dir, tmp_path, name):
    query = getattr(queries, name)
    rows = query(spark, f"{data_dir}/odd").collect()
    table = "pages" if name in ("main_texts", "archived_pages", "judged_urls") else "documents"
    source = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    if name != "benchmark_leaks":
        key = "page_id" if table == "pages" else "doc_id"
        assert Counter(r[key] for r in rows) == Counter(r[0] for r in source.select(key).collect())
    for t in ("documents", "pages", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{t}.parquet").limit(0).write.parquet(os.path.join(tmp_path, f"{t}.parquet"))
    assert query(spark, str(tmp_path)).collect() == []
