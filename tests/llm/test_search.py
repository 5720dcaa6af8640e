"""Phrases, ranked search and page texts against brute-force versions; all rows are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import html_text, phrases, search
from shelfwise.llm.page_layouts import MAIN, Page

ODD = [None, "", " \t ", ".,;!?", "One", "ONE one One", "a b\tc\x0bd e. f", "é É ß x 3.14 a_b", "the the the the", "x" * 5000 + " y"]


def texts(seed, count, words=60):
    rng = random.Random(seed)
    vocabulary = [f"{'Wéx'[i % 3]}{i}" for i in range(words)]
    pairs = ["New York City", "hot DOG", "ad hoc"]
    one = lambda: rng.choice(pairs) if rng.random() < 0.2 else vocabulary[int(rng.random() ** 3 * words)]
    return [" ".join(one() + rng.choice(["", "", "", "", ",", ".\n"]) for _ in range(rng.randint(1, 80))) for _ in range(count)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, longest, least, covered, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p for p in f if len(p) > 1 and f[p] >= least}
        inside = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= covered * f[p[i:j]]}
        ranked = []
        for p in often - inside:
            value, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-value, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        words = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, words, -value) for i, (value, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, shard", [(3, 1 << 21), (4, 300)])
def test_collocations_match_brute_force(spark, monkeypatch, longest, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    monkeypatch.setattr(phrases, "RANGE", shard)
    rows = [(("en", "fr", None)[i % 3], text) for i, text in enumerate(texts(1, 300) + ODD * 12)]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "lang string, text string, n bigint, word string").repartition(3)
    got = phrases.collocations(docs, longest=longest, least=5, top=40).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, longest, 5, 50, 40) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_permuted_phrases_can_be_restored():
    grams = np.random.default_rng(1).integers(0, 1 << 64, (500, 3), np.uint64)
    rows = phrases.permute(grams)
    assert (phrases.restore(rows) == grams).all() and (rows[:, 0] != grams[:, 0]).all()
    same_quotient = np.array([[5, 2], [5, 1], [5, 2], [4, 9]], np.uint64)
    found, counts = phrases.merged(same_quotient, np.array([1, 2, 3, 4]))
    assert found.tolist() == [[4, 9], [5, 1], [5, 2]] and counts.tolist() == [4, 2, 4]


def best_documents(documents, queries, best):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    held = [(key, Counter(words(text))) for key, text in documents if words(text)]
    size, every = len(held), sum(sum(c.values()) for _, c in held)
    having = Counter(word for _, c in held for word in c)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item].update(words(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for key, c in held:
            m = 50 + 50 * sum(c.values()) * size // every
            weight = lambda t: math.floor(1000 * math.log((2 * size + 2) / (2 * having[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c), key is None, key))
        out += [(item, i + 1, key, -value) for i, (value, _, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])]
    return sorted(out, key=str)


@pytest.mark.parametrize("best, depth, shard", [(10, 256, 1 << 21), (3, 2, 1 << 21), (5, 4, 500)])
def test_ranked_search_matches_brute_force(spark, monkeypatch, best, depth, shard):
    monkeypatch.setattr(search, "DEPTH", depth)
    monkeypatch.setattr(search, "SHARD", shard)
    documents = list(enumerate(texts(2, 400, 500) + ODD + texts(2, 30, 500))) + [(None, "W0 é1 only")]  # the last 30 are copies: ties
    queries = [(i, text) for i, text in enumerate(texts(3, 12, 500) + ODD)] + [(3, "W99"), (100, "nowhere")]
    docs = spark.createDataFrame([(*row, 1) for row in documents], "doc_id bigint, text string, score int").repartition(2)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = search.rank_documents(docs, asked, best).collect()
    assert sorted(map(tuple, got), key=str) == best_documents(documents, queries, best)
    assert search.rank_documents(docs.limit(0), asked).count() == 0 and search.rank_documents(docs, asked.limit(0)).count() == 0


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 600)
    documents, queries = list(enumerate(texts(4, 60))), list(enumerate(texts(5, 8)))
    got = search.rank_documents(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(queries, "item_id bigint, text string"), 5)
    assert sorted(map(tuple, got.collect()), key=str) == best_documents(documents, queries, 5)


def test_main_text_of_unseen_pages(spark):
    """Accuracy on generated pages that the trees were not fitted on."""
    pages = [p.html for p in map(Page, range(10**6, 10**6 + 300)) if p.named]
    shares = []
    for html, got in zip(pages, html_text.main_text([p.replace(MAIN, "") for p in pages], html_text.fit_trees(spark))):
        runs = ["".join(run) for run in html_text.Blocks(html).texts if run]
        got, want = Counter(got.split()), Counter(" ".join(run.replace(MAIN, "") for run in runs if MAIN in run).split())
        shares.append(2 * (got & want).total() / (got.total() + want.total()))
    assert np.mean(shares) > 0.97


def test_main_text_of_odd_pages(spark):
    article = ("<article class='post'><h1>Bread &amp; butter</h1><p>It is   baked\n<b>twi</b>ce &lt;a day&gt;,<br>says the baker. And sold at once, as it should be."
               "<p>The second batch is for the village&nbsp;school. It leaves the shop before eight o'clock.</p><div class=ad>Buy our bread now</div>"
               "<p>Nobody complains about that.</article>")
    text = ("Bread & butter It is baked twice <a day>, says the baker. And sold at once, as it should be. The second batch is for the village "
            "school. It leaves the shop before eight o'clock. Nobody complains about that.")
    page = ("<html><head><title>Bread</title><style>p{}</style></head><body><nav><a href=/>Home</a> <a href=/b>Bread</a></nav><script>var a='<p>no</p>'</script>"
            f"{article}<section id='comments'><p>I like it. It is very good bread, I think.</p></section><footer>All rights reserved</footer>")
    cases = [page, None, "", "   ", "<", "<!-- only", "<div>" * 20_000, "</p></div>" * 2000, "<nav><a href='/'>Home</a></nav>"]
    rows = [(i, html, "old") for i, html in enumerate([*cases, page])] + [(None, page, "old")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert found.columns == ["page_id", "text"] and found.count() == len(rows)
    assert got[0] == got[len(cases)] == got[None] == text
    assert all(got[i] == "" for i in (1, 2, 3, 5, 6, 7, 8))
