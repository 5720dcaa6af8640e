"""Operations on pages, embeddings and messages against brute-force versions; the rows are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest

from shelfwise.llm import quotes, urls, vectors
from shelfwise.llm.graph import connected_components


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (300, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in [*range(200, 260), 300]}


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/a", "allow"), ("net", "", "block"), (None, "/", "block")]
    cases = {
        "http://example.com/en/x": ("example.com/en/", "block"), "HTTP://WWW.Example.com/en/abc?q": ("www.example.com/en/a", "allow"),
        "https://notexample.com/en/": ("com/", "allow"), "https://example.com": (None, "allow"), "x.net/a": (None, "allow"), None: (None, "allow"),
        "ftp://a.b.net?x": ("net", "block"), "http://" + "a." * 300 + "net/" + "b/" * 300: ("net", "block"), "": (None, "allow"), "://": (None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0], (None, "http://a.com/")], "page_id bigint, url string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(rows) + 2 and sum(r.page_id == 0 for r in found) == 2
    assert {r.page_id: (r.rule, r.verdict) for r in found if r.page_id is not None} == dict(enumerate(cases.values()))


def _best_rule(url, rules):
    """(rule, verdict) by testing every rule on the URL."""
    head, mark, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), verdict == "block", h + p) for h, p, verdict in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (max(fits)[3], "block" if max(fits)[2] else "allow") if fits else (None, "allow")


def test_url_rules_equal_a_test_of_every_rule(spark):
    rng = random.Random(8)
    host = lambda: ".".join(rng.choices(["a", "b", "é", "news"], k=rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["/", "/a", "/b/", "c", "//"]) for _ in range(rng.randint(0, 4)))
    rules = [(host(), "/" + path() if rng.random() < 0.8 else "", rng.choice(["allow", "block"])) for _ in range(80)]
    urls_ = [rng.choice(["http://", "x://y://", "", "://"]) + rng.choice([str, str.upper])(host()) + rng.choice(["", "/"])
             + path() + rng.choice(["", "?q=/a", "#://b/"]) for _ in range(1500)]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(urls_)), "page_id bigint, url string"),
                            spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    want = {i: _best_rule(url, rules) for i, url in enumerate(urls_)}
    assert {r.page_id: (r.rule, r.verdict) for r in found} == want and len(found) == len(want)
    assert len({rule for rule, _ in want.values()}) > 20


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 16))
    near = base[:200] + rng.normal(scale=0.12, size=(200, 16))
    points = np.concatenate([base, near, base[:5], base[:5] * 3]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(points))
    for _ in range(20):
        group = np.where(linked, group[None, :], len(points)).min(axis=1)
    links = linked.sum(axis=1) - 1
    assert sum(r.n_links for r in got.values()) >= 0.98 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(points)))
    assert np.mean([got[i].component_id == group[i] for i in range(len(points))]) > 0.98
    assert all((got[10_000 + i].n_links, got[10_000 + i].component_id) == (0, 10_000 + i) for i in range(len(odd)))


@pytest.mark.parametrize("rank, width, stray", [(15, 256, 0), (48, 48, 1024)])
def test_embedding_links_of_few_directions_or_beside_an_overlong_vector(spark, monkeypatch, rank, width, stray):
    monkeypatch.setattr(vectors, "LIST", 16)  # many lists, so that most neighbours lie in different ones
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(width, rank)))[0].T
    base = rng.normal(size=(700, rank))
    points = np.concatenate([base, base + rng.normal(scale=0.42, size=base.shape)]) @ turn
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, [0.0] * (stray - 1) + [1.0])] * bool(stray)
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(points)
    assert links > 500 and 0.995 * links <= sum(r.n_links for r in got) <= links


def test_look_up_distances_equal_those_to_the_decoded_vectors():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(600, 128))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantiser = vectors.Quantiser.fit(points, 3)
    home, codes, _ = quantiser.encode(points)
    members = codes[home == 1]
    decoded = quantiser.centres[1] + np.concatenate([quantiser.words[s][members[:, s]] for s in range(vectors.SUBSPACES)], axis=1)
    visitors = np.concatenate([points[:200], decoded[:56]])  # the last ones are at distance 0
    tracemalloc.start()
    got = quantiser.distances(visitors, 1, members)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.abs(got - np.linalg.norm(visitors[:, None] - decoded, axis=2)).max() < 1e-5
    assert peak < 6 * 8 * len(visitors) * vectors.SUBSPACES * vectors.WORDS  # a few numbers per code word, not one per dimension


def test_threads_from_nested_quotes(spark):
    rng = random.Random(1)
    words = {i: f"Message {i} says {rng.random()}\nand more in line two" for i in range(12)}
    parent = {i: None if i < 2 else rng.randrange(max(0, i - 3), i) for i in range(12)}
    mark = lambda text, marks: "\n".join(marks + line for line in text.upper().split("\n"))
    rows = []
    for i, text in words.items():
        above, marks = parent[i], "> "
        while above is not None:
            text, above, marks = text + "\n\n" + mark(words[above], marks), parent[above], ">" + marks
        rows.append((i, i * 10, text))
    rows += [(20, 500, None), (21, 510, ">" * 50_000 + " quoted from nowhere\nMine"), (None, 1, "x"), rows[3]]
    got = {r.message_id: r for r in quotes.reply_threads(spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).collect()}
    assert set(got) == {*words, 20, 21} and got[21].text == "Mine" and got[20].text is None
    for i in words:
        chain = [i]
        while parent[chain[-1]] is not None:
            chain.append(parent[chain[-1]])
        assert (got[i].parent_id, got[i].thread_id, got[i].depth, got[i].text) == (parent[i], chain[-1], len(chain) - 1, words[i])


@pytest.mark.parametrize("coalesce", ["true", "false"])  # false: common passages spread over several ranges
def test_common_answers_stay_in_their_threads(spark, coalesce):
    n, rows = 60, []
    for i in range(n):
        rows += [(i, i, f"Shall I send part {i}?"), (100 + i, 100 + i, f"Yes, please.\n> Shall I send part {i}?"),
                 (200 + i, 200 + i, f"Sent {i}.\n> Yes, please.\n> > Shall I send part {i}?")]
    rows += [(300, 130, "Good.\n> Yes, please."), (301, 400, "Great.\n> Yes, please."), (302, 100, "Early.\n> Yes, please.")]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, coalesce)
    try:
        got = {r.message_id: r for r in quotes.reply_threads(spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).collect()}
    finally:
        spark.conf.unset(name)
    assert all((got[200 + i].parent_id, got[200 + i].thread_id, got[200 + i].depth) == (100 + i, i, 2) for i in range(n))
    assert [got[i].parent_id for i in (300, 301, 302)] == [129, 159, None]
