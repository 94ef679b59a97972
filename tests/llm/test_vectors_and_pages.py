"""Vector search, near-duplicate vectors, components and page rules against brute force."""

from __future__ import annotations

import random

import numpy as np

from tollgate.llm import multi_index, near_vectors, urls
from tollgate.llm.components import connected_components

SCHEMA = "id long, label int, vector array<float>"
ODD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]


def rows(n: int):
    """Clustered vectors of 8 numbers, some equal, and odd ones, made up for the test."""
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(9, 8))
    vectors = [(centers[i % 9] + 0.2 * rng.normal(size=8)).astype("f4").tolist() for i in range(n)]
    vectors[5] = vectors[14] = vectors[23]
    return [(i, None if i % 11 == 0 else i % 3, v) for i, v in enumerate(vectors + ODD)]


def unit(data):
    x = np.array([v for *_, v in data[: -len(ODD)]])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_search_finds_nearest_vectors(spark):
    data = rows(400)
    df, x = spark.createDataFrame(data, SCHEMA), unit(data)
    found = multi_index.search(multi_index.build(df), df.filter("id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 400, 20):
        score = x @ x[q]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and q not in {r.id for r in own}
        assert np.allclose([r.score for r in own], score[[r.id for r in own]])
        score[q] = -2
        hits += len({r.id for r in own} & set(np.lexsort((np.arange(400), -score.round(9)))[:5].tolist()))
    assert hits >= 90


def test_search_of_few_vectors_finds_all_others(spark):
    df = spark.createDataFrame([(i, 0, [float(i == j) for j in range(6)]) for i in range(6)], SCHEMA)
    found = multi_index.search(multi_index.build(df), df).collect()
    assert sorted((r.query_id, r.id) for r in found) == [(i, j) for i in range(6) for j in range(6) if i != j]


def test_near_vectors_equal_brute_force(spark):
    data = rows(300)
    labels = np.array([-1 if label is None else label for _, label, _ in data[: -len(ODD)]])
    x = unit(data)
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    least = np.arange(300)
    for _ in range(300):
        least = np.minimum(least, np.where(linked, least, 999).min(1))
    got = {r.id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    assert got == {i: (int(linked[i].sum()), int(least[i])) if i < 300 else (0, i) for i in range(len(data))}


def test_no_vectors_give_no_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert multi_index.build(empty) is None
    assert near_vectors.near_vectors(empty).count() == 0


def test_components_are_stars_around_the_least_node(spark):
    r = random.Random(3)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7), (None, 3)]
    least = {n: n for link in links if None not in link for n in link}
    for _ in least:
        for a, b in links:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "src long, dst long"))
    assert {x.node: x.component for x in got.collect()} == least


def test_relative_links_start_from_their_page(spark):
    from urllib.parse import urljoin

    pages, targets = ["http://a.org/x/y/z.html?q=/1", "http://a.org", "http://a.org/x/"], ["next.html", "../up", "?p=2", "../../../a/./b?c=../d", "..", "."]
    rows = [(p, f'<link rel="canonical" href="{t}">') for p in pages for t in [*targets, "#part", "mailto:a@b.org"]]
    got = {(r.src, r.dst) for r in urls.alias_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {(p, urljoin(p, t)) for p in pages for t in targets if urljoin(p, t) != p}


def test_page_rules_and_aliases(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    canonical = '<link href="http://bad.net/x" rel="canonical">'
    pages = [
        (1, "http://WWW.Example.net/en/a?q", None), (2, "https://a.net", ""), (3, "http://shop.org/x", canonical),
        (4, "no address", canonical), (5, None, None), (6, "http://good.org/", '<meta http-equiv="refresh" content="0; url=http://shop.org/x">'),
        (7, "http://ok.org/en", '<link rel=canonical href="//example.net/en/">'), (8, "http://xnet/", None),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("www.example.net", "/en/a", "example.net/en/", "allow"), 2: ("a.net", "", None, "allow"),
        3: ("shop.org", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("good.org", "/", None, "block"), 7: ("ok.org", "/en", None, "allow"), 8: ("xnet", "/", None, "allow"),
    }
    assert urls.judge(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0
