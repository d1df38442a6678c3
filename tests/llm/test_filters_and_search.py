"""Components, URL verdicts, preference pairs and vector search against plain Python."""

import random
from itertools import takewhile

import numpy as np

from gridrisk.llm import components, nearest, preferences, url_filter


def _least(edges):
    group = {}
    for a, b in edges:
        if a is not None and b is not None:
            both = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(both, both))
    return {n: min(g) for n, g in group.items() if min(g) != n}


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    star = [(500, i) for i in range(400, 600)]
    loose = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    for edges in (chain + star + loose + [(7, 7), (None, 3), (2, None), (9, 8), (8, 9)], []):
        got = components.components(spark.createDataFrame(edges, "a long, b long"))
        assert {r.node: r.component for r in got.collect()} == _least(edges)


def test_url_verdicts(spark):
    # Made up for the test.
    urls = [
        "https://a.example.net/en/1", "https://a.EXAMPLE.net/fr/1", "http://net/x", "http://x.net", "http://example.com/de/",
        "http://notexample.com/de/", "http://a.org/fr/?q", "http://b.org/en/#/fr/", "nothing", None, "", "http://c.com/en/2",
        "http://d.com/en/3", "x://h?a://b.net/", "http://c.com/en/2", "http://e.com/a\nb",
    ]
    html = {"http://d.com/en/3": '<LINK href="http://moved.net/y" rel=canonical>', "http://e.com/a\nb": "<meta http-equiv='refresh' content='0; url=/q'>"}
    pages = spark.createDataFrame([(i, u, html.get(u), "old") for i, u in enumerate(urls)], "page_id long, url string, html string, verdict string")
    redirects = spark.createDataFrame(
        [("http://c.com/en/2", "http://between.com/"), ("http://between.com/", "http://net/x"), ("http://net/x", "http://a.org/fr/?q"), (None, "http://net/x")],
        "a string, b string",
    )
    got = {r.page_id: r for r in url_filter.judge_urls(pages, redirects).collect()}
    assert len(got) == len(urls)
    assert [got[i].rule for i in range(len(urls))] == [
        "example.net/en/", "net/", "net/", None, "example.com/de/", None, "org/fr/", None, None, None, None, None, None, None, None, None,
    ]
    blocked = {i for i, r in got.items() if r.verdict == "block"}
    assert blocked == {1, 2, 4, 11, 12, 14}
    assert (got[1].host, got[1].path) == ("a.example.net", "/fr/1")
    assert (got[8].host, got[8].path, got[9].host, got[13].host, got[15].path) == ("", "", "", "h", "/a\nb")
    assert url_filter.judge_urls(pages.limit(0), redirects.limit(0)).count() == 0


def test_preferences(spark):
    # Made-up chats.
    a = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "so"), (1, 3, "assistant", "good"), (1, 4, "user", "end")]
    b = a[:3] + [(1, 3, "assistant", "bad"), a[4]]
    a += [(2, 0, "user", "same"), (3, None, None, None), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (5, 0, "assistant", "alone")]
    b += [(2, 0, "user", "same"), (3, None, None, "x"), (4, 0, "user", "twice")]
    schema = "conv_id long, turn long, role string, text string"
    got = preferences.format_preferences(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)).collect()
    text = lambda conv, part: "".join(r.rendered for r in sorted(got, key=lambda r: r.turn) if (r.conv_id, r.part) == (conv, part))
    line = lambda role, words: f"<|{role}|>\n{words}\n"
    for conv in (1, 2):
        one = [x[2:] for x in sorted(a) if x[0] == conv]
        two = [x[2:] for x in sorted(b) if x[0] == conv]
        n = len(list(takewhile(lambda p: p[0] == p[1], zip(one, two))))
        assert text(conv, "prompt") == "".join(line(*x) for x in one[:n])
        assert text(conv, "chosen") == "".join(line(*x) for x in one[n:])
        assert text(conv, "rejected") == "".join(line(*x) for x in two[n:])
    assert {(r.part, r.turn) for r in got if r.trained} == {("chosen", 3), ("rejected", 3), ("chosen", 0)}
    assert (text(3, "chosen"), text(3, "rejected"), text(4, "prompt")) == (line("", ""), line("", "x"), line("user", "twice"))
    assert preferences.format_preferences(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def _brute(ids, vectors, k):
    out = {}
    for q, x in zip(ids, vectors):
        if q % 50 == 0:
            scores = sorted((-int(x @ y), int(i)) for i, y in zip(ids, vectors) if i != q)[:k]
            out[int(q)] = [(i, -s) for s, i in scores]
    return out


def test_nearest_vectors(spark, mid_dir):
    rows = [r for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect() if r.embedding and np.isfinite([np.nan if x is None else x for x in r.embedding]).all()]
    want = _brute([r.vec_id for r in rows], [np.floor(np.array(r.embedding, float) * 256).astype(int) for r in rows], 5)
    got = {}
    for r in sorted(nearest.nearest_vectors(spark, mid_dir).collect()):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert got == want


def test_nearest_vectors_over_many_partitions(spark):
    points = np.random.default_rng(5).integers(-200, 200, (900, 4))
    table = spark.createDataFrame([(i, [int(x) for x in p]) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as when a table is too large for one partition
    try:
        found = nearest.top_matches(table, nearest.F.expr("vec_id % 50 = 0")).collect()
    finally:
        spark.conf.set(setting, before)
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == _brute(range(len(points)), points, 5)


def test_nearest_prunes_and_breaks_ties(spark):
    rng = np.random.default_rng(3)
    centers = rng.integers(-4000, 4000, (12, 3))
    points = np.repeat(centers, 400, 0) + rng.integers(-5, 5, (4800, 3))
    points[100:900] = points[100]  # a common vector
    ids = rng.permutation(4800)
    schema = "vec_id long, vector array<long>"
    rows = [(int(i), [int(x) for x in p]) for i, p in zip(ids, points)]
    got = {}
    for r in sorted(nearest.top_matches(spark.createDataFrame([*rows, (9999, None)], schema), nearest.F.expr("vec_id % 50 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == _brute(ids, points, 5)
    few = spark.createDataFrame([(0, [1 << 31]), (1, [3]), (2, [1 << 31])], schema)
    assert [tuple(r) for r in nearest.top_matches(few, nearest.F.lit(True)).where("query_id = 0").orderBy("rank").collect()] == [(0, 1, 2, 1 << 62), (0, 2, 1, 3 << 31)]
    assert nearest.top_matches(few.limit(0), nearest.F.lit(True)).count() == 0
