"""Rankings against a score of every document."""

import math
import random
import re
from collections import Counter

from gridrisk.llm import ranking


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for name, text in items:
        asked.setdefault(name, set()).update(_terms(text))
    out = []
    for name, words in asked.items():
        weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) for w in words}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(name, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


def test_given_documents(spark, mid_dir):
    docs, items = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    docs = [(r.doc_id, r.text) for r in docs.collect()]
    got = sorted(map(tuple, ranking.ranked_documents(spark, mid_dir).collect()), key=repr)
    assert got == _plain(docs, [(r.item_id, r.text) for r in items.collect()], 50)


def test_ties_and_odd_rows(spark, monkeypatch):
    # Made-up texts from few words, so that scores tie.
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["a", "B", "c9", "Ünd", "É", "rare", "x-y"]) for _ in range(n))
    docs = [(i, text(rng.randrange(8))) for i in range(300)] + [(7, "rare"), (7, "rare"), (None, "rare"), (400, None), (401, "?!"), (402, text(5000))]
    items = [("one", "rare?"), ("two", "a a b C9 unheard"), ("two", "é"), (None, "Y"), ("none", "..."), ("null", None), ("unheard", "unheard")]
    frames = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id string, text string")
    found = lambda: sorted(map(tuple, ranking.rank_documents(*frames, k=9).collect()), key=repr)
    want = _plain(docs, items, 9)
    assert found() == want
    monkeypatch.setattr(ranking, "TERMS_PER_SEARCH", 3)  # several groups of items
    monkeypatch.setattr(ranking, "SKETCH", 2)
    assert found() == want
    for empty in ((frames[0].limit(0), frames[1]), (frames[0], frames[1].limit(0))):
        assert ranking.rank_documents(*empty).count() == 0


def test_few_documents_are_scored():
    import pyarrow as pa

    rng = random.Random(6)
    docs = [" ".join(f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(100)) for _ in range(3000)]
    items = [" ".join(rng.sample(doc.split(), 12)) for doc in docs[:20]]
    words = {w.encode(): n for n, w in enumerate(sorted({w for item in items for w in item.split()}))}
    asked = [ranking.np.array(sorted({words[w.encode()] for w in item.split()})) for item in items]
    holding = ranking.np.array([sum(w.decode() in set(doc.split()) for doc in docs[::30]) * 30 for w in words], dtype=object)
    scored, score = [], ranking.exact_scores
    ranking.exact_scores = lambda rows, *rest: scored.append(len(rows)) or score(rows, *rest)
    try:
        search = ranking._ranked(ranking.Items([str(i) for i in range(20)], words, asked), ranking.Statistics(3000, 300_000, holding), 10)
        batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([d.encode() for d in docs])], ["id", "text"])
        (found,) = search(iter([batch]))
    finally:
        ranking.exact_scores = score
    assert found.num_rows == 200
    assert sum(scored) < 3000 * 20 / 10
