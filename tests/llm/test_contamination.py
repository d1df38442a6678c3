"""Passages of test items in documents, against a search of every window."""

import hashlib
import random
import re

from gridrisk.llm import contamination

ITEMS = "item_id string, text string"
DOCS = "doc_id long, text string, spans string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items):
    windows = {}
    for name, text in items:
        words = _words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)
    out = []
    for doc_id, text in docs:
        words, hit, names = _words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if found := windows.get(tuple(words[i : i + length])):
                    hit |= set(range(i, i + length))
                    names |= found
        out.append((doc_id, len(words), sorted(hit), sorted(names - {None})))
    return sorted(out, key=repr)


def _found(df):
    rows = [(r.id, r.n_words, sorted({i for s in r.spans for i in range(s.start, s.stop)}), r["items"], r.n_hit) for r in df.withColumn("n_hit", contamination.words_in(df.spans)).collect()]
    assert all(len(hit) == n for *_, hit, _, n in rows)
    return sorted((r[:4] for r in rows), key=repr)


def test_given_documents(spark, mid_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{mid_dir}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ("doc_id", "text"), "benchmark": ("item_id", "text")}
    got = sorted(map(tuple, contamination.contaminated_documents(spark, mid_dir).collect()))
    digest = lambda names: hashlib.sha256(",".join(names).encode()).hexdigest()
    items = [(str(name), text) for name, text in read("benchmark")]
    want = [(i, n, len(hit), len(names), digest(names), bool(hit)) for i, n, hit, names in _plain(read("documents"), items)]
    assert got == sorted(want)
    assert any(r[5] for r in got) and not all(r[5] for r in got)


def test_short_overlapping_and_odd_items(spark, monkeypatch):
    # Made-up texts from few words, so that passages overlap and repeat.
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["a", "B", "c9", "Ünd", "É"]) for _ in range(n))
    items = [("short", "c9, B! c9"), ("word", "zebra"), ("none", "..."), ("null", None), (None, text(12)), ("same", text(4)), ("same", text(5)), ("twin", "c9 b c9")]
    items += [(f"long{i}", text(14)) for i in range(5)]
    docs = [(i, text(rng.randrange(400))) for i in range(30)]
    docs += [(50, None), (51, ""), (52, "?!"), (53, "Zebra-zebra"), (54, items[4][1]), (54, items[4][1]), (54, "else"), (None, items[8][1] + " " + items[9][1])]
    frames = spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame(items, ITEMS)
    want = _plain(docs, items)
    assert _found(contamination.find_passages(*frames)) == want
    monkeypatch.setattr(contamination, "PASSAGES_PER_SEARCH", 9)  # several passes
    assert _found(contamination.find_passages(*frames)) == want
    assert contamination.find_passages(frames[0].limit(0), frames[1]).count() == 0
    assert {(r.n_words > 0, len(r.spans)) for r in contamination.find_passages(frames[0], frames[1].limit(0)).collect()} == {(True, 0), (False, 0)}


def test_most_words_are_passed_over():
    words = [str(i).encode() for i in range(1000)]
    search = contamination.PassageSearch({tuple(words[500:510]): {"x"}})
    looked_up = []
    search.shifts = type("Seen", (dict,), {"get": lambda self, key, default: looked_up.append(key) or dict.get(self, key, default)})(search.shifts)
    assert list(search.find(words)) == [(500, {"x"})]
    assert len(looked_up) < 130
