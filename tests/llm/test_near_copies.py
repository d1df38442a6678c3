"""Near copies against a comparison of all pairs."""

import random
import re
from itertools import combinations

from gridrisk.llm import near_copies


def brute(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: {i} for i in sets}
    by_size = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for a, b in combinations(by_size, 2):
        if 100 * len(sets[a]) >= 75 * len(sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            both = group[a] | group[b]
            group.update(dict.fromkeys(both, both))
    return {i: (len(sets[i]), min(group[i])) for i in sets}


def _check(docs, rows):
    want = brute(rows)
    got = near_copies.near_copies(docs).collect()
    assert sorted(r.id for r in got) == sorted(i for i, _ in rows)
    wrong = [(r, want[r.id]) for r in got if (r.n_shingles, r.component_id) != want[r.id]]
    assert not wrong, (len(wrong), wrong[:5])
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)  # so that groups are compared in several blocks
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for length in (3, 5, 9, 25, 40, 60, 150, 400):
        for _ in range(4):
            text = rng.choices(vocabulary, k=length)
            for _ in range(12):  # from equal copies to ones that are no longer similar
                copy = list(text)
                for _ in range(rng.randrange(0, 2 + length // 12)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                cut = rng.randrange(0, 1 + length // 5)
                rows.append((len(rows) * 3 - 100, " ".join(copy[cut:])))
    common = " ".join(rng.choices(vocabulary, k=30))  # a passage that many documents share
    rows += [(10_000 + i, common + " " + " ".join(rng.choices(vocabulary, k=rng.randrange(3, 60)))) for i in range(200)]
    rows += [(20_000, None), (20_001, ""), (20_002, " \n\t"), (20_003, "W1\x0bw2  É"), (20_004, "w1 w2 É"), (20_005, "w1 w2 é"), (20_006, "a　b")]
    rng.shuffle(rows)
    _check(spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n int, signature string"), rows)


def test_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    _check(docs, [(r.doc_id, r.text) for r in docs.collect()])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A b\nc")], "doc_id long, text string")
    assert sorted(map(tuple, near_copies.near_copies(docs).collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert near_copies.near_copies(docs.limit(0)).count() == 0
