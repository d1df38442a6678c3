"""Repeated line runs against a search of all runs."""

import random
import re

from pyspark.sql import functions as F

from gridrisk.llm import line_runs


def brute(rows, min_words):
    """Lines left of each (id, text): every run of whole lines is looked up among those that start earlier."""
    docs = {(i, t): [k for k, x in enumerate(t.split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)] for i, t in rows if t is not None}
    first, gone = {}, {key: set() for key in docs}
    runs = []
    for key, at in docs.items():
        lines = key[1].split("\n")
        for a in range(len(at)):
            for b in range(a + 1, len(at) + 1):
                run = tuple(lines[k] for k in at[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    runs.append((run, (key[0], a), key, at[a:b]))
                    first[run] = min(first.get(run, (key[0], a)), (key[0], a))
    for run, place, key, at in runs:
        if place > first[run]:
            gone[key].update(at)
    return {key: "\n".join(x for k, x in enumerate(key[1].split("\n")) if k not in gone[key]) for key in docs}


def test_against_all_runs(spark):
    rng = random.Random(5)
    lines = ["", " ", "a", "b c", "d e f", "g h i j k l", "m n o p q r s t u v w", "x"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(0, 14)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, rows[3][1]), (3, rows[3][1]), (3, "other\ntext"), (103, "a\n" * 40), (-5, rows[8][1])]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, text string, rank string, start int")
    for min_words in (3, 7, 10):
        want = brute(rows, min_words)
        got = line_runs.drop_repeated_runs(docs, min_words).collect()
        assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, "" if t is None else want[i, t]) for i, t in rows)
        assert all((r["rank"], r.start) == ("kept", 1) for r in got)
        assert sum(r.removed_lines for r in got) > 20


def test_passages_inside_lines(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    words = lambda n: " ".join(word() for _ in range(n))
    passage, short, plain = words(30) + ".\n" + words(30), words(49), " ".join(["same"] * 60)
    rows = [(1, f"{words(9)} {passage} {words(5)}\n{short} x"), (2, f"a b {passage} c d\n\ne {short} y"), (3, f"k {plain}"), (4, f"l {plain} m")]
    got = {r.doc_id: r for r in line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].removed_words == 0
    assert got[2].text == f"a b \nc d\n\ne {short} y" and (got[2].removed_words, got[2].removed_lines) == (60, 0)
    assert got[3].text == "k same " and got[4].text == "l m"


def test_against_all_word_windows(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.randrange(0, 60)))) for i in range(80)]
    for min_words in (3, 4, 7):
        seen, want = set(), {}
        for i, text in rows:
            words, gone = text.split(), set()
            for k in range(len(words) - min_words + 1):
                window = tuple(words[k : k + min_words])
                if window in seen:
                    gone.update(range(k, k + min_words))
                seen.add(window)
            want[i] = [w for k, w in enumerate(words) if k not in gone]
        got = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words).collect()
        assert {r.doc_id: r.text.split() for r in got} == want


def test_segments_are_few_and_shared(spark):
    rng = random.Random(17)
    words = [rng.randrange(-(2**63), 2**63) for _ in range(4000)]
    rows = [(0, words)] + [(k, words[k : k + 50]) for k in range(1, 200)]
    found = spark.createDataFrame(rows, "at int, words array<long>").select("at", line_runs.segments(F.col("words")).alias("segments")).collect()
    whole = {(s.key, s.start) for s in found[0].segments}
    assert len(found[0].segments) <= 4000 / 8
    # Each window of 50 words has a segment of the whole text, at the same place.
    assert all(whole & {(s.key, s.start + r["at"]) for s in r.segments} for r in found)


def test_texts_are_moved_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = line_runs.documents_without_repeats(spark, small_dir)
        got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"ReusedExchange \[[^\]]*text#", plan)


def test_copies_of_whole_texts(spark):
    rng = random.Random(13)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    text, short = words(80), words(49)
    big = 10**17  # ids and words don't fit a long together
    rows = [(big, text), (big + 1, text), (big + 2, f"a {text} b"), (big + 2, text), (3, short), (4, short), (None, "x " + short + " y"), (5, short + " y"), (None, words(70)), (6, None)]
    rows.append((7, rows[-2][1]))
    got = {(r.doc_id, r.text) for r in line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(big, text), (big + 1, ""), (big + 2, "a b"), (big + 2, ""), (3, short), (4, short), (None, "x " + short + " y"), (5, ""), rows[-3], (6, None), (7, "")}


def test_empty_table(spark):
    assert line_runs.drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = line_runs.documents_without_repeats(spark, small_dir).collect()
    assert len(got) == len(texts)
    seen = set()
    for r in sorted(got):
        kept = (r.text or "").split("\n")
        assert len(kept) + r.removed_lines == len((texts[r.doc_id] or "").split("\n"))
        long = [x for x in kept if len(x.split()) >= 50]
        assert len(set(long)) == len(long) and not seen.intersection(long)
        seen.update(long)
