"""Quality counts against a plain Python count, and the rules on made-up texts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from gridrisk.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_stop_words": sum(w in quality.STOP_WORDS for w in words),
    }


# Made up for the test: empty, blank, repeating and symbol-laden texts.
ODD = [
    None, "", " ", "\n\t \n", "one", "a b", "a b c", "a a a", "a a a a", "a b c a b c", "a b c d a b c", "x\ny\nx\n\nx ",
    "#* $%&|<> 🙂é \x1c \x85 　", "a b a b a b a b", "the of " * 4000, "\n".join(["same line here"] * 300), " lead and trail \x0b",
]


def test_counts(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counts(texts[r.doc_id])
        assert {k: r[k] for k in want} == want, texts[r.doc_id]
        n, repeated = want["n_words"], want["n_repeat_words"]
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_rules_part_prose_from_junk(spark, small_dir):
    docs = quality.quality_report(spark, small_dir).where("not base_failed")
    labelled = docs.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    wrong = labelled.where(F.col("kept") != (F.col("quality") == 1)).count()
    assert labelled.count() > 20 and wrong == 0


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
