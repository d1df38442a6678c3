"""Files with line breaks inside values, read in small blocks."""

import csv
import random

import pytest

from gridrisk.sources.csv import csv_scan
from tests.conftest import rows_of_spark


@pytest.fixture
def small_blocks(spark):
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, header, rows, end="\n"):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def test_blocks_equal_whole_files(spark, tmp_path, small_blocks):
    rng = random.Random(3)
    part = lambda: rng.choice(['"', '""', "\n", "\r\n", ",", "é", " ", "word ", "\n\n", "x" * rng.randrange(60)])
    text = lambda: "".join(part() for _ in range(rng.randrange(9)))
    files = {}
    for name in "abcde":
        rows = [[str(i), "v" + text(), "w" + text()] for i in range(rng.randrange(60, 90))]
        rows[20][1] = "long\n" * 300  # over several blocks
        rows[-1][2] = "end\n"
        files[name] = rows
        turned = name in "bd"
        head = ["n", "one", "two"]
        _write(tmp_path / f"{name}.csv", head[::-1] if turned else head, [r[::-1] if turned else r for r in rows], "\r\n" if name in "de" else "\n")
    got = csv_scan(spark, str(tmp_path), {"one": "a", "n": "b", "two": "c"}, line_order="place")
    assert got.rdd.getNumPartitions() > 20
    assert [r[1:] for r in sorted(rows_of_spark(got))] == [(one, n, two) for rows in files.values() for n, one, two in rows]
    # The reader that takes each file as a whole agrees, but for line breaks, which it makes alike.
    whole = spark.read.csv([str(tmp_path / f"{n}.csv") for n in "ace"], header=True, multiLine=True, escape='"')
    some = csv_scan(spark, str(tmp_path / "[ace].csv"), null_tokens=False)
    alike = lambda df: sorted(tuple(x.replace("\r\n", "\n") for x in r) for r in rows_of_spark(df))
    assert alike(some) == alike(whole)


def test_empty_lines_files_and_marks(spark, tmp_path):
    (tmp_path / "1.csv").write_text('﻿"A",B\n\n1,""\n\n"",2', encoding="utf-8")
    (tmp_path / "2.csv").write_text("")
    (tmp_path / "3.csv").write_text('B,"A"\n')
    assert sorted(rows_of_spark(csv_scan(spark, str(tmp_path), ["A", "B"], null_tokens=False))) == [("", "2"), ("1", "")]
    with pytest.raises(ValueError, match="headers"):
        csv_scan(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no headed files"):
        csv_scan(spark, str(tmp_path / "2.csv"))


def test_many_files_take_one_job_for_their_headers(spark, tmp_path):
    for i in range(200):
        _write(tmp_path / f"{i:03}.csv", ["A", "B"] if i % 2 else ["B", "A"], [[i, i]])
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "open many files")
    try:
        rows = csv_scan(spark, str(tmp_path), ["A"])
        jobs = tracker.getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 2  # one lists the files
    assert sorted(int(r.A) for r in rows.collect()) == list(range(200))
