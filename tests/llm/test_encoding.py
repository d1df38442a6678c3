"""Token files and byte-pair encoding against the public tokenizer libraries."""

import os

import numpy as np
import pytest

from gridrisk.llm import byte_pairs, token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made up for the test: white space of every kind, combining marks, contractions, repeats, special-token strings.
ODD = [
    "", " ", "\n\n", "  two  spaces ", "a\tb\r\nc\x0bd", "it's we'll I'D", "<|endoftext|> x", "é ́x", "　wide gap\x85",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "日本語 text ١٢٣ 12345", "\x1c\x1d x\x1fy", "🙂🙂 !!??--", "ÀÉÎ ſK İ Σς", "word " * 3000, None,
]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 20, 31, 32])
def test_pack_round_trip_and_random_access(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 7, 8, 9, 1000):
        ids = rng.integers(0, 1 << bits, n, np.uint64)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-n // 8) * bits
        for start, stop in ((0, n), (n // 3, n // 2), (n, n)):
            assert (token_files.unpack(packed, bits, start, stop) == ids[start:stop]).all()


def _docs(spark, texts):
    rows = [(7 * i % len(texts), t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string"), {i: t for i, t, _ in rows}


def test_token_file_equals_library(spark, tmp_path, small_dir):
    from tokenizers import Tokenizer

    texts = ODD[:-1] + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + [None]
    while len(texts) % 7 == 0:
        texts.append("more")
    docs, by_id = _docs(spark, texts)
    token_files.write_token_file(docs, str(tmp_path / "f"), WORDS, end_id=1)
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    start = 0
    got = sorted(token_files.read_token_file(spark, str(tmp_path / "f")).collect())
    assert [r.doc_id for r in got] == sorted(by_id)
    for r in got:
        want = [*library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.start == start
        start += len(want)


def test_words_equal_library():
    rng = np.random.default_rng(5)
    signs = [chr(c) for c in range(32, 256)] + list("aeestdmlrvE''''.,ſİΣς")
    ids = token_files.WordIds(WORDS)
    for _ in range(20_000):
        text = "".join(rng.choice(signs, rng.integers(1, 9)))  # made up for the test
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == want, text


def test_token_digests(spark, small_dir):
    got = token_files.token_digests(spark, small_dir).orderBy("doc_id").collect()
    assert len(got) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(0 <= r.ids_crc32 < 1 << 32 and r.n_tokens >= 1 for r in got)
    assert [r.start for r in got[1:]] == [r.start + r.n_tokens for r in got[:-1]]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_file(docs, str(tmp_path / "f"), WORDS, end_id=1)
    assert token_files.read_token_file(spark, str(tmp_path / "f")).count() == 0
    assert byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).count() == 0


def test_byte_pairs_equal_library(spark, small_dir):
    import tiktoken

    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={}
    )
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    while len(texts) % 7 == 0:
        texts.append("more")
    docs, by_id = _docs(spark, texts)
    ids = byte_pairs.encode(docs, RANKS)
    assert ids.columns == ["doc_id", "ids", "token_ids"]
    for r in ids.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(by_id[r.doc_id] or "")
    for r in byte_pairs.decode(ids, RANKS).collect():
        assert bytes(r.decoded).decode() == (by_id[r.doc_id] or "")
