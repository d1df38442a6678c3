"""Token files: ids in the fewest bits the vocabulary needs, in blocks that unpack with numpy.

A token file is a Parquet folder with one row per block of whole documents:

* ``part``      writing task, ascending with the document ids it holds;
* ``first``     ids in the part before this block;
* ``bits``      bits per id;
* ``doc_ids``   the documents of the block, in order;
* ``ends``      where each document ends in the block, counted in ids;
* ``packed``    the ids, ``bits`` bits each, lowest bit first.

Every id has the same width, so id *n* of a block lies at bit ``n * bits``: any
range can be read without what stands before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.session import run_folder
from gridrisk.sources.tables import read_table

BLOCK_IDS = 1 << 18  # a block closes once it holds so many ids
CACHED_WORDS = 1_000_000  # words a worker remembers, about 150 MB

BLOCK_SCHEMA = "part int, first long, bits int, doc_ids array<long>, ends array<int>, packed binary"
_ARROW_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int32())),
        ("packed", pa.binary()),
    ]
)


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each. Eight ids fill ``bits`` whole bytes, so each of the eight has a fixed place."""
    kind = np.uint32 if bits <= 25 else np.uint64  # the least that holds an id shifted by up to 7
    groups = np.zeros(-(-len(ids) // 8) * 8, kind)
    groups[: len(ids)] = ids
    groups = groups.reshape(-1, 8)
    out = np.zeros((len(groups), bits + 1), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = groups[:, place] << kind(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= (value >> kind(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only the bytes that hold them."""
    group, last = start // 8, -(-stop // 8)
    data = np.frombuffer(packed, np.uint8, (last - group) * bits, group * bits).reshape(-1, bits)
    kind = np.uint32 if bits <= 25 else np.uint64
    out = np.empty((last - group, 8), np.uint32)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = np.zeros(len(data), kind)
        for k in range((shift + bits + 7) // 8):
            value |= data[:, byte + k].astype(kind) << kind(8 * k)
        out[:, place] = (value >> kind(shift)) & kind((1 << bits) - 1)
    return out.reshape(-1)[start - group * 8 : stop - group * 8]


#: The character that stands for each byte in a byte-level vocabulary: its own where it prints, else one from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = dict(zip(sorted(set(range(256)) - _PRINTED), range(256, 512))) | {b: b for b in _PRINTED}


#: Printable characters up to U+00FF: composed already, with one lower-case form each.
PLAIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u00ff]+").fullmatch
_LETTERS, _DIGITS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
#: Parts a plain word of small letters where the tokenizer does.
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+").findall


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded with a ``tokenizers`` file when first asked for.

    For byte-level tokenizers that normalize (NFC) and lower their text, drop
    white space and part letters, digits and punctuation: the ids of a text are those of its
    words in turn, and the ids of a word those of its pieces. A plain word is cut
    here and its pieces go to the vocabulary's merges as they are; any other goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize

    def merged(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():  # stands for its own bytes
            ids = self.merged(word)
        elif PLAIN(word):
            pieces = PIECES(word.lower())
            if pieces[0] == word:
                ids = self.merged(word.encode().decode("latin-1").translate(BYTE_CHARS))
            else:
                ids = b"".join([self[piece] for piece in pieces])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        text = text or ""
        # Python also parts words at four separators that the tokenizer takes for signs.
        words = text.split(" ") if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()
        return b"".join(map(self.__getitem__, words))


_encoders: dict[str, WordIds] = {}  # a worker's own, kept between its tasks


def write_token_file(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every document and write a token file in ascending id order.

    Each document is followed by ``end_id``; a null or empty text is just that
    id. Repeated document ids are written as often as they come. Other columns
    are left out. An empty table gives a file without blocks.
    """
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1))
    end = array("I", [end_id]).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordIds(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids, size = [], [], [], 0

        def block():
            row = [part, first, bits, doc_ids, ends, pack(np.frombuffer(b"".join(ids), "<u4"), bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_BLOCK)], schema=_ARROW_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.of_text(text.as_py())
                size += len(found) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
                ids += [found, end]
                if size >= BLOCK_IDS:
                    yield block()
                    first += size
                    doc_ids, ends, ids, size = [], [], [], 0
        if doc_ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, 4 bytes each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = row["ends"]
                ids = unpack(row["packed"], row["bits"], 0, ends[-1])
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["before"] + s for s in starts], pa.int64()),
                        pa.array([ids[s:e].astype("<u4").tobytes() for s, e in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writing task, however long the texts: small enough to broadcast, so the blocks stay where they are.
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1).cast("long")).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    placed = blocks.join(F.broadcast(before), "part").select(
        (F.col("base") + F.col("first")).alias("before"), "bits", "doc_ids", "ends", "packed"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as a token file and return what it holds per document.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` (with the end
    id) and ``ids_crc32`` of its ids as little-endian 32-bit integers, all taken from
    the written file.
    """
    path = run_folder(spark, "token-file")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=1)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
