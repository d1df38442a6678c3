"""Byte-level byte-pair encoding and decoding of whole corpora.

The distinct pieces of many texts are encoded together: they are laid end to
end, an inverted index leads from each possible merge to the positions where it
applies, and the merges run once, in rank order, over all pieces. A merge looks
only at the two neighbours of the tokens it joins.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.sources.tables import read_table

#: Cuts a text into the pieces that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Coarser cuts at white space only: a piece never crosses them, so their ids can be remembered whole.
CHUNK_PATTERN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
CACHED_CHUNKS = 600_000  # chunks and pieces a worker remembers, about 90 MB each


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Ids (little-endian unsigned 32-bit) of each piece.

    ``where`` maps a rank to the positions whose token and right neighbour make
    that rank's token. The text never changes, so an entry still holds if both tokens
    together are as long as the rank's token.
    """
    text = b"".join(pieces)
    end = list(range(1, len(text) + 1))  # of the token that starts here; 0: none does
    begin = list(range(-1, len(text)))  # of the token that ends here
    opens = bytearray(len(text) + 1)  # 1: a piece starts here
    at = 0
    for piece in pieces:
        opens[at] = 1
        at += len(piece)
    opens[at] = 1
    where: dict[int, list[int]] = {}
    width: dict[int, int] = {}
    rank_of = ranks.get
    for i in range(len(text) - 1):
        if not opens[i + 1] and (rank := rank_of(text[i : i + 2])) is not None:
            if rank in where:
                where[rank].append(i)
            else:
                where[rank], width[rank] = [i], 2
    heap = list(where)
    heapify(heap)

    def found(start: int, stop: int) -> None:
        if (rank := rank_of(text[start:stop])) is not None:
            if rank in where:
                where[rank].append(start)
            else:
                where[rank], width[rank] = [start], stop - start
                heappush(heap, rank)

    while heap:
        rank = heappop(heap)
        size = width[rank]
        for i in sorted(where.pop(rank)):  # the leftmost first, where places overlap
            j = end[i]
            if not j or opens[j] or end[j] != i + size:
                continue
            end[i], end[j], begin[i + size] = i + size, 0, i
            if not opens[i]:
                found(begin[i], i + size)
            if not opens[i + size]:
                found(i, end[i + size])
    out, at = [], 0
    for piece in pieces:
        ids, stop = array("I"), at + len(piece)
        while at < stop:
            ids.append(ranks[text[at : end[at]]])
            at = end[at]
        out.append(ids.tobytes())
    return out


class CorpusEncoder:
    """Encodes batches of texts, replaying merges only over pieces it hasn't met."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.cut = re.compile(CHUNK_PATTERN).findall
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        cut = [self.cut(text or "") for text in texts]
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        if len(self.pieces) > CACHED_CHUNKS:
            self.pieces.clear()
        new = {chunk: self.split(chunk) for chunk in set().union(*cut).difference(self.chunks)}
        pieces = list(set().union(*new.values()).difference(self.pieces))
        self.pieces.update(zip(pieces, replay_merges([p.encode() for p in pieces], self.ranks)))
        known = self.pieces.__getitem__
        self.chunks.update((chunk, b"".join(map(known, parts))) for chunk, parts in new.items())
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cut]


BATCH_CHARS = 4_000_000  # texts encoded together: enough to share merges, few enough to bound memory
_encoders: dict[str, CorpusEncoder] = {}


def _in_groups(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    start, size, texts = 0, 0, []
    for value in batch.column(column):
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size >= BATCH_CHARS:
            yield batch.slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield batch.slice(start), texts


def encode(docs: DataFrame, ranks_file: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Replace ``text_column`` by ``ids_column``: the ids of each text, 4 little-endian bytes each.

    Every row is kept, repeated ones too; a null or empty text has no ids. An
    ``ids_column`` that was there before gives way to the new one.
    """
    kept = docs.drop(ids_column)
    fields = [f for f in kept.schema.fields if f.name != text_column]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_file not in _encoders:
            _encoders[ranks_file] = CorpusEncoder(read_ranks(ranks_file))
        for batch in batches:
            for rows, texts in _in_groups(batch, text_column):
                ids = pa.array(_encoders[ranks_file].encode(texts), pa.binary())
                columns = [rows.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays([*columns, ids], [*(f.name for f in fields), ids_column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return kept.mapInArrow(encoded, f"{schema}{', ' if schema else ''}`{ids_column}` binary")


_tokens: dict[str, list[bytes]] = {}


def decode(rows: DataFrame, ranks_file: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Replace ``ids_column`` by ``bytes_column``: the bytes its ids stand for. Null ids stay null."""
    kept = rows.drop(bytes_column)
    fields = [f for f in kept.schema.fields if f.name != ids_column]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_file not in _tokens:
            ranks = read_ranks(ranks_file)
            table = [b""] * (max(ranks.values(), default=-1) + 1)
            for token, rank in ranks.items():
                table[rank] = token
            _tokens[ranks_file] = table
        token = _tokens[ranks_file].__getitem__
        for batch in batches:
            out = [
                None if (ids := value.as_py()) is None else b"".join(map(token, memoryview(ids).cast("I")))
                for value in batch.column(ids_column)
            ]
            columns = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.binary())], [*(f.name for f in fields), bytes_column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return kept.mapInArrow(decoded, f"{schema}{', ' if schema else ''}`{bytes_column}` binary")


def round_trip_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over its ids
    as little-endian 32-bit integers and ``decoded_sha256`` over the bytes they decode to.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(ids, ranks_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
