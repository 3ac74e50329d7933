"""Token ids of a corpus in a binary store with direct access to any token.

Every id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every
token; a continuation bitmap marks the tokens that have more, whose next chunks
form level 1, and so on.  A rank directory (set bits before every 512th
position) turns a position on one level into its position on the next, so one
token is read with a few array look-ups and nothing around it is decoded.

The store is a Parquet folder with one row per segment of consecutive
documents in ascending ``doc_id`` order, so it lives on any file system that
Spark can write, and Spark's commit protocol covers lost and repeated tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens after which a segment is closed; a longer document is a segment of its own.
SEGMENT_TOKENS = 1 << 20
_RANK_BYTES = 64
_CACHE_PIECES = 1_000_000
_PUNCTUATION = ".,;:!?"
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from code point 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
_SEGMENT = pa.schema([("shard", pa.int32()), ("base", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.binary()), ("doc_tokens", pa.binary()), ("levels", _LEVELS)])
_SEGMENT_DDL = ("shard int, base bigint, n_tokens bigint, doc_ids binary, doc_tokens binary, "
                "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


# ------------------------------------------------------------------ codes

def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of ``ids`` (unsigned), each with bitmap and rank directory."""
    levels = []
    rest = ids.astype(np.uint32, copy=False)
    while True:
        high = rest >> 8
        more = high > 0
        bits = np.packbits(more, bitorder="little")
        blocks = np.bitwise_count(np.pad(bits, (0, -len(bits) % _RANK_BYTES))).reshape(-1, _RANK_BYTES)
        ranks = np.cumsum(blocks.sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": np.concatenate([np.zeros(1, np.uint32), ranks[:-1]]).tobytes()})
        rest = high[more]
        if not len(rest):
            return levels


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at ``position``, read from its own chunks only."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][position] << shift
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = byte // _RANK_BYTES
        rank = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        before = level["more"][block * _RANK_BYTES:byte] + bytes([level["more"][byte] & ((1 << bit) - 1)])
        position = rank + int.from_bytes(before, "little").bit_count()
        shift += 8
    return value


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    values = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little")
        low[more.view(bool)] |= values << 8
        values = low
    return values


# ------------------------------------------------------------------ text to ids

class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    A byte-level vocabulary never joins a word with the space after it, so
    texts are cut at spaces and every distinct piece is encoded once and kept.
    Texts where such a cut could change the result (runs of white space,
    special tokens written out) take a careful path, and tokenizers of any
    other kind encode whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        pre = spec.get("pre_tokenizer") or {}
        self.by_piece = (spec.get("normalizer") is None and pre.get("type") == "ByteLevel"
                         and not pre.get("add_prefix_space") and pre.get("use_regex", True))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.end = array("I", [end_id]).tobytes()
        self.spaced: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {}
        self.tab = int(self.tokenizer.encode("\t", add_special_tokens=False).ids[0]) if self.by_piece else -1

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, pieces: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Note ``ids[start:end]`` for each piece."""
        raw = ids.astype(np.uint32).tobytes()
        self.spaced.update(zip(pieces, map(raw.__getitem__, map(slice, (4 * starts).tolist(), (4 * ends).tolist())),
                               strict=True))

    def _learn_words(self, words: list[str]) -> None:
        """Add words of Latin letters: each is, with its space, one unit of the vocabulary's merges."""
        words.sort(key=str.isascii)
        spelled = "\n".join(w for w in words if not w.isascii()).encode().decode("latin-1").translate(_BYTE_LETTERS)
        letters = [*filter(None, spelled.split(chr(_BYTE_LETTERS[10]))), *filter(str.isascii, words)]
        units = list(map(self.tokenizer.model.tokenize, ["\u0120" + w for w in letters]))
        ends = np.cumsum([len(u) for u in units])
        self._keep(words, np.array([t.id for u in units for t in u]), np.concatenate([[0], ends[:-1]]), ends)

    def _learn_others(self, pieces: list[str]) -> None:
        """Add pieces of any kind, encoded as one text with tabs between them.

        A tab before a space is a unit of its own, so its id marks the ends of the pieces.
        """
        # A piece that is empty or has white space at an end may belong to a longer run of it.
        plain = [p for p in pieces if p and p == p.strip() and "\t" not in p and not any(s in p for s in self.special)]
        self.spaced.update(dict.fromkeys(set(pieces).difference(plain)))
        if plain:
            ids = np.frombuffer(self._ids([" " + "\t ".join(plain)])[0], np.uint32)
            tabs = np.flatnonzero(ids == self.tab)
            self._keep(plain, ids, np.concatenate([[0], tabs + 1]), np.concatenate([tabs, [len(ids)]]))

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, each with the space before it."""
        stems = [p.rstrip(_PUNCTUATION) for p in pieces]
        is_word = [s.isalpha() and (s.isascii() or max(s) < "\u0250") for s in stems]
        if words := list(set(compress(stems, is_word)).difference(self.spaced)):
            self._learn_words(words)
        self._learn_others([p for p, word in zip(pieces, is_word) if not word])
        known, tails = self.spaced, self.tails
        for piece, stem in zip(compress(pieces, is_word), compress(stems, is_word)):
            if piece not in known:
                tail = piece[len(stem):]
                if tail not in tails:
                    tails[tail] = self._ids([tail])[0]
                known[piece] = known[stem] + tails[tail]

    def _careful(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._ids([text])[0]
        first, *rest = re.split(r" (?=\S)", text)
        return b"".join(self._ids([first, *(" " + p for p in rest)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text followed by the end id."""
        if not self.by_piece:
            return [ids + self.end for ids in self._ids(texts)]
        pieces = [t.split(" ") for t in texts]
        heads = self._ids([p[0] for p in pieces])
        if len(self.spaced) > _CACHE_PIECES:
            self.spaced, self.tails = {}, {}
        known = self.spaced
        self._learn(list(set().union(*pieces).difference(known)))
        out = []
        for text, parts, head in zip(texts, pieces, heads):
            try:
                if parts[0][-1:].isspace() or any(s in parts[0] for s in self.special):
                    raise TypeError
                out.append(head + b"".join(map(known.__getitem__, parts[1:])) + self.end)
            except TypeError:
                out.append(self._careful(text) + self.end)
        return out


_encoders: dict[tuple[int, int], TextEncoder] = {}


def _encoder(definition: str, end_id: int) -> TextEncoder:
    key = (zlib.crc32(definition.encode()), end_id)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition, end_id)
    return _encoders[key]


# ------------------------------------------------------------------ Spark jobs

def write_token_store(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode ``text`` of every row and write the store to ``path``.

    Rows are put in ascending ``doc_id`` order (null first) over range
    partitions; each partition is a shard.  Null and empty texts hold the end
    id alone; repeated rows are stored each time; other columns are ignored;
    an empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, end_id)
        shard, base = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int] = []

        def segment() -> pa.RecordBatch:
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            row = {"shard": shard, "base": base, "n_tokens": int(counts.sum()),
                   "doc_ids": np.array(doc_ids, np.int64).tobytes(), "doc_tokens": counts.tobytes(),
                   "levels": pack(np.frombuffer(b"".join(ids), np.uint32))}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        size = 0
        for batch in batches:
            for lo in range(0, len(batch), 64):
                part = batch.slice(lo, 64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, encoded in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(-1 << 63 if doc_id is None else doc_id)
                    ids.append(encoded)
                    size += len(encoded) // 4
                    if size >= segment_tokens:
                        yield segment()
                        base, size, ids, doc_ids = base + size, 0, [], []
        if ids:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(segments, _SEGMENT_DDL).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens, ids (32-bit little-endian bytes)."""
    return _documents(spark, path, "ids binary", lambda raw: raw, pa.binary())


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens and the CRC-32 of its ids."""
    return _documents(spark, path, "ids_crc32 bigint", zlib.crc32, pa.int64())


def _documents(spark: SparkSession, path: str, field: str, value, kind: pa.DataType) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["levels"]).tobytes()
                counts = np.frombuffer(row["doc_tokens"], np.int64)
                doc_ids = np.frombuffer(row["doc_ids"], np.int64)
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == -1 << 63),
                    pa.array(np.full(len(counts), row["shard"], np.int32)),
                    pa.array(starts + row["base"]), pa.array(counts),
                    pa.array([value(raw[4 * s:4 * e]) for s, e in zip(starts, ends)], kind)],
                    names=["doc_id", "shard", "_at", "n_tokens", field.split()[0]])

    segments = spark.read.schema(_SEGMENT_DDL).parquet(path)
    docs = segments.mapInArrow(decode, f"doc_id bigint, shard int, _at bigint, n_tokens bigint, {field}")
    # One row per shard: as many as there are partitions.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
              .select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return docs.join(shards, "shard").select(
        "doc_id", (F.col("_before") + F.col("_at")).alias("start"), "n_tokens", field.split()[0])
