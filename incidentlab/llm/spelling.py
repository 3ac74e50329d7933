"""Group rare spellings under the frequent word that is one letter away.

Comparing every word with every other is out of reach, so each word's single-letter
edits are generated and looked up in a Bloom filter of the whole vocabulary.  The
filter has a part for every word length, and each key sets its bits in one 64-bit
block, so a lookup reads one number.  It rules out nearly all edits inside the task;
only the remaining ones are shuffled, to an exact join with the vocabulary that
removes the filter's false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.llm.textscan import mix

#: Filter bits for each word, and the most 64-bit blocks that a filter may have (64 MB).  Beyond
#: that size more false positives reach the exact join; the result stays the same.
BITS_PER_WORD = 24
MAX_BLOCKS = 1 << 23
#: Words of this length and longer share one part of the filter.
LONGEST = 64
_BITS_SET = 5
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = np.uint64(pow(_STEP, -1, 1 << 64))
#: Letters looked at together; bounds the work arrays for words of any length.
_CHUNK = 1 << 17


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word: every run of Latin letters in the texts, with A-Z in lower case.

    A null text has no words.
    """
    folded = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


class _Letters:
    """The letters of a batch of words in one array, with what the hashes of all edits need."""

    def __init__(self, words: list[str]):
        self.code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.length)])
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.at = np.arange(len(self.code)) - self.start[self.word]
        powers = np.full(int(self.length.max(initial=0)) + 1, _STEP, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[self.at]
        self.key = mix(self.code.astype(np.uint64) + np.uint64(1))
        self.sum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.key * self.power, dtype=np.uint64)])
        self.total = self.sum[self.start[1:]] - self.sum[self.start[:-1]]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters to leave out, one of each run of equal letters, and the hash of what remains."""
        first = np.ones(len(self.code), bool)
        first[1:] = (self.code[1:] != self.code[:-1]) | (self.at[1:] == 0)
        i = np.flatnonzero(first)
        w = self.word[i]
        before = self.sum[i] - self.sum[self.start[w]]
        after = self.sum[self.start[w + 1]] - self.sum[i + 1]
        return i, before + after * _UNSTEP

    def replacements(self, letter: int, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters ``lo:hi`` that come before ``letter``, and the hash with ``letter`` in their place."""
        i = lo + np.flatnonzero(self.code[lo:hi] < letter)
        new = mix(np.array([letter + 1], np.uint64))[0]
        return i, self.total[self.word[i]] + (new - self.key[i]) * self.power[i]


class WordFilter:
    """A Bloom filter of words with a part for every length and 64-bit blocks."""

    def __init__(self, words_by_length: dict[int, int]):
        wanted = np.zeros(LONGEST + 1, np.int64)
        for length, n in words_by_length.items():
            wanted[min(length, LONGEST)] += n * BITS_PER_WORD // 64 + 1
        self.size = np.maximum(wanted * min(1.0, MAX_BLOCKS / max(1, wanted.sum())), 1).astype(np.uint64)
        self.first = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.size.astype(np.int64))])
        self.blocks = np.zeros(self.first[-1], np.uint64)

    def place(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of every hashed word."""
        part = np.minimum(length, LONGEST)
        h = mix(hashes)
        block = self.first[part] + (((h >> np.uint64(32)) * self.size[part]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(h), np.uint64)
        for k in range(_BITS_SET):
            bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
        return block, bits

    def holds(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        block, bits = self.place(hashes, length)
        return (self.blocks[block] & bits) == bits


def build_filter(vocabulary: DataFrame) -> WordFilter:
    """The filter of all words of ``vocabulary``, combined from the tasks block by block."""
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    empty = WordFilter({r["size"]: r["n"] for r in lengths.collect()})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _Letters(batch.column(0).to_pylist())
            block, bits = empty.place(letters.total, letters.length)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    blocks = (vocabulary.select("word").mapInArrow(fill, "block bigint, bits bigint")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    empty.blocks[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return empty


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n for all words of ``vocabulary`` (word, n) that are one edit apart, in both directions.

    An edit inserts, deletes or replaces one code point.  Each pair is found once:
    from the longer word, or from the one with the smaller letter.
    """
    alphabet = sorted(ord(r["c"]) for r in vocabulary.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r["c"])
    shared = vocabulary.sparkSession.sparkContext.broadcast(build_filter(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            words = batch.column(0).to_pylist()
            if not words:
                continue
            letters = _Letters(words)

            def found(i: np.ndarray, hashes: np.ndarray, letter: str) -> pa.RecordBatch:
                w = letters.word[i]
                hit = known.holds(hashes, letters.length[w] - (letter == ""))
                i, w = i[hit], w[hit]
                near = [words[a][:k] + letter + words[a][k + 1:] for a, k in zip(w.tolist(), letters.at[i].tolist())]
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(w)), batch.column(1).take(pa.array(w)), pa.array(near, pa.string())],
                    names=["word", "n", "near"])

            yield found(*letters.deletions(), "")
            for lo in range(0, len(letters.code), _CHUNK):
                for letter in alphabet:
                    yield found(*letters.replacements(letter, lo, lo + _CHUNK), chr(letter))

    edits = vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
    pairs = checkpointed(edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
    shared.unpersist()
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last word reached from ``word`` over ``forms`` (word, form)."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = checkpointed(roots.join(ahead, "root", "left"))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_groups(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the frequent word that it is probably a misspelling of.

    ``words`` has one row per occurrence (``word``; other columns are ignored, nulls
    do not count).  Words of at least ``min_length`` code points that occur
    ``min_count`` times are compared.  A word's form is its most frequent near word
    (ties: the smallest in code-point order), if that is at least ``ratio`` times as
    frequent; the root is where following the forms ends, the word itself if it has none.

    Columns: word, form, root, n, n_near (words one edit away), form_n.
    """
    vocabulary = checkpointed(words.where(F.length("word") >= min_length).groupBy("word")
                              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    formed = -F.col("best.minus_n") >= ratio * F.col("n")
    known = checkpointed(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.minus_n")).alias("form_n")))
    roots = follow_forms(known.where("form IS NOT NULL"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
