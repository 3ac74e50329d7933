"""Phrase mining: words that stand together more often than their parts suggest.

Only the longest windows are counted.  Every word opens one window of three
words, padded with nulls at the end of its piece of text.  The counts of all
shorter phrases are sums over these windows, because a phrase is the beginning
of exactly the windows that open with it: Spark's ROLLUP adds them up.  No
phrase length is ever expanded from the text on its own.

Tasks count their windows in large blocks before anything is shuffled.  Windows are
then dealt by their first two words, so what is too rare to matter is folded
together where it lies, and the windows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.llm.textscan import Texts, runs_of, slices

#: Windows counted together before they leave a task.
BLOCK_WINDOWS = 1_000_000
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans as texts; they must be in ascending order and apart."""
    bounds = np.column_stack([start, end]).ravel().astype(np.int32)
    pieces = pa.StringArray.from_buffers(max(0, len(bounds) - 1), pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces.take(pa.array(np.arange(0, len(pieces), 2)))


def lead_windows(texts: Texts, langs: pa.Array) -> pa.Table:
    """lang and the words a, b, c of the window that each word of ``texts`` opens."""
    data = _LOWER[texts.data]
    words = runs_of(texts, _IN_WORD[data])
    text = np.repeat(np.arange(texts.count), np.diff(words.ptr))
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[words.start] + text  # never falls, and rises between pieces
    a = _spans(data, words.start, words.end)

    def ahead(k: int) -> pa.Array:
        here = np.zeros(len(a), bool)
        here[:len(a) - k] = piece[k:] == piece[:-k]
        at = np.minimum(np.arange(len(a)) + k, len(a) - 1)
        return a.take(pa.array(at, mask=~here))

    return pa.table({"lang": langs.take(pa.array(texts.first + text)), "a": a, "b": ahead(1), "c": ahead(2)})


def counted_windows(docs: DataFrame) -> DataFrame:
    """opening ("a b lang"; b may be empty), c and f: how often each window occurs, by blocks of text.

    A-Z count as a-z.  A null text has no words; a null lang is ``und``.
    """
    def count(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(tables).group_by(["lang", "a", "b", "c"], use_threads=False).aggregate([([], "count_all")])
        tables.clear()
        opening = pc.binary_join_element_wise(found["a"], pc.fill_null(found["b"], ""), found["lang"], " ")
        # In order, neighbouring rows look alike and compress better.
        yield from (pa.table({"opening": opening, "c": found["c"], "f": found["count_all"]})
                    .sort_by("opening").to_batches(max_chunksize=100_000))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for texts in slices(batch.column(1)):
                held.append(lead_windows(texts, batch.column(0)))
                if sum(map(len, held)) >= BLOCK_WINDOWS:
                    yield from count(held)
                    held = []
        if held:
            yield from count(held)

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
            .mapInArrow(scan, "opening string, c string, f bigint"))


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """lang, a, b, c and f: occurrences of every phrase of one to three words found ``min_count`` times or more.

    Shorter phrases have null in b or c; the row without any word holds the language's number of words.
    """
    # Dealt by their opening, windows and pairs are summed where they lie.  An empty c stands for any third word.
    thirds = F.explode(F.array_compact(F.array(F.lit(""), F.col("c")))).alias("c")
    summed = (counted_windows(docs).repartition("opening").select("opening", "f", thirds)
              .groupBy("opening", "c").agg(F.sum("f").alias("f")))
    # Of pairs that are too rare only the sum for their first word matters: an empty b stands for them all.
    enough, part = F.col("f") >= min_count, F.split("opening", " ", 3)
    folded = summed.where(enough | (F.col("c") == "")).select(
        part[2].alias("lang"), part[0].alias("a"), F.when(enough, part[1]).otherwise("").alias("b"), "c",
        F.when(F.col("c") == "", F.col("f")).alias("any"), F.when(F.col("c") != "", F.col("f")).alias("own"))
    sums = folded.rollup("lang", "a", "b", "c").agg(
        F.sum("any").alias("any"), F.sum("own").alias("own"), F.grouping_id().alias("left_out"))
    f = F.when(F.col("left_out") == 0, F.col("own")).otherwise(F.col("any"))
    stand_in = F.coalesce(F.col("b") == "", F.lit(False)) | F.coalesce(F.col("c") == "", F.lit(False))
    return (sums.select("lang", "a", "b", "c", f.alias("f"), "left_out")
            .where((F.col("left_out") < 15) & ~stand_in & ((F.col("f") >= min_count) | (F.col("left_out") == 7)))
            .drop("left_out"))


def cut_score(a: Column, left: Column, right: Column, scale: int = 1_000_000) -> Column:
    """floor(scale * a^2 / (left * right)), exact for counts below 10^15."""
    a, left, right = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(scale).cast("decimal(7,0)") * (a * a), left * right)


def collocations(docs: DataFrame, min_count: int = 10, cover_pct: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, by how closely they stand together.

    ``docs`` needs text and lang; other columns are ignored.  A phrase found
    ``min_count`` times or more is cut after each of its words but the last; a cut
    scores floor(10^6 a^2 / (l r)) for a, l and r occurrences of the phrase and
    its two parts, and the lowest score counts (ties: the earliest cut).  A pair
    is left out if a triple that holds it reaches ``cover_pct`` percent of its
    count.  Repeated rows count each time; without phrases the result is empty.

    Columns: lang, rank (from 1), phrase, a, l, r, n (words of the language), score.
    """
    counts = checkpointed(phrase_counts(docs, min_count))
    words = counts.where("a IS NOT NULL AND b IS NULL").select("lang", F.col("a").alias("w"), F.col("f").alias("fw"))
    pairs = counts.where("b IS NOT NULL AND c IS NULL").select("lang", "a", "b", "f")
    triples = counts.where("c IS NOT NULL").select("lang", "a", "b", "c", "f")
    totals = counts.where("a IS NULL").select("lang", F.col("f").alias("n"))

    def word(name: str, out: str) -> DataFrame:
        return words.select("lang", F.col("w").alias(name), F.col("fw").alias(out))

    def pair(first: str, second: str, out: str) -> DataFrame:
        return pairs.select("lang", F.col("a").alias(first), F.col("b").alias(second), F.col("f").alias(out))

    held = F.array(F.struct("a", "b", "f"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "f"))
    covered = (triples.select("lang", F.inline(held))
               .groupBy("lang", "a", "b").agg(F.max("f").alias("longer")))
    two = (pairs.join(covered, ["lang", "a", "b"], "left")
           .where(F.coalesce(100 * F.col("longer") < cover_pct * F.col("f"), F.lit(True)))
           .join(word("a", "l"), ["lang", "a"]).join(word("b", "r"), ["lang", "b"])
           .select("lang", F.concat_ws(" ", "a", "b").alias("phrase"), F.col("f").alias("a"), "l", "r",
                   cut_score(F.col("f"), F.col("l"), F.col("r")).alias("score")))
    cuts = (triples.join(word("a", "l1"), ["lang", "a"]).join(pair("b", "c", "r1"), ["lang", "b", "c"])
            .join(pair("a", "b", "l2"), ["lang", "a", "b"]).join(word("c", "r2"), ["lang", "c"]))
    lowest = F.array_min(F.array(*[F.struct(
        cut_score(F.col("f"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
        F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]))
    three = (cuts.select("lang", F.concat_ws(" ", "a", "b", "c").alias("phrase"), F.col("f").alias("a"), lowest.alias("cut"))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Spark keeps the best rows of every task before it shuffles, so no language is sorted whole in one task.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
