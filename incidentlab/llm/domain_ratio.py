"""Quality rules: base text statistics and a trusted-against-raw likelihood ratio.

Words and word pairs of every document are hashed into a fixed number of
buckets.  Two multinomials are counted over all documents, one over the trusted
ones and one over the raw corpus.  A document's score is its log-likelihood
ratio between them, divided by its number of features, so length does not
matter.  One fixed threshold then decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.functions.quantiles import exact_quantiles
from incidentlab.llm.textscan import Texts, Words, mix, slices, span_hashes, sums_by_text, words_of

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_WINDOW = 5
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class RuleLimits(NamedTuple):
    """Base rules: fewer words, or a larger percentage of repeated words, fail a document."""
    min_words: int = 10
    max_repeat_percent: int = 20


def _features(words: Words, hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and of each pair (word, next word); a text's last word pairs with its end."""
    following = np.zeros_like(hashes)
    following[:-1] = hashes[1:]
    last = words.ptr[1:][words.ptr[1:] > words.ptr[:-1]] - 1
    following[last] = 0
    n = np.uint64(buckets)
    return (hashes % n).astype(np.int64), (mix(hashes * _PAIR + following) % n).astype(np.int64)


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words inside five-word windows that occur twice or more in it."""
    n = len(hashes)
    if n < _WINDOW:
        return np.zeros(len(words.ptr) - 1, np.int64)
    text = np.repeat(np.arange(len(words.ptr) - 1), np.diff(words.ptr))
    window = text[:n - _WINDOW + 1].astype(np.uint64)
    for i in range(_WINDOW):
        window = mix(window * _PAIR + hashes[i:n - _WINDOW + 1 + i])
    at = np.flatnonzero(text[:n - _WINDOW + 1] == text[_WINDOW - 1:])
    order = at[np.argsort(window[at])]
    same = window[order[1:]] == window[order[:-1]]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    cover = np.zeros(n + 1, np.int64)
    again = np.unique(again)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + _WINDOW, -1)
    return sums_by_text((np.cumsum(cover[:-1]) > 0).astype(np.int64), words.ptr)


def text_statistics(texts: Texts, words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Base statistics of each text (see ``score_documents``)."""
    lead = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    repeated_lines = np.zeros(texts.count, np.int64)
    raw = texts.data.tobytes()
    for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        lines = [line for line in raw[a:b].split(b"\n") if line.strip()]
        repeated_lines[i] = len(lines) - len(set(lines))
    return {"n_words": np.diff(words.ptr),
            "word_chars": sums_by_text(lead[words.end] - lead[words.start], words.ptr),
            "n_symbols": sums_by_text(_IS_SYMBOL[texts.data], texts.offsets),
            "n_dup_lines": repeated_lines,
            "n_repeat_words": _repeated_words(words, hashes)}


def feature_counts(docs: DataFrame, trusted: str, buckets: int) -> np.ndarray:
    """Feature counts (2 x buckets): over the rows whose ``trusted`` is true, and over all rows.

    Each task adds its rows up before one row per bucket is shuffled.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            flags = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(0)):
                words = words_of(texts)
                if not len(words.start):
                    continue
                hashes = span_hashes(texts.data, words.start, words.end)
                good = np.repeat(flags[texts.first:texts.first + texts.count], np.diff(words.ptr))
                for feature in _features(words, hashes, buckets):
                    counts[0] += np.bincount(feature[good], minlength=buckets)
                    counts[1] += np.bincount(feature, minlength=buckets)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         names=["bucket", "good", "every"])

    sums = (docs.select(F.col("text").cast("string"), F.col(trusted).cast("boolean"))
            .mapInArrow(scan, "bucket bigint, good bigint, every bigint")
            .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).toPandas())
    out = np.zeros((2, buckets))
    out[0, sums["bucket"]], out[1, sums["bucket"]] = sums["good"], sums["every"]
    return out


def log_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of trusted to raw probability per bucket.

    The trusted multinomial is smoothed with ``smoothing`` pseudo-counts spread
    like the raw corpus, so a bucket that the trusted rows never fill is judged
    by how often it should have been filled.
    """
    share = (counts[1] + 0.5) / (counts[1] + 0.5).sum()
    pseudo = smoothing * len(share)
    return np.log((counts[0] + pseudo * share) / (counts[0].sum() + pseudo)) - np.log(share)


def score_documents(docs: DataFrame, trusted: str = "trusted", buckets: int = 1 << 16,
                    trusted_kept: float = 0.998, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Statistics, ratio and verdict of every row, in a table stored for the job.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in five-word windows found twice or more), base_failed, ratio (mean
    log-likelihood ratio; null without a word) and kept.  The threshold is the
    ratio that a share ``trusted_kept`` of the trusted rows reaches, among those
    that are not counted and pass the base rules; without such rows only the base rules decide.  Null and empty
    texts have no words and fail; repeated rows count each time.
    """
    # One half of the trusted rows is counted, the other sets the threshold as new text would.
    judge = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    # Where the flag comes from a join by doc_id, only the texts that need it are shuffled: those of the first half.
    counted = (docs.where(~judge).select("text", F.col(trusted).cast("boolean").alias("_counted"))
               .unionAll(docs.where(judge).select("text", F.lit(False).alias("_counted"))))
    judges = docs.where(judge & F.col(trusted)).select("doc_id").distinct()
    weights = docs.sparkSession.sparkContext.broadcast(log_ratios(feature_counts(counted, "_counted", buckets)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list[np.ndarray]] = {name: [] for name in (*_STATS, "ratio")}
            for texts in slices(batch.column(1)):
                words = words_of(texts)
                hashes = span_hashes(texts.data, words.start, words.end)
                for name, value in text_statistics(texts, words, hashes).items():
                    parts[name].append(value)
                single, pair = _features(words, hashes, buckets) if len(hashes) else (words.start, words.start)
                total = sums_by_text(weights.value[single] + weights.value[pair], words.ptr)
                with np.errstate(invalid="ignore"):
                    parts["ratio"].append(total / (2 * np.diff(words.ptr)))
            columns = [pa.array(np.concatenate(parts[n]) if parts[n] else np.zeros(0, np.int64), pa.int64())
                       for n in _STATS]
            ratio = np.concatenate(parts["ratio"]) if parts["ratio"] else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(ratio, mask=np.isnan(ratio))],
                names=["doc_id", *_STATS, "ratio"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, {', '.join(f'{n} bigint' for n in _STATS)}, ratio double")
    scored = checkpointed(scored.withColumn(
        "base_failed", (F.col("n_words") < limits.min_words)
        | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))))
    judged = scored.where("NOT base_failed AND ratio IS NOT NULL").join(judges, "doc_id", "left_semi").select("ratio")
    lowest = exact_quantiles(judged, [], "ratio", [1 - trusted_kept], ["threshold"]).first()
    passes = F.lit(True) if lowest is None else F.col("ratio") >= lowest["threshold"]
    return scored.withColumn("kept", ~F.col("base_failed") & passes)
