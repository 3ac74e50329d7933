"""Text quality from a sparse ensemble of rules over simple statistics.

Every path from the root of a small random forest is a conjunctive rule such as
"few different words and many symbols".  A logistic model with a lasso penalty
keeps the rules that matter, and the result is compiled into one Spark column
expression over the statistics, which Arrow tasks count for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.llm.textscan import Texts, runs_of, slices, span_hashes, words_of

#: A rule: (statistic, True for "at most", threshold), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]
STATISTICS = ("n_words", "word_length", "distinct_share", "symbol_share", "mark_share", "capital_share",
              "digit_share", "line_words", "distinct_line_share")
_MARKS = {name: np.isin(np.arange(256), list(characters)) for name, characters in {
    "symbol_share": b"#*$%&|<>{}[]\\^~_=@", "mark_share": b"!?.,;:",
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit_share": b"0123456789"}.items()}


class RuleModel(NamedTuple):
    intercept: float
    rules: list[tuple[Rule, float]]


def _count(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marked bytes of every text."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def _distinct(hashes: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Different hashes of every text: one sort with the text's number in the upper bits."""
    n = len(ptr) - 1
    shift = np.uint64(64 - n.bit_length())
    text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(ptr))
    keys = np.sort((text << shift) | (hashes >> np.uint64(n.bit_length())))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> shift).astype(np.int64), minlength=n)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics of every text; empty texts give zeros."""
    data, offsets = texts.data, texts.offsets
    words = words_of(texts)
    n = np.diff(words.ptr)
    lines = runs_of(texts, data != 10)
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    line_ptr = np.concatenate([[0], np.cumsum(filled)])[lines.ptr]
    n_lines = np.maximum(np.diff(line_ptr), 1)
    characters = np.diff(offsets) - _count((data & 0xC0) == 0x80, offsets)
    length, some = np.maximum(characters, 1), np.maximum(n, 1)
    found = {name: _count(marks[data], offsets) / length for name, marks in _MARKS.items()}
    return found | {
        "n_words": n.astype(float), "word_length": characters / some,
        "distinct_share": _distinct(span_hashes(data, words.start, words.end), words.ptr) / some,
        "line_words": n / n_lines,
        "distinct_line_share": _distinct(span_hashes(data, lines.start[filled], lines.end[filled]), line_ptr) / n_lines}


def with_statistics(docs: DataFrame, keep: str) -> DataFrame:
    """The column ``keep`` and the statistics of every row's text; null text: empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = text_statistics(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), *[pa.array(found[s]) for s in STATISTICS]],
                    names=[keep, *STATISTICS])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, F.col("text").cast("string")).mapInArrow(
        scan, ", ".join([f"{keep} {kind}", *[f"{s} double" for s in STATISTICS]]))


def _paths(node, path: Rule) -> Iterator[Rule]:
    """Conditions from the root to every node below it."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), (*path, (name, True, threshold)))
        yield from _paths(node.rightChild(), (*path, (name, False, threshold)))


def holds(rule: Rule) -> Column:
    """The rule as a column: 1.0 where all of its conditions hold, else 0.0."""
    test = F.lit(True)
    for name, at_most, threshold in rule:
        test &= F.col(name) <= threshold if at_most else F.col(name) > threshold
    return test.cast("double")


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000, trees: int = 20,
              depth: int = 3, penalty: float = 0.001, seed: int = 42) -> RuleModel:
    """Learn rules and weights from at most ``rows`` labelled documents.

    Rows are picked by a hash of their id; columns of ``docs`` other than doc_id
    and text are ignored, also one named ``label``.  With one class or none, the model
    has no rules and scores that class's share (0.5 without labels).
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = checkpointed(with_statistics(texts, "label"))
    classes = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(classes) < 2:
        return RuleModel({0.0: -5.0, 1.0: 5.0}.get(next(iter(classes), None), 0.0), [])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=2).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), ())})
    marked = sample.select("label", F.array(*[holds(r) for r in rules]).alias("held"))
    from pyspark.ml.functions import array_to_vector
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        marked.select("label", array_to_vector("held").alias("features")))
    weights = fitted.coefficients.toArray()
    return RuleModel(fitted.intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def rule_score(model: RuleModel) -> Column:
    """Probability of label 1 as a column expression over the statistics."""
    total = F.lit(model.intercept)
    for rule, weight in model.rules:
        total = total + holds(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id and score of every row; null and empty texts score as texts without words."""
    return with_statistics(docs, "doc_id").select("doc_id", rule_score(model).alias("score"))
