"""Language identification by prediction by partial matching (PPM).

Every language has frozen statistics of which byte follows which context of up
to three bytes.  A text belongs to the language that codes it in the fewest
bits.  The contexts of all languages form one tree; each node holds, per
language and next byte, the exact code length with all escapes to shorter
contexts worked out beforehand, so a text costs a few table look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.textscan import slices, sums_by_text

#: Byte classes: 0 for ASCII without letters, 1-26 for letters in either case, then every byte from 128.
SYMBOLS = 27 + 128
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, SYMBOLS)


class ContextTree(NamedTuple):
    """``node[c1 * SYMBOLS + c2]`` and ``deeper[node, c3]`` find the longest known context."""
    languages: list[str]
    node: np.ndarray
    deeper: np.ndarray
    bits: np.ndarray


def _with_context(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class of each byte and of the three before it (0 before a text's start)."""
    out = [_CLASS[data]]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    for _ in range(3):
        previous = np.empty_like(out[0])
        previous[1:] = out[-1][:-1]
        previous[heads] = 0
        out.append(previous)
    return tuple(out)


def _escape(parent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Next-symbol distribution of a context: own counts, the rest by escape to ``parent``.

    The escape has the weight of one count per symbol seen; symbols seen here
    are excluded from the shorter context.
    """
    total, kinds = counts.sum(), np.count_nonzero(counts)
    unseen = counts == 0
    if total == 0:
        return parent
    if not unseen.any():
        return counts / total
    return np.where(unseen, kinds / (total + kinds) * parent / parent[unseen].sum(),
                    counts / (total + kinds))


def fit_context_tree(texts: dict[str, list[str]], min_count: int = 100) -> ContextTree:
    """Freeze the statistics of sample texts by language.

    A context is a node of the tree if some language has it ``min_count``
    times and its shorter context is a node.  Without texts there is no language.
    """
    languages = sorted(texts)
    k = SYMBOLS
    if not languages:
        return ContextTree([], np.zeros(k * k, np.int32), np.zeros(k, np.int32), np.zeros((k, 0), np.float32))
    grams = []
    for language in languages:
        raw = [t.encode() for t in texts[language]]
        data = np.frombuffer(b"".join(raw), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
        s, c1, c2, c3 = _with_context(data, offsets)
        grams.append(np.unique(((c3 * k + c2) * k + c1) * k + s, return_counts=True))

    def counts(depth: int) -> list[dict[int, np.ndarray]]:
        """Per language: context of ``depth`` classes -> counts of the next symbol."""
        out = []
        for keys, n in grams:
            context = keys // k % k ** depth
            order = np.argsort(context, kind="stable")
            cuts = np.flatnonzero(np.diff(context[order])) + 1
            table = {}
            for rows in np.split(order, cuts) if len(order) else []:
                table[int(context[rows[0]])] = np.bincount(keys[rows] % k, n[rows], k)
            out.append(table)
        return out

    none = np.zeros(k)
    roots = [_escape(np.full(k, 1 / k), t.get(0, none)) for t in counts(0)]
    shares, ids = [np.stack(roots)], [{0: 0}]
    for depth in (1, 2, 3):
        tables, known = counts(depth), {}
        for context in sorted(set().union(*tables)):
            parent = ids[-1].get(context % k ** (depth - 1))
            seen = [t.get(context, none) for t in tables]
            if parent is not None and max(c.sum() for c in seen) >= min_count:
                known[context] = len(shares)
                shares.append(np.stack([_escape(p, c) for p, c in zip(shares[parent], seen)]))
        ids.append(known)
    node = np.array([ids[2].get(c2 * k + c1, ids[1].get(c1, 0)) for c1 in range(k) for c2 in range(k)], np.int32)
    deeper = np.repeat(np.arange(len(shares), dtype=np.int32)[:, None], k, axis=1)
    for context, i in ids[3].items():
        deeper[ids[2][context % k ** 2], context // k ** 2] = i
    bits = -np.log2(np.stack(shares)).transpose(0, 2, 1).reshape(-1, len(languages))
    return ContextTree(languages, node, deeper.ravel(), np.ascontiguousarray(bits, np.float32))


def code_lengths(tree: ContextTree, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text (texts x languages)."""
    s, c1, c2, c3 = _with_context(data, offsets)
    node = tree.deeper[tree.node[c1 * SYMBOLS + c2].astype(np.int64) * SYMBOLS + c3]
    bits = tree.bits[node.astype(np.int64) * SYMBOLS + s]
    return np.stack([sums_by_text(bits[:, i].astype(np.float64), offsets)
                     for i in range(len(tree.languages))], axis=1)


def training_texts(docs: DataFrame, per_language: int = 400, max_chars: int = 100_000) -> dict[str, list[str]]:
    """About ``per_language`` texts of each non-null ``lang``, the same on every run.

    Rows are picked by a hash of their id; texts over ``max_chars`` characters
    and texts without any character are not used for fitting.
    """
    usable = docs.where("lang IS NOT NULL AND length(text) > 0").where(F.length("text") <= max_chars)
    sizes = {r["lang"]: r["n"] for r in
             docs.where("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20) < share[F.col("lang")])
    out: dict[str, list[str]] = {}
    for row in picked.select("lang", "text").toLocalIterator():
        out.setdefault(row["lang"], []).append(row["text"])
    return out


def identify_languages(docs: DataFrame, tree: ContextTree, unknown: str = "und") -> DataFrame:
    """doc_id, lang_pred and score of every row.

    ``score`` is the share of the predicted language in the posterior over
    the learned ones.  Null texts, texts without a letter and every text of an
    empty tree get ``unknown`` with score 0.  Ties go to the first language by
    name; repeated rows and other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for texts in slices(batch.column(1), 1 << 20):
                letters = sums_by_text((_CLASS[texts.data] > 0).astype(np.int8), texts.offsets)
                ascii_letters = sums_by_text(((_CLASS[texts.data] - 1).view(np.uint64) < 26).astype(np.int8),
                                             texts.offsets)
                lengths = code_lengths(model, texts.data, texts.offsets) if model.languages else None
                for i in range(texts.count):
                    spoken = letters[i] > 0 and (ascii_letters[i] > 0 or any(
                        c.isalpha() for c in texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()))
                    if lengths is None or not spoken:
                        names.append(unknown)
                        scores.append(0.0)
                        continue
                    best = int(np.argmin(lengths[i]))
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(lengths[i][best] - lengths[i], -1000)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
