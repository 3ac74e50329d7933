"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds word stems that occur in toxic texts and next to never in
others.  It is a trie; a Levenshtein automaton runs over it, so a text's word is
read once, letter by letter, for all stems and edits together.  Each hit is
weighed by the words around it: inside quotation marks or after a reporting word
it counts as quoted, next to an address to the reader or to other hits as abuse.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.textscan import HashCache, runs_of, slices, span_hashes, sums_by_text

_WORD = re.compile(r"[^\W\d_]+")
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
#: Words that report speech, and words that address the reader, in the corpus's languages.
REPORTING = set("said says quote quoted called wrote word term slur dit mot sagte wort nannte dijo palabra".split())
ADDRESS = set("you your youre u ur tu toi vous te du dich dir ihr eres tú usted ustedes".split())
_QUOTES = "\"'“”„«»‘’"
_CONTEXT = 6
_CONTEXT_CHARS = 80


class StemAutomaton:
    """All words that start with a stem, or with one misspelled by a single edit.

    A state is the set of (trie node, edits) that the letters read so far can
    reach; states are made when first needed.  ``stems`` tells for each stem
    whether misspellings count.
    """

    def __init__(self, stems: dict[str, bool]):
        self.children: list[dict[str, int]] = [{}]
        self.exact: set[int] = set()
        self.fuzzy: dict[int, str] = {}
        for stem, fuzzy in stems.items():
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.exact.add(node)
            if fuzzy:
                self.fuzzy[node] = stem
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, int, str]] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out one letter of a stem."""
        return frozenset(state | {(child, 1) for node, edits in state if edits == 0
                                  for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> tuple[frozenset, int, str]:
        reached = set()
        for node, edits in state:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        closed = self._closed(reached)
        if any(edits == 0 and node in self.exact for node, edits in closed):
            return closed, 2, ""
        near = min((self.fuzzy[node] for node, _ in closed if node in self.fuzzy), default="")
        return closed, int(near != ""), near

    def read(self, word: str) -> tuple[int, str]:
        """2: starts with a stem, 1: with a misspelled one, which is named, 0: neither."""
        state, best = self.start, (0, "")
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = self._step(state, letter)
            state, hit, near = self.steps[key]
            if hit == 2:
                return 2, ""
            if hit > best[0]:
                best = hit, near
            if not state:
                break
        return best

    def match(self, word: str) -> int:
        return self.read(word)[0]


class _WordTable(NamedTuple):
    """Sorted words and the number of contexts before each, so any prefix is a range."""
    words: list[str]
    before: np.ndarray

    def _range(self, prefix: str) -> tuple[int, int]:
        return bisect_left(self.words, prefix), bisect_left(self.words, prefix + "\U0010ffff")

    def total(self, prefix: str) -> int:
        """Contexts of all words that start with ``prefix``."""
        first, last = self._range(prefix)
        return int(self.before[last] - self.before[first])

    def longer(self, prefix: str) -> list[str]:
        """The prefixes of these words with one letter more."""
        first, last = self._range(prefix)
        return sorted({w[:len(prefix) + 1] for w in self.words[first:last] if len(w) > len(prefix)})


def _word_table(texts: list[str], labels: list[int], label: int) -> _WordTable:
    """Words of the texts with ``label``, counted once for each different word before them."""
    ids: dict[str, int] = {"": 0}
    pairs = [np.zeros(0, np.int64)]
    for text, own in zip(texts, labels):
        if own == label:
            words = np.array([0, *(ids.setdefault(w, len(ids)) for w in _WORD.findall(text.lower()))])
            pairs.append(np.unique(words[:-1] << 32 | words[1:]))
    contexts = np.bincount(np.unique(np.concatenate(pairs)) & 0xFFFFFFFF, minlength=len(ids))
    words = sorted(ids)
    counts = contexts[[ids[w] for w in words]]
    return _WordTable(words, np.concatenate([[0], np.cumsum(counts)]))


def learn_stems(texts: list[str], toxic: list[int], min_share: float = 0.01, max_clean: float = 0.05,
                fuzzy_from: int = 5) -> dict[str, bool]:
    """Stems of four letters or more that mark toxic texts, and whether misspellings count.

    Occurrences count by their different preceding words, so copies of a text
    add next to nothing.  A stem has at least ``min_share`` occurrences per
    toxic text (and four), of which a share ``max_clean`` may be expected from
    clean texts, and it is as long as nearly all of them allow.  Misspellings count for
    stems from ``fuzzy_from`` letters on that clean words do not come close to.
    """
    min_contexts = max(4, min_share * sum(toxic))
    clean, bad = _word_table(texts, toxic, 0), _word_table(texts, toxic, 1)
    share = max(1, bad.total("")) / max(1, clean.total(""))
    stems, queue = [], sorted({w[:4] for w in bad.words if len(w) >= 4})
    while queue:
        stem = queue.pop()
        n = bad.total(stem)
        if n < min_contexts:
            continue
        longer = bad.longer(stem)
        longest = max(longer, key=bad.total, default=None)
        if longest and bad.total(longest) >= 0.9 * n:
            queue.append(longest)
        elif clean.total(stem) * share <= max_clean * n:
            stems.append(stem)
        else:
            queue.extend(longer)
    automaton, near = StemAutomaton({s: len(s) >= fuzzy_from for s in stems}), Counter()
    for word, n in zip(clean.words, np.diff(clean.before).tolist()):
        near[automaton.read(word)[1]] += n
    return {s: len(s) >= fuzzy_from and near[s] * share <= max_clean * bad.total(s) for s in sorted(stems)}


class ToxicityModel(NamedTuple):
    """Stems and the logistic weights of the hit features."""
    stems: dict[str, bool]
    weights: np.ndarray


def _weigh(text: str, hits: list[tuple[int, int, int]]) -> np.ndarray:
    """Features of a text from its hits (start, end, match): bias, abuse, quoted, misspelled.

    Spans are in characters; each hit looks at its window of words on both sides.
    """
    sums = [0.0, 0.0, 0.0]
    starts = np.array([h[0] for h in hits])
    for start, end, match in hits:
        before, after = text[max(0, start - _CONTEXT_CHARS):start], text[end:end + _CONTEXT_CHARS]
        around = {w.lower() for w in _WORD.findall(before)[-_CONTEXT:] + _WORD.findall(after)[:_CONTEXT]}
        quoted = (before[-1:] in _QUOTES and before != "") or bool(around & REPORTING)
        near = np.searchsorted(starts, end + _CONTEXT_CHARS) - np.searchsorted(starts, start - _CONTEXT_CHARS) - 1
        weight = 1.0 + 0.5 * bool(around & ADDRESS) + 0.5 * (near > 0)
        sums[2 if match == 1 else 1 if quoted else 0] += weight
    return np.array([1.0, *map(math.log1p, sums)])


#: Weights before any text is seen: bias, abuse, quoted and misspelled hits.
_PRIOR = np.array([-4.0, 3.0, 1.0, 2.5])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; weights that the texts say little about stay near the prior."""
    w = _PRIOR.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)),
                             x.T @ (p - y) + ridge * (w - _PRIOR))
    return w


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Lexicon and weights from labelled texts.

    The lexicon comes from one half of the texts and the weights from the
    other, so the weights see hits as they occur in new texts; the final
    lexicon uses all of them.
    """
    automaton = StemAutomaton(learn_stems(texts[::2], toxic[::2]))
    rows = []
    for text in texts[1::2]:
        hits = [(m.start(), m.end(), k) for m in _WORD.finditer(text)
                if (k := automaton.match(m.group().lower()))]
        rows.append(_weigh(text, hits))
    x, y = np.array(rows).reshape(-1, 4), np.array(toxic[1::2], float)
    weights = _fit_logistic(x, y) if len(set(toxic[1::2])) == 2 else _PRIOR
    return ToxicityModel(learn_stems(texts, toxic), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and hits (lexicon words found) of every row.

    Null, empty and wordless texts score like texts without a hit; repeated
    rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, cache = StemAutomaton(shared.value.stems), HashCache(dtype=np.int8)
        none = _weigh("", [])
        for batch in batches:
            features = np.tile(none, (len(batch), 1))
            found = np.zeros(len(batch), np.int64)
            for texts in slices(batch.column(1)):
                words = runs_of(texts, _IS_LETTER[texts.data])
                raw = texts.data.tobytes()
                start, end = words.start, words.end

                def judge(at: np.ndarray) -> list[int]:
                    return [automaton.match(raw[a:b].decode().lower())
                            for a, b in zip(start[at].tolist(), end[at].tolist())]

                match = cache.look_up(span_hashes(texts.data, start, end, fold_case=True), judge)
                found[texts.first:texts.first + texts.count] = sums_by_text(match > 0, words.ptr)
                for i in np.flatnonzero(found[texts.first:texts.first + texts.count]).tolist():
                    a, b = int(texts.offsets[i]), int(texts.offsets[i + 1])
                    at = np.flatnonzero(match[words.ptr[i]:words.ptr[i + 1]]) + words.ptr[i]
                    chars = np.concatenate([[0], np.cumsum((texts.data[a:b] & 0xC0) != 0x80)])
                    hits = list(zip(chars[start[at] - a].tolist(), chars[end[at] - a].tolist(), match[at].tolist()))
                    features[texts.first + i] = _weigh(raw[a:b].decode(), hits)
            score = 1 / (1 + np.exp(-np.clip(features @ shared.value.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(found)],
                                             names=["doc_id", "score", "hits"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, hits bigint")


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = 2000,
                   max_chars: int = 100_000) -> tuple[list[str], list[int]]:
    """Texts and toxic labels for fitting: at most ``rows`` of each class.

    Rows are picked by a hash of their id, the same on every run; texts over
    ``max_chars`` characters are not used for fitting.
    """
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = (marked.where("toxic = 1").orderBy(*order).limit(rows)
              .unionByName(marked.where("toxic = 0").orderBy(*order).limit(rows)))
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.length("text").between(1, max_chars))
              .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"]))
    return sample["text"].tolist(), sample["toxic"].astype(int).tolist()


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose doc_id has no text that scores ``threshold`` or more."""
    rejected = (score_toxicity(docs, model).where(F.col("score") >= threshold)
                .select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")
