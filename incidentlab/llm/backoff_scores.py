"""Language-model scores of documents with stupid backoff.

The n-grams of all documents are counted over the whole corpus and joined back
to the documents that hold them.  Documents travel in blocks, so that a block
asks for each of its different n-grams once: a row of the request table holds
the sorted n-gram hashes of one block that fall into one partition of the count
table, with their counts in the block.  A partition adds the requests up and
answers each with the corpus counts in the same order.  A frequent n-gram is
thus one entry per block, never one per occurrence, and partitions stay even.

Words and pairs are counted first.  A longer n-gram is as frequent as ``min_count``
only if both n-grams that are one word shorter are, so that a block asks for no
others; most n-grams of a text occur once and are never sent.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.textscan import mix, slices, span_hashes, sums_by_text, words_of

#: Bytes of text in a block, which one task holds at a time.
BLOCK_BYTES = 8 << 20
#: Key of the empty n-gram, whose count is the number of words.
_EMPTY = np.uint64(1)
_CHAIN = np.uint64(0xA0761D6478BD642F)
_ANSWER = "block bigint, part bigint, step bigint, n bigint, counts binary"


def ngram_keys(column: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 1 to ``order``-grams that end at each word (order x words; 0: text too short), and word bounds."""
    texts = next(slices(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, 1 << 62))
    words = words_of(texts)
    keys = np.zeros((order, len(words.start)), np.uint64)
    if len(words.start):
        keys[0] = span_hashes(texts.data, words.start, words.end)
        place = np.arange(len(words.start)) - np.repeat(words.ptr[:-1], np.diff(words.ptr))
        for k in range(1, order):
            keys[k, 1:] = mix(keys[k - 1, :-1] * _CHAIN + keys[0, 1:])
            keys[k, place < k] = 0
    return keys, words.ptr


def _partition(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Partition of each key; ascending keys have ascending partitions."""
    return ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: their first bytes, then their second ones and so on."""
    return pa.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _asked(keys: np.ndarray, count: np.ndarray, step: int, min_count: int) -> np.ndarray:
    """Which n-grams a block asks for in a step: words and pairs, then in each step those one word longer."""
    asked = np.zeros(keys.shape, bool)
    if step == 0:
        asked[:2] = keys[:2] > 0
    else:
        known = count[step] >= min_count
        asked[step + 1, 1:] = (keys[step + 1, 1:] > 0) & known[1:] & known[:-1]
    return asked


def corpus_counts(keys: np.ndarray, answers: pa.Table | None, steps: int, min_count: int) -> tuple[np.ndarray, int]:
    """Corpus count of each n-gram asked for in the first ``steps`` steps (else 0), and the number of words."""
    count, total = np.zeros(keys.shape, np.int64), 0
    for step in range(steps):
        asked = _asked(keys, count, step, min_count)
        given = answers.filter(pc.equal(answers["step"], step)).sort_by("part")
        given = [_unpacked(c, n) for c, n in zip(given["counts"].to_pylist(), given["n"].to_pylist())]
        if given:
            _, place = np.unique(np.append(keys[asked], [_EMPTY] if step == 0 else keys[:0, 0]), return_inverse=True)
            found = np.concatenate(given).astype(np.int64)[place]
            count[asked] = found[:asked.sum()]
            total = found[-1] if step == 0 else total
    return count, total


def score_words(count: np.ndarray, total: int, backoff: float, min_count: int) -> np.ndarray:
    """Log score of each word: its longest known n-gram over the count of its context.

    Longer n-grams than one word are known from ``min_count`` occurrences on;
    every step to a shorter one costs the factor ``backoff``.
    """
    order = len(count)
    score = np.log(count[0] / total) + (order - 1) * np.log(backoff)
    for k in range(1, order):
        known = np.flatnonzero(count[k] >= max(min_count, 1))
        score[known] = np.log(count[k, known] / count[k - 1, known - 1]) + (order - 1 - k) * np.log(backoff)
    return score


def backoff_scores(docs: DataFrame, order: int = 2, backoff: float = 0.4, min_count: int = 2,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, log_score (sum over the words) and mean_log_score of every row.

    Words are runs without ASCII white space.  Rows without words have score 0
    and no mean; repeated rows are counted and returned each time; other
    columns are ignored.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0)).alias("n")).first()["n"]
    blocks = partitions = size // block_bytes + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    steps = max(order - 1, 1)

    def request(step: int, block: pa.Table, answers: pa.Table | None) -> pa.Table:
        """What a block asks for in a step, given the answers to its earlier requests."""
        keys, _ = ngram_keys(block["text"], order)
        asked = _asked(keys, corpus_counts(keys, answers, step, min_count)[0], step, min_count)
        found, counts = np.unique(keys[asked], return_counts=True)
        if step == 0:
            at = np.searchsorted(found, _EMPTY)
            found, counts = np.insert(found, at, _EMPTY), np.insert(counts, at, keys.shape[1])
        cuts = np.searchsorted(_partition(found, partitions), np.arange(partitions + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array(np.full(len(used), block["block"][0].as_py(), np.int64)), "part": pa.array(used),
            "step": pa.array(np.full(len(used), step, np.int64)), "n": pa.array(np.diff(cuts)[used]),
            "counts": pa.array([_packed(counts[cuts[p]:cuts[p + 1]]) for p in used], pa.binary()),
            "keys": pa.array([_packed(np.diff(found[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))) for p in used], pa.binary())})

    def count(part: pa.Table) -> pa.Table:
        sizes = part["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(k, n), dtype=np.uint64) for k, n in zip(part["keys"].to_pylist(), sizes)])
        given = np.concatenate([_unpacked(c, n) for c, n in zip(part["counts"].to_pylist(), sizes)])
        _, place = np.unique(keys, return_inverse=True)
        totals = np.split(np.bincount(place, given).astype(np.int64)[place], np.cumsum(sizes)[:-1])
        return pa.table({"block": part["block"], "part": part["part"], "step": part["step"], "n": part["n"],
                         "counts": pa.array([_packed(t) for t in totals], pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, ptr = ngram_keys(block["text"], order)
        words = np.diff(ptr)
        total = sums_by_text(score_words(*corpus_counts(keys, answers, steps, min_count), backoff, min_count), ptr)
        with np.errstate(invalid="ignore"):
            mean = total / words
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(words), "log_score": pa.array(total),
                         "mean_log_score": pa.array(mean, mask=words == 0)})

    def with_answers(answers: DataFrame):
        return blocked.groupBy("block").cogroup(answers.repartition(blocks, "block").groupBy("block"))

    text = F.col("text").cast("string")
    blocked = docs.select("doc_id", text.alias("text"), F.pmod(
        F.xxhash64(F.col("doc_id"), text), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    asks = f"{_ANSWER}, keys binary"
    requests = blocked.groupBy("block").applyInArrow(lambda block: request(0, block, None), asks)
    answers = requests.groupBy("part").applyInArrow(count, _ANSWER)
    for step in range(1, steps):
        requests = with_answers(answers).applyInArrow(partial(request, step), asks)
        answers = answers.unionByName(requests.groupBy("part").applyInArrow(count, _ANSWER))
    return with_answers(answers).applyInArrow(
        score, f"doc_id {kind}, n_words bigint, log_score double, mean_log_score double")
