"""Benchmark decontamination by template windows.

Texts become templates: numbers, names and units are typed placeholders, other
words count in lower case and punctuation is dropped.  Windows of consecutive
template words are joined by hash with those of the benchmark, so a question
that comes back with other numbers or names still matches.  The values behind
the placeholders must then agree: one benchmark value always stands for one
value of the document.

Short items, and items that are mostly numbers and names, have no template that
says enough.  They are looked up word by word, with equal values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.llm.textscan import Texts, Words, mix, runs_of, slices, span_hashes

#: Units of measure and money that follow a number.
UNITS = ("mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg gram grams kilogram kilograms t "
         "oz lb lbs pound pounds ml cl l liter liters litre litres gallon gallons s sec second seconds min minute "
         "minutes h hour hours day days week weeks month months year years percent euro euros dollar dollars eur usd "
         "gbp cent cents mph kmh kph hz khz mhz ghz v volt volts w kw watt watts j kj joule joules n newton newtons "
         "k kelvin celsius fahrenheit degree degrees").split()

#: Bits of the filter that keeps windows away from the join; its size does not depend on any table.
_FILTER_BITS = 24
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_MIX = np.uint64(0x9FB21C651E98DF25)
_IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_IS_TERM = _IS_DIGIT | _IS_UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
#: Words, or bytes of words, from which a passage without placeholders says enough inside a longer text.
_TELLING_WORDS, _TELLING_BYTES = 4, 30
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:;\n\""))


def _hash_terms(terms: list[str]) -> np.ndarray:
    raw = np.frombuffer("".join(terms).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in terms])
    return span_hashes(raw, np.concatenate([[0], ends[:-1]]), ends, fold_case=True)


_UNIT_HASHES = np.sort(_hash_terms(UNITS))


def template(texts: Texts) -> tuple[Words, np.ndarray]:
    """Spans of the template words and their codes; 1, 2 and 3 stand for number, name and unit."""
    data = texts.data
    solid = _IS_TERM[data]
    if len(data) > 2:  # a point or comma between digits belongs to the number
        inner = np.isin(data[1:-1], [44, 46]) & _IS_DIGIT[data[:-2]] & _IS_DIGIT[data[2:]]
        solid[1:-1] |= inner
    words = runs_of(texts, solid)
    if not len(words.start):
        return words, np.zeros(0, np.uint64)
    codes = span_hashes(data, words.start, words.end, fold_case=True)
    digits = np.concatenate([[0], np.cumsum(_IS_DIGIT[data])])
    number = digits[words.end] > digits[words.start]
    first = np.zeros(len(codes), bool)
    first[words.ptr[:-1][words.ptr[:-1] < words.ptr[1:]]] = True
    marks = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    gap_from = np.concatenate([[0], words.end[:-1]])
    opens = first | (marks[words.start] > marks[gap_from])
    name = _IS_UPPER[data[words.start]] & ~opens & ~number
    after_number = np.concatenate([[False], number[:-1]]) & ~first
    unit = after_number & np.isin(codes, _UNIT_HASHES)
    return words, np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], codes)


def _window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive codes."""
    n = len(codes) - size + 1
    window = np.zeros(n, np.uint64)
    for i in range(size):
        window = (window ^ (window >> np.uint64(29)) ^ codes[i:i + n]) * _MIX
    return mix(window)


def _may_hold(known: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Whether each window may be a member of the filter."""
    found = np.ones(len(window), bool)
    for bit in _filter_bits(window):
        found &= (known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
    return found


def template_windows(table: DataFrame, key: str, size: int, known: np.ndarray | None = None) -> DataFrame:
    """Windows of ``size`` template words: the key, window (hash), at (position) and the values of its slots.

    Windows with fewer literal words than placeholders say too little and are
    left out.  With ``known`` (a filter's bytes), only windows that may be
    among its members come back.
    """
    def scan(texts: Texts, known: np.ndarray | None) -> Iterator[tuple]:
        words, codes = template(texts)
        n = len(codes) - size + 1
        if n <= 0:
            return
        window = _window_hashes(codes, size)
        text = np.repeat(np.arange(texts.count), np.diff(words.ptr))
        slot = codes <= _UNIT
        slots = np.concatenate([[0], np.cumsum(slot)])
        fits = (text[:n] == text[size - 1:]) & (2 * (slots[size:] - slots[:n]) <= size)
        if known is not None:
            fits &= _may_hold(known, window)
        at = np.flatnonzero(fits)
        values = [[texts.data[words.start[j]:words.end[j]].tobytes().decode(errors="replace").lower()
                   for j in range(i, i + size) if slot[j]] for i in at.tolist()]
        yield text[at], window[at], at - words.ptr[text[at]], values

    return _scan_windows(table, key, scan, known)


def literal_windows(table: DataFrame, key: str, sizes: list[int], known: np.ndarray | None = None) -> DataFrame:
    """Windows of each of ``sizes`` words as they stand, in the form of :func:`template_windows` without slots.

    Windows of few and short words count only where they are the whole text.
    """
    def scan(texts: Texts, known: np.ndarray | None) -> Iterator[tuple]:
        words, _ = template(texts)
        codes = span_hashes(texts.data, words.start, words.end, fold_case=True)
        text = np.repeat(np.arange(texts.count), np.diff(words.ptr))
        length = np.concatenate([[0], np.cumsum(words.end - words.start)])
        for size in sizes:
            n = len(codes) - size + 1
            if n <= 0:
                continue
            window = mix(_window_hashes(codes, size) + np.uint64(size))
            fits = text[:n] == text[size - 1:]
            if size < _TELLING_WORDS:
                fits &= (length[size:] - length[:n] >= _TELLING_BYTES) | (np.diff(words.ptr)[text[:n]] == size)
            if known is not None:
                fits &= _may_hold(known, window)
            at = np.flatnonzero(fits)
            yield text[at], window[at], at - words.ptr[text[at]], [[]] * len(at)

    return _scan_windows(table, key, scan, known)


def _scan_windows(table: DataFrame, key: str, scan: Callable, known: np.ndarray | None) -> DataFrame:
    """Rows of the (text, window, at, slots) arrays that ``scan`` yields for each slice of texts."""
    shared = table.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                for text, window, at, values in scan(texts, shared.value if shared else None):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(texts.first + text)), pa.array(window.view(np.int64)),
                         pa.array(at), pa.array(values, pa.list_(pa.string()))],
                        names=[key, "window", "at", "slots"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, F.col("text").cast("string")).mapInArrow(
        run, f"{key} {kind}, window bigint, at bigint, slots array<string>")


def _items_word_by_word(benchmark: DataFrame, items: DataFrame, size: int) -> tuple[DataFrame, list[int]]:
    """Windows of the items that have none in ``items``, and their lengths: ``size`` words or the whole item."""
    left = benchmark.where("item_id IS NOT NULL").join(items.select("item_id").distinct(), "item_id", "left_anti")
    found = checkpointed(reduce(DataFrame.unionByName, [
        literal_windows(left, "item_id", [n]).withColumn("size", F.lit(n)) for n in range(1, size + 1)]))
    # A text has one window of its own length, and more of every shorter one.
    longest = found.groupBy("item_id").agg(F.max("size").alias("size"))
    kept = checkpointed(found.join(longest, ["item_id", "size"]))
    return kept.drop("size"), sorted(r["size"] for r in kept.select("size").distinct().collect())


def _filter_bits(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of a window."""
    keep = np.uint64((1 << _FILTER_BITS) - 1)
    return (window & keep).astype(np.int64), (window >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of the windows: 2 MB, whatever their number."""
    keep = (1 << _FILTER_BITS) - 1
    low = F.col("window").bitwiseAND(F.lit(keep))
    high = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    groups = (windows.select(F.explode(F.array(low, high)).alias("bit"))
              .groupBy(F.shiftright("bit", 5).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, int(bit & 31)))").alias("bits")).toPandas())
    out = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    out[groups["word"].to_numpy(np.int64)] = groups["bits"].to_numpy(np.uint32)
    return out.view(np.uint8)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 8,
                      min_share: float = 0.3) -> DataFrame:
    """Pairs of documents and benchmark items that they contain: doc_id, item_id, share, same_values.

    ``share`` is the part of the item's template windows found with consistent
    slots, at least ``min_share``; ``same_values`` tells a verbatim passage from
    one with other numbers or names.  Items without such a window (fewer than
    ``window`` words, or mostly numbers and names) match the same words with the
    same values; one of up to three short words matches only a text that
    consists of it.  Null and empty texts match nothing; repeated rows give one pair.
    """
    items = checkpointed(template_windows(benchmark, "item_id", window))
    plain, sizes = _items_word_by_word(benchmark, items, window)
    items = items.unionByName(plain)
    totals = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    known = _window_filter(items)
    found = template_windows(docs, "doc_id", window, known)
    if sizes:
        found = found.unionByName(literal_windows(docs, "doc_id", sizes, known))
    pairs = found.join(items.select("item_id", "window", F.col("at").alias("item_at"),
                                    F.col("slots").alias("item_slots")), "window")
    # A passage lies on one diagonal; its slots are checked together.
    passages = (pairs.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.collect_set("item_at").alias("item_ats"),
                     F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct(F.col("values.item_slots")))
    same = F.forall("values", lambda v: v["item_slots"] == v["slots"])
    return (passages.where(consistent).withColumn("_same", same)
            .select("doc_id", "item_id", "_same", F.explode("item_ats").alias("item_at"))
            .groupBy("doc_id", "item_id")
            .agg(F.countDistinct("item_at").alias("_found"), F.bool_and("_same").alias("same_values"))
            .join(totals, "item_id").withColumn("share", F.col("_found") / F.col("windows"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "same_values"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` whose doc_id has no benchmark match; rows without an id are judged together."""
    leaked = benchmark_matches(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")
