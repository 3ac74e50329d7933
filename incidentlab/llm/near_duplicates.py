"""Near-duplicate groups by SimHash with a covering set of bit masks.

Fingerprints are compared in buckets: every mask of a covering family selects
about half of the bits, and any two fingerprints that differ in at most
``max_bits`` bits agree on all bits of some mask.  No pair is left to chance.

Equal fingerprints collapse to one first, so a group of copies is one row.  In
each bucket all fingerprints are then compared with one pivot, which is linear
and joins dense groups almost completely; only buckets that still hold several
components compare the fingerprints outside their largest component with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed, shuffled
from incidentlab.functions.graph import connected_components

_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles (unsigned; no word: 0).

    A-Z count as a-z; words are runs without ASCII white space; a text with
    fewer words than a shingle is one shingle.  A bit is set when it is set in
    over half of the shingles' XXH64 values, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(starts), _CHUNK):
        spans = zip(starts[lo:lo + _CHUNK].tolist(), ends[lo:lo + _CHUNK].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[s:e], seed) for s, e in spans]), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row; null text: empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words, seed) if t else 0
                               for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id bigint, fingerprint bigint"))


def covering_masks(max_bits: int, width: int = 64) -> list[int]:
    """2^(max_bits+1)-1 masks; any ``max_bits`` positions are all outside some mask.

    Position i has a non-zero vector of max_bits+1 bits and belongs to mask v
    when its product with v is odd.  ``max_bits`` vectors cannot span the whole
    space, so some v is orthogonal to all of them.
    """
    n = (1 << (max_bits + 1)) - 1
    return [sum(1 << i for i in range(width) if ((1 + i % n) & v).bit_count() % 2)
            for v in range(1, n + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """fingerprint and label of every distinct fingerprint with a neighbour.

    Fingerprints link when they differ in at most ``max_bits`` bits; those
    that reach each other over links share a label.
    """
    distinct = prints.select("fingerprint").distinct()
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(max_bits)])
    keyed = (distinct.select("fingerprint", F.posexplode(masks).alias("t", "mask"))
             .select("t", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"))
    buckets = (keyed.groupBy("t", "key").agg(F.min("fingerprint").alias("pivot"), F.count(F.lit(1)).alias("n"))
               .where("n > 1"))
    members = checkpointed(keyed.join(shuffled(buckets), ["t", "key"]))
    stars = (members.where((F.col("fingerprint") != F.col("pivot")) & (_distance("fingerprint", "pivot") <= max_bits))
             .select(F.col("fingerprint").alias("src"), F.col("pivot").alias("dst")).distinct())
    nodes = members.select(F.col("fingerprint").alias("id")).distinct()
    first = connected_components(nodes, stars)

    labelled = (members.where("n > 2").select("t", "key", "fingerprint")
                .join(shuffled(first.withColumnRenamed("id", "fingerprint")), "fingerprint"))
    sizes = labelled.groupBy("t", "key", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("t", "key").agg(F.max_by("label", "n").alias("largest"), F.count(F.lit(1)).alias("labels"))
             .where("labels > 1").drop("labels"))
    open_rows = checkpointed(labelled.join(shuffled(mixed), ["t", "key"]))
    left = open_rows.where("label != largest").select(
        "t", "key", F.col("fingerprint").alias("a"), F.col("label").alias("src"))
    right = open_rows.select("t", "key", F.col("fingerprint").alias("b"), F.col("label").alias("dst"))
    links = (left.join(shuffled(right), ["t", "key"])
             .where((F.col("src") != F.col("dst")) & (_distance("a", "b") <= max_bits))
             .select("src", "dst").distinct())
    second = connected_components(first.select(F.col("label").alias("id")).distinct(), links)
    return (first.join(shuffled(second.select(F.col("id").alias("label"), F.col("label").alias("final"))), "label")
            .select(F.col("id").alias("fingerprint"), F.col("final").alias("label")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Null and wordless texts have fingerprint 0 and link like any
    other.  Repeated rows are returned each time; a null doc_id is kept and
    never names a component unless no other id is there.  Other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, seed))
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = groups.join(shuffled(linked_fingerprints(prints, max_bits)), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    firsts = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(shuffled(firsts), "label").select("fingerprint", "component_id")
    return prints.join(shuffled(components), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id.

    All columns are kept.  Of fully repeated ids one row stays; rows without an
    id cannot be told apart and all stay.
    """
    keep = (near_duplicate_groups(docs, shingle_words, max_bits)
            .where("doc_id = component_id").select("doc_id").distinct())
    first = docs.join(shuffled(keep), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id IS NULL"))
