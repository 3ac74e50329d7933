"""Mixing sources to target weights by a low-discrepancy schedule.

The words of each source, its documents in shuffled order, form a stream that
starts over at its end.  The mix is a sequence of slots.  Slot k has the
golden-ratio point frac(k * phi), which falls into one source's interval; the
points fill all intervals evenly from the first slot on.  The slots of a source
take its stream in order, in blocks of equal size that add up to its target.

Intervals are as long as the targets, but none is shorter than a few slots: a
small source has smaller blocks, not fewer words.  Documents are cut at the
borders of blocks and joined to the slots by block, so the mix holds what its
slots take, in their order.  Everything is DataFrame work, and the schedule
grows with the number of sources, not with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.functions.ranking import running_total

#: Characters between words, as in a character class.
_BLANK = r"\x20\x09-\x0D"
_GOLDEN = 0.6180339887498949
#: Slots that the interval of the smallest source is long; two are enough for a point to fall into it.
_LEAST_SLOTS = 16
#: Up to so many sources, their one-row plans (under 100 bytes each) are broadcast.
_FEW_SOURCES = 100_000
#: Top bits of the shuffling hash that divide a source's documents for running totals.
_ORDER_BITS = 10


def word_count(text: Column) -> Column:
    """Words of ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{_BLANK}]+")), F.lit(0)).cast("long")


def word_sizes(docs: DataFrame, seed: int = 42) -> DataFrame:
    """doc_id, source, size (words of the text; null: 0), stream (source as a key that sorts null last), order."""
    source = F.col("source").cast("string")
    return docs.select(
        "doc_id", source.alias("source"), word_count(F.col("text").cast("string")).alias("size"),
        F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)).alias("stream"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.xxhash64("text")).alias("order"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """stream, source_size and target of every source, whose targets add up to all words.

    Sources in ascending order have the given weights in turn.  A target stops
    at ``max_repeats`` times its source's size; what is above goes to the others
    by weight.  With sources sorted by size per weight, the level up to which
    all are filled is the largest of the levels found by capping 0, 1, 2, ... of them.
    """
    # Windows without partitions: the table has one row per source.
    by_name = Window.orderBy("stream")
    by_room = Window.orderBy("_room", "stream")
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size")).withColumn(
        "_weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    cap = F.col("source_size") * float(max_repeats)
    capped = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_room", cap / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) - capped) / open_weight)
            .withColumn("target", F.least(cap, F.max("_level").over(everything) * F.col("_weight")))
            .select("stream", "source_size", "target"))


def block_schedule(targets: DataFrame, slots: int = 1 << 18) -> DataFrame:
    """slot, stream, block, start and words: the block of its source's repeated stream that each slot takes.

    There are about ``slots`` slots, or one per word in a smaller corpus, and a
    few more for each small source.  The words of a source's slots add up to
    its target, rounded to whole words.
    """
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    shares = (targets.select("stream", F.round("target").cast("long").alias("_planned"))
              .where("_planned > 0")
              .withColumn("_slots", F.greatest(F.lit(_LEAST_SLOTS), F.ceil(
                  F.col("_planned") * (min(slots, total) / max(total, 1))))))
    length = shares.agg(F.coalesce(F.sum("_slots"), F.lit(0)).alias("n")).first()["n"]
    up_to = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Slots meet the two or three sources in their cell, however many sources there are.
    shares = (shares.withColumn("_to", F.sum("_slots").over(up_to)).withColumn("_from", F.col("_to") - F.col("_slots"))
              .withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_from") / _LEAST_SLOTS),
                                                        F.floor(F.col("_to") / _LEAST_SLOTS)))))
    turns = F.col("slot") * F.lit(_GOLDEN)
    points = (targets.sparkSession.range(length).withColumnRenamed("id", "slot")
              .withColumn("_point", (turns - F.floor(turns)) * length)
              .withColumn("_cell", F.floor(F.col("_point") / _LEAST_SLOTS)))
    placed = checkpointed(points.join(shares, "_cell").where("_point >= _from AND _point < _to")
                          .select("slot", "stream", "_planned", F.lit(1).alias("_one")))
    ranked = running_total(placed, "slot", "_one", ["stream"], out="_rank",
                           bucket_expr=F.floor(F.col("slot") / 4096))
    return (ranked.join(placed.groupBy("stream").agg(F.count(F.lit(1)).alias("_count")), "stream")
            .withColumn("start", F.expr("(_rank - 1) * _planned div _count"))
            .select("slot", "stream", (F.col("_rank") - 1).alias("block"), "start",
                    F.expr("_rank * _planned div _count - start").alias("words")))


def place_documents(sizes: DataFrame) -> DataFrame:
    """``sizes`` with _end, the words of the source's shuffled stream up to the end of the row."""
    return running_total(sizes, "order", "size", ["stream"], out="_end", tiebreak=["doc_id", "size"],
                         bucket_expr=F.shiftright("order", 64 - _ORDER_BITS))


def scheduled_parts(placed: DataFrame, targets: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rows of ``placed`` cut at the borders of blocks, with the slot that takes each part.

    Adds source_size, target, pass (how often the stream has started over), from
    (the part's place in the repeated stream), words, slot and taken (words that
    the slot takes).  Every row comes back whole in each pass; parts that no slot
    takes have no slot and 0 taken.
    """
    plans = checkpointed(targets.join(schedule.groupBy("stream").agg(
        (F.max("block") + 1).alias("_blocks"), F.max(F.col("start") + F.col("words")).alias("_planned")),
        "stream", "left").fillna(0, ["_blocks", "_planned"]))
    # A source may hold a third of all rows; its one row here goes to them while the sources are few.
    if plans.count() <= _FEW_SOURCES:
        plans = F.broadcast(plans)
    # The block that holds a word; beyond the last block there is one without a slot.
    block_of = "coalesce(least(_blocks, (({0} + 1) * _blocks - 1) div nullif(_planned, 0)), 0)"
    last_pass = F.expr("coalesce(greatest(_planned - 1, 0) div nullif(source_size, 0), 0)")
    cut = (placed.join(plans, "stream")
           .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
           .withColumn("_first", F.expr("pass * source_size + _end - size"))
           .withColumn("_last", F.expr("greatest(_first, _first + size - 1)"))
           .withColumn("block", F.explode(F.sequence(F.expr(block_of.format("_first")),
                                                     F.expr(block_of.format("_last")))))
           .withColumn("from", F.greatest("_first", F.expr("coalesce(block * _planned div nullif(_blocks, 0), 0)")))
           .withColumn("words", F.expr("if(block < _blocks, least(_first + size, (block + 1) * _planned div _blocks), "
                                       "_first + size) - from")))
    slots = schedule.select("stream", "block", "slot")
    return (cut.join(slots, ["stream", "block"], "left")
            .select(*placed.columns, "source_size", "target", "pass", "from", "words", "slot",
                    F.when(F.col("slot").isNull(), F.lit(0)).otherwise(F.col("words")).alias("taken")))


def _mix(docs: DataFrame, weights: tuple[int, ...], max_repeats: int, slots: int, seed: int) -> DataFrame:
    sizes = checkpointed(word_sizes(docs, seed)).withColumn("row", F.monotonically_increasing_id())
    targets = checkpointed(source_targets(sizes, weights, max_repeats))
    return scheduled_parts(place_documents(sizes), targets, checkpointed(block_schedule(targets, slots)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                slots: int = 1 << 18, seed: int = 42) -> DataFrame:
    """How many words of each row the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target (of its source) and
    taken.  Rows without words take 0; null is a source of its own; equal rows
    stand next to each other and count each time.  Other columns are ignored.
    """
    kept = ["doc_id", "source", "size", "source_size", "target"]
    return (_mix(docs, weights, max_repeats, slots, seed).groupBy("row", *kept)
            .agg(F.sum("taken").alias("taken")).select(*kept, "taken"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word and the blanks after it."""
    words = F.split(text, rf"(?<=[{_BLANK}])(?=[^{_BLANK}])")
    leading = F.when(text.rlike(rf"^[{_BLANK}]"), 1).otherwise(0)
    return F.array_join(F.slice(words, F.lit(1), (n + leading).cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                    slots: int = 1 << 18, seed: int = 42) -> DataFrame:
    """The mix as rows of ``docs``, in the order of the slots: each row as many times as its words are taken.

    A copy stands where the slot of its first words does.  The document at which
    a source's last block ends is taken in part: its last copy has only the first
    words of the text, and all other columns as they are.  Rows with one doc_id
    are taken equally often, and rows without words are left out.
    """
    copies = (_mix(docs, weights, max_repeats, slots, seed).groupBy(F.col("doc_id").alias("_id"), "pass").agg(
        F.min("slot").alias("_slot"), F.min("from").alias("_from"),
        (F.sum("taken") / F.sum("words")).alias("_part")).where("_part > 0").drop("pass"))
    text = docs["text"].cast("string")
    part = first_words(text, F.greatest(F.lit(1), F.round(F.col("_part") * word_count(text))))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .where(word_count(text) > 0)
            .select(*[F.when(F.col("_part") < 1, part).otherwise(text).alias(c) if c == "text"
                      else docs[c] for c in docs.columns], "_slot", "_from")
            .orderBy("_slot", "_from").drop("_slot", "_from"))
