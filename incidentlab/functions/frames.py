"""Small DataFrame idioms shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (fitted statistics) to every row.

    The one-row table becomes a single uncorrelated scalar subquery (its
    columns packed in one struct), evaluated once and inlined, so the large
    side is neither shuffled nor joined.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_scalars")).scalar()
    return (df.withColumn("_scalars", packed)
            .select(*df.columns, *[F.col("_scalars")[c].alias(c) for c in cols]))


def explode_ranges(df: DataFrame, start: str, end: str, out: str, chunk: int = 100_000) -> DataFrame:
    """One row per integer in [start, end] of each input row.

    Long ranges are first cut into chunks of at most ``chunk`` values and the
    chunks are spread over tasks before they are expanded, so one row
    standing for a third of the output does not land in one task.
    """
    chunks = (df.withColumn("_c0", F.explode(F.sequence(
        F.col(start), F.col(end), F.lit(chunk).cast(df.schema[start].dataType))))
        .withColumn("_c1", F.least(F.col("_c0") + F.lit(chunk - 1), F.col(end))))
    spread = chunks.repartition("_c0")
    return (spread.withColumn(out, F.explode(F.sequence(F.col("_c0"), F.col("_c1"))))
            .drop("_c0", "_c1", start, end))


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle whatever size Spark expects of it.

    Spark judges a table by its compressed files and may broadcast one with a row
    for every input row, which then passes whole through the driver's memory.
    """
    return df.hint("merge")


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that computes ``df`` once.

    A reliable checkpoint writes the data to the session's checkpoint folder
    (shared storage on a cluster), so lineage is cut and a lost executor
    does not force recomputation from the source.  The frame is not persisted
    first: Spark keeps every shuffle partition of a persisted frame, however
    small, and each one costs every later step a task and the driver its record.
    """
    return df.checkpoint(eager=True)
