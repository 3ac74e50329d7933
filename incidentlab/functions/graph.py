"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed, shuffled


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Minimum node id of each node's component (columns id, label).

    ``nodes`` has ``id`` (long); ``edges`` has ``src``, ``dst`` and is
    symmetrised here.  Labels form trees that point to smaller ids.  In each
    round a node looks at the smallest label's label among its neighbours and
    passes it on to the node that its own label names, so whole trees are
    hooked together and a long chain of nodes takes few rounds.  Labels only
    shrink and stay inside their component, so the rounds end at the component
    minimum.  Every round is written as a reliable checkpoint, so lineage
    stays one round deep and a lost executor recomputes one round only.
    """
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                              F.col("src").alias("dst")))
    sym = checkpointed(sym.where(F.col("src") != F.col("dst")).distinct())
    # The first labels are the smallest ids next to each node.
    labels = checkpointed(sym.groupBy(F.col("src").alias("id")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        ahead = labels.alias("a").join(shuffled(labels.alias("b")), F.col("a.label") == F.col("b.id")).select(
            "a.id", "a.label", F.col("b.label").alias("next"))
        beside = (sym.join(shuffled(ahead.select(F.col("id").alias("dst"), "next")), "dst")
                  .groupBy(F.col("src").alias("id")).agg(F.min("next").alias("beside")))
        seen = ahead.join(shuffled(beside), "id")
        step = checkpointed(
            seen.select(F.inline(F.array(
                F.struct("id", F.least("next", "beside").alias("label"), F.col("label").alias("before")),
                F.struct(F.col("label").alias("id"), F.col("beside").alias("label"), F.lit(None).cast("long").alias("before")))))
            .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before")))
        labels = step.select("id", "label")
        if step.where("label < before").isEmpty():
            break
    return (nodes.select("id").distinct().join(shuffled(labels), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))
