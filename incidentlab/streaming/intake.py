"""Keep the working table current from the intake feed read as a stream.

Each micro-batch keeps its latest delivery per folio and is merged into
the stored state (the later delivery wins), then published as version
``batch_id``.  A replayed batch after a restart rewrites the same version
from the same previous state, and the stream checkpoint records which
files were consumed, so nothing is lost or applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentlab.operators import intake
from incidentlab.plans.common import FEED
from incidentlab.plans.ingest import feed_store, publish, read_working
from incidentlab.sources import storage
from incidentlab.sources.reports import table_path


def upsert_batch(spark: SparkSession, base: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The newest version strictly older than this batch: the same on a replay.
        publish(spark, batch, base, batch_id + 1, storage.latest(spark, base, below=batch_id + 1))
    return handle


def stream_intake_upsert(spark: SparkSession, tables_dir: str, store: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the feed stream over everything available, then return the working table."""
    base = store or feed_store(spark, tables_dir, "stream")
    source = storage.read_stream(spark, intake.FEED_SCHEMA, table_path(tables_dir, FEED), files_per_batch)
    query = (source.writeStream.foreachBatch(upsert_batch(spark, base))
             .option("checkpointLocation", os.path.join(base, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_working(spark, base, storage.latest(spark, base))
