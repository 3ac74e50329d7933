"""Score scoring requests read as a stream with the saved classifier.

The model is loaded once on the driver and applied to the streaming frame
(a stateless transformation).  The Parquet file sink and the stream
checkpoint make the output exactly-once: after a stop or crash the query
resumes from the checkpoint and never writes a request twice.  Late or
out-of-order requests need no watermark, because nothing is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlab.plans.common import REQUESTS
from incidentlab.ml.forest import ForestModel
from incidentlab.ml.models import ForestSettings, settings_tag
from incidentlab.plans.modeling import FOREST, load_classifier, score_requests
from incidentlab.session import input_tag, work_dir
from incidentlab.sources import storage
from incidentlab.sources.reports import REQUEST_SCHEMA, table_path


def start_scoring(spark: SparkSession, model: ForestModel, source_path: str, sink: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    stream = storage.read_stream(spark, REQUEST_SCHEMA, source_path, files_per_batch)
    writer = (score_requests(model, stream).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", sink + "_checkpoint")
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_score_requests(spark: SparkSession, tables_dir: str, sink: str | None = None,
                          settings: ForestSettings = FOREST) -> DataFrame:
    """Score every request exactly once into a Parquet sink and return the sink."""
    model = load_classifier(spark, tables_dir, settings)
    source = table_path(tables_dir, REQUESTS)
    out = sink or work_dir(spark, "scored_requests", input_tag(source), settings_tag(settings))
    query = start_scoring(spark, model, source, out)
    query.awaitTermination()
    return spark.read.parquet(out)



