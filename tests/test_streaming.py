"""Streaming jobs across several micro-batches and a restart."""

import os

from pyspark.sql import functions as F

from incidentlab.operators import intake
from incidentlab.plans import ingest
from incidentlab.sources import storage
from incidentlab.streaming import intake as stream_intake


def test_stream_upsert_with_restart_equals_batch(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    feed = spark.read.parquet(f"{odd}/intake_feed.parquet")
    # Made-up delivery waves: the real feed cut into four files by delivery time.
    bounds = feed.approxQuantile("lote", [0.25, 0.5, 0.75], 0.0)
    cuts = [F.col("lote") <= bounds[0],
            (F.col("lote") > bounds[0]) & (F.col("lote") <= bounds[1]),
            (F.col("lote") > bounds[1]) & (F.col("lote") <= bounds[2]),
            F.col("lote") > bounds[2]]
    tables = tmp_path / "tables"
    target = tables / "intake_feed.parquet"
    store = str(tmp_path / "store")
    for i, cut in enumerate(cuts[:2]):
        feed.where(cut).coalesce(1).write.parquet(str(target / f"wave={i}"))
    stream_intake_upsert = stream_intake.stream_intake_upsert
    part = stream_intake_upsert(spark, str(tables), store).count()
    for i, cut in enumerate(cuts[2:], start=2):
        feed.where(cut).coalesce(1).write.parquet(str(target / f"wave={i}"))
    streamed = stream_intake_upsert(spark, str(tables), store)
    batch = ingest.ingest_intake_feed(spark, odd, str(tmp_path / "batch"))
    assert part > 0
    got = sorted(tuple(r) for r in streamed.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got == want


def test_small_files_share_a_batch_and_batches_do_not_change_the_result(spark, data_root, tmp_path):
    tables = tmp_path / "tables"
    (spark.read.parquet(f"{data_root}/odd/intake_feed.parquet").repartition(3, "folio", "lote")
     .write.parquet(str(tables / "intake_feed.parquet")))
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    together = stream_intake.stream_intake_upsert(spark, str(tables), one)
    apart = stream_intake.stream_intake_upsert(spark, str(tables), many, files_per_batch=1)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))
    assert storage.versions(spark, one) == [1]
    assert storage.versions(spark, many) == [1, 2, 3]


def test_small_batch_rewrites_only_the_years_it_touches(spark, tmp_path):
    base = str(tmp_path / "store")

    def deliveries(*rows):  # made-up reports: folio, creation time, code, delivery number
        table = spark.createDataFrame(rows, "folio string, fecha_creacion string, codigo_cierre string, n int")
        table = table.selectExpr("*", "19.4D AS latitud", "-99.1D AS longitud",
                                 "timestamp_ntz'2024-06-01 00:00:00' + make_interval(0, 0, 0, n) AS entregado_en")
        return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in intake.FEED_SCHEMA])

    first = ingest.publish(spark, deliveries(
        ("a", "2022-01-01 10:00:00", "A", 1), ("b", "2023-01-01 10:00:00", "F", 1), ("c", "2024-01-01 10:00:00", "A", 1),
        ("d", "no time", "A", 1)), base, 1, None)
    # b is corrected in its code, c in its year; a late copy of b changes nothing.
    second = ingest.publish(spark, deliveries(
        ("b", "2023-01-01 10:00:00", "A", 2), ("b", "2023-01-01 10:00:00", "I", 0), ("c", "2023-05-01 10:00:00", "A", 2)),
        base, 2, first)
    found = {r["folio"]: (r["anio"], r["codigo_cierre"]) for r in ingest.read_working(spark, base, second).collect()}
    assert found == {"a": (2022, "A"), "b": (2023, "A"), "c": (2023, "A")}
    assert [d for d in os.listdir(f"{base}/state/v=2") if d.startswith("part=")] == ["part=2023"]
    assert ingest.year_versions(spark, second) == {0: 1, 2022: 1, 2023: 2, 2024: 2}
    assert ingest.read_working(spark, base, first).count() == 3
