"""Readers and writers: exact round trips through CSV, JSON and partitioned Parquet."""

import json

from incidentlab.plans.common import cleaned_reports, gazetteer, raw_reports
from incidentlab.sources.reports import REPORT_SCHEMA, ingest_csv, scan_gazetteer, write_working_table


def test_csv_ingest_round_trip(spark, sf0001, tmp_path):
    reports = raw_reports(spark, sf0001)
    out = str(tmp_path / "csv")
    (reports.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = ingest_csv(spark, out)
    assert back.schema == reports.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, reports.collect()), key=str)


def test_csv_ingest_keeps_texts_and_stores_malformed_records(spark, tmp_path):
    """Made-up records: odd texts, then one of each kind of fault."""
    names = [f.name for f in REPORT_SCHEMA.fields]
    good = 'K/1,2023-01-02 03:04:05,A,{},3,1,2023,19.4,-99.1,"",a,b,,Lunes,Madrugada,c,{}'
    texts = {'" two\nlines "': " two\nlines ", '"a ""b"", c"': 'a "b", c', "back\\slash\\": "back\\slash\\", " x ": " x ", "": None, '""': ""}
    bad = [good.format("x", "1") + ",more", good.format("x", "y"), good.format('"q,\nr"', "1").replace(",3,1,", ",3.5,1,"), "K/2"]
    export = tmp_path / "export.csv"
    export.write_text("\n".join([",".join(names), *[good.format(t, "NaN") for t in texts], *bad]) + "\n", encoding="utf-8")
    rows = ingest_csv(spark, str(export), str(tmp_path / "rejected"))
    assert rows.schema.fieldNames() == names
    got = rows.select("cierre_desc", "tipo_incidente_c4", "alcaldia_catalogo", "tiempo_cierre_min").collect()
    assert [tuple(r) for r in got] == [(t, "", None, None) for t in texts.values()]
    stored = {r.record: r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    assert stored == dict(zip(bad, ["not 17 fields", "tiempo_cierre_min is no double: y", "hora is no int: 3.5", "not 17 fields"]))


def test_gazetteer_json_array(spark, sf0001, tmp_path):
    places = gazetteer(spark, sf0001)
    path = tmp_path / "places.json"
    path.write_text(json.dumps([r.asDict() for r in places.collect()], ensure_ascii=False))
    back = scan_gazetteer(spark, str(path))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, places.collect()), key=str)


def test_working_table_partitions_by_year(spark, sf0001, tmp_path):
    cleaned = cleaned_reports(spark, sf0001)
    out = str(tmp_path / "cleaned")
    write_working_table(cleaned, out)
    back = spark.read.parquet(out).select(*cleaned.columns)
    assert back.count() == cleaned.count()
    assert back.where("anio = 2023").count() == cleaned.where("anio = 2023").count()
    plan = back.where("anio = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan


def test_audited_cleaning_writes_the_cleaned_table(spark, sf0001, tmp_path):
    from incidentlab.plans import profiling
    out = str(tmp_path / "cleaned")
    audit = {r["step"]: r["rows_after"] for r in profiling.clean_reports_audited(spark, sf0001, out).collect()}
    written = spark.read.parquet(out)
    cleaned = cleaned_reports(spark, sf0001)
    assert sorted(written.columns) == sorted(cleaned.columns)
    assert written.count() == cleaned.count() == audit["build_target"]
    types = {f.name: f.dataType.simpleString() for f in written.schema.fields}
    assert types["real"] == "tinyint" and types["anio"] == "int"
