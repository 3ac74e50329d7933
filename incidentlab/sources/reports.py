"""Typed access to the report tables.

Parquet already carries a schema; these readers check it against the
declared one, so a missing column fails when the plan is built instead of
surfacing as an empty result.  Doubles are read with NaN turned into null,
because every statistic in the library treats both as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("folio", T.StringType()),
    T.StructField("fecha_creacion", T.TimestampNTZType()),
    T.StructField("codigo_cierre", T.StringType()),
    T.StructField("cierre_desc", T.StringType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("latitud", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()),
    T.StructField("tipo_incidente_c4", T.StringType()),
    T.StructField("incidente_c4", T.StringType()),
    T.StructField("tipo_entrada", T.StringType()),
    T.StructField("alcaldia_catalogo", T.StringType()),
    T.StructField("dia_semana", T.StringType()),
    T.StructField("franja", T.StringType()),
    T.StructField("clas_con_f_alarma", T.StringType()),
    T.StructField("tiempo_cierre_min", T.DoubleType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("lugar_id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alcaldia", T.StringType()),
    T.StructField("road", T.StringType()),
    T.StructField("suburb", T.StringType()),
    T.StructField("vialidad", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("solicitud_id", T.LongType()),
    T.StructField("recibido_en", T.TimestampNTZType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("latitud", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()),
    T.StructField("tipo_incidente_c4", T.StringType()),
    T.StructField("incidente_c4", T.StringType()),
    T.StructField("tipo_entrada", T.StringType()),
    T.StructField("alcaldia_catalogo", T.StringType()),
    T.StructField("dia_semana", T.StringType()),
    T.StructField("franja", T.StringType()),
])

#: Two hashes of a row's content: an identity for the sampling operators that
#: depends neither on partitioning nor on the files that hold the table.
ROW_ID_COLS = ("_row_hash", "_row_check")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def typed_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """The declared columns of ``df`` in order, cast to their declared types.

    A missing column raises ``ValueError``.  Double columns map NaN to null.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return cols


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep exactly the declared columns, typed; extra source columns drop."""
    return df.select(*typed_columns(df, schema))


def _scan(spark: SparkSession, path: str, schema: T.StructType,
          with_row_id: bool) -> DataFrame:
    raw = spark.read.parquet(path)
    rows = raw.select(*typed_columns(raw, schema))
    if not with_row_id:
        return rows
    content = [x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]
    return rows.select("*", *[F.xxhash64(F.lit(i), *content).alias(name) for i, name in enumerate(ROW_ID_COLS)])


def scan_reports(spark: SparkSession, path: str, with_row_id: bool = False) -> DataFrame:
    """Read a report table with its declared 17-column schema.

    With ``with_row_id`` two extra columns hold hashes of each row's content,
    an identity that equal rows share.
    """
    return _scan(spark, path, REPORT_SCHEMA, with_row_id)


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests with their declared schema."""
    return _scan(spark, path, REQUEST_SCHEMA, False)


def scan_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the gazetteer of geocoded places, from Parquet or a JSON array."""
    if path.endswith(".json"):
        raw = spark.read.schema(GAZETTEER_SCHEMA).json(path, multiLine=True)
    else:
        raw = spark.read.parquet(path)
    return enforce_schema(raw, GAZETTEER_SCHEMA)


def ingest_csv(spark: SparkSession, path: str, rejected_path: str | None = None, schema: T.StructType = REPORT_SCHEMA,
               timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """The well-formed records of a CSV export, with a declared schema (no inference).

    Texts are kept exactly: an unquoted empty field is null, a quoted one is an empty
    text.  A record is malformed if it has more or fewer fields than the schema or a
    field that is no value of its column's type.  Malformed records are not returned;
    with ``rejected_path`` they are stored there as they came (``record``), each with a
    ``reason``.
    """
    records = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_record", T.StringType())]))
               .options(header=True, multiLine=True, escape='"', nullValue="\0", mode="PERMISSIVE",
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                        timestampNTZFormat=timestamp_format, columnNameOfCorruptRecord="_record")
               .csv(path))
    if rejected_path:
        malformed = records.where(F.col("_record").isNotNull())  # the reasons read every column that can fail
        malformed.select(F.col("_record").alias("record"), _reason(records, schema).alias("reason")).write.mode(
            "overwrite").parquet(rejected_path)
    # Spark checks only the columns that a query reads, so the filter reads them all (its second half always holds).
    well_formed = F.col("_record").isNull() & (F.xxhash64(*schema.fieldNames()) >= F.lit(-(1 << 63)))
    return enforce_schema(records.where(well_formed), schema)


def _reason(records: DataFrame, schema: T.StructType) -> Column:
    """Why a record is malformed: its number of fields, or the first field that is no value of its type."""
    fields = ",".join(f"`{f.name}` STRING" for f in schema.fields)
    options = {"escape": '"', "nullValue": "\0", "columnNameOfCorruptRecord": "_bad", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw = F.from_csv(F.col("_record"), fields + ", `_bad` STRING", options)
    reason = F.when(raw["_bad"].isNotNull(), F.lit(f"not {len(schema.fields)} fields"))
    for field in schema.fields:
        if not isinstance(field.dataType, T.StringType):
            reason = reason.when(raw[field.name].isNotNull() & F.col(field.name).isNull(),
                                 F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw[field.name]))
    return reason


def write_working_table(df: DataFrame, path: str, partition_col: str = "anio",
                        mode: str = "overwrite") -> None:
    """Store a table as Parquet partitioned by year, so later scans prune."""
    (df.write.mode(mode).partitionBy(partition_col).parquet(path))
