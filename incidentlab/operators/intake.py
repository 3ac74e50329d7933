"""From raw feed deliveries to the typed working table of closed reports.

A report is delivered while open, again when closed, and sometimes later
with a corrected code; deliveries can arrive late and twice.  The current
state of a report is its delivery with the latest delivery time (identical
copies are one delivery).  A current state is

* open when its closing code is null: neither written nor quarantined;
* valid when its creation time parses in one of the accepted formats, its
  trimmed upper-cased code is A, D, F or I and its coordinates lie in the
  city's box: it goes to the working table with calendar fields, target
  and closing minutes;
* otherwise quarantined with the reasons.

``latest_state`` and ``merge_states`` are the two halves of an upsert: a
batch keeps its latest delivery per folio, and merging keeps, per folio,
the later of the stored and the incoming state.  Both are aggregations
(``max_by``) with map-side combining, so a folio delivered very often costs
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions.calendar import day_band, minutes_between, parse_time, weekday_name

FEED_SCHEMA = T.StructType([
    T.StructField("folio", T.StringType()),
    T.StructField("fecha_creacion", T.StringType()),
    T.StructField("fecha_cierre", T.StringType()),
    T.StructField("codigo_cierre", T.StringType()),
    T.StructField("latitud", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()),
    T.StructField("tipo_incidente_c4", T.StringType()),
    T.StructField("incidente_c4", T.StringType()),
    T.StructField("tipo_entrada", T.StringType()),
    T.StructField("alcaldia_catalogo", T.StringType()),
    T.StructField("clas_con_f_alarma", T.StringType()),
    T.StructField("lote", T.LongType()),
    T.StructField("entregado_en", T.TimestampNTZType()),
])

#: Closing codes and their descriptions.
CODE_TEXT = {"A": "Afirmativo", "D": "Duplicado", "F": "Falso", "I": "Informativo"}
#: Accepted coordinate box of the city (degrees, inclusive).
LAT_RANGE = (19.0, 19.7)
LON_RANGE = (-99.4, -98.9)

WORKING_COLUMNS = ("folio", "fecha_creacion", "fecha_cierre", "codigo_cierre", "cierre_desc", "real",
                   "hora", "mes", "anio", "dia_semana", "franja", "tiempo_cierre_min", "latitud",
                   "longitud", "tipo_incidente_c4", "incidente_c4", "tipo_entrada",
                   "alcaldia_catalogo", "clas_con_f_alarma")
STATE_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)


def latest_state(deliveries: DataFrame) -> DataFrame:
    """One row per folio: its delivery with the latest ``entregado_en``.

    Copies share folio and delivery time, so the choice among them does not
    matter; the whole row is the tie-break to keep the result deterministic.
    """
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    order = F.struct(F.col("entregado_en"), row)
    return (deliveries.groupBy("folio").agg(F.max_by(row, order).alias("_s"))
            .select("_s.*"))


def merge_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by folio: the later delivery of the stored and incoming state wins."""
    return latest_state(stored.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS)))


def _code() -> Column:
    return F.upper(F.trim(F.col("codigo_cierre")))


def classify(state: DataFrame) -> DataFrame:
    """Add ``_status`` ('open', 'valid', 'invalid') and ``reason`` to current states."""
    created = parse_time(F.col("fecha_creacion"))
    code = _code()
    lat, lon = F.col("latitud"), F.col("longitud")
    in_box = (lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)) & ~F.isnan(lat) & ~F.isnan(lon)
    problems = F.array_compact(F.array(
        F.when(created.isNull(), F.lit("unparseable fecha_creacion")),
        F.when(~code.isin(*CODE_TEXT), F.lit("unknown codigo_cierre")),
        F.when(~F.coalesce(in_box, F.lit(False)), F.lit("coordinates outside the city"))))
    status = (F.when(F.col("codigo_cierre").isNull(), F.lit("open"))
              .when(F.size(problems) == 0, F.lit("valid")).otherwise(F.lit("invalid")))
    return (state.withColumn("_status", status)
            .withColumn("reason", F.when(status == "invalid", F.array_join(problems, "; "))))


def to_working(valid: DataFrame) -> DataFrame:
    """Typed working rows of valid current states."""
    created = parse_time(F.col("fecha_creacion"))
    closed = parse_time(F.col("fecha_cierre"))
    code = _code()
    text = F.create_map(*[x for k, v in CODE_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return (valid.withColumn("_created", created).withColumn("_closed", closed)
            .withColumn("_code", code)
            .select(
                "folio", F.col("_created").alias("fecha_creacion"), F.col("_closed").alias("fecha_cierre"),
                F.col("_code").alias("codigo_cierre"), F.element_at(text, F.col("_code")).alias("cierre_desc"),
                F.when(F.col("_code") == "A", 1).otherwise(0).cast("tinyint").alias("real"),
                F.hour("_created").cast("int").alias("hora"), F.month("_created").cast("int").alias("mes"),
                F.year("_created").cast("int").alias("anio"),
                weekday_name(F.col("_created")).alias("dia_semana"),
                day_band(F.hour("_created")).alias("franja"),
                minutes_between(F.col("_created"), F.col("_closed")).alias("tiempo_cierre_min"),
                "latitud", "longitud", "tipo_incidente_c4", "incidente_c4", "tipo_entrada",
                "alcaldia_catalogo", "clas_con_f_alarma"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid current states as delivered, with the reasons."""
    return classified.where(F.col("_status") == "invalid").select(*STATE_COLUMNS, "reason")


def working_table(classified: DataFrame) -> DataFrame:
    return to_working(classified.where(F.col("_status") == "valid"))
