"""Calendar columns derived from a report's creation time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spanish weekday names, Monday first (ISO order).
WEEKDAYS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

#: Day bands in their natural order with the first hour of each band:
#: Madrugada 0-5, Mañana 6-11, Tarde 12-17, Noche 18-23.
DAY_BANDS = (("Madrugada", 0), ("Mañana", 6), ("Tarde", 12), ("Noche", 18))
BAND_ORDER = tuple(name for name, _ in DAY_BANDS)

#: Text formats accepted for creation and closing times in raw feeds.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")


def weekday_name(ts: Column) -> Column:
    """Spanish weekday of a timestamp (``weekday`` is 0 for Monday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.weekday(ts) + 1)


def day_band(hour: Column, bands=DAY_BANDS) -> Column:
    """Day band of an hour 0-23; ``bands`` lists (name, first hour) ascending."""
    expr = None
    for name, start in reversed(bands):
        cond = hour >= start
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(hour.isNull(), F.lit(None)).otherwise(expr)


def parse_time(text: Column, formats=TIME_FORMATS) -> Column:
    """Parse text in exactly one of ``formats`` to a timestamp without zone; else null.

    The text is read as UTC and rebuilt from its distance to 1970, so the
    session's zone and its clock changes have no part in it.
    """
    parsed = F.coalesce(*[F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(fmt + " X")) for fmt in formats])
    seconds = (F.unix_micros(parsed) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def calendar_features(df, ts: str = "fecha_creacion", bands=DAY_BANDS):
    """Add hour, month, year, Spanish weekday and day band from ``ts``."""
    return (df.withColumn("hora", F.hour(ts).cast("int"))
              .withColumn("mes", F.month(ts).cast("int"))
              .withColumn("anio", F.year(ts).cast("int"))
              .withColumn("dia_semana", weekday_name(F.col(ts)))
              .withColumn("franja", day_band(F.hour(ts), bands)))


def minutes_between(opened: Column, closed: Column) -> Column:
    """Positive minutes from ``opened`` to ``closed``; non-positive gaps are null."""
    minutes = F.timestamp_diff("SECOND", opened, closed) / F.lit(60.0)
    return F.when(minutes > 0, minutes)
