"""Which incident was going on where and when a later report came in.

An incident is a point that is open from its start to its end.  For a report, the
nearest incident open at its time is wanted.  Time is swept instead of paired: rows
are laid out by place and day and sorted by time, and a task passes over them once,
holding only what is open at the moment.  An incident that lasts over midnight
stands in each of its days, so a place with a tenth of all rows is spread over as
many tasks as there are days.

The search widens in steps.  A report first looks at its exact coordinates, where the
latest incident wins without a look at the others, then in growing circles.  Where
much is going on, it ends in a small circle, so the incidents that a report is
compared with do not grow with the density of the data.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed

_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1)
_FOUND = "id string, t bigint, x double, y double, found_id string, found_t bigint, distance_m double"


def micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def _cells(coordinate: Column, radius: float) -> Column:
    """Every grid column (side: twice the radius) that points within ``radius`` may lie in."""
    side, reach = 2 * radius, radius * (1 + 1e-9)
    return F.explode(F.sequence(F.floor((coordinate - reach) / side), F.floor((coordinate + reach) / side)))


def _laid_out(reports: DataFrame, incidents: DataFrame, radius: float) -> DataFrame:
    """Incidents and reports by place and day, each place and day in order of time, incidents first."""
    if radius:
        there = incidents.withColumn("px", _cells(F.col("x"), radius)).withColumn("py", _cells(F.col("y"), radius))
        here = reports.withColumn("px", F.floor(F.col("x") / (2 * radius))).withColumn("py", F.floor(F.col("y") / (2 * radius)))
    else:
        there, here = [df.withColumn("px", F.col("x")).withColumn("py", F.col("y")) for df in (incidents, reports)]
    there = there.withColumn("day", F.explode(F.sequence(F.floor(F.col("t") / _DAY), F.floor(F.col("end") / _DAY))))
    here = here.withColumn("day", F.floor(F.col("t") / _DAY)).withColumn("end", F.lit(None).cast("long"))
    order = ["px", "py", "day", "t", "is_report"]
    return (there.withColumn("is_report", F.lit(False)).unionByName(here.withColumn("is_report", F.lit(True)))
            .repartition("px", "py", "day").sortWithinPartitions(*order)
            .select("px", "py", "day", "is_report", "id", "t", "end", "x", "y"))


def _sweep(radius: float):
    """Pass over the laid-out rows once and find for each report the best incident open at its time."""
    def best(live: list, report_id: str, t: int, x: float, y: float) -> tuple:
        found = None
        for i in range(len(live) - 1, -1, -1):
            other, start, end, ox, oy = live[i]
            if end < t:
                del live[i]  # time only moves on
                continue
            distance = math.sqrt((ox - x) * (ox - x) + (oy - y) * (oy - y))
            if other == report_id or distance > radius:
                continue
            if found is None or (distance, -start, other) < (found[2], -found[1], found[0]):
                found = (other, start, distance)
            if not radius and (i == 0 or live[i - 1][1] < start):
                break  # all others here started earlier
        return found or (None, None, None)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, live = None, []
        for batch in batches:
            out = []
            for px, py, day, is_report, row_id, t, end, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                if (px, py, day) != place:
                    place, live = (px, py, day), []
                if is_report:
                    out.append((row_id, t, x, y, *best(live, row_id, t, x, y)))
                else:
                    live.append((row_id, t, end, x, y))
            columns = list(zip(*out)) if out else [()] * 7
            kinds = [pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["id", "t", "x", "y", "found_id", "found_t", "distance_m"])
    return sweep


def nearest_open(reports: DataFrame, incidents: DataFrame, max_m: float, steps: Sequence[float] = (0.0, 0.1)) -> DataFrame:
    """For every report the nearest incident open at its time, at most ``max_m`` away.

    ``reports`` has id, t (microseconds), x and y (metres); ``incidents`` also has end.
    Both ends of an incident are inclusive, and one with the report's own id does not
    count.  Ties go to the latest start, then to the smallest id.  ``steps`` are the
    smaller circles to search first, as shares of ``max_m``.

    Returns every report row with found_id, found_t and distance_m, which are null
    where nothing was open.  Rows without a time or place find nothing.
    """
    known = F.col("t").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    incidents = checkpointed(incidents.where(known & (F.col("end") >= F.col("t"))).select("id", "t", "end", "x", "y").distinct())
    todo = reports.where(known).select("id", "t", "x", "y")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("found_id", "string"), ("found_t", "long"), ("distance_m", "double"))]
    done = reports.where(~known).select("id", "t", "x", "y", *nothing)
    for share in (*steps, 1.0):
        step = checkpointed(_laid_out(todo, incidents, share * max_m).mapInArrow(_sweep(share * max_m), _FOUND))
        last = share == 1.0
        done = done.unionByName(step if last else step.where("found_id IS NOT NULL"))
        todo = step.where("found_id IS NULL").select("id", "t", "x", "y")
    return done
