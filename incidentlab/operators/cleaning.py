"""Audited cleaning of report tables.

A cleaning step is a named ``DataFrame -> DataFrame`` callable.  The
standard sequence drops reports closed as duplicates of another report,
drops the thin tail before 2022 and adds the binary target ``real``.

Null handling follows the analysis the steps come from: a missing closing
code is *kept* by the duplicate filter and gives target 0, while a missing
year is dropped by the year filter.  Comparisons are therefore null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars


@dataclass(frozen=True)
class Step:
    """One named cleaning step.

    ``keep`` is the row predicate when the step only filters; it lets the
    audit count all steps in one aggregation.  ``fn`` is the transformation.
    """
    name: str
    fn: Callable[[DataFrame], DataFrame]
    keep: Callable[[], Column] | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.fn(df)


def drop_closed_as_duplicate(col: str = "codigo_cierre", code: str = "D") -> Step:
    """Keep rows whose closing code is not ``code``; null codes stay."""
    def keep() -> Column:
        return ~F.col(col).eqNullSafe(F.lit(code))
    return Step("drop_closed_as_duplicate", lambda df: df.where(keep()), keep)


def drop_before_year(col: str = "anio", year: int = 2022) -> Step:
    """Keep rows with ``col >= year``; a null year is dropped."""
    def keep() -> Column:
        return F.coalesce(F.col(col) >= F.lit(year), F.lit(False))
    return Step("drop_before_year", lambda df: df.where(keep()), keep)


def build_target(col: str = "codigo_cierre", positive: Sequence[str] = ("A",),
                 target: str = "real") -> Step:
    """Add ``target`` = 1 when the code is one of ``positive``, else 0 (tinyint)."""
    def fn(df: DataFrame) -> DataFrame:
        hit = F.coalesce(F.col(col).isin(*positive), F.lit(False))
        return df.withColumn(target, F.when(hit, 1).otherwise(0).cast("tinyint"))
    return Step("build_target", fn, lambda: F.lit(True))


def standard_steps() -> list[Step]:
    """The standard cleaning: duplicates out, years before 2022 out, target in."""
    return [drop_closed_as_duplicate(), drop_before_year(), build_target()]


def prepare(df: DataFrame, steps: Sequence[Step] | None = None) -> DataFrame:
    """Run the steps in order as one lazy plan."""
    for step in (standard_steps() if steps is None else steps):
        df = step(df)
    return df


def prepare_audit(df: DataFrame, steps: Sequence[Step] | None = None) -> DataFrame:
    """Audit log: step, position, rows_before, rows_after.

    When every step is a predicate (or keeps the count), one aggregation of
    cumulative predicates counts all steps in a single scan.  Otherwise
    each step's output is counted in its own plan and the counts are
    stacked.
    """
    steps = standard_steps() if steps is None else list(steps)
    if all(s.keep is not None for s in steps):
        cumulative = []
        acc = F.lit(True)
        for s in steps:
            acc = acc & s.keep()
            cumulative.append(acc)
        counts = df.agg(F.count(F.lit(1)).alias("c0"), *[
            F.count_if(c).alias(f"c{i + 1}") for i, c in enumerate(cumulative)])
        rows = F.array(*[
            F.struct(F.lit(s.name).alias("step"), F.lit(i + 1).alias("position"),
                     F.col(f"c{i}").alias("rows_before"), F.col(f"c{i + 1}").alias("rows_after"))
            for i, s in enumerate(steps)])
        return counts.select(F.inline(rows))
    parts = []
    current = df
    for i, s in enumerate(steps):
        nxt = s(current)
        before = current.agg(F.count(F.lit(1)).alias("rows_before"))
        after = nxt.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(with_scalars(before, after)
                     .select(F.lit(s.name).alias("step"), F.lit(i + 1).alias("position"),
                             "rows_before", "rows_after"))
        current = nxt
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Reports' model inputs known when a report arrives.
NUMERIC_FEATURES = ("hora", "mes", "anio", "latitud", "longitud")
CATEGORICAL_FEATURES = ("tipo_incidente_c4", "incidente_c4", "tipo_entrada",
                        "alcaldia_catalogo", "dia_semana", "franja")
#: Columns known only after closing; they would leak the answer into a model.
LEAKAGE_COLUMNS = ("clas_con_f_alarma", "tiempo_cierre_min", "codigo_cierre", "cierre_desc")


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the model columns."""
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    target: str = "real"
    leakage: tuple[str, ...] = LEAKAGE_COLUMNS
    extra_numeric: tuple[str, ...] = field(default_factory=tuple)

    @property
    def numerics(self) -> tuple[str, ...]:
        return self.numeric + self.extra_numeric


def select_features(df: DataFrame, spec: FeatureSpec = FeatureSpec(),
                    keep: Sequence[str] = (), allow_leakage: bool = False) -> DataFrame:
    """Keep the model inputs (cast), the target if present and ``keep`` columns.

    A leakage column among the inputs raises unless ``allow_leakage``.
    """
    leaks = [c for c in spec.numerics + spec.categorical if c in spec.leakage]
    if leaks and not allow_leakage:
        raise ValueError(f"leakage columns among features: {', '.join(leaks)}")
    cols = [F.col(c) for c in keep]
    cols += [F.col(c).cast("double").alias(c) for c in spec.numerics]
    cols += [F.col(c).cast("string").alias(c) for c in spec.categorical]
    if spec.target in df.columns and spec.target not in keep:
        cols.append(F.col(spec.target))
    return df.select(*cols)
