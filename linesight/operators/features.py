"""Row, line and station features of measurement tables.

Every feature recipe is a short list of projections written as SQL text,
so the same recipe can be applied directly (``apply_steps``) or frozen in
a model bundle as a ``SQLTransformer`` stage (``sql_stage``) that runs on
the JVM and persists with the pipeline.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from linesight.functions import rowstats
from linesight.functions.columns import lit, q
from linesight.schema import ID_COL, sensor_catalog

ROW_STATS = ["row_mean", "row_std", "row_min", "row_max", "row_range", "row_nonzero"]


def apply_steps(df: DataFrame, steps: Sequence[Sequence[str]]) -> DataFrame:
    for s in steps:
        df = df.selectExpr(*s)
    return df


def steps_statement(steps: Sequence[Sequence[str]]) -> str:
    """The projections as one nested SQL statement over ``__THIS__``."""
    sql = "__THIS__"
    for s in steps:
        sql = f"(SELECT {', '.join(s)} FROM {sql})"
    return sql[1:-1]


def sql_stage(steps: Sequence[Sequence[str]]) -> SQLTransformer:
    return SQLTransformer(statement=steps_statement(steps))


def line_groups(sensors: Sequence[str]) -> "OrderedDict[str, list[str]]":
    """Sensors grouped by the text before the first underscore (the line)."""
    groups: OrderedDict[str, list[str]] = OrderedDict()
    for s in sensors:
        groups.setdefault(s.split("_", 1)[0].lower(), []).append(s)
    return groups


def station_groups(sensors: Sequence[str], limit: int | None = 10) -> "OrderedDict[tuple[int, int], list[str]]":
    """Sensors grouped by numeric (line, station), first ``limit`` stations."""
    groups: OrderedDict[tuple[int, int], list[str]] = OrderedDict()
    for s in sorted(sensor_catalog(list(sensors)), key=lambda s: (s.line, s.station, s.position)):
        groups.setdefault((s.line, s.station), []).append(s.name)
    keys = list(groups)[:limit] if limit is not None else list(groups)
    return OrderedDict((k, groups[k]) for k in keys)


def row_statistics_steps(sensors: Sequence[str], keep: Sequence[str], mode: str = "independent") -> list[list[str]]:
    """Projections adding row statistics over ``sensors`` (see functions.rowstats)."""
    if mode in ("independent", "independent_basic"):
        return rowstats.independent_stage(sensors, keep)
    if mode == "chained":
        return rowstats.chained_stage(sensors, keep, with_nonzero=True)
    if mode == "chained_no_nonzero":
        return rowstats.chained_stage(sensors, keep, with_nonzero=False)
    raise ValueError(f"unknown statistics mode {mode!r}")


def row_statistics(df: DataFrame, sensors: Sequence[str], keep: Sequence[str] = (ID_COL,), mode: str = "independent") -> DataFrame:
    return apply_steps(df, row_statistics_steps(sensors, keep, mode))


def line_statistics_wide(df: DataFrame, sensors: Sequence[str], keep: Sequence[str] = (ID_COL,)) -> DataFrame:
    """``<line>_mean/_std/_missing/_nonzero`` for each line with more than one sensor."""
    exprs = [q(k) for k in keep]
    for line, cols in line_groups(sensors).items():
        if len(cols) > 1:
            exprs += rowstats.group_stats_sql(cols, line)
    return df.selectExpr(*exprs)


def line_statistics_long(df: DataFrame, sensors: Sequence[str], key: str = ID_COL) -> DataFrame:
    """One row per part and line: line number, mean, std, missing and non-zero counts."""
    lines = [(line, cols) for line, cols in line_groups(sensors).items() if len(cols) > 1]
    wide = line_statistics_wide(df, sensors, [key])
    structs = ", ".join(
        f"named_struct('line', CAST({lit(line[1:])} AS INT), 'mean', {q(line + '_mean')}, 'std', {q(line + '_std')}, "
        f"'missing', {q(line + '_missing')}, 'nonzero', {q(line + '_nonzero')})"
        for line, _ in lines
    )
    return wide.selectExpr(q(key), f"inline(array({structs}))")


def station_means_long(df: DataFrame, sensors: Sequence[str], key: str = ID_COL, limit: int = 10) -> DataFrame:
    """One row per part and station (first ``limit`` by line, station): mean of present cells."""
    groups = station_groups(sensors, limit)
    structs = ", ".join(
        f"named_struct('line', {line}, 'station', {station}, 'mean', "
        f"{rowstats.mean_sql(rowstats.present_sql(rowstats.array_sql(cols)))})"
        for (line, station), cols in groups.items()
    )
    return df.selectExpr(q(key), f"inline(array({structs}))")


def station_means_steps(sensors: Sequence[str], keep: Sequence[str], limit: int = 10) -> list[list[str]]:
    """A projection adding ``l<line>_s<station>_mean`` for the first ``limit`` stations."""
    exprs = [q(k) for k in keep]
    for (line, station), cols in station_groups(sensors, limit).items():
        exprs.append(f"{rowstats.mean_sql(rowstats.present_sql(rowstats.array_sql(cols)))} AS `l{line}_s{station}_mean`")
    return [exprs]


def align_steps(available: Sequence[str], features: Sequence[str], keep: Sequence[str], absent: str = "NULL") -> list[list[str]]:
    """A projection ordering columns as ``features`` (matched ignoring case), absent ones as ``absent``."""
    lookup = {c.lower(): c for c in available}
    exprs = [q(k) for k in keep]
    for f in features:
        src = lookup.get(f.lower())
        val = f"CAST({q(src)} AS DOUBLE)" if src is not None else f"CAST({absent} AS DOUBLE)"
        exprs.append(f"{val} AS {q(f)}")
    return [exprs]
