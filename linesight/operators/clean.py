"""Cleaning of measurement tables: sparse-column pruning, complete rows, fills, alignment.

Decisions that depend on the data (which sensors survive) are taken from
one aggregate pass; the per-sensor statistics that reach the driver are
schema-sized (one number per column), never row-sized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.functions.columns import (
    chunked_aggregate,
    complete_sql,
    finite_sql,
    lit,
    long_values,
    missing_sql,
    q,
)
from linesight.functions.ranges import PARTS, in_ranges
from linesight.operators.profile import column_missing
from linesight.operators.sampling import first_rows_by_id
from linesight.schema import ID_COL, LABEL_COL, sensor_columns
from linesight.session import cut_lineage


def sensor_missing_rates(df: DataFrame, sensors: Sequence[str] | None = None) -> dict[str, float]:
    """Missing rate (NULL or NaN) of each sensor, as a driver-side dict (schema-sized)."""
    sensors = list(sensors) if sensors is not None else sensor_columns(df)
    if not sensors:
        return {}
    rows = column_missing(df, sensors).select("column", "ratio").collect()
    return {r.column: (r.ratio if r.ratio is not None else 1.0) for r in rows}


def keep_by_missing(rates: dict[str, float], max_missing: float, inclusive: bool = False) -> list[str]:
    """Sensors whose missing rate is below ``max_missing`` (or at most it, if inclusive), in order."""
    return [c for c, r in rates.items() if (r <= max_missing if inclusive else r < max_missing)]


def complete(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL or NaN (infinities count as values)."""
    return F.expr(complete_sql(columns))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(complete(columns))


@dataclass
class CleanResult:
    strategy: str
    sensors: list[str]
    table: DataFrame


def clean_extract(
    df: DataFrame,
    min_rows: int = 100,
    max_missing: float = 0.5,
    sample_rows: int = 5000,
    id_col: str = ID_COL,
) -> CleanResult:
    """Strict clean (rows with every sensor present), else the low-missing fallback.

    The fallback measures missing rates on the ``sample_rows`` rows with the
    smallest ids, keeps sensors below ``max_missing`` and then keeps rows
    complete on those.  NaN cells become NULL in the output.
    """
    sensors = sensor_columns(df)
    strict = df.where(complete(sensors))
    if strict.limit(min_rows).count() >= min_rows:
        kept, strategy, rows = sensors, "strict", strict
    else:
        sample = first_rows_by_id(df, sample_rows, id_col)
        kept = keep_by_missing(sensor_missing_rates(sample, sensors), max_missing)
        strategy, rows = "fallback", df.where(complete(kept))
    table = rows.selectExpr(q(id_col), *[nan_null_sql(c) for c in kept])
    return CleanResult(strategy, kept, table)


def conform_to(df: DataFrame, sensors: Sequence[str], label_col: str = LABEL_COL, id_col: str = ID_COL) -> tuple[list[str], DataFrame]:
    """Keep the listed sensors the table has (matched ignoring case), then complete rows."""
    lookup = {c.lower(): c for c in df.columns}
    present = [lookup[s.lower()] for s in sensors if s.lower() in lookup]
    out = df.where(complete(present)).selectExpr(q(id_col), *[nan_null_sql(c) for c in present], q(label_col))
    return present, out


def nan_null_sql(c: str) -> str:
    """A double column with NaN turned into NULL, keeping its name."""
    return f"CASE WHEN NOT isnan({q(c)}) THEN {q(c)} END AS {q(c)}"


def sentinel_filled(df: DataFrame, sensors: Sequence[str], value: float = -999.0) -> DataFrame:
    """Sensors with NULL, NaN and infinite cells replaced by ``value``; other columns unchanged."""
    s = set(sensors)
    return df.selectExpr(
        *[(f"coalesce({finite_sql(q(c))}, {lit(float(value))}) AS {q(c)}" if c in s else q(c)) for c in df.columns]
    )


def sentinel_report(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Missing (NULL / NaN) and infinite cells per sensor, one row per sensor."""

    def per(c: str) -> dict[str, str]:
        return {
            "n_missing": f"count_if({missing_sql(c)})",
            "n_infinite": f"count_if(abs({q(c)}) = double('Infinity'))",
        }

    return chunked_aggregate(df, sensors, per).select(F.lower("column").alias("feature"), "n_missing", "n_infinite")


def present_values(df: DataFrame, sensors: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*keys, feature, value)`` of present (non-NULL, non-NaN) sensor cells."""
    long = long_values(df, sensors, keys)
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def sensor_medians(df: DataFrame, sensors: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median of each sensor's present values, grouped by sensor so merges run in parallel.

    Exact medians interpolate between the two middle values; the
    approximate form returns a present value within 1/accuracy of the
    middle rank and keeps a bounded sketch per sensor.
    """
    vals = present_values(df, sensors)
    if exact:
        return exact_medians(vals)
    return vals.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"), F.count("*").alias("n_present")
    )


def exact_medians(vals: DataFrame, parts: int = PARTS) -> DataFrame:
    """Exact interpolated median of ``value`` per ``feature`` (as Spark's ``median``)."""
    out = exact_percentiles(vals, ["feature"], "value", [0.5], ["median"], parts)
    return out.select("feature", "median", F.col("n").alias("n_present"))


def exact_percentiles(
    vals: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str], parts: int = PARTS
) -> DataFrame:
    """Exact percentiles of ``value`` per group, without holding a whole group in one task.

    Interpolates linearly at position p (n - 1) between the neighbouring order
    statistics, as Spark's ``percentile`` does.  Equal values become one row with a count
    before anything is sorted, so a value that fills most of a group costs no more than
    any other.  Each group's distinct values are cut into ``parts`` ranges; the ranges'
    counts tell which of them hold the wanted positions, and only those are ordered.
    The groups themselves must be few (features, or features by bucket).  Returns
    ``keys``, ``n`` (non-null values) and one column per name.
    """
    keys = list(keys)
    counts = vals.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_count"))
    placed = in_ranges(cut_lineage(vals.sparkSession, counts, "value_counts"), keys, value, parts)

    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "_range").agg(F.sum("_count").alias("_size"))
    sizes = sizes.withColumn("n", F.sum("_size").over(whole)).withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    wanted = [(F.floor(F.lit(float(p)) * (F.col("n") - 1)), F.ceil(F.lit(float(p)) * (F.col("n") - 1))) for p in ps]

    def holds(position: Column, size: str) -> Column:
        return (position >= F.col("_before")) & (position < F.col("_before") + F.col(size))

    any_wanted = reduce(Column.__or__, [holds(position, "_size") for pair in wanted for position in pair])
    inside = placed.join(F.broadcast(sizes.where(any_wanted).drop("_size")), [*keys, "_range"])
    smaller = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_count").over(smaller), F.lit(0)))
    ends = [F.max(F.when(holds(at, "_count"), F.col(value))).alias(f"_{i}_{j}") for i, pair in enumerate(wanted) for j, at in enumerate(pair)]
    found = inside.groupBy(*keys, "n").agg(*ends)
    share = [F.lit(float(p)) * (F.col("n") - 1) - wanted[i][0] for i, p in enumerate(ps)]
    return found.select(*keys, "n", *[_between(f"_{i}_0", f"_{i}_1", share[i]).alias(name) for i, name in enumerate(names)])


def _between(low: str, high: str, share: Column) -> Column:
    """The value ``share`` of the way between two columns; equal or infinite ends stay exact."""
    low, high = F.col(low), F.col(high)
    return F.when((low == high) | (share == 0), low).otherwise(low * (1 - share) + high * share)


def median_filled(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Missing cells of the listed sensors replaced by their medians; other columns unchanged."""
    lookup = {k.lower(): v for k, v in medians.items()}
    return df.selectExpr(
        *[
            (
                f"coalesce(CASE WHEN NOT isnan({q(c)}) THEN {q(c)} END, {lit(float(lookup[c.lower()]))}) AS {q(c)}"
                if c.lower() in lookup and lookup[c.lower()] is not None
                else q(c)
            )
            for c in df.columns
        ]
    )


def align_columns(df: DataFrame, features: Sequence[str], mode: str = "fill", keys: Sequence[str] = (ID_COL,)) -> DataFrame:
    """Order columns as a saved feature list expects, matched ignoring case.

    ``fill`` adds absent features as 0.0, ``intersect`` leaves them out;
    extra columns are dropped.  NaN cells become NULL.
    """
    if mode not in ("fill", "intersect"):
        raise ValueError(f"unknown alignment mode {mode!r}")
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for f in features:
        src = lookup.get(f.lower())
        if src is not None:
            cols.append(f"CASE WHEN NOT isnan(CAST({q(src)} AS DOUBLE)) THEN CAST({q(src)} AS DOUBLE) END AS {q(f)}")
        elif mode == "fill":
            cols.append(f"CAST(0.0 AS DOUBLE) AS {q(f)}")
    return df.selectExpr(*[q(k) for k in keys if k in df.columns], *cols)
