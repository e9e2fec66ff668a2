"""Expression builders for very wide rows.

Tables here have about a thousand sensor columns.  Expressions over all
of them are written as SQL text and handed to the JVM in one call
(``selectExpr``), which is far cheaper than building thousands of Column
objects one Python call at a time.  Long conjunctions are balanced so that
Catalyst's expression trees stay shallow, and column-wise aggregates are
split into chunks of a few hundred columns: each chunk compiles to a
compact generated class, and because Parquet reads only the columns a scan
needs, the chunks together read the same bytes as one wide scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 250


def q(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value) -> str:
    """A SQL literal for a string, number or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        if value != value:
            return "double('NaN')"
        if value in (float("inf"), float("-inf")):
            return "double('Infinity')" if value > 0 else "double('-Infinity')"
        return f"CAST({value!r} AS DOUBLE)"
    return str(value)


def utc_day(time: str) -> Column:
    """The date of a timestamp column in UTC, whatever the session's time zone is."""
    return F.expr(f"date_from_unix_date(int(floor(unix_micros({q(time)}) / 86400000000D)))")


def missing_sql(name: str, floating: bool = True) -> str:
    """SQL test for a missing cell: NULL, or NaN in a floating column."""
    c = q(name)
    return f"({c} IS NULL OR isnan({c}))" if floating else f"({c} IS NULL)"


def present_sql(name: str) -> str:
    """SQL test for a present cell (not NULL, not NaN); infinities are present."""
    c = q(name)
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def finite_sql(expr: str) -> str:
    """The value when finite, else NULL (NaN sorts above +inf in Spark)."""
    return f"CASE WHEN {expr} > double('-Infinity') AND {expr} < double('Infinity') THEN {expr} END"


def complete_sql(columns: Sequence[str]) -> str:
    """SQL test that none of ``columns`` is NULL or NaN.

    One array predicate rather than a conjunction: the optimizer splits and
    re-chains conjunctions, which over a thousand columns nests too deeply.
    """
    if not columns:
        return "true"
    return f"NOT exists({double_array_sql(columns)}, x -> x IS NULL OR isnan(x))"


def missing_count_sql(columns: Sequence[str]) -> str:
    """Number of NULL or NaN cells among ``columns``."""
    if not columns:
        return "0"
    return f"size(filter({double_array_sql(columns)}, x -> x IS NULL OR isnan(x)))"


def double_array_sql(columns: Sequence[str]) -> str:
    return "array(" + ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in columns) + ")"


def chunked_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    per_column: Callable[[str], dict[str, str]],
    chunk: int = CHUNK,
) -> DataFrame:
    """Column-wise aggregates unpivoted to one row per column.

    ``per_column(name)`` returns ``{output_field: aggregate_sql}``.  Output:
    ``column`` (name), ``position`` (1-based in ``columns``), ``n_rows`` and
    the requested fields.  Each chunk is one global aggregate (partial
    aggregation per task, one tiny row shuffled per task); the chunks are
    unioned into a single job.
    """
    columns = list(columns)
    parts = []
    for start in range(0, len(columns), chunk):
        block = columns[start : start + chunk]
        aggs, structs = ["count(*) AS n_rows"], []
        for j, c in enumerate(block):
            fields = per_column(c)
            for k, (out, expr) in enumerate(fields.items()):
                aggs.append(f"{expr} AS _a{j}_{k}")
            inner = ", ".join(f"'{out}', _a{j}_{k}" for k, out in enumerate(fields))
            structs.append(f"named_struct('column', {lit(c)}, 'position', {start + j + 1}, {inner})")
        one = df.selectExpr(*aggs)
        parts.append(one.selectExpr("n_rows", f"inline(array({', '.join(structs)}))"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def long_values(df: DataFrame, names: Sequence[str], keys: Sequence[str] = (), feature_case=str.lower) -> DataFrame:
    """One row per (row, column) as ``(*keys, feature, value)``, every cell included."""
    structs = ", ".join(
        f"named_struct('feature', {lit(feature_case(n))}, 'value', CAST({q(n)} AS DOUBLE))" for n in names
    )
    return df.selectExpr(*[q(k) for k in keys], f"inline(array({structs}))")
