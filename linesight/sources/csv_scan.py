"""Reading headered measurement text files whose column order differs between files.

Each file's header is its first line, found by position in one distributed
pass over the text, validated against the expected columns, and files are grouped by header layout.  Every layout is
then read by Spark's CSV reader with an all-text schema in that layout's
order, so columns bind by name, and the groups are unioned by name.
Missing tokens (empty, NA, NaN, null) become NULL and inf / -inf become
infinities, which Spark's own double parser does not accept in every
spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.columns import lit, q

MISSING_TOKENS = ["", "na", "nan", "null", "none"]
POS_INF_TOKENS = ["inf", "+inf", "infinity", "+infinity"]
NEG_INF_TOKENS = ["-inf", "-infinity"]


class HeaderError(ValueError):
    """A file's header lacks the key column or names an unexpected column."""


def file_headers(spark: SparkSession, paths: Sequence[str] | str) -> dict[str, list[str]]:
    """The header names of each file, from one pass over the text."""
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    placed = lines.select(
        F.input_file_name().alias("file"),
        F.expr("input_file_block_start()").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    # Only a file's first block holds its first line, and one task reads that block in order.
    heads = placed.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("value")).collect()
    return {r["file"]: [c.strip().strip('"') for c in r["value"].split(",")] for r in heads}


def check_header(names: list[str], expected: Sequence[str], key: str) -> str | None:
    """None when the header is acceptable, else the reason it is not."""
    low = [n.lower() for n in names]
    allowed = {e.lower() for e in expected}
    if key.lower() not in low:
        return f"no {key} column"
    extra = [n for n in names if n.lower() not in allowed]
    if extra:
        return f"unexpected columns {extra[:5]}"
    if len(set(low)) != len(low):
        return "repeated column names"
    return None


def number_sql(text: str) -> str:
    """The number in a lower-case text without outer spaces."""
    return (
        f"CASE WHEN {text} IS NULL OR {text} IN ({', '.join(lit(x) for x in MISSING_TOKENS)}) THEN NULL "
        f"WHEN {text} IN ({', '.join(lit(x) for x in POS_INF_TOKENS)}) THEN double('Infinity') "
        f"WHEN {text} IN ({', '.join(lit(x) for x in NEG_INF_TOKENS)}) THEN double('-Infinity') "
        f"ELSE try_cast({text} AS DOUBLE) END"
    )


def value_sql(col: str, kind: str) -> str:
    """Typed value of a text column that holds no measurements."""
    missing = f"lower(trim({q(col)})) IN ({', '.join(lit(x) for x in MISSING_TOKENS)})"
    return f"CASE WHEN {q(col)} IS NULL OR {missing} THEN NULL ELSE try_cast(trim({q(col)}) AS {kind.upper()}) END"


def numbers_sql(columns: Sequence[str]) -> str:
    """The numbers in text columns, as one array."""
    return f"transform(transform(array({', '.join(map(q, columns))}), x -> lower(trim(x))), x -> {number_sql('x')})"


def file_layouts(
    spark: SparkSession, paths: Sequence[str] | str, expected: dict[str, str], key: str, on_bad_header: str
) -> list[tuple[tuple[str, ...], list[str]]]:
    """The accepted files by their header's column names."""
    heads = file_headers(spark, paths)
    bad = {f: why for f, names in heads.items() if (why := check_header(names, expected, key))}
    if bad and on_bad_header == "error":
        raise HeaderError("; ".join(f"{f}: {why}" for f, why in sorted(bad.items())))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for f, names in heads.items():
        if f not in bad:
            layouts.setdefault(tuple(names), []).append(f)
    return sorted(layouts.items())


def text_rows(spark: SparkSession, names: Sequence[str], files: list[str]) -> DataFrame:
    """The rows of files with these columns, every cell as text."""
    schema = ", ".join(f"{q(n)} STRING" for n in names)
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(files)


def read_present_cells(
    spark: SparkSession, paths: Sequence[str] | str, expected: dict[str, str], key: str = "id", on_bad_header: str = "error"
) -> DataFrame:
    """Long form ``(key, feature, value)`` of the present numbers in headered files, without a wide table between.

    Takes and rejects the same files as ``read_measurement_csv``.
    """
    kind = expected[key]
    out = spark.createDataFrame([], f"{q(key)} {kind}, feature string, value double")
    measured = {e.lower() for e, k in expected.items() if k == "double"}
    for names, files in file_layouts(spark, paths, expected, key, on_bad_header):
        sensors = [n for n in names if n.lower() in measured]
        if sensors:
            own = next(n for n in names if n.lower() == key.lower())
            features = ", ".join(lit(n.lower()) for n in sensors)
            cells = text_rows(spark, names, files).selectExpr(f"{value_sql(own, kind)} AS {q(key)}", f"posexplode({numbers_sql(sensors)}) AS (place, value)")
            out = out.union(cells.where("value IS NOT NULL").selectExpr(q(key), f"array({features})[place] AS feature", "value"))
    return out


def read_measurement_csv(
    spark: SparkSession,
    paths: Sequence[str] | str,
    expected: dict[str, str],
    key: str = "id",
    on_bad_header: str = "error",
) -> DataFrame:
    """Read headered files binding columns by name; ``expected`` maps column name to type.

    Output columns follow ``expected``'s order; a column a file lacks is NULL
    for its rows.  A file whose header lacks ``key`` or names an unexpected
    column is rejected: an error, or skipped with ``on_bad_header='skip'``.
    """
    layouts = file_layouts(spark, paths, expected, key, on_bad_header)
    parts = []
    for names, files in layouts:
        raw = text_rows(spark, names, files)
        have = {n.lower(): n for n in names}
        # One array expression reads all numbers of a row: an expression for each of a thousand
        # columns would become generated code too long for the JVM to compile.
        numbers = {e: i for i, e in enumerate(e for e, kind in expected.items() if kind == "double" and e.lower() in have)}
        read = numbers_sql([have[e.lower()] for e in numbers]) if numbers else "NULL"
        others = [e for e in expected if e not in numbers]
        typed = [
            f"{value_sql(have[e.lower()], expected[e]) if e.lower() in have else f'CAST(NULL AS {expected[e].upper()})'} AS {q(e)}"
            for e in others
        ]
        rows = raw.selectExpr(*typed, f"{read} AS `_numbers`")
        parts.append(rows.selectExpr(*[f"`_numbers`[{numbers[e]}] AS {q(e)}" if e in numbers else q(e) for e in expected]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{q(e)} {k.upper()}" for e, k in expected.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def long_present(df: DataFrame, sensors: Sequence[str], key: str = "id") -> DataFrame:
    """Long form ``(key, feature, value)`` of present cells (NaN and NULL left out; infinities kept)."""
    structs = ", ".join(f"named_struct('feature', {lit(s.lower())}, 'value', {q(s)})" for s in sensors)
    return df.selectExpr(q(key), f"inline(array({structs}))").where("value IS NOT NULL AND NOT isnan(value)")
