"""Data profiles of measurement tables: shape, class balance, missingness, sensor hierarchy.

Per-column statistics come from one wide partial aggregation over the
table (each task keeps one counter per column, so the shuffle is one tiny
row per task), unpivoted afterwards into one row per column.  The sensor
hierarchy is parsed from column names with Spark string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import DoubleType, FloatType

from linesight.functions.columns import chunked_aggregate, finite_sql, missing_sql, q
from linesight.schema import LABEL_COL, sensor_catalog

SENSOR_REGEX = r"^[lL](\d+)_[sS](\d+)_[fF](\d+)"


def column_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing cells (NULL, or NaN in floating columns) of every column, one row per column.

    Output: ``column, position, n_rows, n_missing, ratio``.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}

    def per(c: str) -> dict[str, str]:
        floating = isinstance(types[c], (DoubleType, FloatType))
        return {"n_missing": f"count_if({missing_sql(c, floating)})"}

    return chunked_aggregate(df, columns, per).withColumn(
        "ratio", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double"))
    )


def name_catalog(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Column names and positions of a schema, parsed into (line, station, sensor) where they match."""
    names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], "name string, position int")
    return names.where(F.col("name").rlike(SENSOR_REGEX)).select(
        F.lower("name").alias("feature"),
        "position",
        F.regexp_extract("name", SENSOR_REGEX, 1).cast("int").alias("line"),
        F.regexp_extract("name", SENSOR_REGEX, 2).cast("int").alias("station"),
        F.regexp_extract("name", SENSOR_REGEX, 3).cast("int").alias("sensor"),
    )


def features_per_line(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("line").agg(F.count("*").alias("n_features"))


def top_stations(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Stations (by number alone) with the most sensors; earlier first column wins ties."""
    per = catalog.groupBy("station").agg(F.count("*").alias("n_features"), F.min("position").alias("_first"))
    w = Window.orderBy(F.desc("n_features"), "_first")
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "station", "n_features")
    )


def class_balance(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Rows per class, their share and floor(good / defective) on every row."""
    counts = df.groupBy(label_col).agg(F.count("*").alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    good = F.sum(F.when(F.col(label_col) == 0, F.col("n"))).over(whole)
    bad = F.sum(F.when(F.col(label_col) == 1, F.col("n"))).over(whole)
    return counts.select(
        F.col(label_col).alias("response"),
        "n",
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
        F.when(bad > 0, F.floor(F.coalesce(good, F.lit(0)) / bad)).cast("bigint").alias("imbalance"),
    )


def missing_summary(per_column: DataFrame) -> DataFrame:
    """Whole-table missingness from the per-column counts."""
    pct = F.lit(100.0) * F.col("n_missing") / F.col("n_rows")
    n_cols = F.count("*")
    return per_column.agg(
        (F.first("n_rows") * n_cols).cast("bigint").alias("total_cells"),
        F.sum("n_missing").cast("bigint").alias("missing_cells"),
        (F.lit(100.0) * F.sum("n_missing") / (F.first("n_rows") * n_cols)).alias("missing_pct"),
        F.min(pct).alias("min_col_pct"),
        F.max(pct).alias("max_col_pct"),
        F.avg(pct).alias("mean_col_pct"),
        F.count_if(F.col("n_missing") == 0).cast("int").alias("complete_columns"),
        F.count_if(pct > 90).cast("int").alias("columns_over_90"),
    )


def missing_histogram(per_column: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of column missing percentages.

    Bins span [min, max] (widened by 0.5 each way when min = max); bin b
    covers [lo, hi) and the last bin also holds hi.  Empty bins are listed.
    The input has one row per column, so its ranges are taken with a
    whole-table window.
    """
    whole = Window.partitionBy()
    pct = F.lit(100.0) * F.col("n_missing") / F.col("n_rows")
    vals = per_column.select(pct.alias("pct")).select(
        "pct", F.min("pct").over(whole).alias("mn"), F.max("pct").over(whole).alias("mx")
    )
    lo0 = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi0 = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    framed = vals.select("pct", lo0.alias("lo0"), hi0.alias("hi0")).withColumn(
        "width", (F.col("hi0") - F.col("lo0")) / bins
    )

    def low(b):
        return (b - 1) * F.col("width") + F.col("lo0")

    binned = framed.select(
        (F.lit(1) + F.size(F.filter(F.sequence(F.lit(2), F.lit(bins)), lambda b: F.col("pct") >= low(b))))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("n"))
    grid = (
        framed.agg(F.first("lo0").alias("lo0"), F.first("hi0").alias("hi0"), F.first("width").alias("width"))
        .select("lo0", "hi0", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        .select(
            "bin",
            low(F.col("bin")).alias("lo"),
            F.when(F.col("bin") == bins, F.col("hi0")).otherwise(low(F.col("bin") + 1)).alias("hi"),
        )
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def sensor_lines(columns: list[str]) -> list[int]:
    return sorted({s.line for s in sensor_catalog(columns)})


def sensor_station_count(columns: list[str]) -> int:
    return len({s.station for s in sensor_catalog(columns)})


def group_drift(df: DataFrame, sensors: list[str], group: str) -> DataFrame:
    """Per group and sensor: missing share and mean against the whole table.

    One scan: each row's sensor cells are exploded by position and
    pre-aggregated inside the task to one row per (group, sensor), so the
    shuffle carries groups x sensors rows per task and a group holding a
    large share of the table costs no more than any other.  Whole-table
    figures are merged from the small per-group results, not from a second
    scan.  Means read finite values only; NULL and NaN count as missing.
    """
    names = F.array(*[F.lit(c) for c in sensors])
    cells = df.select(group, F.posexplode(F.array(*[F.col(q(c)) for c in sensors])).alias("pos", "value"))
    v = F.expr(finite_sql("value"))
    per = (
        cells.groupBy(group, "pos")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull() | F.isnan("value")).alias("n_missing"),
            F.count(v).alias("n_values"),
            F.avg(v).alias("mean"),
            F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("m2"),
        )
        .withColumn("sensor", F.element_at(names, F.col("pos") + 1))
        .drop("pos")
    )
    # Whole-table moments merged from the groups' (count, mean, M2) exactly (Chan et al.).
    whole = per.groupBy("sensor").agg(
        F.sum("n_rows").alias("t_rows"),
        F.sum("n_missing").alias("t_missing"),
        F.sum("n_values").alias("t_values"),
        F.try_divide(F.sum(F.col("n_values") * F.coalesce("mean", F.lit(0.0))), F.sum("n_values")).alias("table_mean"),
    )
    joined = per.join(whole, "sensor")
    spread = joined.groupBy("sensor").agg(
        (F.sum("m2") + F.sum(F.col("n_values") * F.pow(F.coalesce(F.col("mean") - F.col("table_mean"), F.lit(0.0)), 2))).alias("t_m2")
    )
    t_std = F.when(F.col("t_values") > 1, F.sqrt(F.col("t_m2") / (F.col("t_values") - 1)))
    share = F.try_divide(F.col("n_missing"), F.col("n_rows"))
    t_share = F.try_divide(F.col("t_missing"), F.col("t_rows"))
    return joined.join(spread, "sensor").select(
        group,
        "sensor",
        "n_rows",
        share.alias("missing_share"),
        t_share.alias("table_missing_share"),
        (share - t_share).alias("missing_delta"),
        "mean",
        "table_mean",
        F.when(t_std > 0, (F.col("mean") - F.col("table_mean")) / t_std).alias("mean_shift_sd"),
    )
