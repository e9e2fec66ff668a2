"""Load weekly deliveries of new parts into one clean table that only ever grows.

In the target folder, ``parts`` holds the rows of every load by outcome, week of production
and load, and ``loads`` one row for each finished load with its counts.  Readers see finished
loads only.  So a load that was cut off is simply done again, whatever files it left, and
nothing is ever replaced or removed.  One loader may write at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.columns import double_array_sql, q, utc_day
from linesight.operators.clean import nan_null_sql
from linesight.schema import ID_COL, sensor_columns
from linesight.session import path_exists, run_folder
from linesight.sources.tables import NEW_MEASUREMENTS, read_table

DAY = 86_400_000_000
LOADS = "week date, load string, rows_in long, n_repeated long, n_quarantined long, n_loaded long, n_late long"


def monday(time: str) -> Column:
    """The first day of a timestamp's week in UTC."""
    return F.trunc(utc_day(time), "week")


def finished_loads(spark: SparkSession, out: str) -> DataFrame:
    """Week, name and counts of every finished load under ``out``; empty before the first."""
    path = f"{out}/loads"
    return spark.read.schema(LOADS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOADS)


def delivered_parts(spark: SparkSession, out: str, outcome: str = "loaded") -> DataFrame:
    """The parts that finished loads have ``loaded`` or ``quarantined``, each once; there must be a finished load."""
    loads = [r.load for r in finished_loads(spark, out).select("load").collect()]
    return spark.read.parquet(f"{out}/parts").where(F.col("load").isin(loads) & (F.col("outcome") == outcome))


def load_delivery(spark: SparkSession, rows: DataFrame, week: dt.date, out: str) -> None:
    """Add the parts of one week's delivery that no earlier delivery held; a week loaded before changes nothing.

    Parts without any reading are quarantined.  Late parts go to the week they were made in.
    """
    done = {r.week: r.load for r in finished_loads(spark, out).collect()}
    if week in done:
        return
    narrow = f"{ID_COL} {rows.schema[ID_COL].dataType.simpleString()}, outcome string, made_week date, load string"
    written = lambda: spark.read.schema(narrow).parquet(f"{out}/parts")
    sensors = sensor_columns(rows)
    named = set(sensors)
    new = rows.selectExpr(*[nan_null_sql(c) if c in named else q(c) for c in rows.columns])
    if done:
        new = new.join(written().where(F.col("load").isin(list(done.values()))).select(ID_COL), ID_COL, "left_anti")
    load = f"load-{uuid.uuid4().hex[:12]}"
    measured = F.expr(f"exists({double_array_sql(sensors)}, x -> x IS NOT NULL)")
    placed = new.dropDuplicates([ID_COL]).withColumns({
        "outcome": F.when(measured, "loaded").otherwise("quarantined"), "made_week": monday("measured_at"), "load": F.lit(load),
    })
    placed.write.mode("append").partitionBy("outcome", "made_week", "load").parquet(f"{out}/parts")

    loaded = F.col("outcome") == "loaded"
    counts = [F.count_if(loaded), F.count_if(~loaded), F.count_if(loaded & (F.col("made_week") < F.lit(week)))]
    n_loaded, n_quarantined, n_late = written().where(F.col("load") == load).agg(*counts).first()
    rows_in = rows.count()
    report = (week, load, rows_in, rows_in - n_loaded - n_quarantined, n_quarantined, n_loaded, n_late)
    spark.createDataFrame([report], LOADS).coalesce(1).write.mode("append").parquet(f"{out}/loads")


def load_weekly_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the part table under ``out`` up to date, oldest delivery first, and report each delivery's counts.

    A delivery is what arrived in one week (UTC, named by its Monday).  Weeks that are loaded
    already are skipped.  Without ``out``, a new table is built in the shared folder.
    """
    out = out or run_folder(spark, "weekly_deliveries")
    rows = read_table(spark, folder, NEW_MEASUREMENTS)
    weeks = rows.select(monday("loaded_at").alias("week")).distinct().collect()
    for week in sorted(r.week for r in weeks):
        start = (week - dt.date(1970, 1, 1)).days * DAY
        arrived = f"loaded_at >= timestamp_micros({start}) AND loaded_at < timestamp_micros({start + 7 * DAY})"
        load_delivery(spark, rows.where(arrived), week, out)
    return finished_loads(spark, out).drop("load")


LOAD_WEEKLY_DELIVERIES_SQL = r"""
WITH n AS (SELECT id, measured_at, loaded_at, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS k FROM new_part_measurements),
m AS (SELECT DISTINCT id
      FROM (SELECT * FROM new_part_measurements UNPIVOT (value FOR feature IN (COLUMNS('(?i)^l\d+_s\d+_f\d+$'))))
      WHERE NOT isnan(value)),
d AS (SELECT date_trunc('week', loaded_at)::DATE AS week, date_trunc('week', measured_at)::DATE AS made, k,
             id IN (SELECT id FROM m) AS measured FROM n)
SELECT week, count(*) AS rows_in, count(*) FILTER (k > 1) AS n_repeated, count(*) FILTER (k = 1 AND NOT measured) AS n_quarantined,
       count(*) FILTER (k = 1 AND measured) AS n_loaded, count(*) FILTER (k = 1 AND measured AND made < week) AS n_late
FROM d GROUP BY week
"""
