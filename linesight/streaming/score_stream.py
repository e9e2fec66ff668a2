"""Continuous scoring of arriving parts with Structured Streaming.

Each part is scored on its own (a stateless, narrow stage), so a late part
is scored like any other and redelivered copies are scored again.  The
sink is an append-only Parquet folder whose commit log, together with the
query checkpoint, makes a restart resume exactly where the last committed
micro-batch ended: no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linesight.functions.columns import utc_day
from linesight.schema import ID_COL
from linesight.session import path_exists


def scored_stream(bundle, stream: DataFrame, time: str = "loaded_at") -> DataFrame:
    from linesight.plans.modeling import score_with

    scored = score_with(bundle, stream, keys=[ID_COL, time])
    return scored.select(
        ID_COL,
        time,
        F.col("probability").alias("failure_probability"),
        (F.col("probability") >= bundle.threshold).cast("int").alias("prediction"),
    )


def arriving_parts(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The Parquet files landing in folder ``source`` as a stream; ``file_glob`` picks the file names that belong to it."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def score_stream(
    spark: SparkSession,
    bundle,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Run the scoring stream from the Parquet files landing in folder ``source`` into ``sink``.

    With ``available_now`` the query drains what has arrived and stops; otherwise it keeps
    running and the handle is returned.
    """
    writer = (
        scored_stream(bundle, arriving_parts(spark, source, schema, max_files_per_trigger, file_glob))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _started(writer, available_now)


def _started(writer, available_now: bool):
    """Start a query; with ``available_now`` wait until it has drained what has arrived."""
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def count_alarms(bundle, parts: DataFrame, out: str, available_now: bool = True):
    """Keep parts and alarms per production day (UTC) up to date under ``out`` while ``parts`` stream in.

    The stream's state holds the identifiers that it has seen and one row per day, so a part counts
    once, in the day it was made, however often and late it arrives.  Each micro-batch appends
    the few daily counts under its own number; a replay after a failure appends equal ones.
    """
    scored = scored_stream(bundle, parts, "measured_at").dropDuplicates([ID_COL])
    days = scored.groupBy(utc_day("measured_at").alias("day"))
    counts = days.agg(F.count("*").alias("n_parts"), F.sum("prediction").alias("n_alarms"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).coalesce(1).write.mode("append").parquet(f"{out}/days")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(keep)
    return _started(writer, available_now)


def daily_alarms(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts that ``count_alarms`` has written under ``out``; empty before the first part."""
    schema = "day date, n_parts long, n_alarms long, batch long"
    written = path_exists(spark, f"{out}/days")
    batches = spark.read.schema(schema).parquet(f"{out}/days") if written else spark.createDataFrame([], schema)
    latest = batches.join(F.broadcast(batches.agg(F.max("batch").alias("batch"))), "batch").distinct()
    return latest.select("day", "n_parts", "n_alarms", (F.col("n_alarms") / F.col("n_parts")).alias("alarm_rate"))
