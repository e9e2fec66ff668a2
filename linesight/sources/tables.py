"""Named Parquet tables of a data folder.

Jobs take the folder as an argument and read each table lazily, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASUREMENTS = "part_measurements"
NEW_MEASUREMENTS = "new_part_measurements"
REQUESTS = "score_requests"
SCORES = "part_scores"
TIMES = "part_times"
SCENARIOS = "what_if_scenarios"
FOLD_SCORES = "tuning_fold_scores"
RUN_METRICS = "run_metrics"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
