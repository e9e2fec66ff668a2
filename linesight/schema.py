"""Column roles of the measurement tables.

A measurement table has one row per part: a key (``id``), sensor columns
named ``l<line>_s<station>_f<feature>`` (any case), optional bookkeeping
columns (file, timestamps) and, for labelled parts, ``response``.  The
sensor hierarchy lives in the names, so the catalog is derived from the
schema, never from the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COL = "id"
LABEL_COL = "response"

# Sensor names start with l<digits>_s<digits>_f<digits>, in any case.
SENSOR_PATTERN = re.compile(r"^l(\d+)_s(\d+)_f(\d+)", re.IGNORECASE)
SENSOR_FULL_PATTERN = re.compile(r"^l(\d+)_s(\d+)_f(\d+)$", re.IGNORECASE)


@dataclass(frozen=True)
class Sensor:
    name: str  # as in the table
    position: int  # 1-based column position in the table
    line: int
    station: int
    feature: int

    @property
    def key(self) -> str:
        return self.name.lower()


def sensor_catalog(columns: list[str], full_match: bool = True) -> list[Sensor]:
    """Parse the sensor columns of a schema, in column order."""
    pattern = SENSOR_FULL_PATTERN if full_match else SENSOR_PATTERN
    out = []
    for pos, name in enumerate(columns, start=1):
        m = pattern.match(name)
        if m:
            out.append(Sensor(name, pos, int(m.group(1)), int(m.group(2)), int(m.group(3))))
    return out


def sensor_columns(df: DataFrame) -> list[str]:
    """Names of the sensor columns of ``df``, in column order."""
    return [s.name for s in sensor_catalog(df.columns)]


def missing(c: Column | str, floating: bool = True) -> Column:
    """True when a cell is missing: NULL, or NaN in a floating column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def finite_or_null(c: Column | str) -> Column:
    """Keep finite values; NULL, NaN and both infinities become NULL.

    Spark orders NaN above +inf, so one range test excludes all three.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c > F.lit(float("-inf"))) & (c < F.lit(float("inf"))), c)


def sentinel_fill(c: Column | str, value: float) -> Column:
    """Replace NULL, NaN and infinities with ``value``."""
    return F.coalesce(finite_or_null(c), F.lit(float(value)))
