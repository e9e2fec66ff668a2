"""Shared text rules: ASCII lower case, words, and sorted-run grouping of Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session send at most ``rows`` rows to Python at once: texts can be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def light_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let the session send about ``size`` of rows to Python at once: long texts travel in tens, words in thousands."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def lower_ascii(column: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.  Null counts as empty.

    ``translate`` walks every character, so text that is pure ASCII takes the faster ``lower``.
    """
    text = F.coalesce(column, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a UTF-8 text, in lists of about a megabyte each.

    ``bytes.split`` splits at exactly these six ASCII characters.
    """
    text = text or b""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        cut = SPACE.search(text, start + BLOCK_BYTES)
        if cut is None:
            break
        yield text[start : cut.start()].split()
        start = cut.end()
    yield text[start:].split()


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Runs of two or more rows that are equal in the first ``keys`` columns.

    The batches must be sorted by those columns.  A run may span batches; each is
    returned as one array per column.  Single rows are skipped without a Python loop.
    """
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if not len(columns[0]):
            continue
        new = np.zeros(len(columns[0]), bool)
        new[0] = True
        for c in columns[:keys]:
            new[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(new)
        for k in np.flatnonzero(np.diff(starts) > 1):
            yield [c[starts[k] : starts[k + 1]] for c in columns]
        held = [c[starts[-1] :] for c in columns]
    if held is not None and len(held[0]) > 1:
        yield held
