"""Pack tokenised documents into fixed-length training sequences.

Each task packs its own documents online by the sum-of-squares rule: a document goes to
the fill level that leaves the smallest sum of squared counts of partly filled
sequences, which keeps all levels in stock so that later documents find a fitting gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm import bpe
from linesight.sources.tables import read_table

WIDTH = 1024
SEPARATOR = np.zeros(1, "<u4").tobytes()
OPEN_SEQUENCES = 4_096
ROWS_OUT = 2_000
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)
SPARK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A run of one document's tokens; ``ids`` has four bytes for each."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * tokens], self.ids[4 * tokens :]
        return self._replace(ids=head), self._replace(start=self.start + tokens, ids=tail)


class Packer:
    """Sequences in the making, by fill level."""

    def __init__(self, width: int = WIDTH):
        self.width = width
        self.count = np.zeros(width + 1, np.int64)  # partly filled sequences at each level
        self.open: list[list[list[Piece]]] = [[] for _ in range(width + 1)]

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that became full."""
        while len(piece.ids) >= 4 * self.width:
            head, piece = piece.cut(self.width)
            yield [head]
        if size := len(piece.ids) // 4:
            level = self._best_level(size)
            sequence = self._take(level) if level else []
            sequence.append(piece)
            if level + size == self.width:
                yield sequence
            else:
                self._put(level + size, sequence)
        if self.count.sum() > OPEN_SEQUENCES:
            yield from self.top_up()

    def _best_level(self, size: int) -> int:
        """The level, 0 for a new sequence, whose choice leaves the least sum of squares; of equals the fullest."""
        last = self.width - size
        now, after = self.count[: last + 1], self.count[size:]
        change = 2 * (after - now) + 2
        change[0] = 2 * after[0] + 1
        change[last] = 1 - 2 * now[last] if last else 0
        change[1:][now[1:] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def _take(self, level: int) -> list[Piece]:
        self.count[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, sequence: list[Piece]) -> None:
        self.count[level] += 1
        self.open[level].append(sequence)

    def top_up(self) -> Iterator[list[Piece]]:
        """Fill the fullest open sequences with cut pieces of the emptiest; at most one stays open."""
        waiting = [s for level in range(self.width, 0, -1) for s in self.open[level]]
        self.count[:] = 0
        self.open = [[] for _ in range(self.width + 1)]
        first, last = 0, len(waiting) - 1
        while first <= last:
            sequence = waiting[first]
            gap = self.width - sum(len(p.ids) // 4 for p in sequence)
            while gap and first < last:
                piece = waiting[last].pop()
                if len(piece.ids) > 4 * gap:
                    piece, rest = piece.cut(gap)
                    waiting[last].append(rest)
                sequence.append(piece)
                gap -= len(piece.ids) // 4
                if not waiting[last]:
                    last -= 1
            if gap:
                self._put(self.width - gap, sequence)
            else:
                yield sequence
            first += 1

    def rest(self) -> Iterator[list[Piece]]:
        yield from self.top_up()
        yield from (s for level in self.open for s in level)


def pack(
    docs: DataFrame, ranks: str, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    A document is its token ids and a closing 0; null text counts as empty, so every
    document has at least one token.  Documents may be cut, and each id lies in exactly
    one piece.  Only the last sequence of a task can be shorter than ``width``.  ``ids``
    holds little-endian unsigned 32-bit integers.  Sequence ids combine task and position,
    so a repeated task returns the same ones.
    """

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = bpe.load(ranks), Packer(width)
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def full() -> Iterator[list[Piece]]:
            for batch in batches:
                for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = bpe.packed_ids(encoding, value.as_py() or "") + SEPARATOR
                    yield from packer.add(Piece(key, 0, len(ids) // 4, ids))
            yield from packer.rest()

        for sequence in full():
            offset = 0
            for p in sequence:
                length = len(p.ids) // 4
                rows.append((p.doc_id, p.start, length, p.doc_tokens, sequence_id, offset, p.ids))
                offset += length
            sequence_id += 1
            if len(rows) >= ROWS_OUT:
                yield as_batch(rows)
                rows.clear()
        if rows:
            yield as_batch(rows)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(packed, SPARK_SCHEMA)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the token ids by the CRC-32 of their bytes."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the 1,024-token training sequences."""
    return with_checksum(pack(read_table(spark, folder, "documents"), bpe.rank_file()))
