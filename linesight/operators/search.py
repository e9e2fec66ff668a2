"""Many boosted-tree fits on one capped sample, as one Spark job.

A settings search fits dozens of models on the same few rows.  Fitted one by one, each
level of each tree would be a Spark job of its own, so scheduling takes far longer than the
work.  Here every fit is one task: it receives the sample with each value cut to a byte and
grows its trees by gradient histograms.  The sample's size must be capped, as each task holds it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.functions.columns import chunked_aggregate, q
from linesight.schema import ID_COL, LABEL_COL

BINS = 32
SHRINK = 1.0
CELLS_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class Fit:
    """One model: its settings, and the fold whose rows are scored but not learned from."""

    depth: int
    rate: float
    min_child: float
    fold: int


def binned(rows: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``bins``: for every feature the place of its value among ``BINS`` quantiles, one byte each."""
    shares = ", ".join(str(k / BINS) for k in range(1, BINS))
    found = chunked_aggregate(rows, features, lambda c: {"limits": f"percentile_approx({q(c)}, array({shares}), 1000)"})
    limits = {r["column"]: np.unique(r["limits"] or []) for r in found.collect()}
    ordered = [limits[c] for c in features]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(ordered))
            bins = np.empty(values.shape, np.uint8)
            for j, at in enumerate(ordered):
                bins[:, j] = np.searchsorted(at, values[:, j])
            packed = pa.array([row.tobytes() for row in bins], pa.binary())
            yield pa.record_batch([*batch.columns[:-1], packed], [*batch.schema.names[:-1], "bins"])

    wide = rows.select(*keys, F.array(*[F.col(q(c)).cast("double") for c in features]).alias("x"))
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return wide.mapInArrow(cut, f"{schema}, bins binary")


class Cells:
    """Sums over the rows that share a feature's bin, read from the cells outside each feature's commonest bin.

    Most cells of a sparse table lie in that bin (the one of missing values), and its sums are what the
    other bins leave of the whole node's.
    """

    def __init__(self, bins: np.ndarray):
        self.features = bins.shape[1]
        self.usual = np.array([np.bincount(column, minlength=BINS).argmax() for column in bins.T], int)
        self.at_once = max(1, CELLS_AT_ONCE // max(1, self.features))
        lengths, codes = [np.zeros(1, int)], [np.empty(0, np.int32)]
        for first in range(0, len(bins), self.at_once):
            part = bins[first : first + self.at_once]
            row, feature = np.nonzero(part != self.usual)
            lengths.append(np.bincount(row, minlength=len(part)))
            codes.append((feature * BINS + part[row, feature]).astype(np.int32))
        self.codes, self.starts = np.concatenate(codes), np.concatenate(lengths).cumsum()

    def sums(self, rows: np.ndarray, node: np.ndarray, nodes: int, values: Sequence[np.ndarray]) -> np.ndarray:
        """The sum of each of ``values`` over ``rows`` by node, feature and bin; ``node`` is the node of each row."""
        size = self.features * BINS
        found = np.zeros((len(values), nodes * size))
        for first in range(0, len(rows), self.at_once):
            some = rows[first : first + self.at_once]
            lengths = self.starts[some + 1] - self.starts[some]
            place = np.arange(lengths.sum()) + np.repeat(self.starts[some] - lengths.cumsum() + lengths, lengths)
            cell = self.codes[place] + np.repeat(node[first : first + self.at_once] * size, lengths)
            for total, value in zip(found, values):
                total += np.bincount(cell, np.repeat(value[some], lengths), nodes * size)
        found = found.reshape(len(values), nodes, self.features, BINS)
        whole = np.array([np.bincount(node, value[rows], nodes) for value in values])
        found[:, :, np.arange(self.features), self.usual] = whole[:, :, None] - found.sum(axis=3)
        return found


def best_splits(sums: np.ndarray, min_child: float) -> tuple[np.ndarray, np.ndarray]:
    """The feature and bin with the best gain for each node; bin ``BINS`` (no row above it) where nothing gains."""
    left, weight = sums.cumsum(axis=3)
    all_slope, all_weight = left[:, :, -1:], weight[:, :, -1:]
    gain = left**2 / (weight + SHRINK) + (all_slope - left) ** 2 / (all_weight - weight + SHRINK)
    gain -= all_slope**2 / (all_weight + SHRINK)
    least = min_child * (1 - 1e-9)
    gain[(weight < least) | (all_weight - weight < least)] = 0
    # Equal splits may differ in their last digits; without those the first one wins.
    gain = gain.astype(np.float32).reshape(len(gain), -1)
    top = gain.argmax(axis=1)
    gains = gain[np.arange(len(gain)), top] > 1e-9
    return np.where(gains, top // BINS, 0), np.where(gains, top % BINS, BINS)


def boosted_margins(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, fit: Fit, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """The log-odds of every row after each of ``sizes`` trees with logistic loss; rows of weight 0 are only scored."""
    margin, known = np.zeros(len(label)), weight > 0
    cells, everyone = Cells(bins[known]), np.arange(np.count_nonzero(known))
    for tree in range(1, max(sizes) + 1):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = (weight * (chance - label))[known], (weight * chance * (1 - chance))[known]
        node, live = np.zeros(len(label), int), np.zeros(1, int)
        sums = cells.sums(everyone, node[known], 1, (slope, curve))
        for level in range(1, fit.depth + 1):
            feature, cut = np.zeros(1 << level, int), np.full(1 << level, BINS)
            feature[live], cut[live] = best_splits(sums, fit.min_child)
            node = 2 * node + (bins[np.arange(len(node)), feature[node]] > cut[node])
            divided = cut[live] < BINS
            if level == fit.depth or not divided.any():
                break
            # Only the smaller half of each divided node is summed; the other half is the rest.
            low = 2 * live[divided]
            rows_in = np.bincount(node[known], minlength=2 << level)
            small = low + (rows_in[low + 1] < rows_in[low])
            place = np.full(2 << level, -1)
            place[small] = np.arange(len(small))
            place = place[node[known]]
            rows = np.flatnonzero(place >= 0)
            part = cells.sums(rows, place[rows], len(small), (slope, curve))
            live, sums = np.concatenate([small, small ^ 1]), np.concatenate([part, sums[:, divided] - part], axis=1)
        total, size = (np.bincount(node[known], v, node.max() + 1) for v in (slope, curve))
        margin = margin - fit.rate * (total / (size + SHRINK))[node]
        if tree in sizes:
            yield margin


def fold_scores(rows: DataFrame, fits: Sequence[Fit], sizes: Sequence[int]) -> DataFrame:
    """``depth, rate, min_child, fold, trees, id, response, score`` of each fit's held-out rows.

    ``rows`` has id, response, fold and bins.  Defective rows weigh as much as the good ones
    of the same fit.  Each of the ``fits`` is one task, and its rows are sorted by id, so
    results do not depend on the cluster.
    """
    columns = ["depth", "rate", "min_child", "fold", "trees", ID_COL, LABEL_COL, "score"]

    def scored(number: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, fit = pa.Table.from_batches(parts), fits[number]
        ids, label, fold = (table.column(c).to_numpy() for c in (ID_COL, LABEL_COL, "fold"))
        bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(len(ids), -1)
        held = fold == fit.fold
        defective = int(label[~held].sum())
        raised = (np.count_nonzero(~held) - defective) / defective if defective else 1.0
        weight = np.where(held, 0.0, np.where(label == 1, raised, 1.0))
        for trees, margin in zip(sorted(sizes), boosted_margins(bins, label, weight, fit, sizes)):
            same = [pa.array([v] * int(held.sum())) for v in (*astuple(fit), trees)]
            score = 1 / (1 + np.exp(-margin[held]))
            yield pa.record_batch([*same, pa.array(ids[held]), pa.array(label[held]), pa.array(score)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, []
        for batch in batches:
            numbers = batch.column("fit").to_numpy()
            for value in np.unique(numbers):
                if parts and value != number:
                    yield from scored(number, parts)
                    parts = []
                number = int(value)
                parts.append(batch.filter(pa.array(numbers == value)))
        if parts:
            yield from scored(number, parts)

    spread = rows.select(F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))).alias("fit"), ID_COL, LABEL_COL, "fold", "bins")
    spread = spread.repartitionById(len(fits), F.col("fit")).sortWithinPartitions("fit", ID_COL)
    kinds = f"depth long, rate double, min_child double, fold long, trees long, {ID_COL} long, {LABEL_COL} int, score double"
    return spread.mapInArrow(run, kinds)
