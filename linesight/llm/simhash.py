"""Near duplicates by SimHash and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint; documents within a few differing bits are
linked.  Structured bit masks make the search exact: each bit is given a nonzero
vector of radius + 1 binary digits, and each of the 2^(radius+1) - 1 masks keeps the
bits whose vector has odd overlap with the mask's own.  Any ``radius`` differing bits
span too few dimensions to touch every mask, so at least one mask hides them all and
the pair meets in that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linesight.llm.components import connected_components
from linesight.llm.text import sorted_runs, word_blocks
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

BITS = 64
SEED = 42
LARGE_BUCKET = 4_000
COMPARED_AT_ONCE = 256
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text, lower-cased in A-Z: bit i is set if it is set in over half the shingle hashes.

    Shingles are ``shingle`` words joined by spaces, repeats included; a shorter text is one shingle and a
    text without words has fingerprint zero.
    """
    set_in, hashed, tail = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks((text or b"").lower()):
        words = tail + block
        grams = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)))))
        tail = words[max(0, len(words) - shingle + 1) :]
        hashes = np.fromiter((xxh64_intdigest(g, SEED) for g in grams), np.uint64, len(grams))
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            set_in[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ BYTE_BITS
        hashed += len(grams)
    if not hashed:
        return xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * set_in > hashed, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` of every document, the 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return slim.mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` or fewer of the 64 bits."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & mask).bit_count() % 2)
        for mask in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _parts(mask: int, radius: int) -> list[int]:
    """The bits outside ``mask`` dealt into radius + 1 parts; close pairs of one bucket agree in a whole part."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [sum(1 << bit for bit in free[part :: radius + 1]) for part in range(radius + 1)]


def local_groups(bits: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first position of its group, groups joined by links of at most ``radius`` bits.

    Each fingerprint is compared once with those not reached yet, a few hundred at a time,
    so memory stays linear.
    """
    group = np.arange(len(bits))
    left = np.arange(len(bits))
    while len(left):
        root, left = left[0], left[1:]
        edge = np.array([root])
        while len(edge) and len(left):
            now, edge = edge[:COMPARED_AT_ONCE], edge[COMPARED_AT_ONCE:]
            near = (np.bitwise_count(bits[left][:, None] ^ bits[now][None, :]) <= radius).any(axis=1)
            group[left[near]] = root
            edge, left = np.concatenate([edge, left[near]]), left[~near]
    return group


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    held_a, held_b = [], []
    for *_, bits, nodes in sorted_runs(batches, keys=4):
        first = local_groups(bits.view(np.uint64), radius)
        linked = first != np.arange(len(bits))
        held_a.append(nodes[linked])
        held_b.append(nodes[first[linked]])
        if len(held_a) >= 10_000:
            yield pa.record_batch([np.concatenate(held_a), np.concatenate(held_b)], ["a", "b"])
            held_a, held_b = [], []
    if held_a:
        yield pa.record_batch([np.concatenate(held_a), np.concatenate(held_b)], ["a", "b"])


def close_pairs(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all ``classes (node, bits)`` within ``radius`` bits of each other.

    Not every close pair is returned, but every one is connected by the links.  A bucket
    with over ``LARGE_BUCKET`` fingerprints is divided by further bits and shared out
    among tasks; no pair is lost by that.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in masks])
    keyed = classes.select("node", "bits", F.posexplode(tables).alias("mask", "bucket"))
    large = keyed.groupBy("mask", "bucket").count().where(F.col("count") > LARGE_BUCKET).drop("count")
    large = large.withColumn("large", F.lit(True))
    finer = F.element_at(
        F.array(*[F.array(*[F.lit(_signed(p)) for p in _parts(m, radius)]) for m in masks]), F.col("mask") + 1
    )
    parts = F.when(F.col("large"), finer).otherwise(F.array(F.lit(0).cast("long")))
    divided = keyed.join(large, ["mask", "bucket"], "left").select(
        "mask", "bucket", "bits", "node", F.posexplode(parts).alias("part", "kept")
    )
    divided = divided.select("mask", "bucket", "part", F.expr("bits & kept").alias("finer"), "bits", "node")
    key = ["mask", "bucket", "part", "finer"]
    return (
        divided.repartition(*key).sortWithinPartitions(*key).mapInArrow(partial(_links, radius=radius), "a long, b long")
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable.  Null and empty texts share
    fingerprint zero.  Documents of equal fingerprint are searched as one, and one without an
    identifier belongs to the others of its fingerprint.
    """
    marked = cut_lineage(spark, fingerprints(docs, doc_id, text, shingle), "simhash")
    classes = cut_lineage(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash_classes")
    joined = connected_components(spark, close_pairs(classes.where("node IS NOT NULL"), radius))
    placed = classes.join(joined, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(placed, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in at most three bits."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))
