"""Quality rules: simple text counts, and perplexity limits from a character model per language.

Spark turns the different words of each language into character n-grams and sums those
into one modified Kneser-Ney model per language.  Each word is scored by the language it
fits best among those that know all its n-grams, so a text in two languages is no odder
than its parts.  A document's perplexity is its average over all its words.
Each language's documents set its upper and lower limit, so text that is too odd or too
monotonous for its language goes.

Tasks look n-grams up in sorted hash arrays.  Those hold the most frequent ones, if all are
more than a machine should hold; Spark then joins the words that need others.  Results do
not depend on which were which.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm.kneser_ney import hashes, probabilities, windows
from linesight.llm.text import light_batches, word_blocks
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

LONGEST_GRAM = 4
HELD_GRAMS = 4_000_000
HELD_WORDS = 100_000
SCORED_AT_ONCE = 20_000
GRAM = [f"c{k}" for k in range(LONGEST_GRAM)]
REPEATED_WINDOW = 5
BELOW = 2.0
ABOVE = 2.0
LEAST_SPREAD = 0.05
SHORT_TEXT = 200
NO_LANGUAGE = ""
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
OTHER_WORDS = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice, the first occurrence included."""
    seen = list(zip(*(words[k:] for k in range(REPEATED_WINDOW))))
    if len(set(seen)) == len(seen):
        return 0
    counts, covered, end = Counter(seen), 0, 0
    for start, window in enumerate(seen):
        if counts[window] > 1:
            covered += start + REPEATED_WINDOW - max(start, end)
            end = start + REPEATED_WINDOW
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[bytes] = set()
    repeated = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return repeated


def measure(text: str) -> tuple[list[bytes], list[int]]:
    """The words of a text and its ``MEASURES``."""
    data = text.encode()
    words = data.split()
    return words, [
        len(words),
        len(text) - sum(data.count(space) for space in b"\x20\x09\x0a\x0b\x0c\x0d"),
        sum(data.count(symbol) for symbol in b"#*$%&|<>"),
        repeated_lines(data),
        repeated_words(words),
    ]


def different_words(docs: DataFrame) -> DataFrame:
    """``lang, word``: the different words of all of ``docs (lang, text)``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, set[bytes]] = defaultdict(set)

        def released() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary())], ["lang", "word"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for block in word_blocks(text.as_py()):
                    held[lang].update(block)
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from released()
        yield from released()

    return docs.select("lang", F.col("text").cast("binary")).mapInArrow(found, "lang string, word binary").distinct()


def count_grams(words: DataFrame) -> DataFrame:
    """``lang, c0, c1, ..., n``: the character n-grams of all words, one code point a column.

    Each different word counts once, so neither copies nor frequent words shape the model.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                grams, _ = windows([w.decode() for w in rows["word"]], LONGEST_GRAM)
                out = pd.DataFrame(grams.astype(np.int64), columns=GRAM)
                yield out.groupby(GRAM, as_index=False).size().rename(columns={"size": "n"}).assign(lang=lang)

    found = words.mapInPandas(counted, f"lang string, {', '.join(f'{c} long' for c in GRAM)}, n long")
    return found.groupBy("lang", *GRAM).agg(F.sum("n").alias("n"))


def frequent_from(table: DataFrame, most: int) -> int:
    """The smallest power of two (or 0) so that at most ``most`` rows have that ``n`` or more."""
    sizes = table.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    held = 0
    for row in sorted(sizes, reverse=True):
        held += row["count"]
        if held > most:
            return 1 << row.bits
    return 0


def hash_arrays(rated: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes and log probabilities of the n-grams of each language in turn; tasks hash and pack them."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                values = rows["log_p"].to_numpy(np.float32)
                yield pd.DataFrame({"lang": [lang], "keys": [hashes(rows[GRAM].to_numpy()).tobytes()], "log_p": [values.tobytes()]})

    parts = defaultdict(list)
    for row in rated.select("lang", *GRAM, "log_p").mapInPandas(packed, "lang string, keys binary, log_p binary").collect():
        parts[row.lang].append((np.frombuffer(row["keys"], np.uint64), np.frombuffer(row.log_p, np.float32)))
    arrays = []
    for lang in sorted(parts):
        keys, values = map(np.concatenate, zip(*parts.pop(lang)))
        order = np.argsort(keys)
        arrays.append((keys[order], values[order]))
    return arrays


class WordScores(dict):
    """Log probabilities of words; NaN if some language may know n-grams that the arrays leave out."""

    def __init__(self, arrays: list[tuple[np.ndarray, np.ndarray]], complete: bool):
        self.arrays, self.complete = arrays, complete

    def learn(self, words: set[bytes]) -> None:
        """Score ``words``; a bounded number of others is remembered."""
        if len(self) > HELD_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        if not new:
            return
        grams, owner = windows([w.decode() for w in new], LONGEST_GRAM)
        wanted, place = np.unique(hashes(grams), return_inverse=True)
        best, known_to_all = np.full(len(new), -np.inf), np.full(len(new), bool(self.arrays))
        for keys, values in self.arrays:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            sums = np.bincount(owner, np.where(keys[at] == wanted, values[at], -np.inf)[place], len(new))
            best, known_to_all = np.maximum(best, sums), known_to_all & (sums > -np.inf)
        self.update(zip(new, np.where(known_to_all | self.complete, best, np.nan).tolist()))


def joined_scores(words: DataFrame, rated: DataFrame) -> DataFrame:
    """``word, log_p`` as ``WordScores`` has them, for any number of n-grams."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams, owner = windows([w.decode() for w in batch["word"]], LONGEST_GRAM)
            out = pd.DataFrame(grams.astype(np.int64), columns=GRAM)
            yield out.assign(word=batch["word"].to_numpy()[owner], grams=np.bincount(owner)[owner])

    every = words.mapInPandas(spread, f"{', '.join(f'{c} long' for c in GRAM)}, word binary, grams long")
    found = every.join(rated.drop("n"), GRAM).groupBy("word", "lang")
    found = found.agg(F.sum("log_p").alias("log_p"), F.count("*").alias("known"), F.first("grams").alias("grams"))
    return found.where("known = grams").groupBy("word").agg(F.max("log_p").alias("log_p"))


def character_model(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The stored ``lang, c0, c1, ..., n, log_p`` of every n-gram in ``docs (lang, text)``."""
    grams = cut_lineage(spark, count_grams(different_words(docs)), "grams")
    rated = probabilities(spark, grams).join(grams, ["lang", *GRAM])
    return cut_lineage(spark, rated.select("lang", *GRAM, "n", F.log("p").cast("float").alias("log_p")), "grams")


def language_of(lang: str) -> Column:
    """The language column, with one name for all documents that have none."""
    return F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE))


def text_key(text: str) -> Column:
    """A digest that equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")))


def base_failed(rated: str) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return F.expr(f"{rated}.n_words < 10 OR 100 * {rated}.n_repeat_words > 20 * {rated}.n_words")


def limits(rated: DataFrame) -> DataFrame:
    """``lang, low, high, spread``: the quartiles of each language's surprise, and the distance between them.

    They are taken over the different texts that pass the base rules, so copies count
    once (their sums may differ in the last digit).  ``LEAST_SPREAD`` keeps near copies from closing the band.
    """
    texts = rated.where(~base_failed("rated")).groupBy("lang", "text_key").agg(F.min("rated.surprise").alias("surprise"))
    found = texts.groupBy("lang").agg(F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias("q"))
    return found.selectExpr("lang", "q[0] AS low", "q[1] AS high", f"greatest(q[1] - q[0], {LEAST_SPREAD}D) AS spread")


def within_limits() -> Column:
    """Whether a rated document lies at most ``BELOW`` or ``ABOVE`` spreads outside its language's quartiles.

    A mean over few words varies more, so the band widens for texts that are not much
    longer than ``SHORT_TEXT`` words.
    """
    reach = f"spread * sqrt(1 + {SHORT_TEXT} / greatest(rated.n_words, 1))"
    return F.expr(f"coalesce(rated.surprise BETWEEN low - {BELOW} * {reach} AND high + {ABOVE} * {reach}, true)")


def rate_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The stored ``doc_id, lang, text_key, rated, kept`` of ``docs (doc_id, text, lang)``.

    ``rated`` holds the ``MEASURES`` and ``surprise``, the mean negative log probability a character.
    """
    light_batches(spark)
    slim = docs.select("doc_id", language_of("lang").alias("lang"), F.col("text").cast("string").alias("text"))
    model = character_model(spark, slim)
    least = frequent_from(model, HELD_GRAMS)
    known = model.where(F.col("n") >= least) if least else model
    # A language with no n-gram in memory would go unnoticed, so then Spark joins every word.
    arrays = hash_arrays(known)
    if least and len(arrays) < model.select("lang").distinct().count():
        arrays = []
    held = spark.sparkContext.broadcast(arrays)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(held.value, complete=not least)
        for batch in batches:
            rows, sums, others, waiting, size = [], [], [], [], 0

            def settle() -> None:
                scores.learn(set().union(*waiting))
                for words in waiting:
                    other = Counter(w for w in words if math.isnan(scores[w])) if least else {}
                    sums.append(sum(scores[w] for w in words if w not in other) if other else sum(map(scores.__getitem__, words)))
                    others.append(list(other.items()))
                waiting.clear()

            for text in batch.column("text"):
                words, counts = measure(text.as_py() or "")
                rows.append(counts)
                waiting.append(words)
                size += len(words)
                if size > SCORED_AT_ONCE:
                    settle()
                    size = 0
            settle()
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(MEASURES))]
            other = pa.array([[{"word": w, "times": n} for w, n in o] for o in others], OTHER_WORDS)
            kept = batch.drop_columns(["text"])
            yield pa.record_batch(
                [*kept.columns, *columns, pa.array(sums, pa.float64()), other],
                [*kept.schema.names, *MEASURES, "log_p", "others"],
            )

    keyed = slim.withColumn("text_key", text_key("text")).withColumn("id", F.monotonically_increasing_id())
    kind = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, text_key binary, id long, {', '.join(f'{m} long' for m in MEASURES)}"
    keyed = keyed.select("doc_id", "lang", "text_key", "id", "text")
    rated = keyed.mapInArrow(measured, f"{schema}, log_p double, others array<struct<word: binary, times: long>>")
    rated = cut_lineage(spark, rated, "rated")
    held.destroy()
    if least:
        other = rated.select("id", F.inline("others"))
        other = other.join(joined_scores(other.select("word").distinct(), model), "word")
        rest = other.groupBy("id").agg(F.sum(F.col("times") * F.col("log_p")).alias("rest"))
        rated = rated.join(rest, "id", "left").withColumn("log_p", F.col("log_p") + F.coalesce("rest", F.lit(0.0)))
    surprise = F.expr("CASE WHEN n_words > 0 THEN -log_p / (word_chars + n_words) ELSE 0D END").alias("surprise")
    rated = cut_lineage(spark, rated.select("doc_id", "lang", "text_key", F.struct(*MEASURES, surprise).alias("rated")), "rated")
    return rated.join(F.broadcast(limits(rated)), "lang", "left").select(
        "doc_id", "lang", "text_key", "rated", (~base_failed("rated") & within_limits()).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    rated = rate_documents(spark, read_table(spark, folder, "documents"))
    return rated.select(
        "doc_id",
        *[f"rated.{name}" for name in MEASURES],
        base_failed("rated").alias("base_failed"),
        "kept",
        "rated.surprise",
    )


def good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    A verdict depends on text and language only, so rows are matched by those.
    """
    bad = rate_documents(spark, docs).where("NOT kept").select(F.col("lang").alias("_lang"), F.col("text_key").alias("_key"))
    bad = cut_lineage(spark, bad.distinct(), "rejected")
    return docs.join(bad, (language_of("lang") == bad["_lang"]) & (text_key("text") == bad["_key"]), "left_anti")
