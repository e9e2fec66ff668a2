"""Language identification with a blended-spectrum string kernel.

Two texts are alike by the share of character 1- to 3-grams present in both.  A bounded
sample of labelled texts trains one ridge regression per language in the space spanned by
a few landmark texts (Nystroem approximation).  The kernel is a plain product of presence
vectors, so the landmarks and their coefficients fold into one weight per n-gram and
language, and scoring a batch is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.llm.text import light_batches
from linesight.sources.tables import read_table

LONGEST_GRAM = 3
HASH_BITS = 14
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-4
BLOCK_CHARACTERS = 1 << 20
SCORED_AT_ONCE = 128
UNKNOWN = "und"
SPACE = 32

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((c if chr(c).isalpha() else SPACE for c in range(0x110000)), np.uint32, 0x110000)
    return _letters


def presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams the whole lower-cased text holds; None if it has no letter."""
    found, letters, text = np.zeros(1 << HASH_BITS, bool), False, text or ""
    for start in range(0, len(text), BLOCK_CHARACTERS):
        part = text[max(0, start - LONGEST_GRAM + 1) : start + BLOCK_CHARACTERS].lower()
        codes = _letter_table()[np.frombuffer(part.encode("utf-32-le"), np.uint32)]
        letters |= bool((codes != SPACE).any())
        grams = np.zeros(len(codes), np.uint32)
        for length in range(1, min(LONGEST_GRAM, len(codes)) + 1):
            grams = grams[: len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1 :] + np.uint32(length)
            found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)] = True
    return found if letters else None


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    """One weight per n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """``lang``, ``score`` (0 to 1) and ``letters`` (whether there is any) of a text column.

        Without a letter or a learned language they are ``und`` and 0.
        """

        @F.pandas_udf("lang string, score double, letters boolean")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                parts = [self._score(texts.iloc[i : i + SCORED_AT_ONCE]) for i in range(0, len(texts), SCORED_AT_ONCE)]
                yield pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "letters": []})

        return predicted(text)

    def _score(self, texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "letters": False}, index=range(len(texts)))
        found = [(i, p) for i, t in enumerate(texts) if (p := presence(t)) is not None]
        rows = [i for i, _ in found]
        out.loc[rows, "letters"] = True
        if found and self.languages:
            scores = _normalised(np.array([p for _, p in found], np.float32)) @ self.weights
            best = scores.argmax(axis=1)
            out.loc[rows, "lang"] = [self.languages[b] for b in best]
            out.loc[rows, "score"] = np.clip(scores.max(axis=1), 0, 1).astype(float)
        return out


def fit(packed: list[bytes], labels: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression from presence vectors, eight n-grams a byte."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32))

    def rows(chosen) -> np.ndarray:
        bits = np.frombuffer(b"".join(packed[i] for i in chosen), np.uint8).reshape(len(chosen), -1)
        return _normalised(np.unpackbits(bits, axis=1).astype(np.float32))

    known = np.array([languages.index(x) for x in labels])
    turn = pd.Series(known).groupby(known).cumcount()  # landmarks take turns among languages
    landmarks = rows(np.lexsort((known, turn))[: max(LANDMARKS, len(languages))])
    among = (landmarks @ landmarks.T).astype(np.float64)
    gram, target = np.zeros_like(among), np.zeros((len(among), len(languages)))
    for start in range(0, len(packed), SCORED_AT_ONCE):
        chosen = range(start, min(start + SCORED_AT_ONCE, len(packed)))
        to_landmarks = (rows(chosen) @ landmarks.T).astype(np.float64)
        gram += to_landmarks.T @ to_landmarks
        target += to_landmarks.T @ np.eye(len(languages))[known[list(chosen)]]
    solved = np.linalg.lstsq(gram + RIDGE * len(packed) * among, target, rcond=None)[0]
    return LanguageModel(languages, (landmarks.T @ solved).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on at most ``SAMPLE_PER_LANGUAGE`` whole texts of each language, chosen by a hash of the text.

    Rows without a language or a letter are ignored.  Only packed presence vectors
    (two kilobytes each) reach the driver.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        found = map(presence, texts)
        return pd.Series([None if p is None else np.packbits(p).tobytes() for p in found], dtype=object)

    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    marked = known.withColumn("mark", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("mark")
    chosen = marked.select("lang", "mark").withColumn("rank", F.row_number().over(first))
    chosen = chosen.where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("lang", "mark").distinct()
    sample = marked.join(F.broadcast(chosen), ["lang", "mark"], "left_semi").dropDuplicates(["lang", "mark"])
    rows = sample.select("lang", packed("text").alias("grams")).where("grams IS NOT NULL").orderBy("lang", "grams").collect()
    return fit([bytes(r.grams) for r in rows], [r.lang for r in rows])


def held_out(doc_id: Column) -> Column:
    """The third of documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "predicted_language"
) -> DataFrame:
    """``docs`` with a struct column ``into`` of ``lang``, ``score`` and ``letters``; every other column is kept."""
    light_batches(docs.sparkSession)
    return docs.withColumn(into, model.predict(F.col(text).cast("string")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("predicted_language.lang").alias("lang_pred"),
        F.col("predicted_language.score").alias("score"),
    )
