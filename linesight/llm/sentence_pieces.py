"""Encode text to the ids of a SentencePiece vocabulary, and back.

Text is cut into words that no piece can cross.  The pieces found in a word form a
lattice of edges, and a path through it is chosen by merging: the best-scored edge over
two neighbouring pieces replaces them until none is left.  New words of equal length are
solved together, by array operations.  The vocabulary is looked up in
every task (it has a fixed size), and each distinct word is solved once per task, so
documents never move.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linesight.llm.text import small_batches
from linesight.sources.tables import read_table

SPACE = "▁"
#: Leading spaces with letters, one digit, or other characters; used if no piece crosses such words.
FINE_WORDS = re.compile(rf"{SPACE}*(?:[^\W\d_²]+|\d|(?:[^\w{SPACE}]|[_²])+)|{SPACE}+")
WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Texts are split into words together until they hold this many characters.
BLOCK_LENGTH = 2_000_000
#: Solved words are kept until they hold this many characters together.
KNOWN_LENGTH = 2_000_000
#: Words up to this length are merged together, longer ones each by a heap.
SHORT_WORD = 40
NO_EDGE = np.inf


class Vocabulary:
    """Pieces with their ids and scores; characters without a piece are spelled in bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b"" if model.is_control(i) else self.pieces[i].encode() for i in every]
        for byte, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([byte])
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.costs = {self.pieces[i]: -model.get_score(i) for i in plain}
        # A symbol is a piece's id or, for a character without a piece, its code above all ids.
        self.symbols = np.arange(sys.maxunicode + 1) + len(every)
        for piece in filter(lambda p: len(p) == 1, self.ids):
            self.symbols[ord(piece)] = self.ids[piece]
        symbol = lambda part: self.symbols[ord(part)] if len(part) == 1 else self.ids.get(part, -1)
        edges = [
            (symbol(p[:k]) << 32 | symbol(p[k:]), self.costs[p], self.ids[p])
            for p in self.ids for k in range(1, len(p)) if symbol(p[:k]) >= 0 and symbol(p[k:]) >= 0
        ]
        pairs, costs, joined = map(np.array, zip(*sorted(edges), (np.iinfo(np.int64).max, NO_EDGE, -1)))
        self.pairs, self.pair_costs, self.joined = pairs, costs, joined
        fine = all(FINE_WORDS.fullmatch(p) for p in self.ids)
        self.words = FINE_WORDS if fine else WORDS
        self.known: dict[str, list[int]] = {}
        self.known_length = 0

    def learn(self, words: Iterable[str]) -> None:
        """Find and keep the best path of each word; of equally scored edges the leftmost goes first."""
        for length, group in groupby(sorted(words, key=len), len):
            if length > SHORT_WORD:
                self.known.update((word, self.merged(word)) for word in group)
            else:
                self.merge_together(list(group), length)

    def edge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and piece of the edge over each pair of neighbouring symbols."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_costs[at], NO_EDGE), self.joined[at]

    def merge_together(self, words: list[str], length: int) -> None:
        """Merge words of one length in step: each step takes one symbol from every word still open."""
        row = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(-1, length)
        cost, which = self.edge(row[:, :-1], row[:, 1:])[0], np.arange(len(words))
        while True:
            n, width = row.shape
            every = np.arange(n)
            k = cost.argmin(1) if width > 1 else np.zeros(n, int)
            going = cost[every, k] < NO_EDGE if width > 1 else np.zeros(n, bool)
            for i, symbols in zip(which[~going].tolist(), row[~going].tolist()):
                self.known[words[i]] = self.spelled_out(symbols)
            row, cost, which, k = row[going], cost[going], which[going], k[going]
            if not len(which):
                break
            every = every[: len(which)]
            row[every, k] = self.edge(row[every, k], row[every, k + 1])[1]
            row = row[np.arange(width) != k[:, None] + 1].reshape(len(which), width - 1)
            cost = cost[np.arange(width - 1) != k[:, None]].reshape(len(which), width - 2)
            for at in (k - 1, k):
                there = (at >= 0) & (at < width - 2)
                here, at = every[there], at[there]
                cost[here, at] = self.edge(row[here, at], row[here, at + 1])[0]

    def spelled_out(self, symbols: list[int]) -> list[int]:
        """Piece ids, with characters that have no piece as bytes."""
        n = len(self.pieces)
        if max(symbols) < n:
            return symbols
        return [i for s in symbols for i in ([s] if s < n else [self.byte_ids[b] for b in chr(s - n).encode()])]

    def merged(self, word: str) -> list[int]:
        """The same merges for one word, in a time that grows little faster than its length."""
        end, before, waiting = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1)), []

        def offer(left: int, right: int) -> None:
            cost = self.costs.get(word[left : end[right]])
            if cost is not None:
                heappush(waiting, (cost, left, right, end[right]))

        for k in range(len(word) - 1):
            offer(k, k + 1)
        while waiting:
            _, left, right, stop = heappop(waiting)
            if end[left] != right or end[right] != stop:
                continue  # one of the two has been merged since
            end[left], end[right] = stop, 0
            if stop < len(word):
                before[stop] = left
                offer(left, stop)
            if before[left] >= 0:
                offer(before[left], left)
        symbols, at = [], 0
        while at < len(word):
            piece = word[at : end[at]]
            symbols.append(self.ids[piece] if len(piece) > 1 else int(self.symbols[ord(piece)]))
            at = end[at]
        return self.spelled_out(symbols)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The piece ids of each text."""
        block, length = [], 0
        for text in texts:
            block.append(self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            length += len(text)
            if length > BLOCK_LENGTH:
                yield from self.looked_up(block)
                block, length = [], 0
        yield from self.looked_up(block)

    def looked_up(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        new = set().union(*texts).difference(self.known)
        self.learn(new)
        self.known_length += sum(map(len, new))
        for words in texts:
            yield np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32)
        if self.known_length > KNOWN_LENGTH:
            self.known, self.known_length = {}, 0

    def decode(self, ids: list[int]) -> str:
        """Control pieces are silent, and the space before the first word goes."""
        out = b"".join(map(self.spelled.__getitem__, ids))
        return out.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """One vocabulary per file and Python worker."""
    return Vocabulary(path)


def encode(text: Column, model: str) -> Column:
    """``piece_ids`` of each text, and whether decoding them gave the text back; null and empty texts have none."""

    @F.pandas_udf("piece_ids array<int>, restored boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = load(model)
        for texts in batches:
            ids, restored = [], []
            texts = texts.fillna("")
            for text, found in zip(texts, vocabulary.encode(texts)):
                ids.append(found)
                restored.append(vocabulary.decode(found.tolist()) == text)
            yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "restored": restored})

    return encoded(text)


def decode(ids: Column, model: str) -> Column:
    """The text of each list of piece ids; null lists give an empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = load(model)
        for lists in batches:
            yield pd.Series([vocabulary.decode([] if i is None else i.tolist()) for i in lists], dtype=object)

    return decoded(ids)


def model_file(folder: str | None = None) -> str:
    """The 32k piece model in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restores its text."""
    small_batches(spark)
    found = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), model_file()).alias("encoded"))
    return found.select("doc_id", "encoded.piece_ids", F.size("encoded.piece_ids").alias("n_pieces"), "encoded.restored")
