"""Token counts that survive edits.

A text is cut into runs of pre-tokens, and a segment tree over the runs sums their
characters and tokens.  An edit re-encodes only the runs it touches, with one character
of context either side, and updates the sums above them.  Cutting at a single space
between visible characters is safe: no pre-token reaches across it from the left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm import bpe
from linesight.llm.text import small_batches
from linesight.sources.tables import read_table

RUN_CHARACTERS = 256
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
EDITS = "array<struct<start: int, length: int, text: string>>"
#: What is masked: e-mail addresses, and numbers of nine or more digits such as telephone or card numbers.
PERSONAL = re.compile(r"(?P<email>[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})|(?P<number>\+?\d(?:[ -]?\d){8,18})")


class TokenTree:
    """Characters and tokens of each run, summed pairwise up to the root at position 1."""

    def __init__(self, nodes: np.ndarray, encoding):
        self.nodes, self.encoding, self.leaves = nodes, encoding, len(nodes) // 2
        self.encoded = 0  # characters encoded by edits

    @classmethod
    def build(cls, text: str, encoding) -> TokenTree:
        runs, start = [], 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + RUN_CHARACTERS)
            end = cut.start() if cut else len(text)
            runs.append((end - start, len(bpe.token_ids(encoding, text[start:end]))))
            start = end
        leaves = 1 << max(0, len(runs) - 1).bit_length()
        nodes = np.zeros((2 * leaves, 2), np.int32)
        nodes[leaves : leaves + len(runs)] = np.array(runs, np.int32).reshape(-1, 2)
        while leaves > 1:
            nodes[leaves // 2 : leaves] = nodes[leaves : 2 * leaves].reshape(-1, 2, 2).sum(axis=1)
            leaves //= 2
        return cls(nodes, encoding)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def _run_at(self, position: int) -> tuple[int, int]:
        """The run that holds a character, and where that run starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.nodes[node, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node, start

    def edit(self, text: str, start: int, length: int, new: str) -> str:
        """Replace ``length`` characters of ``text``, the text this tree counts; returns the new text."""
        last = max(0, len(text) - 1)
        first_run, left = self._run_at(min(last, max(0, start - 2)))
        last_run, at = self._run_at(min(last, start + length))
        right = at + int(self.nodes[last_run, 0])
        region = text[left:start] + new + text[start + length : right]
        self.encoded += len(region)
        self.nodes[first_run : last_run + 1] = 0
        self.nodes[first_run] = len(region), len(bpe.token_ids(self.encoding, region))
        low, high = first_run // 2, last_run // 2
        while low:
            for node in range(low, high + 1):
                self.nodes[node] = self.nodes[2 * node] + self.nodes[2 * node + 1]
            low, high = low // 2, high // 2
        return text[:start] + new + text[start + length :]


def count_tokens(text: Column, ranks: str) -> Column:
    """The token tree of each text as packed integers; null counts as empty."""

    @F.pandas_udf("binary")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = bpe.load(ranks)
        for texts in batches:
            yield pd.Series([TokenTree.build(t or "", encoding).nodes.tobytes() for t in texts], dtype=object)

    return counted(text)


def recount(text: Column, tree: Column, edits: Column, ranks: str) -> Column:
    """Apply ``edits`` to texts whose trees are known: the new text, tree and counts.

    Edits are (start, length, text) in characters of the old text and must not overlap.
    A null list means no edit.
    """

    @F.pandas_udf("text string, tree binary, n_before long, n_after long, n_edits long, n_encoded long")
    def recounted(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = bpe.load(ranks)
        for batch in batches:
            rows = []
            for value, nodes, changes in zip(*batch):
                value, changes = value or "", [] if changes is None else list(changes)
                known = TokenTree(np.frombuffer(nodes, np.int32).reshape(-1, 2).copy(), encoding)
                before = known.tokens
                for change in sorted(changes, key=lambda c: -c["start"]):
                    value = known.edit(value, change["start"], change["length"], change["text"] or "")
                rows.append((value, known.nodes.tobytes(), before, known.tokens, len(changes), known.encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "n_before", "n_after", "n_edits", "n_encoded"])

    return recounted(text, tree, edits)


def masks(text: Column) -> Column:
    """Edits that replace personal data by its kind."""

    @F.pandas_udf(EDITS)
    def found(texts: pd.Series) -> pd.Series:
        matches = (PERSONAL.finditer(t or "") for t in texts)
        edits = [[{"start": m.start(), "length": len(m[0]), "text": f"<{m.lastgroup}>"} for m in each] for each in matches]
        return pd.Series(edits, dtype=object)

    return found(text)


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after masking e-mail addresses and long numbers.

    Documents are encoded once; masking re-encodes only the surroundings of each change.
    """
    small_batches(spark)
    docs, ranks = read_table(spark, folder, "documents"), bpe.rank_file()
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", recount(text, count_tokens(text, ranks), masks(text), ranks).alias("counts"))
    return found.select("doc_id", "counts.n_before", "counts.n_after", "counts.n_edits", "counts.n_encoded")
