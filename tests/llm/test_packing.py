import os
import random

import pytest
from tokenizers import Tokenizer

from linesight.llm import bpe, packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Made-up texts with unusual spacing, quotes and markers.
ODD = ["", " ", "a", " a", "a ", "a  b", "it's 'sure' they'll", "x\n\ny z", "tab\t end.\nNext line", " nbsp x　y",
       "a<|endoftext|>b", "é 日本 語\U0001f600 ok", "a\x1cb \x1c c", "1234 56,78 -- --", "word " * 400, "x" * 3000, "\x85 a b"]


def test_encoding_matches_tokenizer(tokenizer, sentences):
    encoding = bpe.load(bpe.rank_file())
    for text in ODD + [sentences(300, s) for s in range(5)]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.packed_ids(encoding, text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def check(rows, tokens, width):
    """Every id in one piece, sequences gapless and not over ``width``; returns the padding."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length * 4 == len(r.ids) > 0 and r.doc_tokens * 4 == len(tokens[r.doc_id])
    for doc_id, parts in pieces.items():
        assert b"".join(ids for _, ids in sorted(parts)) == tokens[doc_id]
        assert all(a + len(i) // 4 == b for (a, i), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
    assert pieces.keys() == tokens.keys()
    fills = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= width
        fills.append(end)
    return sum(width - f for f in fills)


def test_pieces_restore_documents(spark, tokenizer, sentences):
    texts = ODD + [None] + [sentences(n * 9, n) for n in range(60)]
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").coalesce(2)
    tokens = {
        i: b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
        for i, t, *_ in rows
    }
    got = packing.pack(docs, bpe.rank_file()).collect()
    assert check(got, tokens, 1024) < 2 * 1024
    assert packing.pack(docs.limit(0), bpe.rank_file()).count() == 0


def test_repeated_rows_are_each_packed(spark):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (8, "one two")], "doc_id long, text string").coalesce(1)
    got = packing.pack(docs, bpe.rank_file()).collect()
    assert sorted(r.doc_id for r in got) == [7, 7, 8]
    assert len({(r.sequence_id, r.offset) for r in got}) == 3 and len({bytes(r.ids) for r in got}) == 1


def test_level_choice_is_the_least_sum_of_squares(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_SEQUENCES", 30)
    rng, packer, width = random.Random(1), packing.Packer(16), 16
    for _ in range(500):
        size = rng.randrange(1, width)
        choices = {}
        for level in range(width - size + 1):
            if level == 0 or packer.count[level]:
                after = packer.count.copy()
                after[level] -= level > 0
                after[level + size] += 1
                choices[level] = int((after[1:width] ** 2).sum())
        assert choices[packer._best_level(size)] == min(choices.values())
        full = list(packer.add(packing.Piece(0, 0, size, bytes(4 * size))))
        assert all(sum(len(p.ids) for p in s) == 4 * width for s in full) and packer.count.sum() <= 30
    assert len(list(packer.rest())) >= 1
