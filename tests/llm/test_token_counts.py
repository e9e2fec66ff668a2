import random

from pyspark.sql import functions as F

from linesight.llm import bpe, token_counts


def test_edits_count_like_a_whole_encoding(sentences):
    encoding, rng = bpe.load(bpe.rank_file()), random.Random(2)
    parts = ["", " ", "  ", "\n", "'s", "x", " word", "été ", "12 34", " long " * 90, "\t\t", "'"]
    for seed in range(12):
        text = sentences(rng.choice([0, 3, 400]), seed)
        tree = token_counts.TokenTree.build(text, encoding)
        for _ in range(40):
            start = rng.randrange(len(text) + 1)
            length = rng.randrange(min(len(text) - start, rng.choice([1, 5, 900])) + 1)
            text = tree.edit(text, start, length, rng.choice(parts))
            assert tree.tokens == len(encoding.encode_ordinary(text))
            assert tree.nodes[1, 0] == len(text)


def test_few_characters_are_encoded_again(sentences):
    encoding, text = bpe.load(bpe.rank_file()), sentences(20_000, 1)
    tree = token_counts.TokenTree.build(text, encoding)
    tree.edit(text, 60_000, 5, "other")
    assert tree.encoded < 4 * token_counts.RUN_CHARACTERS


def test_masking(spark):
    # Made-up personal data.
    texts = [None, "", "write to a.b@example.org or call +49 151 2345 6789.", "green lamp " * 900 + "x@y.example" + " stone" * 900, "12345"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tree string")
    ranks, text = bpe.rank_file(), F.coalesce("text", F.lit(""))
    counts = token_counts.recount(text, token_counts.count_tokens(text, ranks), token_counts.masks(text), ranks)
    got = {r.doc_id: r.c for r in docs.select("doc_id", counts.alias("c")).collect()}
    assert docs.limit(0).select(counts.alias("c")).collect() == []
    encoding = bpe.load(ranks)
    assert got[2].text == "write to <email> or call <number>." and got[2].n_edits == 2
    for i, t in enumerate(texts):
        assert got[i].n_before == len(encoding.encode_ordinary(t or ""))
        assert got[i].n_after == len(encoding.encode_ordinary(got[i].text))
    assert [got[i].n_edits for i in (0, 1, 3, 4)] == [0, 0, 1, 0]
