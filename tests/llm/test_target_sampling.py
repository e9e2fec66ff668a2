import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from linesight.llm import target_sampling


def plain_features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain_resample(docs, target, percent, longest, buckets):
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in plain_features(t, longest)[1])

    s, t = counts(text for _, text in docs), counts(target)
    source, wanted = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, text in docs:
        n_words, features = plain_features(text, longest)
        own = [crc32(f.encode()) % buckets for f in features]
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * source / ((s[b] + 1) * wanted))) for b in own)
        weight = gain // len(own) if own else 0
        uniform = (int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([i, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))])
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = Counter()
    for rank, row in enumerate(long[: percent * len(long) // 100]):
        ranks[tuple(row), rank + 1] += 1
    drawn = Counter(row for row, _ in ranks)
    rest = Counter(map(tuple, rows)) - drawn
    return sorted([(*row, rank) for row, rank in ranks] + [(*row, None) for row in rest.elements()], key=str)


def test_matches_plain_definition(spark, sentences, monkeypatch):
    monkeypatch.setattr("linesight.llm.text.BLOCK_BYTES", 60)
    monkeypatch.setattr(target_sampling, "HELD_FEATURES", 50)
    docs = [(i, sentences(15 + i % 40, i)) for i in range(300)]
    docs += [docs[40]] * 3 + [(None, docs[41][1]), (900, None), (901, ""), (902, "#!"), (903, "AÉ\x00b 7_x " * 30)]
    target = [sentences(30, 5), None, "North north"]
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, score int, row string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in [(1, 10), (3, 90), (1, 100)]:
        got = target_sampling.resample(spark, table, wanted, percent=percent, longest=longest, buckets=97)
        assert sorted(map(tuple, got.collect()), key=str) == plain_resample(docs, target, percent, longest, 97)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in target_sampling.resample(spark, table, table.limit(0), percent=100).collect()] == [1]
    assert target_sampling.resample(spark, table.limit(0), table).count() == 0


def test_every_kth_key_is_found(spark):
    rows = spark.range(1000).select(F.struct((F.col("id") * 7 % 1000).alias("place"), F.lit("x").alias("same")).alias("key"))
    assert [target_sampling.kth_key(rows, "key", k).place for k in (1, 2, 500, 1000)] == [0, 1, 499, 999]
    assert target_sampling.kth_key(rows, "key", 1001) is None
