import itertools
import random
import re

from xxhash import xxh64_intdigest

from linesight.llm import simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sorted(bits), 2):
            if (bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_a_mask_avoids_every_set_of_three_bits():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    assert all(any(not m & d for m in masks) for d in (sum(1 << b for b in c) for c in itertools.combinations(range(64), 3)))


def test_fingerprints_match_plain_definition(sentences, monkeypatch):
    monkeypatch.setattr("linesight.llm.text.BLOCK_BYTES", 100)
    for text in [None, "", " \n", "One", "two\x0bwords", "a b c\x1cd e", sentences(500, 1), "Ab cD " * 90]:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(5)
    bits = {}
    for family in range(6):
        value = rng.getrandbits(64)
        for _ in range(40):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 9])))
            bits[len(bits)] = value
    rows = [(i, simhash._signed(v)) for i, v in bits.items()]
    for limit in (4_000, 3):
        monkeypatch.setattr(simhash, "LARGE_BUCKET", limit)
        links = simhash.close_pairs(spark.createDataFrame(rows, "node long, bits long"), 3)
        found = {r.node: r.component for r in simhash.connected_components(spark, links).collect()}
        assert {i: found.get(i, i) for i in bits} == plain_components(bits)


def test_documents_match_brute_force(spark, sentences):
    texts = [sentences(80, k // 4).replace("river", f"river{k}", 1) for k in range(60)] + [None, "", "Hi there", "hi THERE"]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, node long")
    got = simhash.near_duplicates(spark, docs).collect()
    bits = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{b:016x}" for i, b in bits.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_components(bits)
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_repeated_rows_are_each_returned(spark):
    rows = [(7, "one two three four"), (7, "one two three four"), (3, "One two three FOUR")]
    got = simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (7, 3), (7, 3)]
