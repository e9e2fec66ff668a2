import math
import os
import re
from collections import Counter, defaultdict

import pytest

from linesight.llm import quality
from linesight.llm.kneser_ney import END, START, probabilities, windows


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    five = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(five) if five.count(w) > 1 for k in range(5)}
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)]


def test_measures_match_plain_definition(sentences):
    for text in ["", " \n\n ", "a\nb\na\n\n\n \na", "é#*|<é>\x1c x\x0by", "a a a a a a a a", sentences(60, 1) + "\n" + sentences(30, 1)]:
        assert quality.measure(text)[1] == plain_measures(text)


def discounts(counts):
    n1, n2, n3, n4 = (max(1, sum(c == k for c in counts)) for k in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    taken = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return [0, *(min(max(d, 0.1), 0.9 * k) for k, d in enumerate(taken, 1))]


def plain_model(counts, order):
    """Modified Kneser-Ney by its textbook recursion."""
    tables = {order: counts}
    for k in range(order - 1, 0, -1):
        before = defaultdict(set)
        for gram in tables[k + 1]:
            before[gram[1:]].add(gram[0])
        tables[k] = {g: len(s) for g, s in before.items()}
    taken = {k: discounts(t.values()) for k, t in tables.items()}

    def p(gram):
        k = len(gram)
        if not k:
            return 1 / (len(tables[1]) + 1)
        same = [n for g, n in tables[k].items() if g[:-1] == gram[:-1]]
        if not same:
            return p(gram[1:])
        n = tables[k].get(gram, 0)
        left = sum(taken[k][min(c, 3)] for c in same)
        return (n - taken[k][min(n, 3)]) / sum(same) + left / sum(same) * p(gram[1:])

    return p


def counted_grams(words, order):
    padded = [START * (order - 1) + w + END for w in words]
    return Counter(w[i : i + order] for w in padded for i in range(len(w) - order + 1))


def test_model_matches_plain_recursion(spark, sentences):
    counts = {lang: counted_grams(sentences(80, seed).split(), 3) for lang, seed in (("en", 4), ("de", 5))}
    rows = [(lang, *map(ord, g), n) for lang, grams in counts.items() for g, n in grams.items()]
    got = probabilities(spark, spark.createDataFrame(rows, "lang string, c0 long, c1 long, c2 long, n long")).collect()
    plain = {lang: plain_model(grams, 3) for lang, grams in counts.items()}
    assert len(got) == len(rows)
    following = Counter()
    for r in got:
        assert r.p == pytest.approx(plain[r.lang](chr(r.c0) + chr(r.c1) + chr(r.c2)), rel=1e-9)
        following[r.lang, r.c0, r.c1] += r.p
    assert max(following.values()) < 1


@pytest.mark.parametrize("held", [0, 40, 300, 10_000])
def test_scores_do_not_depend_on_what_fits_in_memory(spark, sentences, monkeypatch, held):
    monkeypatch.setattr(quality, "HELD_GRAMS", held)
    monkeypatch.setattr(quality, "HELD_WORDS", held)
    texts = [(k, sentences(60, k) + " same same", "en" if k % 3 else "de") for k in range(12)]
    used = {lang: set(w for _, t, x in texts if x == lang for w in t.split()) for lang in ("en", "de")}
    counted = {lang: counted_grams(words, 4) for lang, words in used.items()}
    plain = {lang: plain_model(grams, 4) for lang, grams in counted.items()}

    def log_p(word):
        grams = list(counted_grams([word], 4).elements())
        return max(sum(math.log(plain[x](g)) for g in grams) for x in used if all(g in counted[x] for g in grams))

    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = {r.doc_id: r.rated.surprise for r in quality.rate_documents(spark, docs).collect()}
    assert got == {k: pytest.approx(-sum(map(log_p, t.split())) / (len(t) + 1), rel=1e-6) for k, t, _ in texts}


def test_windows_leave_out_neighbouring_words():
    grams, owner = windows(["ab", "c"], 3)
    texts = ["".join(map(chr, g)) for g in grams]
    assert texts == [START * 2 + "a", START + "ab", "ab" + END, START * 2 + "c", START + "c" + END]
    assert owner.tolist() == [0, 0, 0, 1, 1]


def test_limits_take_texts_without_words(spark):
    rows = spark.createDataFrame([((0, 1.2), 1.0, 2.0, 0.1), ((100, 1.5), 1.0, 2.0, 0.1)], "rated struct<n_words: long, surprise: double>, low double, high double, spread double")
    assert [r.kept for r in rows.select(quality.within_limits().alias("kept")).collect()] == [True, True]


def test_long_texts_reach_python_few_at_once(spark, sentences):
    text = sentences(200, 1)
    docs = spark.createDataFrame([(k, text * 300, "en") for k in range(60)], "doc_id long, text string, lang string").coalesce(1)
    quality.rate_documents(spark, docs)
    batches = docs.mapInArrow(lambda found: (b.select(["doc_id"]).slice(0, 1) for b in found), "doc_id long")
    assert batches.count() > 2


def test_verdicts_on_odd_rows(spark, sentences):
    good = [(i, sentences(60, i), "en", 1) for i in range(40)]
    # Made-up bad texts: too short, repeated, and letters unlike the rest.
    bad = [(50, "too short", "en", 1), (51, "over and over again now " * 20, "en", 1), (52, None, None, 1), (53, "", "en", 1),
           (54, " ".join(chr(0x4E00 + 37 * i) + chr(0x5E00 + 91 * i) for i in range(60)), "en", 1)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, reach int")
    assert {r.doc_id for r in quality.good_documents(spark, docs).collect()} == set(range(40))
    assert quality.good_documents(spark, docs).columns == docs.columns
    assert quality.good_documents(spark, docs.limit(0)).count() == 0


def test_labelled_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = [r for r in got.collect() if not r.base_failed]
    good = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    assert sum(good) > 0.99 * len(good)


def test_many_copies_leave_other_documents_in(spark, sentences):
    rows = [(k, sentences(60, k), "en") for k in range(40)] + [(k, sentences(60, 3), "en") for k in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality.good_documents(spark, docs).count() == len(rows)
    rows = rows[:40] + [(k, sentences(60, 3) + f" stone{k % 50}", "en") for k in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality.good_documents(spark, docs).count() == len(rows)


def test_labelled_bad_documents_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    bad = [r.kept for r in got.collect() if not r.base_failed and r.quality == 0]
    assert sum(bad) < 0.2 * len(bad)
