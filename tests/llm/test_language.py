import os

from linesight.llm import language
from linesight.sources.tables import read_table


def test_presence_is_the_same_in_blocks(monkeypatch, sentences):
    text = sentences(200, 3)
    whole = language.presence(text)
    monkeypatch.setattr(language, "BLOCK_CHARACTERS", 50)
    assert (language.presence(text) == whole).all()
    assert all(language.presence(t) is None for t in [None, "", " 12 \n", "-- $"])


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = language.document_languages(spark, folder)
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "der Hund und die Katze", "de", 0), (3, None, "en", 0), (4, "123", None, 0),
            (5, "", "de", 0), (6, "the dog " * 50_000, None, 0), (7, "the cat and the dog", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.train(docs)
    got = {r.doc_id: r.predicted_language.lang for r in language.identify(docs, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", 7: "en"}
    nothing = language.train(docs.limit(0))
    assert {r.predicted_language.lang for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0
