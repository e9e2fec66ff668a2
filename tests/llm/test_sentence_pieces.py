import os
import random

from sentencepiece import SentencePieceProcessor

from linesight.llm import sentence_pieces as sp

ODD = ["", " ", "  a", "Hello  world\n\tfoo  ", "x" * 500, "a_b __init__ 3.14 1000", "日本語\U0001f600", "</s> <s> <0x41>", "été ﬁ ①", "\x00",
       "====== ---- ....", "don't (stop);\r\n\r\n}", "a b", "٣ 四 Ⅷ", "é"]


def test_encoding_matches_library(sentences):
    model, ours, rng = SentencePieceProcessor(model_file=sp.model_file()), sp.load(sp.model_file()), random.Random(3)
    texts = ODD + [sentences(200, s) for s in range(5)]
    texts += ["".join(rng.choice("ab ct.e(1_é\n=") for _ in range(60)) for _ in range(300)]
    texts += ["x" * 39 + "é" * n + " " + "\U0001f600" * 45 for n in range(4)]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == model.encode(text), text
        assert ours.decode(ids.tolist()) == text


def test_documents_are_restored(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    model = SentencePieceProcessor(model_file=sp.model_file())
    got = {r.doc_id: r for r in sp.document_pieces(spark, folder).collect()}
    assert len(got) == len({r.doc_id for r in docs}) and all(r.restored for r in got.values())
    assert all(got[r.doc_id].piece_ids == model.encode(r.text or "") for r in docs)


def test_decoding_columns(spark):
    model = sp.model_file()
    docs = spark.createDataFrame([(1, "été  ok"), (2, None), (3, "")], "doc_id long, text string")
    got = docs.select("doc_id", sp.decode(sp.encode(docs.text, model)["piece_ids"], model).alias("back")).collect()
    assert {r.doc_id: r.back for r in got} == {1: "été  ok", 2: "", 3: ""}
    assert docs.limit(0).select(sp.encode(docs.text, model).alias("ids")).collect() == []
