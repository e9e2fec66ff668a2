import os

import corpus_pipeline
from linesight.sources.tables import read_table


def test_stages_handle_odd_rows(spark, sentences):
    texts = [sentences(60, k) for k in range(30)] + [sentences(60, 3).replace("the", "THE", 1), None, "", "...", "tiny"]
    texts += [sentences(400, 99), sentences(400, 99) + " more"]
    rows = [(k if k != 7 else None, t, "en", None, 5, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")
    for table, left in ((docs, set(range(30)) - {3, 7} | {None, 30, 35}), (docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "unused")
            if name != "packing":
                assert table.columns == docs.columns
        assert {r.doc_id for r in table.collect()} == left


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the cat and the dog", None), (2, "...", None), (3, None, None), (4, "der Hund und die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identified_language(spark, docs, "unused").collect()
    assert {(r.doc_id, r.lang) for r in got} == {(1, None), (4, None)}
    labelled = spark.createDataFrame([(5, "the dog and the cat", "en"), (6, "die Katze und der Hund", "de")], docs.schema)
    got = corpus_pipeline.identified_language(spark, docs.union(labelled), "unused").collect()
    assert {(r.doc_id, r.lang) for r in got} == {(1, "en"), (4, "de"), (5, "en"), (6, "de")}


def test_whole_run_keeps_one_of_each_group(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    texts = [r.text.lower() for r in read_table(spark, folder, "documents").collect() if r.doc_id in kept]
    assert len(set(texts)) == len(texts) > 500


def test_repeated_rows_leave_one(spark, sentences):
    rows = [(k % 20, sentences(60, k % 20)) for k in range(60)] + [(None, sentences(60, 50))] * 3 + [(None, sentences(60, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        got = stage(spark, docs, "unused").collect()
        assert sorted(r.text for r in got) == sorted({t for _, t in rows})
        assert {r.doc_id for r in got} == {*range(20), None}


def test_few_dropped_documents_leave_texts_in_place(spark, sentences):
    # made-up texts, of which one comes twice: its number is sent to the texts, so that no join shuffles them
    docs = spark.createDataFrame([(k, sentences(12, max(k, 1))) for k in range(3000)], "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16k")
    try:
        for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
            got = stage(spark, docs, "unused")
            assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
