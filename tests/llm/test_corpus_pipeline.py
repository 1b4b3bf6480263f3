import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.9 * len(ids), name
        ids = left
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids


def test_near_copies_go_and_rows_without_id_stay(spark):
    text = "one text of more than five words"
    docs = spark.createDataFrame([(None, text), (3, text), (4, text)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {None, 3}
