import os

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in texts], DOCUMENTS)


def test_repeated_rows_are_packed_once(spark, sf0001, scratch, make_text):
    # The texts and the password are made up for this test.
    more = _documents(spark, [(10**6, make_text(5, 300) + " password = hunter22")] * 4)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs.union(docs.limit(50)).union(more).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.read.parquet(os.path.join(sf0001, "labels.parquet")).write.parquet(os.path.join(scratch, "labels.parquet"))
    packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    found = {r.doc_id: (r.n, r.all) for r in packed.collect()}
    assert 10**6 in found
    assert {doc: n for doc, n in found.items() if n[0] != n[1]} == {}


def test_one_row_of_each_text_is_kept(spark, scratch):
    texts = [(1, "a b"), (1, "a b"), (1, "a  b"), (1, "c"), (2, "c"), (2, "d"), (3, "d"), (4, "e"), (5, "e")]
    kept = corpus_pipeline.distinct_documents(spark, _documents(spark, texts), scratch)
    assert kept.columns == [field.split()[0] for field in DOCUMENTS.split(", ")]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a  b"), (1, "c"), (2, "d"), (4, "e")]


def test_documents_stay_without_labels_to_learn_from(spark, scratch, make_text):
    docs = _documents(spark, [(k, make_text(k, 50)) for k in range(20)])
    for labels in ([], [(3, 1, 0)]):
        folder = os.path.join(scratch, str(len(labels)))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
        assert corpus_pipeline.good_documents(spark, docs, folder).count() == 20
