from quayside.llm.quality import document_statistics, fit_quality


def test_held_out_accuracy_and_missing_labels(spark, make_text, odd_docs):
    good = [(k, make_text(k, 80)) for k in range(200)]
    bad = [(k, make_text(k, 80).upper().replace(" ", "!! ")) for k in range(200, 400)]
    statistics = document_statistics(spark.createDataFrame(good + bad, "doc_id long, text string"))
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(400) if k % 4] + [(1, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in fit_quality(statistics, labels).score(statistics).collect()}
    assert sum((scores[k] >= 0.7) == (k < 200) for k in range(0, 400, 4)) >= 95
    odd = document_statistics(odd_docs)
    assert {r.score for r in fit_quality(odd, labels.limit(0)).score(odd).collect()} == {0.5}


def test_few_labels_tell_documents_apart(spark, make_text):
    texts = [(k, make_text(k, 80) if k % 6 else make_text(k, 80).upper().replace(" ", "!! ")) for k in range(300)]
    statistics = document_statistics(spark.createDataFrame(texts, "doc_id long, text string"))
    for first in range(0, 240, 48):
        labels = spark.createDataFrame([(k, int(k % 6 > 0)) for k in range(first, first + 48)], "doc_id long, label int")
        scores = {r.doc_id: r.score for r in fit_quality(statistics, labels).score(statistics).collect()}
        assert sum((scores[k] >= 0.7) == (k % 6 > 0) for k in scores) >= 285
