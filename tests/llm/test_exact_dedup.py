import hashlib
import re

from quayside.llm.exact_dedup import DigestIndex


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_texts_keep_the_smallest_id(spark, odd_docs):
    rows = [r for r in odd_docs.collect() if r.doc_id is not None]
    groups = {}
    for r in rows:
        groups.setdefault(_normal(r.text), []).append(r.doc_id)
    expected = sorted(
        (r.doc_id, min(g := groups[_normal(r.text)]), len(g), r.doc_id == min(g), hashlib.sha256(_normal(r.text).encode()).hexdigest())
        for r in rows
    )
    assert sorted(map(tuple, DigestIndex(spark, "digests_once").add(odd_docs).collect())) == expected


def test_index_remembers_earlier_loads(spark):
    old = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    new = spark.createDataFrame([(1, "a  b"), (2, "d"), (3, "d")], "doc_id long, text string")
    DigestIndex(spark, "digests_twice").add(old)
    found = {r.doc_id: (r.keep_id, r.kept) for r in DigestIndex(spark, "digests_twice").add(new).collect()}
    assert found == {1: (5, False), 2: (2, True), 3: (2, False)}
    again = {r.doc_id: r.kept for r in DigestIndex(spark, "digests_twice").add(new).collect()}
    assert again == {1: False, 2: True, 3: False}
    assert spark.table("digests_twice").count() == 3


def test_anti_join_does_not_move_the_index(spark):
    index = DigestIndex(spark, "digests_plan")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    index.add(docs)
    new = spark.createDataFrame([("x",)], "text_sha256 string").groupBy("text_sha256").count()
    plan = new.join(spark.table("digests_plan").hint("merge"), "text_sha256", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning") == 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert DigestIndex(spark, "digests_none").add(none).count() == 0
