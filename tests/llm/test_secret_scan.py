from hashlib import sha256

from pyspark.sql import functions as F

from quayside.llm.secret_scan import ScanLedger, find_secrets, redact

# All credentials below are made up for these tests.
KEY = "AKIA" + "Q" * 16


def test_rules():
    assert find_secrets('api_key: "abc123"') == [("assign", 0, 16)]
    assert find_secrets("PASSWORD=abc") == []
    assert find_secrets("ſecret=abcdefgh") == []  # a letter outside ASCII is no s
    assert find_secrets(f"é {KEY}") == [("access", 2, 22)]
    assert find_secrets("token=" + "a" * 24) == [("assign", 0, 30), ("hex", 6, 30)]
    assert find_secrets("a" * 23) == []
    assert find_secrets("secret=token=abcdef") == [("assign", 0, 19)]


def test_copies_are_scanned_once_and_reported_everywhere(spark, odd_docs, scratch):
    more = spark.createDataFrame([(200, f"x {KEY}"), (201, f"x {KEY}"), (202, "password = hunter22")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    ledger = ScanLedger(spark, scratch)
    found = sorted((r.doc_id, tuple(map(tuple, r.spans))) for r in ledger.scan(docs).collect())
    expected = sorted((r.doc_id, tuple(find_secrets(r.text or ""))) for r in docs.collect() if r.doc_id is not None)
    assert found == expected
    contents = spark.read.parquet(ledger.path)
    assert contents.count() == contents.select("content").distinct().count() == docs.where("doc_id IS NOT NULL").select(
        F.coalesce("text", F.lit(""))).distinct().count()
    ledger.scan(docs.union(spark.createDataFrame([(300, "new")], "doc_id long, text string"))).count()
    assert spark.read.parquet(ledger.path).count() == contents.count() + 1
    ledger.scan(more, rules="2").count()
    assert spark.read.parquet(ledger.path).where("rules = '2'").count() == 2


def test_versions_of_a_document_keep_their_own_secrets(spark, scratch):
    texts = [f"token {'x' * k} {KEY}" for k in range(10)] + ["the token is gone"]
    docs = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")
    ledger = ScanLedger(spark, scratch)
    expected = {sha256(text.encode()).hexdigest(): find_secrets(text) for text in texts}
    for _ in range(2):  # the second scan answers from the ledger
        found = ledger.scan(docs).collect()
        assert len(found) == len(texts)
        assert {r.content: list(map(tuple, r.spans)) for r in found} == expected


def test_redact(spark, scratch):
    rows = [(1, f"é {KEY} end"), (2, "clean"), (3, None), (4, "token=" + "a" * 24 + " x " + KEY)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = redact(docs, ScanLedger(spark, scratch).scan(docs))
    assert {r.doc_id: r.text for r in clean.collect()} == {
        1: "é [secret] end", 2: "clean", 3: None, 4: "[secret] x [secret]",
    }


def test_redact_repeated_rows_and_versions(spark, scratch):
    texts = [f"a {KEY}", f"a {KEY}", f"longer {KEY} end", "no token"]
    docs = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")
    clean = redact(docs, ScanLedger(spark, scratch).scan(docs))
    assert sorted(r.text for r in clean.collect()) == ["a [secret]", "a [secret]", "longer [secret] end", "no token"]


def test_a_second_run_on_a_folder_scans_only_new_texts(spark, scratch):
    from quayside.llm.jobs import secrets_found

    write = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").write.mode("append").parquet(f"{scratch}/in/documents.parquet")
    write([(1, f"x {KEY}"), (2, "clean")])
    first = secrets_found(spark, f"{scratch}/in", f"{scratch}/ledger").collect()
    ledger = ScanLedger(spark, f"{scratch}/ledger").path
    files = set(spark.read.parquet(ledger).where("content IS NOT NULL").inputFiles())
    write([(3, f"new {KEY}")])
    second = {r.doc_id: r for r in secrets_found(spark, f"{scratch}/in", f"{scratch}/ledger").collect()}
    assert [second[r.doc_id] for r in first] == first and second[3].n_access == 1
    added = spark.read.parquet(*(set(spark.read.parquet(ledger).inputFiles()) - files))
    assert added.count() == 1
