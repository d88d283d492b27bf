import pytest

from quayside.llm.storage import fresh_folder
from quayside.llm.warc import DamagedArchive, payload_digest, read_archives, write_archives


def test_round_trip_with_records_inside_pages(spark):
    # Made-up pages: some hold text that looks like an archive record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\nnothing\r\n\r\n"
    html = [None, "", "a", fake, fake * 50, "é" * 900, "a", fake, "WARC/1.1\r\n", "x" * 3000]
    rows = [(k, "http://a.b/ é\n" if k else None, h, 1) for k, h in enumerate(html)] + [(None, "u", "h", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int").coalesce(1)
    files = write_archives(pages, fresh_folder(spark, "archives"))
    for block in (700, 1 << 20):
        got = {r.page_id: (r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in read_archives(files, block).collect()}
        first, expected = {}, {}
        for k, h in enumerate(html):
            data = (h or "").encode()
            one = first.setdefault(data, k)
            expected[k] = ("response", None) if one == k else ("revisit", one)
            expected[k] += (payload_digest(data), len(data))
        assert got == expected
    with pytest.raises(DamagedArchive):
        read_archives(files.selectExpr("path", "bytes - 5 AS bytes"))
    assert read_archives(write_archives(pages.limit(0), fresh_folder(spark, "archives"))).count() == 0


def test_every_payload_of_a_repeated_id_is_archived(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other"), (3, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = read_archives(write_archives(pages, fresh_folder(spark, "archives"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in records) == [
        (1, 0, b"same"), (2, 0, b"other"), (2, 1, b""), (3, 2, b""),
    ]


def test_a_very_long_address_is_read_back(spark):
    long_url = "http://a.b/" + "é" * 70_000
    rows = [(1, "u", "one"), (2, long_url, "two\r\nWARC/1.1\r\n" * 9), (3, "u", "three")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    files = write_archives(pages, fresh_folder(spark, "archives"))
    for block in (5000, 1 << 20):
        records = sorted(read_archives(files, block).collect())
        assert [bytes(r.payload).decode() for r in records] == [r[2] for r in rows]
        assert len(records[1].target_uri) == len("http://a.b/") + 6 * 70_000


def test_many_blocks_are_read_by_many_tasks(spark):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(CAST(id AS STRING), 500) AS html")
    files = write_archives(pages, fresh_folder(spark, "archives"))
    read = read_archives(files, 4096)
    assert read.rdd.getNumPartitions() > 10 and read.count() == 300
