import datetime as dt

from quayside.__main__ import main, parse_value


def test_values_are_parsed():
    assert parse_value("2015-10-01") == dt.date(2015, 10, 1)
    assert parse_value("2015-03") == (2015, 3)
    assert parse_value("5") == 5
    assert parse_value("x") == "x"


def test_job_writes_its_result(spark, sf0001, scratch):
    out = f"{scratch}/card"
    assert main(["worker_scorecard", sf0001, "--arg", "month=4", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_lists_of_values():
    assert parse_value("24,28") == [24, 28]
    assert parse_value("24,") == [24]
