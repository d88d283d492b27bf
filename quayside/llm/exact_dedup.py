"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced to their digests,
checked against the index with a sort-merge anti-join that never moves the index, and the digests
not seen before are appended.  Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import fresh_folder, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text"):
    """SHA-256 of a text in UTF-8, runs of white space counting as one space and null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """An index of every distinct text added so far, with the document that represents it.

    ``table`` names the catalog table that holds it.  A new table gets ``buckets`` buckets, by
    default the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(table):
            empty = spark.createDataFrame([], "text_sha256 string, keep_id long")
            self._append(empty, path=fresh_folder(spark, "digest-index"))

    def _append(self, rows: DataFrame, **options) -> None:
        writer = rows.write.mode("append").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
        writer.options(**options).format("parquet").saveAsTable(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Adds documents and says which of them to keep.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row with a ``doc_id``.
        ``keep_id`` is the document that represents the text: the one already in the index, or
        else the smallest ``doc_id`` among the equal texts of this call.  ``group_size`` counts
        the rows of this call with that text.  Null texts count as empty; a repeated row gets the
        same answer as the first, and an empty table gives an empty result.  Adding the same
        documents again changes nothing, so an interrupted load can be rerun.
        """
        digests = written(
            docs.where("doc_id IS NOT NULL").select("doc_id", text_digest().alias("text_sha256")), "digests"
        )
        groups = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.table)
        unseen = groups.join(known.hint("merge"), "text_sha256", "left_anti")
        self._append(
            unseen.select("text_sha256", F.col("first_id").alias("keep_id")).repartition(self.buckets, "text_sha256")
        )
        self.spark.catalog.refreshTable(self.table)
        # Written, so that both sides of the last join are shuffled and Spark can split a hot digest.
        chosen = written(
            groups.join(self.spark.table(self.table).hint("merge"), "text_sha256").drop("first_id"), "chosen"
        )
        return digests.join(chosen, "text_sha256").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
        )
