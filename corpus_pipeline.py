"""From raw documents to training sequences: filter, de-duplicate, redact and pack.

``run`` applies the ``STAGES`` in order to the ``documents`` table of a folder.  Each stage takes
``(spark, docs, folder)`` and returns a DataFrame, which is written to the shared work folder
before the next stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_dedup import DigestIndex, text_digest
from quayside.llm.jobs import GOOD, training_labels
from quayside.llm.packing import pack_documents
from quayside.llm.quality import document_statistics, fit_quality
from quayside.llm.secret_scan import ScanLedger, redact
from quayside.llm.simhash import near_duplicates
from quayside.llm.storage import fresh_folder, written


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score, learned from the folder's labels, is high enough.

    All documents are kept if there are no labels of both kinds to learn from.
    """
    statistics = written(document_statistics(docs), "text-statistics")
    model = fit_quality(statistics, training_labels(spark, folder))
    return docs.where(model.text_score(F.col("text")) >= GOOD) if model.discerning else docs


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each distinct text: one with the smallest id."""
    name = fresh_folder(spark, "digests").rpartition("/")[2].replace("-", "_")
    kept = written(DigestIndex(spark, name).add(docs).where("kept").select("doc_id", "text_sha256"), "kept-texts")
    # Rows that share an id may repeat a text or hold different ones, so they are told apart by text.
    several = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    one_each = (
        docs.join(several, "doc_id", "left_semi").withColumn("text_sha256", text_digest())
        .join(kept.join(several, "doc_id", "left_semi"), ["doc_id", "text_sha256"], "left_semi")
        .groupBy("text_sha256").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    )
    return _only(docs, kept.join(several, "doc_id", "left_anti")).union(one_each)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    return _only(docs, near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id = component_id"))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    clean = redact(docs, ScanLedger(spark, fresh_folder(spark, "secrets")).scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("secret scans", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)
