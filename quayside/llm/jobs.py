"""One job of ``(spark, folder of tables)`` for each training-data operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_dedup import DigestIndex
from quayside.llm.neighbours import nearest
from quayside.llm.packing import pack_documents
from quayside.llm.phrases import collocations
from quayside.llm.pieces import decode_documents, encode_documents
from quayside.llm.quality import document_statistics, fit_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.secret_scan import KINDS, ScanLedger
from quayside.llm.sharding import sharded
from quayside.llm.simhash import near_duplicates
from quayside.llm.storage import fresh_folder, written
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.warc import read_archives, write_archives

#: The least score of a document that counts as good.
GOOD = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a quarter of all, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, label``: the quality labels that are not held out."""
    return _table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    statistics = written(document_statistics(_table(spark, root, "documents")), "text-statistics")
    scored = fit_quality(statistics, training_labels(spark, root)).score(statistics)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes all pages to web archives and reads them back: length and digest of each payload."""
    files = write_archives(_table(spark, root, "pages"), fresh_folder(spark, "archives", folder))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    return nearest(_table(spark, root, "embeddings"), every=20, k=20)


def exact_duplicates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Which documents an index of text digests keeps: a new index, or the catalog table ``table``."""
    name = table or fresh_folder(spark, "digests").rpartition("/")[2].replace("-", "_")
    return DigestIndex(spark, name).add(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(_table(spark, root, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(_table(spark, root, "documents"), length=200)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def tokenized_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes all documents to token files and reads them back: place, length and checksum of each."""
    files = write_token_files(_table(spark, root, "documents"), fresh_folder(spark, "tokens", folder))
    return read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: 3-word shingles, at most 3 bits apart."""
    found = near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pieces_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checksummed, and a digest of the text decoded from them."""
    decoded = decode_documents(encode_documents(_table(spark, root, "documents")))
    return decoded.select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def secrets_found(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Secrets in every document, counted by kind, with their spans and a digest of these.

    ``folder`` keeps the ledger of what was scanned; with the same folder a later run scans only new texts.
    """
    ledger = ScanLedger(spark, folder or fresh_folder(spark, "secrets"))
    found = ledger.scan(_table(spark, root, "documents"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"),
    )


def shuffled_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document after a reproducible shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 firmest phrases of every language in the documents."""
    return collocations(_table(spark, root, "documents"), most=2000)
