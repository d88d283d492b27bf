"""Secrets in texts, scanned once per distinct text and rule version.

Texts are addressed by their content.  A ledger in the shared folder records which contents were
scanned under which version of the rules, and what was found.  A scan reads only contents that the
ledger lacks, then joins findings back to every document that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import child, written

#: Change with any change to the rules below: contents are then scanned again.
RULES_VERSION = "1"

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LEAST = {"assign": 6, "access": 20, "hex": 24}

#: What a text must contain to be worth a scan, as a Java pattern.
_GATE = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}"

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_FOUND = f"content string, rules string, spans {_SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of secrets in one text, in code points, ordered by start and kind.

    Each rule matches left to right without overlaps; matches with too short a value are dropped.
    """
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST["assign"]]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= _LEAST["access"]]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= _LEAST["hex"]]
    return [(KINDS[k], start, end) for start, k, end in sorted(spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("content", pa.string()),
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
    ])
    for batch in batches:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t.as_py())] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["content"], pa.array(found, schema.field("spans").type)], schema=schema)


def _content():
    """The SHA-256 that addresses a text."""
    return F.sha2(F.col("text").cast("binary"), 256)


class ScanLedger:
    """Contents scanned so far, kept as Parquet in ``folder`` (shared storage)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, child(folder, "scanned")
        spark.createDataFrame([], _FOUND).write.mode("append").parquet(self.path)

    def scan(self, docs: DataFrame, rules: str = RULES_VERSION) -> DataFrame:
        """Secrets of every document: ``doc_id, content, spans``.

        ``content`` is the SHA-256 of the text, null counting as empty.  ``spans`` is an array of
        ``kind, start, end`` in text order, empty where nothing was found.  Rows without a
        ``doc_id`` are left out; a repeated row is returned as often as it occurs.
        """
        texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        versions = written(
            texts.select("doc_id", _content().alias("content"), F.col("text").rlike(_GATE).alias("worth")), "versions"
        )
        ledger = self.spark.read.schema(_FOUND).parquet(self.path).where(F.col("rules") == rules)
        unseen = written(
            versions.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("worth").alias("worth"))
            .join(ledger, "content", "left_anti"),
            "unseen",
        )
        # Only texts that some rule could match travel to be scanned; the others are on record as clean.
        # An id may come with several versions of its text, so each text is looked up by its content too.
        source = texts.where(F.col("text").rlike(_GATE)).withColumn("content", _content()).join(
            unseen.where("worth").select("doc_id", "content"), ["doc_id", "content"]
        )
        found = source.select("content", "text").mapInArrow(_scan, f"content string, spans {_SPANS}")
        clean = unseen.where("NOT worth").select("content", F.array().cast(_SPANS).alias("spans"))
        found.dropDuplicates(["content"]).union(clean).select("content", F.lit(rules).alias("rules"), "spans").write.mode(
            "append"
        ).parquet(self.path)
        hits = self.spark.read.schema(_FOUND).parquet(self.path).where((F.col("rules") == rules) & (F.size("spans") > 0))
        return (
            versions.join(hits.select("content", "spans"), "content", "left")
            .select("doc_id", "content", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
        )


def redact(docs: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; documents without findings are unchanged.

    ``findings`` is what ``ScanLedger.scan`` returns for ``docs``.  Each row is masked by the findings
    of its own text, and a repeated row is returned as often as it occurs.
    """
    hits = findings.where(F.size("spans") > 0).dropDuplicates(["doc_id", "content"]).select(
        F.col("doc_id").alias("_hit_id"), F.col("content").alias("_hit_content"), F.col("spans").alias("_hit_spans")
    )
    # Walks the spans in text order, keeping what lies between them; overlapping spans share one mask.
    pieces = F.aggregate(
        "_hit_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, span: F.struct(
            F.when(
                span["start"] >= done["at"],
                F.concat(
                    done["text"],
                    F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                    F.lit(mask),
                ),
            ).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        ),
        lambda done: F.concat(
            done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))
        ),
    )
    worth = F.coalesce(F.col("text").rlike(_GATE), F.lit(False))
    changed = (
        docs.where(worth).join(hits, (F.col("doc_id") == F.col("_hit_id")) & (_content() == F.col("_hit_content")), "left")
        .withColumn("text", F.when(F.col("_hit_spans").isNotNull(), pieces).otherwise(F.col("text")))
        .drop("_hit_id", "_hit_content", "_hit_spans")
    )
    return docs.where(~worth).union(changed)  # texts that no rule could match are not moved
