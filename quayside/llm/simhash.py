"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of each other are found by meeting in the middle: every distinct
fingerprint emits all its variants within half that distance, the variants are shuffled, and
fingerprints that arrive at the same variant are compared.  An odd distance leaves one bit over.
Variants then leave out one block of bits, once for each block, so that some copy of a pair has
the spare bit in the block left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.storage import written

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half the hashes of the word shingles.

    A-Z count as a-z, words are separated by ASCII white space, and each shingle is hashed with
    XXH64 as often as it occurs.  A text with fewer words is one shingle; one without words gets 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = (
        map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row with a ``doc_id``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch["text"]), dtype=np.uint64, count=batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _variants(max_bits: int, blocks: int) -> list[tuple[int, int]]:
    """``(keep, flip)`` masks as signed longs: a variant of ``f`` is ``(f & keep) ^ flip``.

    The bits left out hold the number of their block, which keeps the keys of different blocks apart.
    """
    size = BITS // blocks
    left_out = [range(b * size, (b + 1) * size) for b in range(blocks)] if max_bits % 2 else [range(0)]
    masks = []
    for number, block in enumerate(left_out):
        keep = sum(1 << i for i in range(BITS) if i not in block)
        label = number << block.start if len(block) else 0
        rest = [i for i in range(BITS) if i not in block]
        for flips in range(max_bits // 2 + 1):
            masks += [(keep, label | sum(1 << i for i in some)) for some in combinations(rest, flips)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [(signed(keep), signed(flip)) for keep, flip in masks]


def _tree_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``max_bits``, one for each member at most instead of all pairs."""
    left = members
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count(left ^ front[0]) <= max_bits
            reached = left[near]
            yield reached, np.full(len(reached), front[0])
            front, left = np.concatenate([front[1:], reached]), left[~near]


def _meetings(max_bits: int):
    """Reads ``variant, fingerprint`` in order of variant and links fingerprints that meet."""

    def links(variant: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
        sizes = np.diff(np.r_[starts, len(variant)])
        pairs = starts[sizes == 2]
        a, b = found[pairs], found[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        ends = [(a[near], b[near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            ends += _tree_links(found[start : start + size], max_bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([e[k] for e in ends]).view(np.int64)) for k in (0, 1)], names=["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variant = found = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            new = [batch[k].to_numpy().view(np.uint64) for k in (0, 1)]
            variant, found = np.concatenate([variant, new[0]]), np.concatenate([found, new[1]])
            if not len(variant):
                continue
            last = np.searchsorted(variant.view(np.int64), variant.view(np.int64)[-1])  # may go on in the next batch
            if last:
                yield links(variant[:last], found[:last])
                variant, found = variant[last:], found[last:]
        if len(variant):
            yield links(variant, found)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all those within ``max_bits``.

    Every pair within ``max_bits`` ends up connected, directly or through links that are
    themselves within ``max_bits``.  More ``blocks`` make variants more selective and more numerous.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in _variants(max_bits, blocks)])
    variants = distinct.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint"
    )
    return (
        variants.repartition("variant").sortWithinPartitions("variant")
        .mapInArrow(_meetings(max_bits), "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    Null texts count as empty.  Texts without words share the fingerprint 0 and are linked like any
    others.  Rows without a ``doc_id`` are left out; repeated rows are returned as often as they occur.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = written(rooted.join(least, "root").select("fingerprint", "component_id"), "classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
