"""Removal of passages that occur more than once in a corpus, byte for byte.

Every byte that belongs to a string of ``length`` bytes which also starts somewhere else is
removed.  Such strings are found by sorting suffixes, one bucket at a time:

1. Each string of ``length`` bytes is put in the bucket of one ``ANCHOR`` bytes long string in it,
   the one with the smallest hash.  Strings that start next to each other mostly share their
   anchor, so a bucket gets *segments*: runs of start positions around one anchor.
2. Segments alone in their bucket hold no repeats.  Segments with an exact copy are all repeats.
3. In the buckets left, suffixes are sorted.  Positions count from the anchor, where equal strings
   line up, so that every ``COVER``-th position covers all of them.  Suffixes at these positions
   are ranked first.  Any other suffix is compared by the rank at the next covered position and
   the few bytes around, never by all its bytes, which bounds memory to a block of segments.
4. A passage that very many texts quote gives a bucket with too many segments for one task.  Such
   a bucket is split: start positions are dealt to narrower runs, whose strings have a longer part
   in common than the anchor, and segments that differ there go to different buckets.  Steps 2 and
   3 then apply to the new buckets.  A run of one position has whole strings in common, so that
   nothing is left to split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import written

LENGTH, ANCHOR, COVER = 200, 64, 25
_BASE, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_POSITION = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 22
_BLOCK_ROWS = 16_384
#: Different segments of a bucket that one task sorts; larger buckets are split.
BUCKET_ROWS = 4096
#: Runs of start positions that a bucket is split into.
_RUNS = 6

SEGMENTS = "doc_id long, start long, anchor long, windows long, bucket long, content long"


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes, a power of two, from every position on."""
    with np.errstate(over="ignore"):
        hashes, covered, factor = data.astype(np.uint64) + np.uint64(1), 1, _BASE
        while covered < length:
            hashes = hashes[:-covered] * factor + hashes[covered:]
            covered, factor = covered * 2, factor * factor
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _STIR
    return hashes ^ (hashes >> np.uint64(29))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from every position on."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """``start, anchor, windows, bucket, content`` of a text's segments: runs of start positions, in order."""
    from xxhash import xxh3_64_intdigest

    for at in range(0, len(data) - length + 1, _CHUNK):
        part = data[at : at + _CHUNK + length - 1]
        hashes = _string_hashes(np.frombuffer(part, np.uint8), ANCHOR)
        marked = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_least_ahead(marked, length - ANCHOR + 1) & _POSITION).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        ends = np.append(starts[1:], len(anchors))
        own = anchors[starts]
        buckets = hashes[own].view(np.int64)
        for start, end, anchor, bucket in zip(starts.tolist(), ends.tolist(), own.tolist(), buckets.tolist()):
            content = xxh3_64_intdigest(part[start : end + length - 1])
            yield at + start, at + anchor, end - start, bucket, content - (content >> 63 << 64)


def _ids(rows: np.ndarray) -> np.ndarray:
    """Numbers from 0 on that order the rows of a byte matrix, equal rows alike."""
    whole = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1]))).ravel()
    return np.unique(whole, return_inverse=True)[1]


def repeated_starts(buckets: np.ndarray, around: np.ndarray, first: np.ndarray, last: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings occur in more than one segment of the same bucket.

    ``around`` has a row of bytes for each segment, with the anchor at column ``length - ANCHOR``.
    The segment's strings start at the columns ``first`` to ``last``.  The result has a row for
    each segment and a column for each start.
    """
    reach = length - ANCHOR + 1
    repeated = np.zeros((len(around), reach), dtype=bool)
    own = buckets.astype("<i8").view(np.uint8).reshape(-1, 8)
    known, ranks, shared = -1, None, None
    for start in range(reach):
        covered = -(-start // COVER) * COVER
        if covered != known:  # ranks of the suffixes at the next covered position, to the depth that all strings share
            known = covered
            ranks = _ids(np.column_stack([own, around[:, covered : covered + length - COVER]]))
            shared = np.bincount(ranks)[ranks] > 1
        rows = np.flatnonzero(shared & (first <= start) & (start <= last))
        if len(rows) > 1:
            rest = [around[rows, start:covered], around[rows, covered + length - COVER : start + length]]
            ids = _ids(np.column_stack([ranks[rows].astype("<i8").view(np.uint8).reshape(-1, 8), *rest]))
            repeated[rows, start] = np.bincount(ids)[ids] > 1
    return repeated


def _sort_buckets(length: int):
    """Reads segments in order of bucket and yields the byte ranges of their repeated strings."""
    reach = length - ANCHOR

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        column = {name: rows[name].to_numpy() for name in ("bucket", "doc_id", "start", "anchor", "windows")}
        first = reach - (column["anchor"] - column["start"])
        around = np.zeros((len(first), reach + length), dtype=np.uint8)
        for row, at, data in zip(around, first, rows["data"].to_pylist()):
            row[at : at + len(data)] = np.frombuffer(data, np.uint8)
        found = repeated_starts(column["bucket"], around, first, first + column["windows"] - 1, length)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        offset = column["start"][row] - first[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(column["doc_id"][row]), pa.array(offset + begin), pa.array(offset + end - 1 + length)], names=["doc_id", "begin", "end"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held is not None else new
            if held.num_rows < _BLOCK_ROWS:
                continue
            buckets = held["bucket"].to_numpy()
            done = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            if done:
                yield ranges(held.slice(0, done))
                held = held.slice(done)
        if held is not None and held.num_rows:
            yield ranges(held)

    return run


def _split(rows: DataFrame, width: int, length: int) -> DataFrame:
    """Deals segments to buckets of at most ``width`` start positions and all that their strings have in common."""
    first = F.lit(length - ANCHOR) - F.col("anchor") + F.col("start")  # columns as in ``repeated_starts``
    runs = rows.withColumn("first", first).withColumn("last", F.col("first") + F.col("windows") - 1).withColumn(
        "run", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor(F.col("last") / width)))
    )
    low, high = F.col("run") * width, F.col("run") * width + width - 1
    begin, end = F.greatest("first", low) - F.col("first"), F.least("last", high) - F.col("first")
    part = lambda at, size: F.substring("data", (at + 1).cast("int"), size.cast("int"))
    return runs.select(
        F.xxhash64("bucket", "run", part(high - F.col("first"), F.lit(length - width + 1))).alias("bucket"),
        "doc_id", (F.col("start") + begin).alias("start"), "anchor", (end - begin + 1).alias("windows"),
        part(begin, end - begin + length).alias("data"),
    ).withColumn("content", F.xxhash64("data"))


def _split_buckets(rows: DataFrame, length: int, bucket_rows: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Splits buckets until a task can sort each: ``doc_id, start, windows`` of copied segments, and segments to sort."""
    copied, unclear, width = [], [], length - ANCHOR + 1
    while width > 1 and not rows.isEmpty():
        width = -(-width // _RUNS)
        pieces = written(_split(rows, width, length), "split-segments")
        contents = written(
            pieces.groupBy("bucket", "content").agg(
                F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "anchor", "windows", "data")).alias("one")
            ),
            "split-contents",
        )
        repeated = contents.where("n > 1").select("bucket", "content")
        copied.append(pieces.join(repeated, ["bucket", "content"], "left_semi").select("doc_id", "start", "windows"))
        sizes = written(contents.groupBy("bucket").count().where("count > 1"), "split-sizes")
        fits = (F.col("count") <= bucket_rows) | F.lit(width == 1)
        several = contents.join(sizes, "bucket").select("bucket", "one.*", fits.alias("fits"))
        unclear.append(several.where("fits").drop("fits"))
        rows = several.where("NOT fits").drop("fits")
    return copied, unclear


def _by_document(contents: DataFrame) -> DataFrame:
    return contents.select("bucket", "one.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "start", "anchor", "windows")).alias("wanted")
    )


def repeated_ranges(texts: DataFrame, length: int = LENGTH, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, begin, end``: byte ranges that together hold all repeated strings of ``length`` bytes.

    ``texts`` has ``doc_id`` and ``text``, neither null.  Ranges may overlap.
    """
    names = [field.split()[0] for field in SEGMENTS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows += [(doc, *segment) for segment in segments(text.as_py().encode(), length)]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    found = written(texts.mapInArrow(cut, SEGMENTS), "segments")
    # Written, so that both sides of the next join are shuffled and Spark can split a bucket that holds many segments.
    several = written(
        found.groupBy("bucket").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
        .where("n > 1").select("bucket", (F.col("a") != F.col("b")).alias("mixed")),
        "shared-buckets",
    )
    shared = written(found.join(several, "bucket"), "shared-segments")
    contents = written(
        shared.where("mixed").groupBy("bucket", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "anchor", "windows")).alias("one")
        ),
        "contents",
    )
    copied = shared.where("NOT mixed").select("doc_id", "start", "windows").union(
        shared.where("mixed").join(contents.where("n > 1").select("bucket", "content"), ["bucket", "content"])
        .select("doc_id", "start", "windows")
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
                data = text.as_py().encode()
                for one in wanted.as_py():
                    start, windows = one["start"], one["windows"]
                    rows.append((one["bucket"], doc, start, one["anchor"], windows, data[start : start + windows - 1 + length]))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                names=["bucket", "doc_id", "start", "anchor", "windows", "data"],
            )

    large = written(contents.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket"), "large-buckets")

    def fetched(wanted: DataFrame) -> DataFrame:
        return texts.join(_by_document(wanted), "doc_id").mapInArrow(
            fetch, "bucket long, doc_id long, start long, anchor long, windows long, data binary"
        )

    unclear = fetched(contents.join(large, "bucket", "left_anti"))
    if not large.isEmpty():
        split = written(fetched(contents.join(large, "bucket", "left_semi")), "large-segments")
        more_copied, more_unclear = _split_buckets(split, length, bucket_rows)
        copied, unclear = reduce(DataFrame.union, more_copied, copied), reduce(DataFrame.union, more_unclear, unclear)
    sorted_ranges = unclear.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _sort_buckets(length), "doc_id long, begin long, end long"
    )
    copies = copied.select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") - 1 + length).alias("end"))
    return copies.union(sorted_ranges)


def _keyed(texts: DataFrame) -> DataFrame:
    """``doc_id, text, key``: the key is the ``doc_id``, or a hash of id and text if the id has different texts."""
    several = written(texts.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    hashed = texts.join(several, "doc_id", "left_semi").select("doc_id", F.xxhash64("text").alias("hash"))
    mixed = written(
        hashed.groupBy("doc_id").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b")
        .select("doc_id", F.lit(True).alias("mixed")),
        "mixed-ids",
    )
    key = F.when(F.col("mixed"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return texts.join(mixed, "doc_id", "left").select("doc_id", "text", key.alias("key"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document with a ``doc_id``.

    ``kept`` holds the bytes of the text in UTF-8 that no repeated string of ``length`` bytes
    covers.  Strings never cross documents, and one that occurs twice in a document is repeated.
    ``n_spans`` counts the runs removed.  Null texts count as empty.  A repeated row is a document
    of its own with the same text.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = _keyed(texts)
    found = repeated_ranges(texts.select(F.col("key").alias("doc_id"), "text"), length, bucket_rows)
    ranges = written(
        found.groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges")), "ranges"
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["ranges"]):
                data, spans = text.as_py().encode(), []
                for one in found.as_py() or ():
                    if spans and one["begin"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], one["end"])
                    else:
                        spans.append([one["begin"], one["end"]])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data), len(data) - len(kept), len(spans), kept))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return texts.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
