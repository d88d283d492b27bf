"""Token ids of documents in seekable, checksummed files.

A file is a series of independent Zstandard frames, followed by the seek table of the public
Zstandard seekable format: a skippable frame with the compressed size, the size and the XXH64
checksum (low 32 bits) of every frame.  Another skippable frame before it holds the first and last
document id of every frame, as signed 64-bit integers.  Any Zstandard reader can read the whole
file, and a reader of single documents decompresses only frames whose ids span them.

A frame holds whole documents in ascending order of id: their number as an unsigned 32-bit
integer, their ids as signed 64-bit integers, their lengths and then all their token ids as
unsigned 32-bit integers, little-endian throughout.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import child, filesystem, reading_tasks, written
from quayside.llm.tokens import vocabulary_file, word_encoder

_SKIPPABLE, _SEEKABLE, _SPANS = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
_TEXTS = 1024
#: Bytes of token ids after which a frame ends, and of compressed frames after which a file ends.
FRAME_BYTES, FILE_BYTES = 1 << 20, 1 << 28

MANIFEST = "path string, first_doc long, last_doc long, docs long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


class DamagedFile(ValueError):
    """A frame does not match its checksum, or the seek table is missing."""


class FrameWriter:
    """Writes documents, given in ascending order, to one file."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        import zstandard

        files, inner = filesystem(path)
        self.path, self.out = path, files.open_output_stream(inner, compression=None)
        self.compress = zstandard.ZstdCompressor(level=-3).compress
        self.frame_bytes, self.sizes, self.spans = frame_bytes, [], []
        self.docs: list[int] = []
        self.ids: list[bytes] = []
        self.waiting = self.bytes = self.n_docs = self.tokens = 0
        self.first = self.last = None

    def add(self, doc_id: int, ids: bytes) -> None:
        self.first = doc_id if self.first is None else self.first
        self.last, self.n_docs, self.tokens = doc_id, self.n_docs + 1, self.tokens + len(ids) // 4
        self.docs.append(doc_id)
        self.ids.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        from xxhash import xxh64_intdigest

        raw = b"".join([
            np.uint32(len(self.docs)).tobytes(), np.array(self.docs, "<i8").tobytes(),
            np.array([len(x) // 4 for x in self.ids], "<u4").tobytes(), *self.ids,
        ])
        frame = self.compress(raw)
        self.out.write(frame)
        self.sizes.append((len(frame), len(raw), xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.spans += [self.docs[0], self.docs[-1]]
        self.docs, self.ids, self.waiting, self.bytes = [], [], 0, self.bytes + len(frame)

    def close(self) -> tuple[str, int, int, int, int]:
        """Ends the file; its row of the manifest."""
        if self.docs:
            self._end_frame()
        spans = np.array(self.spans, "<i8").tobytes()
        self.out.write(np.array([_SPANS, len(spans)], "<u4").tobytes() + spans)
        table = np.array(self.sizes, "<u4").tobytes()
        footer = np.array([len(self.sizes)], "<u4").tobytes() + b"\x80" + np.array([_SEEKABLE], "<u4").tobytes()
        self.out.write(np.array([_SKIPPABLE, len(table) + len(footer)], "<u4").tobytes() + table + footer)
        self.out.close()
        return self.path, self.first, self.last, self.n_docs, self.tokens


def read_frames(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents of a file, frame by frame: their ids and their token ids.

    With ``wanted``, a sorted list of document ids, only frames whose first and last document
    enclose one of them are decompressed, each once.
    """
    import zstandard
    from xxhash import xxh64_intdigest

    files, inner = filesystem(path)
    with files.open_input_file(inner) as file:
        size = file.size()
        footer = file.read_at(9, size - 9) if size >= 17 else b""
        if footer[5:] != np.array([_SEEKABLE], "<u4").tobytes():
            raise DamagedFile(f"{path} has no seek table")
        count = int(np.frombuffer(footer[:4], "<u4")[0])
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])

        def frame(k: int) -> tuple[np.ndarray, list[bytes]]:
            raw = zstandard.ZstdDecompressor().decompress(
                file.read_at(int(table[k, 0]), int(starts[k])), max_output_size=int(table[k, 1])
            )
            if xxh64_intdigest(raw) & 0xFFFFFFFF != table[k, 2]:
                raise DamagedFile(f"frame {k} of {path} does not match its checksum")
            docs = int(np.frombuffer(raw, "<u4", 1)[0])
            lengths = np.frombuffer(raw, "<u4", docs, 4 + 8 * docs)
            ends = 4 + 12 * docs + 4 * np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            return np.frombuffer(raw, "<i8", docs, 4), [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]

        if wanted is None:
            yield from map(frame, range(count))
            return
        spans = np.frombuffer(file.read_at(16 * count, size - 17 - 28 * count), "<i8").reshape(-1, 2)
        asked = np.unique(np.fromiter(wanted, np.int64))
        first, after = np.searchsorted(asked, spans[:, 0]), np.searchsorted(asked, spans[:, 1], "right")
        for k in np.flatnonzero(first < after).tolist():
            docs, ids = frame(k)
            hits = np.flatnonzero(np.isin(docs, asked[first[k] : after[k]]))
            if len(hits):
                yield docs[hits], [ids[hit] for hit in hits]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenizes documents into files under ``folder``, in ascending order of ``doc_id``.

    Each document is its text's ids followed by ``end_id``; null texts count as empty, rows
    without a ``doc_id`` are left out, and repeated rows are written as often as they occur.  The
    result, one row per file, is the list of files that count: a task that was run again leaves
    files behind that are not on it.
    """
    path = vocabulary_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, file, done = word_encoder(path), end_id.to_bytes(4, "little"), None, []
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    file = file or FrameWriter(child(folder, f"{uuid.uuid4().hex}.tokens.zst"))
                    file.add(doc, ids + end)
                    if file.bytes >= FILE_BYTES:
                        done, file = [*done, file.close()], None
        done += [file.close()] if file else []
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*done)], names=[f.split()[0] for f in MANIFEST.split(", ")]
            )

    spark = docs.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    ordered = (
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return written(ordered.mapInArrow(run, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.  A damaged frame raises ``DamagedFile``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                for docs, ids in read_frames(path):
                    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                    starts = start + np.concatenate([[0], np.cumsum(lengths)[:-1]])
                    start += int(lengths.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs), pa.array(starts), pa.array(lengths), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    before = Window.orderBy("first_doc", "last_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))  # a row per file
    tasks = reading_tasks(4 * (manifest.agg(F.sum("tokens")).first()[0] or 0))
    return files.repartition(tasks, "path").mapInArrow(run, TOKENS)
