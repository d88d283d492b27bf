"""Training sequences of several lengths, packed without padding.

Documents are tokenized and packed in the task that reads them.  A document fills as many of the
longest windows as it can.  What is left of it goes to the tier of the shortest window that holds
it.  Each tier is packed from the longest down, and gaps in long windows are filled with pieces of
shorter tiers.  Windows are then dealt to training steps of equal size and a like mix of lengths.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tokens import vocabulary_file, word_encoder

WINDOWS = (2048, 1024, 512, 256)
#: Tokens in one training step.
STEP_TOKENS = 32 * WINDOWS[0]
#: Tokens that a task gathers before it packs them.
_BLOCK_TOKENS = 2_000_000
_TEXTS = 256

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " window int, step_group long, ids binary"
)
#: A piece of a document: its length, its document's number in the block, and its start there.
Piece = tuple[int, int, int]


class Tiers:
    """Pieces that wait for a window, by the shortest window that holds them."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows = windows
        self.waiting: list[list[Piece]] = [[] for _ in windows]

    def put(self, piece: Piece) -> None:
        fits = [t for t, window in enumerate(self.windows) if piece[0] <= window]
        insort(self.waiting[fits[-1]], piece)

    def fill(self, gap: int, tier: int) -> Piece | None:
        """The longest piece of ``tier`` or a shorter one that fits the gap, or else a cut that fills it."""
        for pieces in self.waiting[tier:]:
            if at := bisect_right(pieces, (gap, 1 << 62, 0)):
                return pieces.pop(at - 1)
        for pieces in reversed(self.waiting[tier:]):
            if pieces:
                length, doc, start = pieces.pop()
                self.put((length - gap, doc, start + gap))
                return gap, doc, start
        return None


def pack(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[tuple[int, list[Piece]]]:
    """Packs documents of the given lengths into windows, ``(window, pieces in order)``.

    Every window is full.  When too little is left for the shortest window, the rest goes to
    windows of the powers of two that add up to it.
    """
    longest, tiers, packed = windows[0], Tiers(windows), []
    for doc, length in enumerate(lengths):
        whole = length // longest * longest
        packed += [(longest, [(longest, doc, start)]) for start in range(0, whole, longest)]
        if length > whole:
            tiers.put((length - whole, doc, whole))
    left = sum(length for pieces in tiers.waiting for length, _, _ in pieces)
    for tier, window in enumerate(windows):
        while tiers.waiting[tier] and left >= window:
            packed.append((window, _take(tiers, window, tier)))
            left -= window
        for piece in tiers.waiting[tier] if tier + 1 < len(windows) else []:  # too little is left for this window
            insort(tiers.waiting[tier + 1], piece)
    while left:
        window = 1 << (left.bit_length() - 1)
        packed.append((window, _take(tiers, window, len(windows) - 1)))
        left -= window
    return packed


def _take(tiers: Tiers, window: int, tier: int) -> list[Piece]:
    pieces, gap = [], window
    while gap:
        piece = tiers.fill(gap, tier)
        pieces.append(piece)
        gap -= piece[0]
    return pieces


def deal(windows: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window, so that steps differ by one window at most and mix all lengths."""
    steps = [(0, k) for k in range(max(1, round(sum(windows) / step_tokens)))]
    dealt = [0] * len(windows)
    for k in sorted(range(len(windows)), key=lambda k: -windows[k]):
        tokens, step = steps[0]
        heapq.heapreplace(steps, (tokens + windows[k], step))
        dealt[k] = step
    return dealt


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``windows[0]`` tokens; ``windows`` are falling powers of two.

    A document is its text's ids followed by ``end_id``, and each id lies in exactly one piece:
    ``doc_id``; ``start`` and ``length`` of the piece; ``doc_tokens`` of the document;
    ``sequence_id`` and ``offset`` in that sequence; the sequence's ``window``; the training step
    ``step_group``; and ``ids`` as little-endian unsigned 32-bit integers.  Null texts count as
    empty, rows without a ``doc_id`` are left out, and a repeated row is packed as often as it occurs.
    """
    path = vocabulary_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), end_id.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 32
        sequences = steps = number
        docs: list[int] = []
        ids: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequences, steps
            packed = pack([len(x) // 4 for x in ids], windows)
            dealt = deal([window for window, _ in packed], step_tokens)
            rows = []
            for k, (window, pieces) in enumerate(packed):
                offset = 0
                for length, doc, start in pieces:
                    part = ids[doc][4 * start : 4 * (start + length)]
                    rows.append((
                        docs[doc], start, length, len(ids[doc]) // 4, sequences + k, offset, window, steps + dealt[k], part
                    ))
                    offset += length
            sequences, steps = sequences + len(packed), steps + max(dealt) + 1
            kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            names = [field.split()[0] for field in SCHEMA.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        gathered = 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                new = [x + end for x in encoder.encode(part["text"].to_pylist())]
                docs += part["doc_id"].to_pylist()
                ids += new
                gathered += sum(map(len, new)) // 4
                if gathered >= _BLOCK_TOKENS:
                    yield flush()
                    docs, ids, gathered = [], [], 0
        if docs:
            yield flush()

    return (
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(run, SCHEMA)
    )
