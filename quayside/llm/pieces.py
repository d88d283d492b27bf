"""SentencePiece encoding and decoding with a forward pass that words with a common start share.

White space is turned into marks, and a text falls into marked words and runs of other characters
that no piece crosses.  The distinct words of a batch are sorted, which lines them up as the depth-first order of a trie, and
the forward pass goes on from what a word shares with the one before.  Its state at a position is
the last piece of the best segmentation up to there.

For byte-pair models the best segmentation is the one that merging makes.  A sequence of pieces is
that segmentation exactly if merging leaves every two neighbours apart, so one piece is possible
at each position, and which pairs stay apart is remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_TEXTS = 256


def _words(pieces: Iterable[str]) -> re.Pattern:
    """Splits marked text into runs of letters and runs of other characters, each after its marks.

    Letters and digits that a piece joins to another character count as other characters.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:]) if MARK not in pair}
    joined: set[str] = set()
    while more := {
        c for pair in pairs for c, d in (pair, pair[::-1]) if c.isalnum() and c not in joined and (d in joined or not d.isalnum())
    }:
        joined |= more
    others = re.escape("".join(sorted(joined)))
    return re.compile(f"{MARK}*(?:[^\\W_{others}]+|[\\W_{others}](?<!{MARK})(?:[\\W_{others}](?<!{MARK}))*)|{MARK}+")


class PieceModel:
    """The pieces of a byte-pair model file, with encoding by word and decoding."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        self.names = [self.library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)}
        self.bytes = {int(self.names[i][3:-1], 16): i for i in range(size) if self.library.is_byte(i)}
        plain = [i for i in range(size) if i not in special and not self.library.is_byte(i)]
        self.ids = {self.names[i]: i for i in plain}
        self.merge_order = {self.names[i]: self.library.get_score(i) for i in plain}
        self.unknown = self.library.unk_id()
        self.split = _words(self.ids)
        lengths: dict[str, set[int]] = {}
        for name in self.ids:
            if len(name) > 2:
                lengths.setdefault(name[-3:], set()).add(len(name))
        self.lengths = {tail: (*sorted(found, reverse=True), 2) for tail, found in lengths.items()}
        self.surface = [name.replace(MARK, " ").encode() for name in self.names]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        for i in special:
            self.surface[i] = " ⁇ ".encode() if i == self.unknown else b""
        self.apart: dict[tuple[str, str], bool] = {}
        self.most_words = most_words
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short string, merging the two neighbours with the best score until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.merge_order.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging keeps ``piece`` whole and apart from the piece before it; remembered."""
        found = self.apart[before, piece] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of marked words, in sorted order, as little-endian unsigned 32-bit integers."""
        done, last = "", [""]  # last[n] is the last piece of the first n characters
        ids, lengths, apart = self.ids, self.lengths, self.apart
        for word in sorted(words):
            same = 0
            for a, b in zip(done, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for length in lengths.get(word[end - 3 : end], (2,)) if end > 2 else (2,):
                    if length > end or (piece := word[end - length : end]) not in ids:
                        continue
                    before = last[end - length]
                    found = apart.get((before, piece))
                    if self._stay_apart(before, piece) if found is None else found:
                        last.append(piece)
                        break
                else:
                    last.append(word[end - 1])
            done, at, found = word, len(word), []
            while at:
                piece = last[at]
                at -= len(piece)
                if piece in self.ids:
                    found.append(self.ids[piece])
                else:
                    spelled = [self.bytes.get(b, self.unknown) for b in piece.encode("utf-8", "surrogatepass")]
                    found += reversed(spelled if self.bytes else [self.unknown])
            yield word, array("I", reversed(found)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.words) > self.most_words:
            self.words = {}
        if len(self.apart) > 2 * self.most_words:
            self.apart = {}
        split = [self.split.findall(self.library.normalize(text)) for text in texts]
        new = set(chain.from_iterable(split)) - self.words.keys()
        self.words.update(self.encode_words(new))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        raw = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_model(path: str) -> PieceModel:
    """One model for each file in a Python worker, so that later tasks find its words known."""
    return PieceModel(path)


def model_file(path: str | None = None) -> str:
    """``path``, or the byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, ids`` of every row with a ``doc_id``; ids are little-endian unsigned 32-bit integers.

    Null texts count as empty, which have no pieces; a repeated row is encoded as often as it occurs.
    """
    path = model_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                ids = piece_model(path).encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "n_pieces", "ids"],
                )

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_pieces long, ids binary")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, ids, text`` for rows as ``encode_documents`` returns them."""
    path = model_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                texts = [piece_model(path).decode(ids.as_buffer()) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "n_pieces", "ids", "text"])

    columns = encoded.select("doc_id", "n_pieces", "ids")
    return columns.mapInArrow(run, "doc_id long, n_pieces long, ids binary, text string")
