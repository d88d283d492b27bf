"""Phrases of two to four words that belong together, by counts over the whole corpus.

Every frequent word gets a number, the most frequent ones the smallest, and a text becomes a sequence
of numbers.  Counting neighbours in it counts two-word phrases.  The frequent pairs are numbered in
turn and replace the words: two neighbours of that sequence share a word, so they are a three-word
phrase, and a third pass finds those of four words.  A phrase is only counted if both its parts are
frequent.

Small numbers address a count directly: pairs fall into square tiles, and a tile with many pairs is
an array in which every pair has its place.  The pairs of other tiles are sorted and counted in runs.
The most frequent units get their numbers from a table of bounded size.  Any other frequent unit is
named by a 62-bit hash, and a filter of fixed size tells it from rare ones; what the filter lets
through by mistake is counted and then dropped for being rare.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import written

#: What ends a piece of text, so that no phrase reaches across.
ENDS = b".,;:!?\n\x0b\x0c\r"
_CAPITALS = bytes(range(65, 91))
_TABLE = bytes.maketrans(_CAPITALS + b"\t" + ENDS, _CAPITALS.lower() + b" " + b"\xff" * len(ENDS))
_END = b"\xff"  # no UTF-8 text holds this byte
_HASHED = 1 << 62
_FILTER_WORDS = 1 << 21
_TEXTS = 500
_SEQUENCE = 2_000_000
_ROW = 500


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A to Z in small letters, and ``_END`` where a piece ends."""
    return text.translate(_TABLE).replace(_END, b" \xff ").split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined, some documents at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            part, joined = batch.slice(at, _TEXTS), defaultdict(list)
            for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                joined[lang].append(text)
            for lang, texts in joined.items():
                yield lang, b"\n".join(texts)


def _count_words(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_END, None)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                       pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "f"])

    for lang, text in _texts(batches):
        counts[lang].update(split_words(text))
        if sum(map(len, counts.values())) > most:
            yield from flush()
            counts.clear()
    yield from flush()


# --- numbers ------------------------------------------------------------------------------------


class Numbers:
    """Numbers of frequent units: a rank for the first ones, a hash for the others that ``seen`` lets through."""

    seen: np.ndarray | None = None

    def _passed(self, hashed: np.ndarray) -> np.ndarray:
        """``hashed`` with -1 for units that can't be frequent."""
        if self.seen is None:
            return np.full(len(hashed), -1, np.int64)
        word = self.seen[(hashed >> 6) % _FILTER_WORDS] >> (hashed & 63).astype(np.uint64)
        return np.where(word & np.uint64(1), hashed, -1)


class WordNumbers(Numbers):
    """Numbers of words in each language."""

    def __init__(self, ranked: list[tuple[str, str]]):
        self.ranks: dict[str, dict[bytes, int]] = defaultdict(dict)
        for k, (lang, word) in enumerate(ranked):
            self.ranks[lang][word.encode()] = k

    def all(self, lang: list[str], word: list[bytes]) -> np.ndarray:
        """The numbers of words known to be frequent."""
        return np.array([self.ranks[a][b] if b in self.ranks[a] else _word_hash(a, b) for a, b in zip(lang, word)], np.int64)

    def sequence(self, lang: str, text: bytes) -> np.ndarray:
        """A text as numbers, -1 standing for rare words and ends of pieces."""
        words, ranks = split_words(text), self.ranks.get(lang, {})
        numbers = np.array(list(map(ranks.get, words, [-1] * len(words))), np.int64)
        if self.seen is not None:
            unknown = [k for k in np.flatnonzero(numbers < 0).tolist() if words[k] != _END]
            numbers[unknown] = self._passed(np.array([_word_hash(lang, words[k]) for k in unknown], np.int64))
        return numbers


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, seed=xxhash.xxh32_intdigest(lang)) >> 2 | _HASHED


class PairNumbers(Numbers):
    """Numbers of pairs of numbers."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        mixed = _mix(first, second)
        self.rank = np.argsort(mixed)
        self.mixed, self.first, self.second = mixed[self.rank], first[self.rank], second[self.rank]

    def _look_up(self, first: np.ndarray, second: np.ndarray, other) -> np.ndarray:
        mixed = _mix(first, second)
        if not len(self.mixed):
            return other(mixed)
        at = np.minimum(np.searchsorted(self.mixed, mixed), len(self.mixed) - 1)
        ranked = (self.first[at] == first) & (self.second[at] == second)
        numbers = self.rank[at]
        numbers[~ranked] = other(mixed[~ranked])
        return numbers

    def all(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The numbers of pairs known to be frequent."""
        return self._look_up(first, second, lambda hashed: hashed)

    def sequence(self, numbers: np.ndarray) -> np.ndarray:
        """The numbers of all neighbours in a sequence."""
        first, second = numbers[:-1], numbers[1:]
        both = (first >= 0) & (second >= 0)
        out = np.full(len(first), -1, np.int64)
        out[both] = self._look_up(first[both], second[both], self._passed)
        return out


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each pair, above all ranks."""
    x = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (second.astype(np.uint64) ^ np.uint64(0xD1B54A32D192ED03))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(2) | np.uint64(_HASHED)).astype(np.int64)


# --- counting -----------------------------------------------------------------------------------


def count_pairs(first: np.ndarray, second: np.ndarray, ranked: int, side: int = 1024, dense: int = 1 << 17) -> tuple[np.ndarray, ...]:
    """The distinct pairs with their counts.

    Numbers below ``ranked`` are used as they are, and larger ones are renumbered after them.  Tiles
    of ``side`` x ``side`` with ``dense`` or more pairs are counted by address, all others by sorting.
    """
    hashed = np.unique(np.concatenate([first[first >= ranked], second[second >= ranked]]))
    width = ranked + len(hashed)  # fits 32 bits, as a count is of a few million pairs
    x, y = (np.where(v < ranked, v, ranked + np.searchsorted(hashed, v)).astype(np.int32) if len(hashed) else v.astype(np.int32)
            for v in (first, second))
    across = width // side + 1
    tile = x // side * across + y // side
    found = []
    for full in np.flatnonzero(np.bincount(tile) >= dense).tolist():
        inside = tile == full
        counts = np.bincount(x[inside] % side * side + y[inside] % side)
        cells = np.flatnonzero(counts)
        found.append((full // across * side + cells // side, full % across * side + cells % side, counts[cells]))
        x, y, tile = x[~inside], y[~inside], tile[~inside]
    keys, counts = np.unique(x.astype(np.int64) * width + y, return_counts=True)
    found.append((keys // width, keys % width, counts))
    x, y, counts = (np.concatenate(c) for c in zip(*found))
    if len(hashed):
        x, y = (np.where(v < ranked, v, hashed[np.maximum(v - ranked, 0)]) for v in (x, y))
    return x, y, counts


def _pair_counter(levels: list, ranked: int):
    """Counts neighbours in the stored sequences after each of ``levels`` has replaced pairs by their numbers."""

    def count(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sequence = np.concatenate(parts)
        parts.clear()
        both = (sequence[:-1] >= 0) & (sequence[1:] >= 0)
        found = count_pairs(sequence[:-1][both], sequence[1:][both], ranked)
        for at in range(0, len(found[0]), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 50_000], pa.int64()) for c in found], names=["a", "b", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                sequence = np.frombuffer(b"".join(batch["numbers"].slice(at, _TEXTS).to_pylist()), np.int64)
                for level in levels:
                    sequence = level.value.sequence(sequence)
                parts += [sequence, np.array([-1])]
                if sum(map(len, parts)) >= _SEQUENCE:
                    yield from count(parts)
        if parts:
            yield from count(parts)

    return run


def _numbered(frequent: DataFrame, keys: list[str], kind: type[Numbers], ranked: int) -> tuple[DataFrame, Numbers]:
    """``frequent`` with the ``id`` of every unit, and the numbers for tasks to look up.

    The driver sees the ``ranked`` most frequent units and the filter of the others, both of bounded size.
    """
    top = frequent.orderBy(F.desc("f"), *keys).limit(ranked).select(*keys).toArrow()
    columns = [top[k].combine_chunks() for k in keys]
    if kind is WordNumbers:
        numbers = WordNumbers(list(zip(*(c.to_pylist() for c in columns))))
    else:
        numbers = PairNumbers(*(c.to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if kind is WordNumbers:
                found = numbers.all(batch["lang"].to_pylist(), batch["word"].cast(pa.binary()).to_pylist())
            else:
                found = numbers.all(*(batch[k].to_numpy() for k in keys))
            yield batch.append_column("id", pa.array(found, pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frequent.schema.fields) + ", id long"
    units = written(frequent.mapInArrow(number, schema), "frequent-units")
    rest = units.where(F.col("id") >= _HASHED).groupBy(F.expr(f"shiftright(id, 6) % {_FILTER_WORDS}").alias("at"))
    bits = rest.agg(F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))").alias("bits")).toArrow()
    if bits.num_rows:
        numbers.seen = np.zeros(_FILTER_WORDS, np.uint64)
        numbers.seen[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return units, numbers


# --- phrases ------------------------------------------------------------------------------------


def _joined(pairs: DataFrame, units: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words with the counts of the two parts at every cut, from units one word shorter."""
    left = units.select(F.col("id").alias("a"), "lang", "phrase", F.col("f").alias("a_f"), "first_f", F.col("head_f").alias("a_head"))
    right = units.select(F.col("id").alias("b"), "last", F.col("f").alias("b_f"), "last_f", F.col("tail_f").alias("b_tail"))
    cuts = {2: [("a_f", "b_f")], 3: [("first_f", "b_f"), ("a_f", "last_f")],
            4: [("first_f", "b_f"), ("a_head", "b_tail"), ("a_f", "last_f")]}[size]
    return pairs.join(left, "a").join(right, "b").select(
        "id", "a", "b", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f", "first_f", "last_f",
        F.col("a_f").alias("head_f"), F.col("b_f").alias("tail_f"),
        F.array(*[F.struct(F.lit(k + 1).alias("k"), F.col(a).alias("l"), F.col(b).alias("r")) for k, (a, b) in enumerate(cuts)]).alias("cuts"))


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, most: int | None = None, ranked: int = 1 << 18) -> DataFrame:
    """Phrases of two to four words that occur ``least`` times or more in the texts of their ``lang``.

    A cut after a phrase's first words gives ``l`` and ``r``, the counts of both parts, and the score
    ``2000000 * a // (l + r)``, ``a`` being the phrase's own count.  The cut with the lowest score
    counts, of equal ones the first.  Phrases inside a longer one that has ``covered_percent`` of
    their count are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score,
    count and phrase, up to ``most`` for each language; ``n`` counts the language's words.

    Null texts are empty, a null ``lang`` is ``und``, and repeated rows count each time.  Without a
    frequent phrase the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = written(
        texts.mapInArrow(_count_words, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    words, numbers = _numbered(counts.where(F.col("f") >= least), ["lang", "word"], WordNumbers, ranked)
    share = docs.sparkSession.sparkContext.broadcast
    known = share(numbers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts(batches):
            # Rows end where no phrase can continue, and are short, since tasks read thousands at once.
            numbers = np.append(known.value.sequence(lang, text), -1)
            ends = np.flatnonzero(numbers < 0) + 1
            ends = np.unique(ends[np.searchsorted(ends, np.minimum(np.arange(_ROW, len(numbers) + _ROW, _ROW), len(numbers)))])
            rows = [part.tobytes() for part in np.split(numbers, ends[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["numbers"])

    sequences = written(texts.mapInArrow(encode, "numbers binary"), "numbered-texts")
    units = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "f", F.col("f").alias("first_f"),
                         F.col("f").alias("last_f"), F.lit(None).cast("long").alias("head_f"), F.lit(None).cast("long").alias("tail_f"))
    levels, found = [], []
    for size in (2, 3, 4):
        pairs = sequences.mapInArrow(_pair_counter(levels, ranked), "a long, b long, f long").groupBy("a", "b").agg(F.sum("f").alias("f"))
        pairs, numbers = _numbered(written(pairs.where(F.col("f") >= least), "frequent-pairs"), ["a", "b"], PairNumbers, ranked)
        levels.append(share(numbers))
        units = written(_joined(pairs, units, size), "phrases")
        found.append(units)
    apart = []
    for shorter, longer in zip(found, [*found[1:], None]):
        if longer is not None:
            # A phrase of four words that covers one of two also covers it through one of three.
            around = longer.select(F.explode(F.array("a", "b")).alias("id"), F.col("f").alias("around")).groupBy("id").agg(F.max("around").alias("around"))
            shorter = shorter.join(around, "id", "left").where(
                F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("f")))
        apart.append(shorter.select("lang", "phrase", F.col("f").alias("a"), "cuts"))
    scored = apart[0].union(apart[1]).union(apart[2]).withColumn("cut", F.expr(
        "array_min(transform(cuts, c -> struct(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0)) div (c.l + c.r) AS score, c.k, c.l, c.r)))"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    placed = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", place)
    if most is not None:
        placed = placed.where(F.col("rank") <= most)
    return placed.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
