"""Spelling variants: words one edit apart, found by the letters they are made of.

An edit changes one letter, so it changes few of a word's letter counts.  Words are therefore points
whose coordinates are the letter counts of their two halves, and near words lie at most two steps
apart.  A k-d tree over the points finds these, and comparing the letters in order settles each pair.

Words meet only if their lengths differ by one at most, so there is a tree for each pair of lengths.
A large tree is cut into cells near its root.  Every cell is searched by a task of its own, which
gets the cell's words and the words from elsewhere that lie within two steps of the cell's box.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Coordinates for the letters of each half: one per small letter, and a few shared by all other letters.
BINS = 32
REACH = 2
#: Higher letter counts are taken as this one, which brings no two words further apart.
MOST = 250
_SHIFT = np.array([(k - 97) if 97 <= k <= 122 else 26 + k % 6 for k in range(256)], np.uint8)


def letter_runs(docs: DataFrame, text: str = "text", least: int = 1) -> DataFrame:
    """``docs`` with a row for each run of ``least`` or more Latin letters in ``text``, as ``word``.

    Only A to Z are turned into small letters.  Null and empty texts have no runs.
    """
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least},}})"))
    return docs.withColumn("word", F.explode(runs)).withColumn("word", F.translate("word", CAPITALS, SMALL))


def word_counts(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word, n``: the distinct words that are long and frequent enough."""
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


# --- letter counts and trees --------------------------------------------------------------------


def letters(words: list[str], length: int) -> np.ndarray:
    """Words of equal ``length`` as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def _steps(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Steps from each coordinate to the range from ``low`` to ``high``, 0 inside it."""
    return np.maximum(at, high) - high + low - np.minimum(at, low)


def _counts(codes: np.ndarray) -> np.ndarray:
    n, length = codes.shape
    at = (np.arange(n)[:, None] * BINS + _SHIFT[codes]).ravel()
    return np.minimum(np.bincount(at, minlength=n * BINS), MOST).reshape(n, BINS).astype(np.uint8)


def points(codes: np.ndarray, length: int) -> np.ndarray:
    """Letter counts of the first and last part of each word, for a tree whose shorter words have ``length`` letters.

    A longer word leaves out its middle letter.  Whichever letter it has in excess, one of its parts
    then equals that of the shorter word, and the other part is at most two steps away.
    """
    half = length // 2
    return np.hstack([_counts(codes[:, :half]), _counts(codes[:, codes.shape[1] - length + half :])])


@dataclass
class Cells:
    """The upper part of a k-d tree: boxes that together hold every point."""

    low: np.ndarray = field(default_factory=lambda: np.full((1, 2 * BINS), 0, np.uint8))
    high: np.ndarray = field(default_factory=lambda: np.full((1, 2 * BINS), MOST, np.uint8))

    @classmethod
    def of(cls, sample: np.ndarray, most: float) -> Cells:
        """Boxes that hold ``most`` points of the sample each, where its points can be told apart."""
        boxes, waiting = [], [(sample, *(x[0] for x in (cls().low, cls().high)))]
        while waiting:
            inside, low, high = waiting.pop()
            spread = np.abs(inside - np.median(inside, axis=0)).mean(axis=0) if len(inside) > most else np.zeros(1)
            if not spread.any():
                boxes.append((low, high))
                continue
            axis = int(spread.argmax())
            cut = _cut(inside[:, axis])
            left, right = inside[:, axis] <= cut, inside[:, axis] > cut
            below, above = high.copy(), low.copy()
            below[axis], above[axis] = cut, cut + 1
            waiting += [(inside[left], low, below), (inside[right], above, high)]
        return cls(*(np.array(x, np.uint8) for x in zip(*boxes)))

    def distance(self, at: np.ndarray, cell: int) -> np.ndarray:
        """Steps from each point to the box of a cell, 0 inside it."""
        return _steps(at, self.low[cell], self.high[cell]).sum(axis=1)


def _cut(values: np.ndarray) -> int:
    """The value after which to split, so that both sides hold points and are of similar size."""
    below = np.cumsum(np.bincount(values))[:-1]
    below = np.where((below > 0) & (below < len(values)), below, -len(values))
    return int(np.abs(below - len(values) / 2).argmin())


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each pair of rows, whether one letter replaced, or one left out of ``long``, makes them equal."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def search(tree: np.ndarray, seekers: np.ndarray, leaf: int = 12) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(row of tree, row of seekers)`` that a k-d tree can't tell to be more than two steps apart.

    All seekers go down the tree together.  ``gone`` is how far each is from the box reached, and
    only the axis of a split can change it.  A leaf's box is drawn tightly around its points.
    """
    low, high = np.zeros(tree.shape[1], np.uint8), np.full(tree.shape[1], MOST, np.uint8)
    waiting = [(np.arange(len(tree)), np.arange(len(seekers)), np.zeros(len(seekers), np.uint8), low, high)]
    while waiting:
        inside, near, gone, low, high = waiting.pop()
        if not len(near):
            continue
        here = tree[inside]
        least, most = here.min(axis=0), here.max(axis=0)
        if len(inside) <= leaf or (least == most).all():
            for part in np.array_split(near, len(near) // 100_000 + 1):
                part = part[_steps(seekers[part], least, most).sum(axis=1, dtype=np.uint16) <= REACH]
                for some in np.array_split(inside, len(inside) * len(part) // 1_000_000 + 1):
                    yield np.repeat(some, len(part)), np.tile(part, len(some))
            continue
        axis = int(here.var(axis=0, dtype=np.float32).argmax())
        cut = _cut(here[:, axis])
        at, left = seekers[near, axis], here[:, axis] <= cut
        others = gone - _steps(at, low[axis], high[axis])
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = cut, cut + 1
        for side, low_side, high_side in ((left, low, below), (~left, above, high)):
            away = others + _steps(at, low_side[axis], high_side[axis])
            keep = away <= REACH
            waiting.append((inside[side], near[keep], away[keep], low_side, high_side))


# --- all near words -----------------------------------------------------------------------------


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    yield from groups.items()


def _route(trees: dict[tuple[int, int], Cells]):
    """Sends every word to the cell that holds it and to the cells where it may find near words."""
    whole = Cells()

    def rows(words: list[str]) -> Iterator[tuple[int, int, int, bool, list[str]]]:
        for length, group in _by_length(words):
            codes, named = letters(group, length), np.array(group, object)
            # As the shorter or only length of a pair it seeks; as the longer or only length it is sought.
            for short, extra, sought, seeks in ((length, 0, True, True), (length - 1, 1, True, False), (length, 1, False, True)):
                cells, at = trees.get((short, extra), whole), points(codes, short)
                for cell in range(len(cells.low)):
                    away = cells.distance(at, cell)
                    if sought and (away == 0).any():
                        yield short, extra, cell, False, named[away == 0]
                    if seeks and (away <= REACH).any():
                        yield short, extra, cell, True, named[away <= REACH]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for short, extra, cell, seeks, found in rows(batch["word"].to_pylist()):
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, x, t)) for x, t in ((short, np.int32), (extra, np.int32), (cell, np.int32), (seeks, bool))]
                    + [pa.array(found, pa.string())], names=["short", "extra", "cell", "seeks", "word"])

    return run


def _searches(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Each cell's words with those that seek in it, ``most`` at a time; a cell's own words come first."""
    cell, own, seeking = None, [], []
    for batch in batches:
        keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("short", "extra", "cell", "seeks")])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            *found, seeks = keys[:, start].tolist()
            if found != cell or len(seeking) >= most:
                if own and seeking:
                    yield cell[0], cell[1], own, seeking
                cell, own, seeking = found, own if found == cell else [], []
            (seeking if seeks else own).extend(batch["word"].slice(start, end - start).to_pylist())
    if own and seeking:
        yield cell[0], cell[1], own, seeking


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for short, extra, own, seeking in _searches(batches):
        codes, sought = letters(own, short + extra), letters(seeking, short)
        names, others = np.array(own, object), np.array(seeking, object)
        found, n = [], 0
        for a, b in search(points(codes, short), points(sought, short)):
            near = one_edit(sought[b], codes[a])
            found.append((b[near], a[near]))
            n += len(found[-1][0])
            if n > 50_000:
                yield from _pairs(others, names, found, extra)
                found, n = [], 0
        yield from _pairs(others, names, found, extra)


def _pairs(words: np.ndarray, near: np.ndarray, found: list, both_ways: int) -> Iterator[pa.RecordBatch]:
    if found:
        left, right = (np.concatenate(x) for x in zip(*found))
        left, right = words[left], near[right]
        if both_ways:
            left, right = np.concatenate([left, right]), np.concatenate([right, left])
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["word", "near"])


def near_words(words: DataFrame, cell_words: int = 150_000, sample: int = 100_000, most_cells: int = 4096) -> DataFrame:
    """``word, near``: every ordered pair of different words one letter apart.

    ``words`` has distinct, non-empty ``word`` of Latin letters.  A tree of more than ``cell_words``
    words is cut into cells, placed by at most ``sample`` words that the driver looks at; there are
    ``most_cells`` cells for a pair of lengths at most, which then hold more words.
    """
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).where(F.col("n") > cell_words)
    trees = {}
    for length, n in sizes.collect():
        some = words.where(F.length("word") == length).orderBy(F.xxhash64("word")).limit(sample)
        codes = letters([r.word for r in some.collect()], length)
        share = max(cell_words / n, 1 / most_cells) * len(codes)
        trees |= {(length - extra, extra): Cells.of(points(codes, length - extra), share) for extra in (0, 1)}
    routed = words.mapInArrow(_route(trees), "short int, extra int, cell int, seeks boolean, word string")
    keys = ["short", "extra", "cell"]
    return routed.repartition(*keys).sortWithinPartitions(*keys, "seeks").mapInArrow(_links, "word string, near string")


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word in ``counts`` (``word, n``).

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent near word (of
    equally frequent ones the first in code-point order), if it is ``times`` as frequent as the word
    or more, else null.  ``root`` is where following the forms ends, the word itself if it has none.
    ``n_near`` counts all near words.  Words must be distinct; an empty table gives an empty result.
    """
    counts = written(counts.select("word", "n"), "word-counts")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    usual = (-F.col("best.m")) >= times * F.col("n")
    forms = written(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.m")).alias("form_n")), "forms")
    # Every step is to a word at least ``times`` as frequent, so chains are short, and each pass doubles the steps taken.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("further IS NOT NULL").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
