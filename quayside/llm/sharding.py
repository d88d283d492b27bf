"""Shuffled shards of equal size whose rows can be found by calculation.

Rows are numbered in the order of a key, and a Feistel permutation of the numbers takes each to its
place in the shuffle.  Place ``p`` of ``k`` shards is slot ``p // k`` of shard ``p % k``.  Nothing
about the shuffle is stored: the number of rows and a seed give every place, and every place gives
back its row number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import written

ROUNDS = 8


def _scrambled(x: np.ndarray, key: int) -> np.ndarray:
    """64 well-mixed bits for each number: the finishing steps of SplitMix64."""
    x = x.astype(np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shuffle:
    """A permutation of ``0 .. n-1`` that depends on ``seed`` alone.

    A number is a pair of digits on a grid of ``rows`` x ``columns``, just large enough for ``n``.
    Each round shifts one digit by an amount that depends on the other.  A result outside
    ``0 .. n-1`` goes through the rounds again until it lies inside (cycle walking).
    """

    def __init__(self, n: int, seed: int = 0):
        self.n, self.seed = n, seed
        self.rows = isqrt(max(n - 1, 0)) + 1
        self.columns = -(-max(n, 1) // self.rows)

    def _once(self, x: np.ndarray, rounds: range, sign: int) -> np.ndarray:
        digits, sizes = [x // self.columns, x % self.columns], (self.rows, self.columns)
        for k in rounds:
            side = k % 2
            shift = (_scrambled(digits[1 - side], self.seed * ROUNDS + k) % np.uint64(sizes[side])).astype(np.int64)
            digits[side] = (digits[side] + sign * shift) % sizes[side]
        return digits[0] * self.columns + digits[1]

    def _walk(self, x: np.ndarray, rounds: range, sign: int) -> np.ndarray:
        x = self._once(np.asarray(x, np.int64), rounds, sign)
        while (outside := x >= self.n).any():
            x[outside] = self._once(x[outside], rounds, sign)
        return x

    def place(self, number: np.ndarray) -> np.ndarray:
        """Where the rows with these numbers go."""
        return self._walk(number, range(ROUNDS), 1)

    def number(self, place: np.ndarray) -> np.ndarray:
        """Which rows lie at these places."""
        return self._walk(place, range(ROUNDS - 1, -1, -1), -1)


def numbered(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with ``row_number``, from 0 without gaps, in the order of the columns ``by``.

    Rows equal in ``by`` are numbered in any order, and are spread over tasks if there are many.
    """
    kept = written(rows.drop("row_number"), "to-number")
    order = [*[F.col(c) for c in by], F.col("_tie")]
    sorted_rows = (
        kept.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).drop("_tie")
    )
    placed = written(sorted_rows, "in-order")
    parts = placed.groupBy("_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")  # one row per partition
    starts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    return placed.join(starts, "_part").withColumn("row_number", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def sharded(rows: DataFrame, by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with the ``shard`` and ``slot`` of each after a shuffle.

    Shards differ by one row at most, and their slots run from 0 without gaps.  The same rows, order
    columns ``by``, ``shards`` and ``seed`` give the same result however the input is partitioned;
    only rows equal in all of ``by`` may change places.  Nulls come first in the order, empty input
    gives an empty result, and columns named ``row_number``, ``shard`` or ``slot`` are replaced.
    """
    ordered = numbered(rows, by)
    shuffle = Shuffle(ordered.count(), seed)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(shuffle.place(numbers.to_numpy()))

    placed = ordered.withColumn("_place", place("row_number"))
    return placed.withColumns({
        "shard": F.pmod("_place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long"),
    }).drop("_place", "row_number")


def write_shards(rows: DataFrame, folder: str) -> None:
    """Writes :func:`sharded` rows to ``folder``, new, with one subfolder per shard and its files in slot order."""
    in_order = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(folder)
