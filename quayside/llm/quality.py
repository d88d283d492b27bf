"""Document quality scores, learned from labelled documents and statistics of their texts.

Random Fourier features approximate a Gaussian kernel over the statistics.  Ridge weights come
from normal equations summed over partitions.  Isotonic regression turns the raw scores into
probabilities; it learns from every labelled document, scored by weights fitted without its fold.
Only matrices of the model's size reach the driver.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is measured of a text.  Shares are of its bytes, words or lines.
STATISTICS = (
    "log_bytes", "upper", "lower", "digits", "spaces", "sentence_marks", "other_marks", "beyond_ascii",
    "word_length", "distinct_words", "repeated_words", "long_words", "distinct_lines", "words_per_line",
)
_UPPER, _LOWER, _DIGIT, _SPACE, _SENTENCE, _OTHER, _BEYOND = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    for kind, letters in ((_SENTENCE, b".,;?'\"-"), (_SPACE, b" \t\n\v\f\r"), (_DIGIT, b"0123456789")):
        kinds[list(letters)] = kind
    kinds[ord("A") : ord("Z") + 1], kinds[ord("a") : ord("z") + 1], kinds[128:] = _UPPER, _LOWER, _BEYOND
    return kinds


_KINDS = _byte_kinds()


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text; all zero for a null or empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=7) / len(raw)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    return [
        float(np.log(len(raw))), *shares.tolist(),
        sum(map(len, words)) / n, len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n,
        sum(len(w) > 24 for w in set(words)) / n, len(set(lines)) / len(lines), len(words) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every row with a ``doc_id``."""
    names = ["doc_id", *STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch["text"]]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *map(pa.array, rows.T)], names=names)

    columns = ", ".join(f"{name} double" for name in STATISTICS)
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, f"doc_id long, {columns}")


#: Parts of the labelled documents, each scored for calibration by weights fitted to the others.
FOLDS = 5


@dataclass
class QualityModel:
    """A fitted model: scaling of the statistics, random features, weights and calibration.

    ``discerning`` tells whether there were labels of both kinds; without them, scores say nothing.
    """

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    raw: np.ndarray = field(default_factory=lambda: np.zeros(1))
    calibrated: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))
    discerning: bool = False

    def features(self, batch: pa.RecordBatch) -> np.ndarray:
        return self._features(np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in STATISTICS]))

    def _features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(values))])

    def score(self, statistics: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability that a label would be 1."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.interp(self.features(batch) @ self.weights, self.raw, self.calibrated)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

        return statistics.mapInArrow(run, "doc_id long, score double")

    def text_score(self, text: Column) -> Column:
        """The score of each text, as a column, for filters that should not move the documents."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            values = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            return pd.Series(np.interp(self._features(values) @ self.weights, self.raw, self.calibrated))

        return scored(text)


def _normal_equations(model: QualityModel, labelled: DataFrame) -> np.ndarray:
    """For each fold, the sum over its rows of ``[z, y]`` times its transpose, for features ``z`` and labels ``y``."""
    schema, size = "line int, sums array<double>", len(model.phases) + 2

    def lines(total: np.ndarray, numbers) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "sums"]
        )

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, folds = np.column_stack([model.features(batch), batch["label"].to_numpy()]), batch["fold"].to_numpy()
            for fold in np.unique(folds).tolist():
                own = rows[folds == fold]
                totals[fold] = totals.get(fold, 0) + own.T @ own
        for fold, total in totals.items():
            yield lines(total, range(fold * size, (fold + 1) * size))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch["sums"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for number, line in zip(batch["line"].to_pylist(), values):
                sums[number] = sums.get(number, 0) + line
        if sums:
            yield lines(list(sums.values()), list(sums))

    matrix = np.zeros((FOLDS * size, size))
    for row in labelled.mapInArrow(partial, schema).repartition("line").mapInArrow(added, schema).collect():
        matrix[row.line] = row.sums
    return matrix.reshape(FOLDS, size, size)


def rising(positions: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the means ``sums / counts`` at rising positions, as centres and values of its steps."""
    blocks: list[list[float]] = []
    for at, count, total in zip(positions, counts, sums):
        blocks.append([at * count, count, total])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def fit_quality(
    statistics: DataFrame, labels: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Fits a model to ``labels`` (``doc_id`` and ``label``, 0 or 1) of documents with known statistics.

    Statistics are scaled by their mean and deviation over all documents.  Labelled documents are
    dealt to folds by a hash of their id.  Null labels are ignored; without any labels every score
    is 0.5.
    """
    moments = statistics.select(
        *[f(name).alias(f"{name}_{kind}") for name in STATISTICS for kind, f in (("m", F.mean), ("s", F.stddev_pop))]
    ).first()
    centre, scale = (np.array([moments[f"{name}_{kind}"] or 0.0 for name in STATISTICS]) for kind in "ms")
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre, np.where(scale > 0, scale, 1.0),
        rng.normal(size=(len(STATISTICS), features)) / width, rng.uniform(0, 2 * np.pi, features),
    )
    labelled = statistics.join(
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("double")), "doc_id"
    )
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int"))

    def solved(sums: np.ndarray) -> np.ndarray:
        count = max(1.0, sums[-2, -2])
        return np.linalg.solve(sums[:-1, :-1] / count + ridge / features * np.eye(features + 1), sums[:-1, -1] / count)

    sums = _normal_equations(model, labelled)
    total = sums.sum(axis=0)
    model.weights, model.discerning = solved(total), bool(0 < total[-1, -1] < total[-2, -2])
    others = np.column_stack([solved(total - own) for own in sums])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(batch) @ others)[np.arange(batch.num_rows), batch["fold"].to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw, 3)), batch["label"]], names=["score", "label"])

    raw = labelled.mapInArrow(unseen, "score double, label double")
    steps = raw.groupBy("score").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("score").collect()
    if steps:  # a contrary label at either end keeps scores off 0 and 1
        at = np.array([steps[0].score - 1e-3, *(s.score for s in steps), steps[-1].score + 1e-3])
        counts = np.array([1.0, *(s.n for s in steps), 1.0])
        model.raw, model.calibrated = rising(at, counts, np.array([1.0, *(s.ones for s in steps), 0.0]))
    return model
