"""Document quality: random Fourier features of text statistics, ridge scores, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.session import checkpoint_root

FEATURES = 256
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n",
           b".,;:?'\"()-", b"!", b"#$%&*|<>{}[]\\/~^=+@_`", bytes(range(128, 256)))
#: Row b says to which of the classes byte b belongs.
CLASS_OF = np.array([[b in c for c in CLASSES] for b in range(256)], dtype=float)
WORD_SHAPES = 6
STATISTICS = len(CLASSES) + WORD_SHAPES


def statistics(text: bytes | None) -> np.ndarray:
    """Shares of character classes and measures of the words of a text; zeros if it is null or empty."""
    text = text or b""
    words = text.split()
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ CLASS_OF / max(1, len(text))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate([np.sqrt(shares), [
        np.log1p(len(words)), np.log1p(len(text) / n), len(set(words)) / n, repeats / n,
        sum(map(bytes.isupper, words)) / n, sum(map(bytes.isalpha, words)) / n]])


def _of_batch(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its text's statistics, stored once so that training and scoring read the texts once."""
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", F.arrow_udf(_of_batch, "array<double>")("text").alias("stats")).checkpoint()


@dataclass
class QualityModel:
    """Random Fourier features of standardised statistics, their weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def _matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic(at: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: centres and values of the best non-decreasing fit to shares sorted by `at`."""
    blocks: list[list[float]] = []
    for a, s, w in zip(at, share, weight):
        blocks.append([a * w, s * w, w])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def train_quality_model(stats: DataFrame, labels: DataFrame, seed: int = 7, ridge: float = 1.0) -> QualityModel:
    """Fit on every labelled document: `stats` (doc_id, stats) joined with `labels` (doc_id, quality).

    Each partition sums its normal equations; the sums meet in a few tasks
    and one small matrix reaches the driver, however many rows there are.  A
    quarter of the documents, chosen by a hash of doc_id, calibrates the
    scores.  Null labels teach nothing; without labels all scores are 0.5.
    """
    known = stats.join(labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double")),
                       "doc_id").select("doc_id", "stats", "quality")
    moments = known.agg(F.count(F.lit(1)), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                                             for i in range(STATISTICS)]).first()
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    centre = np.array([m or 0.0 for m in moments[1:]])
    model = QualityModel(centre[:STATISTICS], np.maximum(centre[STATISTICS:], 1e-3), directions, phases,
                         np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    if not moments[0]:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(1)))
            total += x.T @ np.hstack([x, batch.column(2).to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for sums in batch.column(0).to_pylist():
                total += np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    parts = known.where(~calibrates).mapInArrow(equations, "sums binary").repartition(8) \
        .mapInArrow(summed, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]) for r in parts).reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.diag([ridge] * FEATURES + [1e-6])
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(np.round(np.clip(model.raw(_matrix(stats)), -1, 2), 3))

    bins = known.where(calibrates).groupBy(raw("stats").alias("at")).agg(
        F.avg("quality").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    if bins:
        model.curve = isotonic(*(np.array([float(r[k]) for r in bins]) for k in ("at", "share", "n")))
    return model


def quality_scores(stats: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from the threshold on)."""
    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(stats)))

    return stats.select("doc_id", score("stats").alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def accepted(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least the threshold, without moving any text."""
    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(_of_batch(texts))) >= threshold)

    return docs.where(good("text"))
