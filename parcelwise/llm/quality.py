"""Text quality from document statistics, by an approximate Gaussian-kernel ridge.

Random Fourier features turn a Gaussian kernel over the statistics into a dot
product, so a kernel ridge regression needs only sums over the labelled rows,
which partitions compute on their own.  Scores of rows left out of their own fit
are then calibrated by isotonic regression to the share of good texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.labels import training_labels
from parcelwise.llm.storage import stored

FEATURES, RIDGE, PARTS = 256, 1e-3, 4
# Score bins of the calibration, and partitions that sum the normal equations.
BINS, SUMMING = 400, 32
STATISTICS = ("characters", "words", "word_length", "upper", "digits", "symbols", "beyond_ascii", "distinct_words",
              "commonest_word", "title_words", "no_letters", "sentence_ends", "symbol_ends", "line_length",
              "repeated_lines", "compression", "byte_entropy")

_BYTE = np.arange(256)
_UPPER, _DIGIT = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57)
_LOWER, _HIGH = (_BYTE >= 97) & (_BYTE <= 122), _BYTE >= 128
_SYMBOL = (_BYTE > 32) & ~(_UPPER | _DIGIT | _LOWER | _HIGH)


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of a whole text; all 0 for a null or blank one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = counts[counts > 0] / len(data)
    common, lines = Counter(words), [x for x in text.split("\n") if x]
    n, letters = len(words), max(1, int(counts[_UPPER | _LOWER | _HIGH].sum()))
    last = Counter(w[-1] for w in words)
    return [np.log1p(len(text)), np.log1p(n), np.log1p(len(text) / n), counts[_UPPER].sum() / letters,
            counts[_DIGIT].sum() / len(data), counts[_SYMBOL].sum() / len(data), counts[_HIGH].sum() / len(data),
            len(common) / n ** 0.9, common.most_common(1)[0][1] / n, sum(w[0].isupper() for w in words) / n,
            sum(c for w, c in common.items() if not any(x.isalpha() for x in w)) / n,
            (last["."] + last["?"]) / n, sum(c for x, c in last.items() if not x.isalnum() and x not in ".,?;:") / n,
            np.log1p(len(text) / len(lines)), 1 - len(set(lines)) / len(lines),
            len(zlib.compress(data, 1)) / (len(data) + 20), -float(share @ np.log2(share))]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` for every whole text, stored so that texts are read once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(map(float, statistics(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "stats"])
    return stored(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
                  .mapInArrow(run, "id bigint, stats array<double>"), "text-statistics")


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray       # ridge weights: one column per left-out part, then the full fit
    cuts: np.ndarray          # raw scores and the calibrated ones there
    shares: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return _fourier(stats, self.mean, self.scale) @ self.weights


def _fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random features whose dot product is near a Gaussian kernel of standardised statistics."""
    random = np.random.default_rng(5)
    directions = random.normal(size=(stats.shape[1], FEATURES)) / np.sqrt(stats.shape[1])
    x = np.clip((stats - mean) / scale, -5, 5)
    waves = np.cos(x @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(x), 1))])


def _stats(batch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)


def _isotonic(good: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to good / all (pool adjacent violators)."""
    pools: list[list[float]] = []
    for g, n in zip(good, all_):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + n, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools])


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit on all labelled rows of ``measured`` outside the held-out fold.

    Without labels every text scores 0.5.
    """
    known = stored(measured.join(training_labels(labels, label_col, id_col), "id")
                   .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")), "quality-labels")
    width = range(len(STATISTICS))
    spread = known.agg(*[F.avg(F.col("stats")[i]) for i in width], *[F.stddev_pop(F.col("stats")[i]) for i in width]).first()
    if spread[0] is None:
        zero = np.zeros(len(STATISTICS))
        return QualityModel(zero, zero + 1, np.zeros((FEATURES + 1, PARTS + 1)), np.array([0.0]), np.array([0.5]))
    mean, scale = np.array(spread[:len(width)]), np.maximum(np.array(spread[len(width):]), 1e-6)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = _fourier(_stats(batch), mean, scale)
            y, part = batch.column("label").to_numpy(), batch.column("part").to_numpy()
            for k in range(PARTS):
                own = x[part == k]
                total[k] += own.T @ np.column_stack([own, y[part == k]])
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()),
                                          pa.array([m.tobytes() for m in total], pa.binary())], ["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(m, np.float64) for m in table["sums"].to_pylist())
        return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    summed = (known.coalesce(SUMMING).mapInArrow(sums, "part int, sums binary")
              .groupBy("part").applyInArrow(add, "part int, sums binary").orderBy("part").collect())
    parts = np.array([np.frombuffer(r.sums, np.float64).reshape(FEATURES + 1, -1) for r in summed])
    whole = parts.sum(axis=0)
    ridge = RIDGE * max(whole[-1, -2], 1) * np.eye(FEATURES + 1) / FEATURES
    ridge[-1, -1] = 1e-9
    weights = np.column_stack([np.linalg.solve(m[:, :-1] + ridge, m[:, -1]) for m in [*(whole - parts), whole]])
    model = QualityModel(mean, scale, weights, np.array([0.0]), np.array([0.5]))

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_stats(batch))[np.arange(batch.num_rows), batch.column("part").to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(_bin(raw)), batch.column("label")], ["bin", "label"])

    bins = (known.mapInArrow(left_out, "bin int, label int").groupBy("bin")
            .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").collect())
    at, good, n = (np.array([r[i] for r in bins], float) for i in range(3))
    return QualityModel(mean, scale, weights, at, _isotonic(good, n))


def _bin(raw: np.ndarray) -> np.ndarray:
    """Bins of raw scores from -0.5 to 1.5."""
    return np.clip((raw + 0.5) / 2 * BINS, 0, BINS).round().astype(np.int32)


def score_quality(measured: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1: share of good texts among texts like this) for each row of ``measured``."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            raw = fitted.raw(_stats(batch))[:, -1] if batch.num_rows else np.empty(0)
            score = np.interp(np.clip((raw + 0.5) / 2 * BINS, 0, BINS), fitted.cuts, fitted.shares)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score, pa.float64())], [id_col, "score"])
    return measured.mapInArrow(run, f"`{id_col}` bigint, score double")
