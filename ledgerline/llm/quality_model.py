"""A quality score from random Fourier features of document statistics.

The features approximate a Gaussian kernel over a text's statistics. Each
partition of labelled rows sums its part of the ridge regression's normal
equations; the sums are solved once. Isotonic regression on labelled rows that
the fit did not see turns the raw scores into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import RunFolder

FEATURES = 256
PARTS = 16
_BYTES = np.arange(256)
#: Byte classes whose shares of the text are statistics.
CLASSES = (
    np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    np.isin(_BYTES, list(b"0123456789")),
    np.isin(_BYTES, list(b".,;:?'\"()-")),
    np.isin(_BYTES, list(b"#*$%&|<>@=_/\\{}[]~^+")),
    _BYTES == ord("!"),
    _BYTES == ord("\n"),
    _BYTES >= 128,
)


def statistics(text: str | None) -> list[float]:
    """What the score knows of a text: length, word shape, character classes, repetition."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    size, n = max(1, len(data)), max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    pairs = Counter(zip(words, words[1:]))
    return [
        math.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(c for c in pairs.values() if c > 1) / n,
        len(set(lines)) / max(1, len(lines)),
        math.log1p(len(data) / max(1, len(lines))),
        *(float(counts[c].sum()) / size for c in CLASSES),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted score: standardise, map to random features, weigh, calibrate."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        # Far outliers are drawn in, so that they still resemble some labelled text.
        z = np.clip((x - self.mean) / self.scale, -4, 4)
        waves = np.cos(z @ self.directions + self.phases) * math.sqrt(2 / len(self.phases))
        return np.concatenate((waves, np.ones((len(x), 1))), axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.levels, self.chances)


def isotonic(values: Sequence[float], weights: Sequence[float]) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(v * w + u * x) / (w + x), w + x, m + n])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(labelled: DataFrame, ridge: float = 1e-3, width: float = 4.0, seed: int = 11) -> QualityModel:
    """Fit rows (stats, quality, calibrate); rows marked ``calibrate`` only calibrate.

    What reaches the driver is bounded: ``PARTS`` partial sums of the normal
    equations and at most a few thousand score levels. Without rows of both
    kinds the score is the share of good labels, or 0.5 without any.
    """
    train = labelled.where("not calibrate")
    size = len(statistics(""))
    sums = train.select(
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(size)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(size)],
        F.avg(F.col("quality")).alias("share"),
    ).first()
    mean = np.array([sums[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.array([max(sums[f"s{i}"] or 0.0, 1e-6) for i in range(size)])
    random = np.random.default_rng(seed)
    base = QualityModel(
        mean,
        scale,
        random.normal(0, 1 / width, (size, FEATURES)),
        random.uniform(0, 2 * math.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5 if sums["share"] is None else sums["share"]]),
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, target = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if batch.num_rows:
                z = base.features(_matrix(batch.column("stats")))
                gram += z.T @ z
                target += z.T @ batch.column("quality").to_numpy()
        yield pa.record_batch([pa.array([gram.tobytes()]), pa.array([target.tobytes()])], ["gram", "target"])

    parts = (
        train.select("stats", F.col("quality").cast("double"))
        .repartition(PARTS)
        .mapInArrow(add_up, "gram binary, target binary")
        .collect()
    )
    gram = sum(np.frombuffer(p.gram) for p in parts).reshape(FEATURES + 1, -1)
    target = sum(np.frombuffer(p.target) for p in parts)
    rows = max(1.0, gram[-1, -1])
    weights = np.linalg.solve(gram + ridge * rows * np.eye(FEATURES + 1) / FEATURES, target)
    fitted = QualityModel(**{**base.__dict__, "weights": weights})

    levels = (
        _apply(labelled.where("calibrate").select("quality", "stats"), fitted.raw, "quality int")
        .groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")), 3).alias("level"))
        .agg(F.avg("quality").alias("good"), F.count("*").alias("n"))
        .orderBy("level")
        .collect()
    )
    if not levels:
        return fitted
    chances = isotonic([r.good for r in levels], [r.n for r in levels])
    return QualityModel(
        **{**fitted.__dict__, "levels": np.array([r.level for r in levels]), "chances": chances}
    )


def _apply(rows: DataFrame, score, carried: str) -> DataFrame:
    """The rows with ``stats`` replaced by their ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("stats")) if batch.num_rows else np.empty((0, 1))
            scores = score(x) if batch.num_rows else np.empty(0)
            others = [n for n in batch.schema.names if n != "stats"]
            yield pa.record_batch([*map(batch.column, others), pa.array(scores)], [*others, "score"])

    return rows.mapInArrow(run, f"{carried}, score double")


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    run: RunFolder,
    text: str = "text",
    most_labelled: int = 1_000_000,
) -> DataFrame:
    """Each document as (doc_id, held_out, score).

    ``labels`` has (doc_id, quality). Rows whose crc32 of the id as text leaves
    remainder 0 by 5 are held out: their labels are never read. Remainder 1
    calibrates, the rest fit. Beyond ``most_labelled`` labelled rows a share of
    them, chosen by hash, is used. NULL and empty texts are scored like any
    other; repeated rows repeat; an id with labels of both kinds counts as bad.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"]
            )

    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    measured = run.store(
        documents.select(F.col("doc_id").cast("long"), F.col(f"`{text}`").alias("text"))
        .mapInArrow(measure, "doc_id long, stats array<double>")
        .withColumn("fold", fold),
        "measured",
    )
    known = labels.where("quality is not null").withColumn("fold", fold).where("fold <> 0")
    share = min(1.0, most_labelled / max(1, known.count()))
    chosen = (
        known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    labelled = run.store(
        measured.join(chosen, "doc_id").select("stats", "quality", (F.col("fold") == 1).alias("calibrate")),
        "labelled",
    )
    model = fit(labelled)
    return _apply(
        measured.select("doc_id", (F.col("fold") == 0).alias("held_out"), "stats"),
        model.score,
        "doc_id long, held_out boolean",
    )
