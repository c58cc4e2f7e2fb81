"""Document quality by co-training of two views.

One classifier sees only the content of a text, the other only the page's
metadata: language, source and length. In each round both label documents
that nobody has labelled; what one is sure of becomes training data for the
other. Every such document can teach: the executors label them and add up what
the next step of a classifier needs, so that only sums reach the driver. The
calibrated views together score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Labelled rows that the classifiers learn from, taken by the hash of their id.
LABELLED = 20_000
# Of each label at least so many are used, if there are, however rare it is.
LEAST_OF_EACH = 1_000
# Each unlabelled document is labelled in one of the rounds.
ROUNDS = 4
# Newton steps after each round; each reads the features of the unlabelled documents once.
STEPS = 3
# How sure a view must be, on calibrated probabilities, to teach the other.
SURE = 0.95
# Documents from this score on are kept.
LEAST_SCORE = 0.5
_LANGS, _SOURCES = 16, 64
# Tasks that add up the sums of all others.
_ADDERS = 16
_END_MARKS = tuple(".,;:?!\"')]}»…-")


def content_view(text: str | None) -> list[float]:
    """How a text is written: repetition, capitals, symbols, word lengths."""
    words = text.split() if text else []
    n = len(words)
    if not n:
        return [1.0] + [0.0] * 12
    distinct = len(set(words)) / n
    repeated = sum(map(eq, words, words[1:])) / n
    capitals = sum(map(str.isupper, words)) / n
    letters = sum(map(str.isalnum, words)) / n
    odd_ends = sum(1 for w in words if not w[-1].isalnum() and not w.endswith(_END_MARKS)) / n
    shouts = text.count("!") / n
    length = min(len(text) / n, 40.0) / 10
    return [0.0, distinct, repeated, capitals, letters, odd_ends, shouts, length, min(1.0, 10 * repeated),
            min(1.0, 10 * capitals), min(1.0, 10 * odd_ends), min(1.0, 10 * shouts), 1 / n]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Hashes of language and source, the length, and whether that is missing."""
    return [zlib.crc32((lang or "").encode()) % _LANGS, zlib.crc32((source or "").encode()) % _SOURCES,
            np.log1p(max(n_chars or 0, 0)) / 10, float(n_chars is None)]


CONTENT_SIZE, METADATA_SIZE = len(content_view(None)), len(metadata_view(None, None, None))


def _both_views(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two classifiers' inputs. Language and source become indicators."""
    content, metadata = np.split(rows.reshape(-1, CONTENT_SIZE + METADATA_SIZE).astype(float), [CONTENT_SIZE], axis=1)
    lang, source = metadata[:, 0].astype(int), metadata[:, 1].astype(int)
    return content, np.column_stack([np.eye(_LANGS)[lang], np.eye(_SOURCES)[source], metadata[:, 2:]])


@dataclass
class Logistic:
    """A logistic model of standardized features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, least_scale: float = 1e-3) -> Logistic:
        model = cls(x.mean(axis=0), x.std(axis=0) + least_scale, np.zeros(x.shape[1] + 1))
        for _ in range(25):
            model = model.improved(model.loss_shape(x, y))
        return model

    def loss_shape(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Curvature of the rows' loss and, as the last column, its slope. The
        shapes of several sets of rows add up."""
        z = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        p = self.probability(x)
        return np.column_stack([(z * (p * (1 - p) + 1e-9)[:, None]).T @ z, z.T @ (p - y)])

    def improved(self, shape: np.ndarray) -> Logistic:
        """The model after a Newton step on the loss of this shape and a ridge penalty."""
        penalty = np.diag([1.0] * len(self.centre) + [1e-3])
        step = np.linalg.solve(shape[:, :-1] + penalty, shape[:, -1] + penalty @ self.weights)
        return replace(self, weights=self.weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12)))

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


@dataclass
class QualityModel:
    """Both views and how their margins combine. Without labels of both
    classes there are no views; every document then scores 1, so none is rejected.
    ``taught``: how many documents the content and the metadata view labelled
    for the other one."""

    views: list[Logistic] = field(default_factory=list)
    combined: Logistic | None = None
    taught: list[int] = field(default_factory=list)

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.combined is None:
            return np.ones(len(content))
        margins = [view.margin(x) for view, x in zip(self.views, (content, metadata), strict=True)]
        return self.combined.probability(np.column_stack(margins))


@dataclass
class Teachers:
    """The views of one round with their calibrations."""

    views: list[Logistic]
    calibrations: list[Logistic]

    def lessons(self, x: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each view, the rows that the other one is sure of, and their labels."""
        said = [c.probability(view.margin(rows)[:, None]) for c, view, rows in zip(self.calibrations, self.views, x, strict=True)]
        sure = [np.abs(p - 0.5) >= SURE - 0.5 for p in said]
        # Where the views contradict each other, neither teaches.
        apart = sure[0] & sure[1] & ((said[0] > 0.5) != (said[1] > 0.5))
        return [(sure[other] & ~apart, (said[other] > 0.5).astype(float)) for other in (1, 0)]


def _lesson_shapes(pool: DataFrame, teachers: list[Teachers], views: list[Logistic]) -> tuple[list[np.ndarray], list[int]]:
    """For each view the shape of its loss over all lessons so far, and their
    number. ``pool`` holds turn (the round that labels the row) and features."""
    sizes = [len(view.weights) for view in views]
    ends = np.cumsum([n * (n + 1) for n in sizes])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, counts = [np.zeros((n, n + 1)) for n in sizes], np.zeros(len(sizes))
        for batch in batches:
            turns, x = batch.column(0).to_numpy(), _both_views(batch.column(1).flatten().to_numpy())
            for turn, teacher in enumerate(teachers):
                rows = [view[turns == turn] for view in x]
                for i, (sure, labels) in enumerate(teacher.lessons(rows)):
                    shapes[i] += views[i].loss_shape(rows[i][sure], labels[sure])
                    counts[i] += sure.sum()
        yield _row(np.concatenate([*(shape.ravel() for shape in shapes), counts]))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1] + len(sizes))
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
        yield _row(total)

    parts = pool.mapInArrow(sums, "sums array<double>").repartition(_ADDERS).mapInArrow(added, "sums array<double>").toArrow()
    total = sum((row.values.to_numpy() for row in parts["sums"]), np.zeros(ends[-1] + len(sizes)))
    *shapes, counts = np.split(total, ends)
    return [shape.reshape(n, n + 1) for shape, n in zip(shapes, sizes, strict=True)], counts.astype(int).tolist()


def _row(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64()))], ["sums"])


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: DataFrame) -> QualityModel:
    """Train on (content, metadata) inputs with labels ``y``, and on ``pool``
    (see ``_lesson_shapes``). Every fifth labelled row of each class only
    calibrates: the views' certainty in each round, and their combination. With
    fewer than ten rows of a class, all rows do both. However many lessons
    there are, together they weigh no more than the labelled rows."""
    if len(set(y.tolist())) < 2:
        return QualityModel()
    few = min(np.bincount(y.astype(int))) < 10
    held = few | (np.where(y > 0, np.cumsum(y > 0), np.cumsum(y == 0)) % 5 == 0)
    learnt = few | ~held
    # A source without labels has no spread; the metadata view must not trust it blindly.
    views = [Logistic.fit(x[learnt], y[learnt], least) for x, least in zip(labelled, (1e-3, 0.2), strict=True)]
    teachers, counts = [], [0, 0]
    for _ in range(ROUNDS):
        teachers.append(Teachers(views, [Logistic.fit(view.margin(x[held])[:, None], y[held])
                                         for view, x in zip(views, labelled, strict=True)]))
        for _ in range(STEPS):
            shapes, counts = _lesson_shapes(pool, teachers, views)
            views = [view.improved(view.loss_shape(x[learnt], y[learnt]) + shape * min(1.0, learnt.sum() / max(count, 1)))
                     for view, x, shape, count in zip(views, labelled, shapes, counts, strict=True)]
    margins = np.column_stack([view.margin(x[held]) for view, x in zip(views, labelled, strict=True)])
    return QualityModel(views, Logistic.fit(margins, y[held]), counts[::-1])


def _feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    """Features of a batch whose last columns are text, lang, source and n_chars."""
    text, *metadata = batch.columns[-4:]
    rows = [content_view(t.as_py()) + metadata_view(*row)
            for t, row in zip(text, zip(*(c.to_pylist() for c in metadata), strict=True), strict=True)]
    return np.array(rows, np.float32).reshape(-1, CONTENT_SIZE + METADATA_SIZE)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(_feature_rows(batch)), pa.list_(pa.float32()))],
                                         ["doc_id", "features"])


_INPUT = ("text", "lang", "source", "n_chars")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad) and ``docs``
    (doc_id, text, lang, source, n_chars). About LABELLED labelled rows are used
    at most; a rare label is used more often than its share, so that its examples
    are not lost. All documents without a label take part in the co-training."""
    usable = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    first = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(n)
    known = first(usable, LABELLED).union(first(usable.where("quality = 0"), LEAST_OF_EACH)).union(
        first(usable.where("quality = 1"), LEAST_OF_EACH)).distinct()
    features = stored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), *_INPUT).mapInArrow(
        _features, "doc_id long, features array<float>"), "quality_features")
    rows = features.join(F.broadcast(known), "doc_id").select(F.col("quality").cast("double").alias("quality"), "features").toArrow()
    pool = stored(features.join(usable.select("doc_id").distinct(), "doc_id", "left_anti").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).cast("int").alias("turn"), "features"), "quality_features")
    return co_train(_both_views(rows["features"].combine_chunks().flatten().to_numpy()), rows["quality"].to_numpy(), pool)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row of ``docs`` (doc_id: long, text, lang, source, n_chars).

    Returns doc_id, score (0 to 1, higher for likelier good) and kept (score of
    LEAST_SCORE or more). Null metadata counts as a value of its own; null and
    blank texts are judged as texts without words. Repeated rows repeat; other
    columns are ignored.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(*_both_views(_feature_rows(batch))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array(score >= LEAST_SCORE, pa.bool_())],
                ["doc_id", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_INPUT).mapInArrow(
        scores, "doc_id long, score double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score is LEAST_SCORE or more, with their columns."""
    model = fit(docs, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = _both_views(_feature_rows(batch.select(list(_INPUT))))
            yield batch.filter(pa.array(model.score(*views) >= LEAST_SCORE, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
