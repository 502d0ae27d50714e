"""Text quality classifier: a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one for each feature and one for each of a
few pairs of features. Cyclic boosting learns them: round after round, each
table in turn gets a shallow tree fitted to what the others leave unexplained,
scaled by a small learning rate. A score is a bin look-up and an addition per
table, done for whole batches, and each table can be read on its own.

Training rows are a bounded sample (``TRAINING_ROWS``), because a few dozen
tables of at most 64 cells are settled by some ten thousand rows. Scoring reads
every text whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stardepot.llm.shared import by_size, record_batch, table

TRAINING_ROWS = 20_000
THRESHOLD = 0.7  # a score from here on counts as good quality

FEATURES = [
    "log_length", "upper", "digits", "symbols", "bars", "marks", "spaces", "word_length", "distinct_words",
    "distinct_lines", "line_length", "longest_word",
]
_KINDS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`{}~[]", b"|", b"!?", b" \n\t\r"), 1):
    _KINDS[list(_characters)] = _kind


def text_features(text: str | None) -> list[float]:
    """The features named in ``FEATURES``; all zero for a null or empty text."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode()
    shares = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7)[1:] / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return [
        np.log(len(data)), *shares, len(data) / n, len(set(words)) / n**0.8, len(set(lines)) / len(lines),
        np.log(len(data) / len(lines) + 1), np.log(max(map(len, words), default=0) + 1),
    ]


class AdditiveModel(NamedTuple):
    """``tables[i]`` has a cell for each bin of the feature, or pair of features, in ``terms[i]``."""

    intercept: float
    edges: list[np.ndarray]  # of each feature's bins
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``features``."""
        bins = _binned(features, self.edges)
        total = np.full(len(features), self.intercept)
        for term, cells in zip(self.terms, self.tables):
            total += cells[tuple(bins[f] for f in term)]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(edges)]


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Newton steps of a tree over the cells of a table: the best cuts along its axes, one after another."""
    out = np.zeros(gradient.shape)
    boxes = [tuple(slice(0, n) for n in gradient.shape)]
    worth = lambda g, w: g * g / (w + 1)

    def best_cut(box: tuple[slice, ...]) -> tuple[float, int, int]:
        g, w, found = gradient[box], weight[box], (0.0, 0, 0)
        for axis in range(g.ndim):
            rest = tuple(a for a in range(g.ndim) if a != axis)
            left_g, left_w = np.cumsum(g.sum(rest))[:-1], np.cumsum(w.sum(rest))[:-1]
            if len(left_g):
                gain = worth(left_g, left_w) + worth(g.sum() - left_g, w.sum() - left_w) - worth(g.sum(), w.sum())
                found = max(found, (float(gain.max()), axis, box[axis].start + int(gain.argmax()) + 1))
        return found

    while len(boxes) < leaves:
        (gain, axis, at), box = max(((best_cut(b), b) for b in boxes), key=lambda found: found[0])
        if gain <= 0:
            break
        boxes.remove(box)
        for side in (slice(box[axis].start, at), slice(at, box[axis].stop)):
            boxes.append((*box[:axis], side, *box[axis + 1 :]))
    for box in boxes:
        out[box] = gradient[box].sum() / (weight[box].sum() + 1)
    return out


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32, pairs: int = 6
) -> AdditiveModel:
    """Learn the tables from labelled rows; without rows of both labels every score is the share of good ones.

    Single features come first. The ``pairs`` whose tables then explain most of
    the remaining error are added and boosted in the same way.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [], [])
    inside = np.linspace(0, 1, bins + 1)[1:-1]
    for column in features.T if len(features) else np.zeros((len(FEATURES), 1)):
        model.edges.append(np.unique(np.quantile(column, inside)))
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    binned = _binned(features, model.edges)
    total = np.full(len(labels), model.intercept)

    def sums(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        shape, cells = tuple(len(model.edges[f]) + 1 for f in term), tuple(binned[f] for f in term)
        chance, flat = 1 / (1 + np.exp(-total)), np.ravel_multi_index(cells, shape)
        of = lambda values: np.bincount(flat, values, int(np.prod(shape))).reshape(shape)
        return of(labels - chance), of(chance * (1 - chance)), cells

    def boost(terms: list[tuple[int, ...]], leaves: int) -> None:
        tables = [np.zeros([len(model.edges[f]) + 1 for f in term]) for term in terms]
        for _ in range(rounds):
            for term, cells_of in zip(terms, tables):
                gradient, weight, cells = sums(term)
                step = rate * _tree(gradient, weight, leaves)
                cells_of += step
                total[:] += step[cells]
        model.terms.extend(terms)
        model.tables.extend(tables)

    def explained(term: tuple[int, ...]) -> float:
        gradient, weight, _ = sums(term)
        return float((_tree(gradient, weight, 4) * gradient).sum())

    boost([(f,) for f in range(features.shape[1])], leaves=3)
    boost(sorted(itertools.combinations(range(features.shape[1]), 2), key=explained)[-pairs:], leaves=4)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Model fitted to at most ``rows`` labelled documents that aren't held out, an even spread by hash."""
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            rows = zip(map(text_features, batch.column(1).to_pylist()), batch.column(0).to_pylist())
            yield record_batch(rows, features=pa.list_(pa.float64()), quality=pa.int32())

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most ``rows`` ids
    measured = texts.selectExpr("cast(quality as int)", "text").mapInArrow(measure, "features array<double>, quality int")
    found = measured.toPandas()
    order = sorted(range(len(found)), key=lambda i: (tuple(found["features"][i]), found["quality"][i]))
    features = np.array([found["features"][i] for i in order]).reshape(-1, len(FEATURES))
    return fit_additive_model(features, found["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with the ``score`` of each whole text; a null text scores as an empty one.

    All other columns stay as they are, but one named ``score`` is replaced.
    """
    scored = docs.drop("score")
    at = scored.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            features = np.array([text_features(text) for text in batch.column(at).to_pylist()])
            scores = model.score(features.reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return scored.mapInArrow(score, StructType([*scored.schema.fields, StructField("score", DoubleType())]))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_labels(docs, table(spark, folder, "labels"))
    scored = score_quality(docs.withColumn("held_out", held_out(F.col("doc_id"))), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
