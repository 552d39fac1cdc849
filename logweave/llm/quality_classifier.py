"""Quality classifier trained by co-training on two views of a document.

The text view sees which words a document uses.  The page view sees only what
surrounds them: source, language, length and layout.  Both start from labelled
documents.  In every round each classifier labels the documents of an
unlabelled pool that it is surest about, and the other one learns from them.
In the end both are calibrated on held-out labels, and their combined
probability scores every document of the corpus in one pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables
from logweave.llm.words import slices, split_words, word_hashes

#: Bounds of what the classifiers are fitted on; scoring covers every document.
MAX_LABELLED = 20_000
MAX_POOL = 10_000
ROUNDS = 3
#: A pseudo-label is passed on if its chance of being wrong is below this.
DOUBT = 0.03
PSEUDO_WEIGHT = 0.3
WORD_FEATURES = 1 << 18
#: Features whose shares among good and bad documents differ by fewer standard errors are noise.
LEAST_SIGNIFICANCE = 5.0
NAME_FEATURES = 64
LAYOUT_BINS = 16
THRESHOLD = 0.4

#: Kinds of bytes whose shares describe a text's layout.
_KINDS = np.full(256, 6, np.int64)
_KINDS[[*range(97, 123), *range(0x80, 0x100)]] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[*b".,;:?!'\"()-"]] = 3
_KINDS[10] = 4
_KINDS[[32, 9, 11, 12, 13]] = 5


class Rows(NamedTuple):
    """Features that each row has: their numbers, and where each row's begin."""

    features: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        counts = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(counts)])
        return Rows(self.features[np.repeat(self.first[rows] - first[:-1], counts) + np.arange(first[-1])], first)


    def only(self, wanted: np.ndarray) -> Rows:
        kept = wanted[self.features]
        return Rows(self.features[kept], np.concatenate([[0], np.cumsum(kept)])[self.first])


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: Rows) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[rows.features])])
        return self.bias + sums[rows.first[1:]] - sums[rows.first[:-1]]


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def text_view(part: pa.RecordBatch) -> Rows:
    """The distinct words of each row, hashed."""
    words = split_words(part["text"])
    row = np.repeat(np.arange(len(part)), words.per_row())
    key = np.unique(row * WORD_FEATURES + (word_hashes(words) % np.uint64(WORD_FEATURES)).astype(np.int64))
    return Rows((key % WORD_FEATURES).astype(np.int32), np.searchsorted(key, np.arange(len(part) + 1) * WORD_FEATURES))


def page_view(part: pa.RecordBatch) -> Rows:
    """Source, language, length, word length and shares of kinds of bytes, each as one of a few steps."""
    words = split_words(part["text"], lower=False)
    size = pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(part)), size)
    kinds = np.bincount(row * 7 + _KINDS[words.data], minlength=7 * len(part)).reshape(-1, 7)
    log_step = lambda value, steps: np.clip(np.log2(value + 1e-9) * steps + LAYOUT_BINS, 0, LAYOUT_BINS - 1).astype(np.int64)
    columns = [log_step((size + 1) / 2**17, 1), log_step((size + 1) / (words.per_row() + 1) / 32, 4)]
    columns += [log_step(kinds[:, k] / (size + 1), 2) for k in range(7)]
    features = [c + LAYOUT_BINS * i for i, c in enumerate(columns)]
    for i, name in enumerate(("source", "lang")):
        hashed = [zlib.crc32((value or "").encode()) % NAME_FEATURES for value in part[name].to_pylist()]
        features.append(np.array(hashed, np.int64) + LAYOUT_BINS * len(columns) + NAME_FEATURES * i)
    return Rows(np.stack(features, 1).reshape(-1).astype(np.int32), np.arange(len(part) + 1) * len(features))


PAGE_FEATURES = 9 * LAYOUT_BINS + 2 * NAME_FEATURES


def fit(rows: Rows, label: np.ndarray, weight: np.ndarray, size: int, passes: int = 8, batch: int = 128) -> Model:
    """Logistic regression by adaptive gradient steps over small batches."""
    counts = [np.bincount(rows.take(np.flatnonzero(label == y)).features, minlength=size) for y in (0, 1)]
    totals = [max(1, (label == y).sum()) for y in (0, 1)]
    overall = sum(counts) / len(label)
    spread = np.sqrt(overall * (1 - overall) * (1 / totals[0] + 1 / totals[1])) + 1e-9
    telling = np.abs(counts[0] / totals[0] - counts[1] / totals[1]) / spread >= LEAST_SIGNIFICANCE
    rows = rows.only(telling)
    weights, seen, bias, bias_seen = np.zeros(size), np.full(size, 1e-3), 0.0, 1e-3
    order = np.random.default_rng(1)
    for _ in range(passes):
        shuffled = order.permutation(len(label))
        for at in range(0, len(label), batch):
            chosen = shuffled[at : at + batch]
            part = rows.take(chosen)
            error = (_chance(Model(weights, bias).log_odds(part)) - label[chosen]) * weight[chosen]
            found, where = np.unique(part.features, return_inverse=True)
            slope = np.bincount(where, np.repeat(error, np.diff(part.first))) + 1e-4 * weights[found]
            seen[found] += slope**2
            weights[found] -= 0.3 * slope / np.sqrt(seen[found])
            bias_seen += error.sum() ** 2
            bias -= 0.3 * error.sum() / np.sqrt(bias_seen)
    return Model(weights, bias)


def calibrate(log_odds: np.ndarray, label: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights that turn columns of log-odds, and a constant, into one calibrated log-odds."""
    x = np.column_stack([np.clip(log_odds, -20, 20), np.ones(len(label))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = _chance(x @ weights)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (chance - label) + 1e-2 * weights)
    return weights


def co_train(text: Rows, page: Rows, label: np.ndarray, rounds: int = ROUNDS) -> tuple[Model, Model, np.ndarray]:
    """Both views' models and the weights that combine them.

    ``label`` is 1, 0 or, in the pool, -1.  A fifth of the labelled rows is
    held out for calibration.
    """
    views, sizes = (text, page), (WORD_FEATURES, PAGE_FEATURES)
    labelled, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    held_out, known = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    learned = [(known, label[known].astype(float), np.ones(len(known)))] * 2
    for turn in range(rounds + 1):
        models = [fit(view.take(rows), y, w, size) for view, size, (rows, y, w) in zip(views, sizes, learned)]
        scales = [calibrate(m.log_odds(v.take(held_out))[:, None], label[held_out]) for m, v in zip(models, views)]
        if turn == rounds:
            break
        sure = []
        for model, view, (slope, shift) in zip(models, views, scales):
            chance = _chance(model.log_odds(view.take(pool)) * slope + shift)
            certain = (chance < DOUBT) | (chance > 1 - DOUBT)
            sure.append((np.append(known, pool[certain]), np.append(label[known], chance[certain] > 0.5), np.append(np.ones(len(known)), np.full(certain.sum(), PSEUDO_WEIGHT))))
        learned = sure[::-1]
    both = np.column_stack([m.log_odds(v.take(held_out)) for m, v in zip(models, views)])
    return models[0], models[1], calibrate(both, label[held_out])


def sample_for_fitting(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_pool: int = MAX_POOL) -> DataFrame:
    """At most ``max_labelled`` labelled documents and ``max_pool`` others, drawn by a hash of their id."""
    drawn = F.xxhash64(F.lit("fit"), "doc_id")
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("doc_id is not null and label is not null")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).orderBy(drawn).limit(max_labelled)
    others = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(drawn).limit(max_pool)
    chosen = tables.saved(known.unionByName(others.withColumn("label", F.lit(-1))))
    # Two bounded draws: small enough for every executor.
    return docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, **bounds: int) -> tuple[Model, Model, np.ndarray]:
    """Co-train on ``labels`` ``(doc_id, label)``, where 1 is good and 0 bad."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                views = [[v.features[a:b].tobytes() for a, b in zip(v.first, v.first[1:])] for v in (text_view(part), page_view(part))]
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(views[0], pa.binary()), pa.array(views[1], pa.binary())], names=["label", "text", "page"])

    rows = sample_for_fitting(docs, labels, **bounds).mapInArrow(features, "label int, text binary, page binary").toArrow()
    label = rows["label"].to_numpy().astype(np.int64)
    # The order in which tasks finish must not matter.
    keys = [zlib.crc32(v.as_py()) for v in rows["text"]]
    order = np.lexsort((label, keys)) if len(label) else np.empty(0, np.int64)
    views = []
    for name in ("text", "page"):
        values = [v.as_py() for v in rows[name]]
        sizes = np.array([len(v) // 4 for v in values], np.int64)
        views.append(Rows(np.frombuffer(b"".join(values), np.int32), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)).take(order))
    label = label[order]
    if not ((label == 1).any() and (label == 0).any()):
        nothing = Model(np.zeros(WORD_FEATURES), 0.0), Model(np.zeros(PAGE_FEATURES), 0.0)
        return *nothing, np.array([0.0, 0.0, 0.0])
    return co_train(*views, label)


def chances(part: pa.RecordBatch, models: tuple[Model, Model, np.ndarray]) -> np.ndarray:
    """Each row's chance of being good."""
    text_model, page_model, combine = models
    odds = [np.clip(m.log_odds(v), -20, 20) for m, v in ((text_model, text_view(part)), (page_model, page_view(part)))]
    return _chance(odds[0] * combine[0] + odds[1] * combine[1] + combine[2])


def score_quality(docs: DataFrame, models: tuple[Model, Model, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``quality``, the chance of being good, and ``accepted`` per row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                quality = chances(part, models)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(quality), pa.array(quality >= threshold)], names=["doc_id", "quality", "accepted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "source", "lang").mapInArrow(score, f"doc_id {id_type}, quality double, accepted boolean")


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents fit for training are of good quality and not toxic."""
    return tables.read(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("label"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with the columns of ``docs``.

    Null texts, sources and languages count as empty.  Repeated rows are judged
    alike, labels of unknown documents are ignored, and without labels of both
    kinds every document is accepted.
    """
    models = train(docs, labels)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(chances(part, models) >= THRESHOLD))

    return docs.mapInArrow(select, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being fit for training, and whether it is accepted."""
    docs = tables.read(spark, tables_dir, "documents")
    return score_quality(docs, train(docs, training_labels(spark, tables_dir)))
