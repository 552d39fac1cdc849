"""Hard-negative mining with Fagin's threshold algorithm.

For contrastive training an anchor needs rows of other labels that are nearly
as close to it as its positives are.  Vectors are scaled to integers, so scores
are exact and runs agree.

The rows lie in blocks.  A block keeps its rows sorted along every dimension.
An anchor reads all these lists at once, each from the end at which its own
sign gives the highest products.  Rows met for the first time are scored in
full.  After each step the products at the lists' current positions add up to a
threshold that no row still unseen can exceed.  A window of wanted scores is
finished once the threshold is below the last score that it needs or no row is
left unseen, and the anchor stops when all its windows are.  The best rows of
all blocks are then ranked together.  Positives are searched for among the
lists of their own label only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import tables

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95
ANCHOR_EVERY = 50
#: Anchors searched for in one pass over the rows.
ANCHORS_PER_PASS = 4096
#: Rows read from every list in the first step; each further step reads as many again as all before.
FIRST_STEP = 64


class Block(NamedTuple):
    """Rows with their ids, labels and vectors, and sorted lists of them.

    The first lists hold the rows by rising component, one list per dimension,
    and as many more hold them by falling component.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray


def make_block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
    rising = np.argsort(vectors.T, axis=1)
    return Block(ids, labels, vectors, np.concatenate([rising, rising[:, ::-1]]))


def usable_rows(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, vector)`` with integer components, for rows that can be scored.

    Left out are rows without id or label, and those whose vector is null or
    holds a component that is null or not finite.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with 0."""
    sizes = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy()
    result = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    result[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return result


def threshold_search(block: Block, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], wanted: int) -> list[np.ndarray]:
    """For each window ``(lowest, highest)`` of scores the ``wanted`` best eligible rows, as positions.

    Rows come by falling score, then by rising id.
    """
    size, scores = len(block.ids), np.zeros(len(block.ids), block.vectors.dtype)
    # Sorted access along every dimension, from the end that suits the anchor's sign.
    used = np.flatnonzero(anchor)
    lists = np.where(anchor[used] > 0, used + len(anchor), used)
    seen = np.zeros(size, bool)
    least = min(lowest for lowest, _ in windows)
    read, upto = 0, min(size, FIRST_STEP)
    while True:
        met = seen.copy()
        met[block.lists[lists, read:upto]] = True
        if not len(used):
            met[:] = True  # an anchor of zeros has no lists to read
        new = np.flatnonzero(met & ~seen)
        seen = met
        scores[new] = block.vectors[new] @ anchor
        threshold = (block.vectors[block.lists[lists, upto - 1], used] * anchor[used]).sum()
        complete = upto == size or bool(seen.all())
        found = np.flatnonzero(seen & eligible & (scores >= least))
        if complete or all(threshold < highest for _, highest in windows):
            found = found[np.lexsort((block.ids[found], -scores[found]))]
            falling_scores = -scores[found]
            results, finished = [], True
            for lowest, highest in windows:
                start = np.searchsorted(falling_scores, -highest, "left")
                end = np.searchsorted(falling_scores, -lowest, "right")
                best = found[start : max(start, min(end, start + wanted))]
                results.append(best)
                needed = scores[best[-1]] if len(best) == wanted else lowest
                finished &= bool(threshold < needed)
            if finished or complete:
                return results
        read, upto = upto, min(size, 2 * upto)


def search_blocks(blocks: DataFrame, anchors: pa.Table, width: int, windows: list[list[tuple[int, int]]], same_label: bool, wanted: int) -> DataFrame:
    """``(anchor, window, vec_id, score)``: each block's best rows for every window of every anchor."""
    anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    anchor_vectors = matrix(anchors["vector"].combine_chunks(), width)
    schema = "anchor int, window int, vec_id long, score long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchor_vectors).max(initial=0)) * width
            # Floating-point products are faster, and exact up to these sums.
            number = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
            block = make_block(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors.astype(number))
            of_label: dict[int, Block] = {}
            rows: list[tuple[np.ndarray, ...]] = []
            for i, vector in enumerate(anchor_vectors.astype(number)):
                if not windows[i]:
                    continue
                label, searched = anchor_labels[i], block
                if same_label:
                    if label not in of_label:
                        own = block.labels == label
                        of_label[label] = make_block(*(c[own] for c in block[:3]))
                    searched = of_label[label]
                if not len(searched.ids):
                    continue
                eligible = ((searched.labels == label) == same_label) & (searched.ids != anchor_ids[i])
                for w, best in enumerate(threshold_search(searched, vector, eligible, windows[i], wanted)):
                    rows.append((np.full(len(best), i), np.full(len(best), w), searched.ids[best], searched.vectors[best] @ vector))
            if rows:
                columns = [np.concatenate(c).astype(t) for c, t in zip(zip(*rows), (np.int32, np.int32, np.int64, np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "vec_id", "score"])

    return blocks.mapInArrow(find, schema)


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(
    rows: DataFrame,
    anchor_every: int = ANCHOR_EVERY,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    anchors_per_pass: int = ANCHORS_PER_PASS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows whose id is divisible by ``anchor_every``.  Each has
    as positives its closest other rows of the same label, and for each of them
    the closest rows of other labels that score between 50% and 95% of it.
    Equal scores are ranked by id.

    Rows that :func:`usable_rows` leaves out take no part, shorter vectors are
    filled up with 0, rows equal in id count as one
    (the one of lowest label, then vector), an empty table gives an
    empty result, and columns other than ``vec_id, embedding, label`` are ignored.
    """
    usable = tables.saved(usable_rows(rows).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    width = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    anchors = usable.filter(F.col("vec_id") % anchor_every == 0)
    passes = max(1, math.ceil(anchors.count() / anchors_per_pass))
    results = None
    for turn in range(passes):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow()
        found = _mine(usable, chosen, width, positives, negatives)
        results = found if results is None else results.unionByName(found)
    return results


def _mine(usable: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int) -> DataFrame:
    """The hard negatives of a bounded number of anchors."""
    any_score = [[(-(2**62), 2**62)]] * len(anchors)
    near = tables.saved(_ranked(search_blocks(usable, anchors, width, any_score, True, positives), positives))
    windows: list[list[tuple[int, int]]] = [[] for _ in range(len(anchors))]
    for row in near.orderBy("anchor", "rank").collect():
        # Whole scores within the two percentages, rounded inwards.
        windows[row["anchor"]].append((-(-LEAST_PERCENT * row["score"] // 100), MOST_PERCENT * row["score"] // 100))
    far = _ranked(search_blocks(usable, anchors, width, windows, False, negatives), negatives)
    ids = anchors["vec_id"].to_pylist()
    anchor_ids = near.sparkSession.createDataFrame(list(enumerate(ids)), "anchor int, anchor_id long")
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return tables.saved(
        far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(pairs, ["anchor", "window"])
        .join(F.broadcast(anchor_ids), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
