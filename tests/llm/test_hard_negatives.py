"""Hard negatives against scoring every row."""

import numpy as np
import pytest

from logweave.llm import hard_negatives


def brute_force(rows, every):
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = (label, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in vector])
    result = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items()}
        ranked = sorted((i for i in usable if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if usable[i][0] == label][:5]:
            window = [i for i in ranked if usable[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            result += [(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(window[:3])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    made = rng.normal(0, 0.15, (900, 12)) + np.repeat(rng.normal(0, 0.2, (9, 12)), 100, 0)
    made[200:260] = made[200]
    table = [(i, [float(np.float32(x)) for x in v], int(l)) for i, (v, l) in enumerate(zip(made, rng.integers(0, 4, 900)))]
    odd = [(2000, None, 1), (2010, [None] * 12, 1), (2020, [float("nan")] * 12, 1), (2030, [float("inf")] * 12, 2), (2040, [0.0] * 12, 0), (2050, [0.5] * 3, 0), (2060, [0.5] * 12, None), (2070, [], 1)]
    return table + odd


def test_equals_brute_force(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows + rows[:30]], "vec_id long, embedding array<float>, label int, score int").repartition(3)
    want = brute_force(rows, 10)
    assert len(want) > 300
    assert sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, anchor_every=10).collect()) == want
    assert sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, anchor_every=10, anchors_per_pass=40).collect()) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_search_stops_before_all_rows_are_read():
    """With one dominant dimension the threshold drops below the places soon."""
    size = 5000
    vectors = np.column_stack([np.arange(size), np.arange(size) % 7])
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                read.append(len(key))
            return np.asarray(self)[key]

    block = hard_negatives.make_block(np.arange(size), np.zeros(size), vectors)._replace(vectors=vectors.view(Watched))
    best = hard_negatives.threshold_search(block, np.array([5, 1]), np.ones(size, bool), [(0, 2**40)], 3)
    scores = vectors @ [5, 1]
    assert sorted(scores[best[0]]) == sorted(scores)[-3:] and sum(read) < size / 4
