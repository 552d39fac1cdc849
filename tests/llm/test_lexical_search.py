"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np

from logweave.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    full, every = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    result = {}
    for item in {i for i, _ in queries}:
        asked = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * full // every if every else 10
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked & set(c))
            if score > 0:
                scores.append((-score, doc_id))
        result[item] = [(n + 1, d, -s) for n, (s, d) in enumerate(sorted(scores)[:top])]
    return {i: r for i, r in result.items() if r}


def found(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (str(r.item_id), r["rank"])):
        result.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return result


def test_ranks_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"w{int(i)}" for i in rng.zipf(1.3, 40_000) % 500]
    docs = [(i, " ".join(words[k : k + n])) for i, (k, n) in enumerate(zip(rng.integers(0, 39_000, 700), rng.integers(1, 120, 700)))]
    docs += [(1000 + i, "the same text w1 W2") for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "É漢字_x ñ1,É漢字"), (2004, "w3 " * 20_000)]
    queries = [(i, " ".join(words[k : k + n])) for i, (k, n) in enumerate(zip(rng.integers(0, 39_000, 20), rng.integers(1, 200, 20)))]
    queries += [(50, "W2 the"), (51, None), (52, "nowhere"), (53, "É漢字"), (50, "w1"), (50, "w1"), (None, "w7 w8")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = brute_force(docs, queries, 10)
    assert found(lexical_search.search(table, asked)) == want
    assert found(lexical_search.search(table, asked, queries_per_pass=9)) == want
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_masks_stop_early():
    """Only documents whose mask can still reach the result are scored."""
    terms, docs = np.arange(3), 900
    held = [np.arange(docs), np.arange(0, docs, 30), np.arange(0, docs, 90)]
    by_doc = np.concatenate([[t for t in range(3) if d in held[t]] for d in range(docs)])
    first = np.append(0, np.cumsum([sum(d in h for h in held) for d in range(docs)]))
    block = lexical_search.Postings(by_doc, first, np.full(len(by_doc), 10), np.concatenate(held), np.append(0, np.cumsum([len(h) for h in held])), np.full(3, 10))
    order, begins, bounds = lexical_search.presence_groups(block, terms, np.array([1, 5, 9]))
    assert list(bounds) == [150, 60, 10] and list(np.diff(begins)) == [10, 20, 870]
    rows, scores = lexical_search.best_documents(block, terms, np.array([1, 5, 9]), 10, np.arange(docs))
    assert list(rows) == list(range(0, docs, 90)) and set(scores) == {150}
