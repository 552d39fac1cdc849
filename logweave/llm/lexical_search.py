"""Ranked lexical search by presence masks.

Each query's documents are grouped by their presence mask: which of the
query's terms they hold.  All documents of a mask share an upper bound of
their score, the sum of the most that each present term adds anywhere.  Masks
are evaluated by falling bound, and as soon as a mask's bound is below the
score of the last place, neither it nor any later mask can change the result.

Documents are cut into terms once, and only the terms that queries ask for are
kept.  Each task ranks its own documents for every query, and the few best of
every task are ranked again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import tables
from logweave.llm.words import slices, split_words, word_hashes

TOP = 10
#: Weights of term frequency and document length.
LENGTH_SHARE = 90
FULL = 1_000_000_000
#: Queries answered in one pass over the documents.
QUERIES_PER_PASS = 2000
#: Terms of a query in one step of the grouping by mask.
MASK_BITS = 32

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Postings(NamedTuple):
    """Which terms the documents of a block hold, by document and by term.

    ``impact`` is what a term adds to a document's score before the term's weight.
    """

    by_doc: np.ndarray
    doc_first: np.ndarray
    impact: np.ndarray
    by_term: np.ndarray
    term_first: np.ndarray
    most: np.ndarray


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms of a text column, and where each row's begin."""
    terms = split_words(texts, between=_BETWEEN)
    return word_hashes(terms), terms.first


def matched_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: a document's number of terms, and those in the sorted ``vocabulary``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = term_hashes(part["text"])
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                found = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                row = np.repeat(np.arange(len(part)), np.diff(first))[found]
                key, counts = np.unique(row * max(len(vocabulary), 1) + at[found], return_counts=True)
                edges = pa.array(np.searchsorted(key, np.arange(len(part) + 1) * max(len(vocabulary), 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (key % max(len(vocabulary), 1), counts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(first)), *lists], names=["doc_id", "n", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")


def index_block(batch: pa.RecordBatch, documents: int, all_terms: int, vocabulary_size: int) -> Postings:
    """The postings of a batch of :func:`matched_terms`, given the corpus's documents and terms."""
    terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    sizes = batch["terms"].value_lengths().to_numpy()
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n"].to_numpy() * documents // max(all_terms, 1)
    doc = np.repeat(np.arange(len(batch)), sizes)
    impact = FULL * counts // (1000 * counts + 8 * length[doc])
    order = np.argsort(terms, kind="stable")
    term_first = np.searchsorted(terms[order], np.arange(vocabulary_size + 1))
    most = np.zeros(vocabulary_size, np.int64)
    np.maximum.at(most, terms, impact)
    return Postings(terms, np.append(0, np.cumsum(sizes)), impact, doc[order], term_first, most)


def presence_groups(block: Postings, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents grouped by which of ``terms`` they hold: documents, where each group begins, and its score's bound.

    Groups come by falling bound; documents without any of the terms are left out.
    """
    mask = np.zeros(len(block.doc_first) - 1, np.int64)
    bound = np.zeros(len(mask), np.int64)
    for at in range(0, len(terms), MASK_BITS):
        bits = np.zeros(len(mask), np.int64)
        for bit, term in enumerate(terms[at : at + MASK_BITS]):
            holds = block.by_term[block.term_first[term] : block.term_first[term + 1]]
            bits[holds] |= 1 << bit
            bound[holds] += weights[at + bit] * block.most[term]
        mask = np.unique((mask << MASK_BITS) | bits, return_inverse=True)[1] if at or len(terms) > MASK_BITS else bits
    docs = np.flatnonzero(bound)
    order = docs[np.lexsort((mask[docs], -bound[docs]))]
    begins = np.flatnonzero(np.append(True, mask[order][1:] != mask[order][:-1])) if len(order) else np.empty(0, np.int64)
    return order, np.append(begins, len(order)), bound[order[begins]]


def best_documents(block: Postings, terms: np.ndarray, weights: np.ndarray, top: int, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of the block and their scores; of equal scores the lower ``tie`` goes first."""
    docs, first, bounds = presence_groups(block, terms, weights)
    weight_of = np.zeros(len(block.most), np.int64)
    weight_of[terms] = weights
    scores, done, least = np.empty(0, np.int64), 0, 1
    while done < len(bounds) and bounds[done] >= least:
        # Enough further masks to fill the places, then as many again each time.
        upto = max(done + 1, int(np.searchsorted(first, max(top, 2 * first[done]), "left")))
        upto = min(upto, done + int(np.searchsorted(-bounds[done:], -least, "right")))
        chosen = docs[first[done] : first[upto]]
        sizes = block.doc_first[chosen + 1] - block.doc_first[chosen]
        edges = np.append(0, np.cumsum(sizes))
        held = np.repeat(block.doc_first[chosen] - edges[:-1], sizes) + np.arange(edges[-1])
        scores = np.append(scores, np.add.reduceat(weight_of[block.by_doc[held]] * block.impact[held], edges[:-1]))
        done = upto
        if len(scores) >= top:
            least = max(1, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
    kept = np.lexsort((tie[docs[: len(scores)]], -scores))[:top]
    return docs[kept], scores[kept]


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the best ``top`` rows of ``docs`` for each of ``queries`` ``(item_id, text)``.

    Equal scores are ranked by ``doc_id``.  Rows of ``queries`` with the same id
    are one query, which asks for the terms of all their texts.  Null texts hold no terms, queries without a match give no row, repeated
    documents are ranked each, empty tables give an empty result, and further
    columns are ignored.
    """
    asked = queries.groupBy("item_id").agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    passes = max(1, math.ceil(asked.count() / queries_per_pass))
    asked = tables.saved(asked.withColumn("turn", F.pmod(F.xxhash64("item_id"), F.lit(passes))))
    found = [_search_once(docs, asked.filter(F.col("turn") == turn).select("item_id", "text").toArrow(), top) for turn in range(passes)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    id_type = queries.schema["item_id"].dataType
    return every.select(F.col("item_id").cast(id_type), "rank", "doc_id", "score")


def _search_once(docs: DataFrame, queries: pa.Table, top: int) -> DataFrame:
    """Answer a bounded number of queries in one pass."""
    hashes, first = term_hashes(queries["text"].combine_chunks())
    vocabulary = np.unique(hashes)
    matched = tables.saved(matched_terms(docs, vocabulary))
    total = matched.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for term, n in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)
    asked = [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(first, first[1:])]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = index_block(batch, total.documents, total.terms, len(vocabulary))
            by_id = pc.rank(batch["doc_id"], "ascending", null_placement="at_start", tiebreaker="first").to_numpy()
            for query, terms in enumerate(asked):
                rows, scores = best_documents(block, terms, weights[terms], top, by_id)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), query)), batch["doc_id"].take(pa.array(rows)), pa.array(scores)], names=["query", "doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ranked = matched.mapInArrow(rank, f"query long, doc_id {id_type}, score long")
    ids = docs.sparkSession.createDataFrame([(i, None if v is None else str(v)) for i, v in enumerate(queries["item_id"].to_pylist())], "query long, item_id string")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    # The ids of one pass are few.
    return tables.saved(ranked.join(F.broadcast(ids), "query").withColumn("rank", place).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
