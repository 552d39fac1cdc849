"""Near-duplicate documents by MinHash with tensored banding.

Similar documents are found through tables whose keys combine MinHash values.
Instead of fresh values for every table, two small collections of half-keys
are computed and every pair of one half-key from each forms a table: with 14
half-keys in each collection, 84 MinHash values serve 196 tables.

Documents with equal shingle sets are merged first.  Then rounds follow.  In
every round a bucket has one speaker, and each document is compared with the
speaker from another group that it shares most buckets with.  Links found merge
groups at once, so a large group of copies costs one comparison per document.

When a round finds few more links, buckets of texts that are alike but not alike
enough still hold several groups.  There every pair between groups is settled
without comparing them all: each document orders its shingles from rare to
common, and two documents can only be similar enough if the rarest ones have
one in common at a place that leaves room for enough others.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables
from logweave.llm.words import Words, mixed, slices, split_words, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Half-keys per collection and MinHash values in each; at 75% similarity a pair is missed once in a thousand.
HALF_KEYS = 14
VALUES_PER_HALF = 3
#: Document ids up to which a list of them is sent to every executor (8 bytes each).
BROADCAST_IDS = 500_000
#: Rounds end when fewer than one in this many comparisons finds a link.
FEW_LINKS = 20
_SHINGLE_BITS = 48


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted 48-bit hashes, and where each row's begin.

    A row with fewer words than a shingle has has its whole text as the only one.
    """
    rows, count = len(words.first) - 1, words.per_row()
    hashes = np.append(word_hashes(words), np.zeros(SHINGLE_WORDS, np.uint64))
    row = np.repeat(np.arange(rows), count)
    left = np.repeat(words.first[1:], count) - np.arange(len(row))
    begins = np.flatnonzero((left >= SHINGLE_WORDS) | (np.arange(len(row)) == np.repeat(words.first[:-1], count)))
    value = np.zeros(len(begins), np.uint64)
    for k in range(SHINGLE_WORDS):
        value += np.where(left[begins] > k, mixed(hashes[begins + k], k + 1), np.uint64(0))
    key = (row[begins].astype(np.uint64) << np.uint64(_SHINGLE_BITS)) | (mixed(value) >> np.uint64(64 - _SHINGLE_BITS))
    key.sort()
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    first = np.searchsorted(key, np.arange(rows + 1, dtype=np.uint64) << np.uint64(_SHINGLE_BITS))
    return key & np.uint64((1 << _SHINGLE_BITS) - 1), first


def half_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row with shingles, its ``2 * HALF_KEYS`` half-keys."""
    filled = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(filled), 2 * HALF_KEYS), np.uint64)
    if not len(filled):
        return keys
    spread, factors = mixed(values), mixed(np.arange(2 * HALF_KEYS * VALUES_PER_HALF, dtype=np.uint64), 11) | np.uint64(1)
    for i, factor in enumerate(factors):
        turned = spread * factor
        turned ^= turned >> np.uint64(32)
        half = i // VALUES_PER_HALF
        keys[:, half] = mixed(keys[:, half] ^ np.minimum.reduceat(turned, filled), half)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, first = shingles(split_words(part["text"]))
            sizes = np.diff(first)
            sums = [np.append(np.uint64(0), np.cumsum(mixed(values, seed))) for seed in (21, 22)]
            identity = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            flat = half_keys(values, first).view(np.int64).reshape(-1)
            offsets = np.append(0, np.cumsum(np.where(sizes > 0, 2 * HALF_KEYS, 0))).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), *map(pa.array, identity), keys], names=["doc_id", "n_shingles", "set_a", "set_b", "halves"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, first = shingles(split_words(part["text"]))
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], sets], names=["doc_id", "shingles"])


def table_entries(sketches: DataFrame) -> DataFrame:
    """``(key, doc)`` for every table in which a document might meet another.

    Half-keys that no other document has can't lead to a meeting, so most
    documents form no table keys at all.
    """
    halves = tables.saved(sketches.select(F.col("doc_id").alias("doc"), F.posexplode("halves").alias("place", "half")))
    shared = halves.groupBy("place", "half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("place", "half")
    meeting = halves.join(shared, ["place", "half"])
    of = lambda side: F.collect_list(F.when(F.col("place") < HALF_KEYS if side == 0 else F.col("place") >= HALF_KEYS, F.struct("place", "half")))
    return (
        meeting.groupBy("doc")
        .agg(of(0).alias("left"), of(1).alias("right"))
        .select("doc", F.explode("left").alias("l"), "right")
        .select("doc", "l", F.explode("right").alias("r"))
        .select(F.xxhash64("l.place", "l.half", "r.place", "r.half").alias("key"), "doc")
    )


def connect(links: DataFrame) -> DataFrame:
    """``(doc, component)``: the smallest id reachable through ``links`` ``(a, b)``."""
    edges = tables.saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = tables.saved(edges.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["doc"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("doc") == F.col("a")).select("doc", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("doc").alias("v"), F.col("component").alias("beyond"))
        moved = tables.saved(lower.join(jump, F.col("via") == F.col("v")).select("doc", "old", F.least("via", "beyond").alias("component")))
        labels = moved.select("doc", "component")
        if not moved.filter("component < old").limit(1).count():
            return labels


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` ``(a, b, ...)`` whose shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    compared = pairs.join(one, "a").join(two, "b").select(*pairs.columns, common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both"))
    return compared.filter(100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("both") - F.col("common"))).drop("common", "both")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` ``(doc, component)`` after joining the components that ``links`` ``(a, b)`` connect."""
    joined = connect(links).select(F.col("doc").alias("component"), F.col("component").alias("joined"))
    return tables.saved(labels.join(joined, "component", "left").select("doc", F.coalesce("joined", "component").alias("component")))


def several_groups(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, doc, component)``: the buckets ``(key, doc)`` whose documents are in different components."""
    grouped = buckets.select("key", "doc").join(labels, "doc")
    ends = grouped.groupBy("key").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    return tables.saved(grouped.join(ends.filter("lowest <> highest").select("key"), "key"))


def next_comparisons(grouped: DataFrame, turn: int) -> DataFrame:
    """At most one pair per document: ``(a, b, of_a, of_b)`` with the pair's components.

    The first speaker of a bucket is its lowest document, later ones change
    with each turn.  Of all speakers outside its component a document meets the
    one that it shares most buckets with.
    """
    order = F.col("doc") if turn == 0 else F.xxhash64(F.lit(turn), "doc")
    speakers = grouped.groupBy("key").agg(F.min_by(F.struct(F.col("doc").alias("b"), F.col("component").alias("of_b")), order).alias("speaker"))
    met = grouped.join(speakers, "key").select(F.col("doc").alias("a"), F.col("component").alias("of_a"), "speaker.*").filter("of_a <> of_b")
    shared = met.groupBy("a", "of_a", "b", "of_b").agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy("a", "of_a").agg(F.max_by(F.struct("b", "of_b"), F.struct("n", "b")).alias("most")).select("a", "of_a", "most.*")


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """``(doc_id, shingle, size, place, indexed)``: the rarest shingles of each document, counted from 1.

    A set similar to another has at least 75% of its shingles in common with
    it, so the rarest quarter and one more hold a common one.  In the smaller
    set of a pair a seventh and one more are enough; these are ``indexed``.
    Shingles that only one of the documents has come first and are left out.
    """
    held = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ordered = held.join(shared, "shingle").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    size, placed = F.col("size"), F.posexplode("common").alias("nth", "entry")
    place = (size - F.size("common") + F.col("nth") + 1).alias("place")
    least = lambda share, whole: size - F.ceil(size * share / F.lit(whole)).cast("int") + 1
    return (
        ordered.select("doc_id", "size", "common", placed)
        .select("doc_id", F.col("entry.shingle").alias("shingle"), "size", place)
        .filter(F.col("place") <= least(SIMILARITY_PERCENT, 100))
        .withColumn("indexed", F.col("place") <= least(2 * SIMILARITY_PERCENT, 100 + SIMILARITY_PERCENT))
    )


def pairs_left(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` of documents in ``grouped`` that may be similar though in different components.

    Documents with equally many shingles that hold a shingle at the same place
    form a class.  Classes meet first, then the components in them and only
    then documents, so a shingle that very many documents share costs no more
    than there are different sizes and places.
    """
    labels = tables.saved(grouped.select(F.col("doc").alias("doc_id"), "component").distinct())
    entries = tables.saved(rarest_shingles(tables.keep_ids(sets, labels.select("doc_id"))).join(labels, "doc_id"))
    key = ["shingle", "size", "place"]
    ends = [F.min("component").alias("lowest"), F.max("component").alias("highest")]
    apart = entries.groupBy("shingle").agg(*ends).filter("lowest <> highest").select("shingle")
    classes = tables.saved(entries.groupBy(*key, "indexed").agg(*ends).join(apart, "shingle"))
    one, two = classes.filter("indexed").alias("one"), classes.alias("two")
    # If this is the first shingle in common, so many can be in common at most.
    most = 1 + F.least(F.col("one.size") - F.col("one.place"), F.col("two.size") - F.col("two.place"))
    similar = (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (F.col("one.size") + F.col("two.size"))
    several = (F.col("one.lowest") != F.col("two.highest")) | (F.col("one.highest") != F.col("two.lowest"))
    meeting = one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.size") <= F.col("two.size")) & similar & several)
    meeting = meeting.select("one.shingle", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("one", "two") for c in ("size", "place")])
    for last in ("component", "doc_id"):
        for side in ("one", "two"):
            names = {c: f"{side}_{c}" for c in ("size", "place", "component", "doc_id")}
            members = entries.select(*key, "component", *([last] if last == "doc_id" else [])).distinct().withColumnsRenamed(names)
            meeting = meeting.join(members, ["shingle", *[c for c in members.columns if c in meeting.columns and c != "shingle"]])
        meeting = meeting.filter("one_component <> two_component")
    return meeting.select(F.least("one_doc_id", "two_doc_id").alias("a"), F.greatest("one_doc_id", "two_doc_id").alias("b")).distinct()


def document_groups(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``(doc, component)`` for the documents of ``buckets`` ``(key, doc)``, given their ``sets``."""
    labels = tables.saved(buckets.select("doc", F.col("doc").alias("component")).distinct())
    for turn in count():
        buckets = several_groups(buckets, labels)
        compared = tables.saved(next_comparisons(buckets, turn))
        links = tables.saved(confirmed(compared, sets).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        found = links.count()
        labels = merged(labels, links) if found else labels
        if found * FEW_LINKS <= compared.count():
            break
    buckets = several_groups(buckets, labels)
    found = confirmed(tables.saved(pairs_left(buckets, sets)), sets)
    of = lambda end: labels.select(F.col("doc").alias(end), F.col("component").alias(f"of_{end}"))
    return merged(labels, tables.saved(found.join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    Documents are linked if their sets of five-word shingles (A to Z
    lower-cased) are at least 75% similar.  ``component_id`` is the smallest
    id reachable over links.  Null texts and texts without words are linked
    with nothing, texts of any length are compared whole, repeated rows share
    their component, an empty table gives an empty result, and other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    sketches = tables.saved(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, halves array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    distinct = tables.saved(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")))
    firsts = tables.keep_ids(sketches, distinct.select("doc_id")).dropDuplicates(["doc_id"])
    entries = table_entries(firsts)
    full = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    buckets = tables.saved(entries.join(full, "key").select("key", "doc"))

    ids = tables.saved(buckets.select("doc").distinct())
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = tables.saved(tables.keep_ids(texts, wanted).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))
    components = document_groups(buckets, sets)
    answers = distinct.join(components, distinct["doc_id"] == components["doc"], "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")
    )
    # Texts without words get a key of their own, which no answer has.
    keyed = sketches.drop("halves").withColumn("set_a", F.when(F.col("n_shingles") > 0, F.col("set_a")).otherwise(F.xxhash64("doc_id")))
    return keyed.join(answers, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns of ``docs``."""
    return tables.keep_ids(docs, near_duplicates(docs).filter("kept").select("doc_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
