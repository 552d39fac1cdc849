"""Grouping messages by text: near duplicates and learned templates.

Both work on distinct messages (with their line counts), never on pairs of
messages: similar messages meet through shared keys (LSH bands, generalised
templates), and every key is handled by aggregations, so a key shared by a
huge number of messages costs a partial aggregation rather than its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.clustering import connected_labels
from logweave.operators.similarity import band_keys, most_in_common, presence_bits, shingles
from logweave.plans.lines import parse_full_layout
from logweave.sources import tables

WILDCARD = "<*>"
BAND_SLICE = 500


def message_counts(lines: DataFrame, multi_word_only: bool = False) -> DataFrame:
    """``(message, lines)``: whole messages of full-layout lines, each line once."""
    full = parse_full_layout(lines, "message")
    if multi_word_only:
        full = full.filter(F.col("message").contains(" "))
    return full.groupBy("message").agg(F.count(F.lit(1)).alias("lines"))


# -- Near duplicates ----------------------------------------------------------------------------


def similar_sets(sets: DataFrame, bands: int, rows: int, similarity: float) -> DataFrame:
    """``(set_id, near)``: word sets that share a band and are at least ``similarity`` alike.

    The members of a band are compared with its lowest one first, which joins
    most of them into groups.  Then every pair from different groups of a band
    is compared, so sets of a band that are alike always end up connected.  A
    bit per word rules out most pairs, and large bands are shared by many tasks.
    """
    hashed = sets.select("set_id", band_keys(F.col("words"), bands, rows).alias("bands"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    hashed = hashed.withColumn("bits", presence_bits("words")).checkpoint(eager=True)
    banded = hashed.select("set_id", "words", "bits", F.explode("bands").alias("band")).checkpoint(eager=True)
    enough = lambda common, a, b: common >= F.lit(similarity) * (F.size(a) + F.size(b) - common)
    alike = lambda a, b: enough(F.size(F.array_intersect(a, b)), a, b)
    lowest = banded.groupBy("band").agg(F.min("set_id").alias("near"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", "near")
    heads = lowest.join(hashed.select(F.col("set_id").alias("near"), F.col("words").alias("near_words")), "near")
    links = banded.join(heads, "band").filter("set_id <> near").filter(alike("words", "near_words")).select("set_id", "near").distinct().checkpoint(eager=True)

    grouped = banded.join(link_groups(links), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    # Each pair has a member outside the band's largest group, so that group is never compared with itself.
    sizes = grouped.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    several = sizes.groupBy("band").agg(F.count(F.lit(1)).alias("groups"), F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("n")).filter("groups > 1")
    slices = (1 + F.floor(F.col("n") / BAND_SLICE)).alias("slices")
    members = grouped.join(several.select("band", "largest", slices), "band").checkpoint(eager=True)
    # Few rows make many pairs, so tasks are cut by rows and not by bytes.
    one = members.filter("label <> largest").withColumn("slice", F.pmod("set_id", "slices")).repartition(max(32, members.count() // 10_000), "band", "slice").alias("one")
    two = members.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).alias("two")
    apart = (F.col("one.band") == F.col("two.band")) & (F.col("one.slice") == F.col("two.slice")) & (F.col("one.label") != F.col("two.label"))
    a, b = F.col("one.words"), F.col("two.words")
    possible = enough(most_in_common(F.size(a), F.col("one.bits"), F.size(b), F.col("two.bits")), a, b)
    once = (F.col("two.label") == F.col("two.largest")) | (F.col("one.set_id") < F.col("two.set_id"))
    found = one.join(two, apart & once & possible & alike(a, b))
    ends = found.select(F.greatest("one.set_id", "two.set_id").alias("set_id"), F.least("one.set_id", "two.set_id").alias("near"))
    return links.unionByName(ends).distinct()


def link_groups(links: DataFrame) -> DataFrame:
    """``(set_id, label)``: the connected components of ``links``."""
    # Each link is a bucket of its two ends, named after the lower one.
    ends = links.select("set_id", "near").unionByName(links.select(F.col("near").alias("set_id"), "near"))
    return connected_labels(ends, "set_id", "near").select("set_id", "label")


def near_duplicate_messages(lines: DataFrame, bands: int = 40, rows: int = 4, similarity: float = 0.64) -> DataFrame:
    """Groups of multi-word messages that are nearly the same text.

    Messages with the same words, numbers aside, are one word set.  Sets that
    share an LSH band are linked if they are at least ``similarity`` alike,
    and groups are the connected components of those links.  With the default
    40 bands of 4 rows a pair of Jaccard similarity 0.64 is missed less than
    once in a thousand.  Returns ``(group_id, message, lines,
    group_messages, group_lines)`` for groups of two or more messages.
    """
    msgs = message_counts(lines, multi_word_only=True).withColumn("words", F.array_sort(shingles("message")))
    msgs = msgs.withColumn("set_id", F.xxhash64("words")).checkpoint(eager=True)
    sets = msgs.select("set_id", "words").distinct().checkpoint(eager=True)
    labels = link_groups(similar_sets(sets, bands, rows, similarity).checkpoint(eager=True))
    group_of = sets.select("set_id").join(labels, "set_id", "left").select("set_id", F.coalesce("label", "set_id").alias("group_id"))
    # A template holds many messages, so sizes are summed per set first.
    per_set = msgs.groupBy("set_id").agg(F.count(F.lit(1)).alias("messages"), F.sum("lines").alias("lines"))
    sizes = (
        per_set.join(group_of, "set_id")
        .groupBy("group_id")
        .agg(F.sum("messages").alias("group_messages"), F.sum("lines").alias("group_lines"))
        .filter(F.col("group_messages") >= 2)
    )
    answers = group_of.join(sizes, "group_id")
    return msgs.join(answers, "set_id").select("group_id", "message", "lines", "group_messages", "group_lines")


def near_duplicate_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_messages(tables.log_lines(spark, tables_dir))


# -- Templates ------------------------------------------------------------------------------------


def _masked_tokens(message: str = "message"):
    """Words of a message, with every word holding a digit replaced by the wildcard."""
    words = F.split(F.col(message), " ")
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(w))


def generalise_once(templates: DataFrame) -> DataFrame:
    """One round: each template may turn one varying word into the wildcard.

    For every template and word position, the candidate is the template with
    that word replaced.  A candidate shared by two or more templates marks a
    word that varies while the rest stays fixed.  Each template takes its
    candidate with the most templates behind it (then the lowest position).
    Input and output: ``(tokens, template)``.
    """
    n = F.size("template")
    text = lambda part: F.concat_ws("\u0001", part)

    def candidate(word: Column, i: Column) -> Column:
        # Named by a hash of its length, position and the words around it, so
        # only ids and hashes are shuffled, never a copy of the template.
        rest = F.slice("template", i + 2, F.greatest(n - i - 1, F.lit(0)))
        return F.when(word != WILDCARD, F.xxhash64(n, i, text(F.slice("template", F.lit(1), i)), text(rest)))

    named = templates.select("template").distinct().select(F.xxhash64("template").alias("_id"), F.transform("template", candidate).alias("_all"))
    cand = named.select("_id", F.posexplode("_all").alias("_pos", "_cand")).filter("_cand is not null")
    support = cand.groupBy("_cand").agg(F.count(F.lit(1)).alias("_support"))
    ranked = cand.join(support.filter("_support >= 2"), "_cand")
    best = ranked.groupBy("_id").agg(F.max_by("_pos", F.struct(F.col("_support"), -F.col("_pos"))).alias("_best"))
    widened = F.transform("template", lambda w, i: F.when(i == F.col("_best"), F.lit(WILDCARD)).otherwise(w))
    return templates.withColumn("_id", F.xxhash64("template")).join(best, "_id", "left").select(
        "tokens", F.when(F.col("_best").isNull(), F.col("template")).otherwise(widened).alias("template")
    )


def learn_templates(shapes: DataFrame) -> DataFrame:
    """``(tokens, template)``: the learned template of each distinct ``tokens``.

    Rounds of :func:`generalise_once` run until no template changes.  Every
    change adds a wildcard, so there are at most as many rounds as the longest
    template has words.
    """
    current = shapes.select("tokens").withColumn("template", F.col("tokens")).checkpoint(eager=True)
    while True:
        nxt = generalise_once(current).checkpoint(eager=True)
        changed = nxt.join(current.withColumnRenamed("template", "_old"), "tokens").filter(
            F.col("template") != F.col("_old")
        )
        if changed.limit(1).count() == 0:
            return current
        current = nxt


def message_template_mining(lines: DataFrame) -> DataFrame:
    """``(template, lines, messages, example)``: lines per learned template.

    Messages that differ only in words with digits are added up first, so
    the many one-word ids and numbers are a single row from then on.
    """
    shapes = (
        message_counts(lines)
        .groupBy(_masked_tokens("message").alias("tokens"))
        .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("messages"), F.min("message").alias("example"))
        .checkpoint(eager=True)
    )
    return (
        shapes.join(learn_templates(shapes), "tokens")
        .groupBy(F.concat_ws(" ", "template").alias("template"))
        .agg(F.sum("lines").alias("lines"), F.sum("messages").alias("messages"), F.min("example").alias("example"))
    )


def message_template_mining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_template_mining(tables.log_lines(spark, tables_dir))
