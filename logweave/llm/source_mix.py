"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words.  A document's expected number of
copies is its source's target divided by the source's words, times the
document's own weight where one is given.  The whole part is allocated for
certain.  For the remaining fraction ``p`` the document draws a number ``u``
from a hash of its id and ranks by ``(u / (1 - u)) / (p / (1 - p))``, the
Pareto order.  The documents of smallest rank are taken until the source's
remaining words are used up.

No source is ever sorted as a whole.  A histogram of the ranks finds the slot
in which a source's words run out, and only that slot's documents are ordered
to find the exact cut.  With the cut known, every document decides for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import tables

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 20
SLOTS = 65_536


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to a table with one row ``(source, source_size)`` per source.

    The targets share ``share`` times all words by weight.  None exceeds
    ``max_repeats`` times its source's words, and what is cut off goes to the
    others by weight, until none is above.  Sources reach their limit in the
    order of limit over weight, so running sums in that order give the level
    at which the rest settle.  A null source comes last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    position = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), position.cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def _expected_copies(weight: Column, max_repeats: float) -> Column:
    """Copies per document, rounded so that a source at its limit has no fraction left to draw."""
    copies = F.round(F.try_divide(F.col("_target") * weight, F.col("_weighted_size")), 9)
    return F.least(F.lit(float(max_repeats)), F.coalesce(copies, F.lit(0.0)))


def _pareto_rank(fraction: Column, doc_id: Column, seed: int) -> Column:
    """The Pareto rank r as r / (1 + r), which lies between 0 and 1."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds, inclusion_odds = u / (1 - u), fraction / (1 - fraction)
    return odds / (odds + inclusion_odds)


def mix_plan(
    sized: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Per source its target and the last Pareto rank that the mix takes.

    ``sized`` holds ``doc_id, source, size`` and ``weight`` (1 for equal
    chances in a source).  Returns ``_source, _source_size, _weighted_size,
    _target, _cut``, one row per source.
    """
    sizes = tables.saved(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted_size"))
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_repeats)
    plan = tables.saved(
        targets.join(sizes.select(F.col("source").alias("s"), "weighted_size"), F.col("source").eqNullSafe(F.col("s"))).select(
            F.col("source").alias("_source"),
            F.col("source_size").alias("_source_size"),
            F.col("weighted_size").alias("_weighted_size"),
            F.col("target").alias("_target"),
        )
    )
    expected = _expected_copies(F.col("weight"), max_repeats)
    ranked = (
        tables.join_small(sized, plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("certain", F.floor(expected))
        .withColumn("fraction", expected - F.col("certain"))
        .withColumn("rank", F.when(F.col("fraction") > 0, _pareto_rank(F.col("fraction"), F.col("doc_id"), seed)).otherwise(F.lit(2.0)))
        .withColumn("slot", F.floor(F.col("rank") * SLOTS))
        .select("_source", "_target", "doc_id", "size", "certain", "rank", "slot")
    )
    histogram = ranked.groupBy("_source", "slot").agg(
        F.first("_target").alias("_target"), F.sum("size").alias("words"), F.sum(F.col("size") * F.col("certain")).alias("certain_words")
    )
    by_slot = Window.partitionBy("_source").orderBy("slot")
    room = F.col("_target") - F.sum("certain_words").over(Window.partitionBy("_source"))
    slots = tables.saved(
        histogram.withColumn("room", room - (F.sum("words").over(by_slot) - F.col("words")))
        .filter((F.col("room") >= 0) & (F.col("room") < F.col("words")) & (F.col("slot") < 2 * SLOTS))
        .select(F.col("_source").alias("s"), F.col("slot").alias("last_slot"), "room")
    )
    in_order = Window.partitionBy("_source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_slot = F.col("_source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("last_slot"))
    cuts = (
        tables.join_small(ranked, slots, same_slot)
        # A document is taken if that brings the source's words closer to the target.
        .withColumn("taken", F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("room"))
        .groupBy("s")
        .agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("cut"), F.first("last_slot").alias("last_slot"))
        .select("s", F.coalesce("cut", F.col("last_slot") / SLOTS - F.lit(2.0**-53)).alias("_cut"))
    )
    return tables.saved(
        plan.join(cuts, F.col("_source").eqNullSafe(F.col("s")), "left").drop("s").withColumn("_cut", F.coalesce("_cut", F.lit(1.0)))
    )


def with_copies(
    docs: DataFrame, plan: DataFrame, max_repeats: float = MAX_REPEATS, seed: int = SEED, weight: Column | None = None
) -> DataFrame:
    """Add the columns of ``plan`` and ``_copies``, how often the mix takes the row."""
    expected = _expected_copies(F.lit(1.0) if weight is None else weight, max_repeats)
    fraction = expected - F.floor(expected)
    extra = (fraction > 0) & (_pareto_rank(fraction, F.col("doc_id"), seed) <= F.col("_cut"))
    return tables.join_small(docs, plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", (F.floor(expected) + F.coalesce(extra, F.lit(False)).cast("int")).cast("int")
    )


def document_sizes(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``doc_id, source, size, weight`` per row; ``size`` counts the words, null text has none."""
    size = F.regexp_count(tables.text_of(), F.lit(tables.WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), (F.lit(1.0) if weight is None else weight).alias("weight"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it.

    Rows keep the columns of ``docs``, whatever their names.  Null sources
    form one source, null ids all draw the same number, rows equal in id are
    taken together, and an empty table gives an empty mix.
    """
    plan = mix_plan(tables.saved(document_sizes(docs)))
    # Whole rows travel in one column, so none of their names can clash.
    rows = docs.select("doc_id", "source", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))
    drawn = with_copies(rows, plan).filter("_copies > 0")
    return drawn.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, beside its source's size and target."""
    sized = tables.saved(document_sizes(tables.read(spark, tables_dir, "documents")))
    return with_copies(sized, mix_plan(sized)).select(
        "doc_id",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"),
        "source",
        F.col("_copies").alias("copies"),
    )
