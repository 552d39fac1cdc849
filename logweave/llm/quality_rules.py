"""Quality rules combined by weak supervision.

Each rule looks at one property of a document and votes that it is good, votes
that it is bad, or abstains.  No rule is trusted outright.  Expectation
maximisation estimates from all documents how often each rule is right, and
the posterior probability of being good decides.  Votes take few combinations, so the estimation runs on the number of
documents per combination, whatever the size of the corpus.

Everything is computed with built-in expressions, each document in its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
GOOD, ABSTAIN, BAD = 1, 0, -1
#: Languages whose function words are known, and some of these words.
LANGUAGES = ("en", "fr", "de", "es")
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "pour",
    "der", "die", "das", "und", "den", "von", "mit", "ist",
    "el", "los", "las", "en", "con", "por", "para", "una",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document; null text has none.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` and the counts the rules use besides: ``n_lines``,
    ``n_capitals``, ``n_sentence_ends``, ``n_function_words``, and
    ``listed_language``, whether the language's function words are known.
    """
    text = tables.text_of()
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    listed = F.coalesce(F.col("lang").isin(*LANGUAGES), F.lit(False))
    split = docs.select("doc_id", listed.alias("listed_language"), text.alias("text"), F.when(trimmed != "", F.split(trimmed, tables.WHITE_SPACE)).otherwise(F.array().cast("array<string>")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[.?!]+")).alias("n_sentence_ends"),
        "listed_language",
        F.size(F.array_intersect(F.split(F.lower("text"), tables.WHITE_SPACE), F.array(*map(F.lit, FUNCTION_WORDS)))).alias("n_function_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Joining neighbours' hashes three times gives one hash per window of eight words.
    joined = lambda column, shift: F.zip_with(column, F.slice(column, shift + 1, F.size(column)), lambda a, b: F.xxhash64(a, b))
    windowed = counted
    for shift in (1, 2, 4):
        windowed = windowed.withColumn("hashes", joined("hashes", shift))
    windowed = windowed.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.slice("hashes", 1, F.col("n_words").cast("int") - (WINDOW - 1)))).drop("hashes")
    # Equal windows become neighbours when sorted; most documents have none and skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    same = lambda e, i: (e["w"] == F.get("ordered", i - 1)["w"]) | (e["w"] == F.get("ordered", i + 1)["w"])
    found = ordered.withColumn("found", F.sort_array(F.transform(F.filter("ordered", lambda e, i: F.coalesce(same(e, i), F.lit(False))), lambda e: e["i"])))
    covered = F.aggregate(
        F.transform("found", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b
    )
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_capitals",
        "n_sentence_ends",
        "n_function_words",
        "listed_language",
    )


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the columns of :func:`text_statistics`.

    Most rules can only tell that something is wrong and abstain otherwise.
    Running text is recognised by its function words where they are known.
    """
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    against = lambda broken: F.when(broken, BAD).otherwise(ABSTAIN)
    length, ends = per_word("word_chars"), per_word("n_sentence_ends")
    judged = F.col("n_words") >= MIN_WORDS
    return {
        "word_length": against((length < 2.5) | (length > 12)),
        "symbols": against(per_word("n_symbols") > 0.1),
        "repeated_lines": against(F.try_divide("n_dup_lines", "n_lines") > 0.5),
        "repeated_words": against(per_word("n_repeat_words") > 0.25),
        "capitals": against(F.try_divide("n_capitals", "word_chars") > 0.4),
        "sentences": against(judged & ((ends < 0.005) | (ends > 0.6))),
        "function_words": F.when(F.col("n_function_words") >= 3, GOOD).when(judged & F.col("listed_language") & (F.col("n_function_words") < 1), BAD).otherwise(ABSTAIN),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], steps: int = 100) -> list[float]:
    """How often each rule's votes are right, from the documents per combination of votes.

    Starts by trusting every rule nine times in ten.  Accuracies stay between
    0.55 and 0.999: a rule is never worth less than a guess nor beyond doubt.
    """
    accuracies = [0.9] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(steps):
        right, voted = [9.0] * len(accuracies), [10.0] * len(accuracies)
        for votes, documents in patterns:
            good = 1 / (1 + math.exp(-sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracies))))
            for k, vote in enumerate(votes):
                if vote != ABSTAIN:
                    voted[k] += documents
                    right[k] += documents * (good if vote == GOOD else 1 - good)
        accuracies = [min(0.999, max(0.55, r / n)) for r, n in zip(right, voted)]
    return accuracies


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics, votes and the probability of being good for every row of ``docs``.

    Adds to :func:`text_statistics` the columns ``votes`` (array),
    ``quality`` (the posterior, with even odds before any vote), ``base_failed`` (under 20 words, or over 30% of
    them in repeated passages) and ``kept``.  Reads ``doc_id``, ``text``
    and ``lang`` only.  Null and empty texts fail the base check, repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    statistics = tables.saved(text_statistics(docs).withColumn("votes", F.array(*[v.cast("int") for v in rule_votes().values()])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # At most 3 ** (number of rules) rows.
    patterns = [(tuple(r["votes"]), r["count"]) for r in statistics.groupBy("votes").count().orderBy("votes").collect()]
    log_odds = F.lit(0.0)
    for k, accuracy in enumerate(estimate_accuracies(patterns)):
        log_odds = log_odds + F.get("votes", F.lit(k)) * F.lit(math.log(accuracy / (1 - accuracy)))
    return (
        statistics.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is good enough to keep."""
    return judge_quality(tables.read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes"
    )
