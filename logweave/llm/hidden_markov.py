"""Hidden Markov language model over words.

The model walks through a small number of latent states and emits a symbol in
each.  Frequent words are symbols of their own.  All other words share a
symbol with the words of the same ending, and the symbol's probability is then
divided among its words by their counts.  Baum-Welch steps count expected
emissions and transitions in every partition and add them up; the scaled
forward recursion gives a text's exact likelihood.

Counts are gathered for every word of the corpus.  The most frequent ones
travel to the executors, the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables
from logweave.llm.words import Words, mixed, slices, split_words, word_hashes

STATES = 8
#: Baum-Welch steps, each over all texts that are learned from.
STEPS = 6
#: Words with a symbol of their own, symbols for all other words, and words whose counts travel.
SYMBOL_WORDS = 4096
ENDINGS = 1024
SENT_WORDS = 1 << 18
SMOOTHING = 0.1
#: Texts are learned from in stretches of this many words.
STRETCH = 256
END = SYMBOL_WORDS + ENDINGS
SYMBOLS = END + 1


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, sorted by hash, with their symbols, and the totals."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_total: np.ndarray
    tokens: int
    distinct: int
    texts: int


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Every tenth document by checksum is not learned from; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def endings(words: Words) -> np.ndarray:
    """A symbol number from the last three bytes of each word."""
    value = np.zeros(len(words.start), np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        value = value * np.uint64(256) + np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mixed(value) % np.uint64(ENDINGS)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over all texts; words are 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(word_hashes(w), endings(w)) for w in (split_words(p["text"]) for p in slices(batch, "text"))]
            hashes, ends = (np.concatenate(x) for x in zip(*words)) if words else (np.empty(0, np.uint64), np.empty(0, np.int64))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ends[at].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    return docs.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The bounded part of the counts that every task needs."""
    size = F.floor(F.log2("n") * 64)
    least, room = 0, SENT_WORDS
    for step in sorted(counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        room -= step["words"]
        if room < 0:
            least = step["size"] + 1
            break
    frequent = counts.filter(size >= least).toArrow()
    n, word, ending = (frequent[c].to_numpy() for c in ("n", "word", "ending"))
    rank = np.lexsort((word, -n))
    n, word, ending = n[rank], word[rank], ending[rank]
    per_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    total, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in per_ending:
        total[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    tokens, words = int(total.sum()) + texts, int(distinct.sum()) + (texts > 0)
    own = slice(0, SYMBOL_WORDS)
    total -= np.bincount(ending[own], n[own], ENDINGS)
    distinct -= np.bincount(ending[own], minlength=ENDINGS)
    symbol = np.where(np.arange(len(word)) < SYMBOL_WORDS, np.arange(len(word)), SYMBOL_WORDS + ending)
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], n[order], symbol[order], total + SMOOTHING * (distinct + 1), tokens, words, texts)


def encode_texts(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Each text as symbols, with the sums that need no look-up and the words that do.

    ``log_counts`` adds up log10(count + 0.1) over all tokens found,
    ``log_shares`` the part of it for words without their own symbol, less
    their endings' totals.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_end, log_ending = np.log10(known.texts + SMOOTHING), np.log10(known.ending_total)
        log_count = np.log10(known.counts + SMOOTHING)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                hashes, ending, first = word_hashes(words), endings(words), words.first
                at = np.minimum(np.searchsorted(known.words, hashes), max(len(known.words) - 1, 0))
                found = known.words[at] == hashes if len(known.words) else np.zeros(len(hashes), bool)
                symbol, logs = SYMBOL_WORDS + ending, np.zeros(len(hashes))
                symbol[found], logs[found] = known.symbols[at[found]], log_count[at[found]]
                shared = symbol >= SYMBOL_WORDS
                sums = [np.append(0, np.cumsum(v)) for v in (found, logs, np.where(shared, logs - log_ending[ending], 0.0))]
                n_found, log_counts, log_shares = (s[first[1:]] - s[first[:-1]] for s in sums)
                symbols = np.insert(symbol, first[1:], END).astype("<i2").tobytes()
                edges = (first + np.arange(len(first))) * 2
                rare = np.append(0, np.cumsum(~found))[first].astype(np.int32)
                columns = {
                    "doc_id": part["doc_id"],
                    "held_out": part["held_out"],
                    "n_tokens": pa.array(np.diff(first) + 1),
                    "n_known": pa.array(n_found.astype(np.int64) + (known.texts > 0)),
                    "log_counts": pa.array(log_counts + log_end),
                    "log_shares": pa.array(log_shares),
                    "symbols": pa.array([symbols[a:b] for a, b in zip(edges, edges[1:])], pa.binary()),
                    "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found].view(np.int64))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, log_counts double, log_shares double, symbols binary, rare array<long>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(encode, schema)


def first_model(frequency: np.ndarray) -> Model:
    """States that keep to themselves and differ by chance."""
    chance = np.random.default_rng(3).normal(0, 1, (len(frequency), STATES))
    emit = frequency[:, None] * np.exp(chance)
    return Model(np.full(STATES, 1 / STATES), np.eye(STATES) * 0.9 + 0.1 / STATES, emit / emit.sum(0))


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many are still running at each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]


def log_likelihood(symbols: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """log10 of each sequence's probability by the scaled forward recursion."""
    order, running = _steps(np.diff(first))
    begin, total = first[:-1][order], np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for step, n in enumerate(running):
        state = (state[:n] @ model.move if step else state[:n]) * model.emit[symbols[begin[:n] + step]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty_like(total)
    result[order] = total
    return result


def usual_states(model: Model) -> np.ndarray:
    """The share of each state far from a text's start."""
    return model.start @ np.linalg.matrix_power(model.move, 64)


def stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut every ``STRETCH`` symbols from their own start: where the parts begin, and which open a text."""
    parts = -(-np.diff(first) // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(first[:-1], parts) + nth * STRETCH, first[-1]), nth == 0


def expected_counts(symbols: np.ndarray, first: np.ndarray, model: Model, opening: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions given the sequences.

    Sequences that are not ``opening`` go on in the middle of a text.
    """
    opening = np.ones(len(first) - 1, bool) if opening is None else opening
    usual = usual_states(model).astype(np.float32)
    model = Model(*(values.astype(np.float32) for values in model))
    order, running = _steps(np.diff(first))
    begin = first[:-1][order]
    forward, scales, seen = [], [], []
    opening = opening[order]
    state = np.where(opening[:, None], model.start, usual)
    for step, n in enumerate(running):
        seen.append(symbols[begin[:n] + step])
        state = (state[:n] @ model.move if step else state[:n]) * model.emit[seen[-1]]
        scales.append(state.sum(1)[:, None])
        state = state / scales[-1]
        forward.append(state)
    starts, moves, chances = np.zeros(STATES), np.zeros((STATES, STATES)), [None] * len(running)
    later = np.empty((0, STATES), np.float32)
    for step in range(len(running) - 1, -1, -1):
        ahead = np.ones_like(forward[step])
        if len(later):
            ahead[: len(later)] = later @ model.move.T
            moves += forward[step][: len(later)].T @ later
        chances[step] = forward[step] * ahead
        later = model.emit[seen[step]] * ahead / scales[step]
    if chances:
        starts = chances[0][opening[: len(chances[0])]].sum(0)
        seen_all, chance_all = np.concatenate(seen), np.concatenate(chances)
        emits = np.column_stack([np.bincount(seen_all, chance_all[:, k], SYMBOLS) for k in range(STATES)])
    else:
        emits = np.zeros((SYMBOLS, STATES))
    return starts, moves * model.move, emits


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), "<i2").astype(np.int64), np.append(0, np.cumsum([len(v) // 2 for v in values])).astype(np.int64)


def baum_welch_step(encoded: DataFrame, model: Model, frequency: np.ndarray) -> Model:
    """One step over the given texts; each partition sends one row per symbol or state."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SYMBOLS + STATES + 1, STATES))
        for batch in batches:
            at = 0
            size = np.cumsum(pc.binary_length(batch["symbols"]).to_numpy())
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + (1 << 20), "right")))
                symbols, first = _sequences(batch["symbols"].slice(at, upto - at))
                parts, opening = stretches(first)
                starts, moves, emits = expected_counts(symbols, parts, model, opening)
                sums += np.vstack([emits, moves, starts])
                at = upto
        columns = [pa.array(np.arange(len(sums), dtype=np.int32)), *(pa.array(c) for c in sums.T)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", *(f"s{k}" for k in range(STATES))])

    schema = "row int, " + ", ".join(f"s{k} double" for k in range(STATES))
    parts = encoded.select("symbols").mapInArrow(count, schema)
    rows = parts.groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).toArrow()
    sums = np.zeros((SYMBOLS + STATES + 1, STATES))
    sums[rows["row"].to_numpy()] = np.column_stack([rows[f"s{k}"].to_numpy() for k in range(STATES)])
    emits, moves, starts = sums[:SYMBOLS] + 50 * frequency[:, None], sums[SYMBOLS:-1] + 1, sums[-1] + 1
    return Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def train(encoded: DataFrame, known: Vocabulary) -> Model:
    """Learn from the texts of :func:`encode_texts` that are not held out."""
    frequency = np.full(SYMBOLS, SMOOTHING)
    np.add.at(frequency, known.symbols[known.symbols < SYMBOL_WORDS], known.counts[known.symbols < SYMBOL_WORDS])
    frequency[SYMBOL_WORDS:END] += known.ending_total
    frequency[END] += known.texts
    frequency /= frequency.sum()
    model, texts = first_model(frequency), encoded.filter("not held_out")
    for _ in range(STEPS):
        model = baum_welch_step(texts, model, frequency)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn a model from the texts that are not held out and score all of them.

    Returns per row of ``docs`` ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.  Both scores are log10 probabilities of
    the whole text: ``base_score`` of its words drawn independently by their
    smoothed counts, ``score`` by the hidden Markov model.  Null and empty
    texts consist of the end token only, repeated rows are scored each, an
    empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    learned = texts.filter("not held_out")
    counts = tables.saved(word_counts(learned))
    known = vocabulary(counts, learned.count())
    encoded = tables.saved(encode_texts(texts, known).withColumn("row", F.monotonically_increasing_id()))
    model = train(encoded, known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = log_likelihood(*_sequences(batch["symbols"]), model)
            kept = [n for n in batch.schema.names if n != "symbols"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(total)], names=[*kept, "likelihood"])

    plain = encoded.drop("rare")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema if f.name != "symbols") + ", likelihood double"
    scored = plain.mapInArrow(score, schema)
    found = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_counts"))
    )
    per_token = float(np.log10(known.tokens + SMOOTHING * (known.distinct + 1)))
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_counts - F.col("n_tokens") * F.lit(per_token)).alias("base_score"),
        (F.col("likelihood") + F.col("log_shares") + rare_counts).alias("score"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under the language model and under word counts alone."""
    return score_texts(tables.read(spark, tables_dir, "documents"))
