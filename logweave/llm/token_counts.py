"""Word-piece counts by longest match, in one pass over the text.

A word is cut greedily into the longest pieces of a vocabulary.  The automaton
is the vocabulary's trie with failure links: when no piece can grow further,
the link leads to the node for what is left over after cutting off the pieces
that are now certain, and the number of those pieces is stored with it.  Links
are followed ahead of time, so every byte costs one table look-up and the
count of pieces comes out without building any.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm import tables
from logweave.llm.words import in_step, slices, split_words

VOCABULARY = "byte_bpe_50k.json"


class Automaton(NamedTuple):
    """For each state and byte the next state and the pieces it completes; per state the pieces left at the end."""

    next_state: np.ndarray
    pieces: np.ndarray
    at_end: np.ndarray
    begin: int


def build_automaton(vocabulary: list[bytes], prefix: bytes = b"") -> Automaton:
    """The automaton for words written after ``prefix``.

    Every single byte counts as a piece, so any word can be cut.
    """
    children: list[dict[int, int]] = [{}]
    complete = [False]
    for piece in {*vocabulary, *(bytes([b]) for b in range(256))}:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                complete.append(False)
            node = children[node][byte]
        complete[node] = True
    size = len(children)
    next_state = np.zeros((size, 256), np.int32)
    pieces = np.zeros((size, 256), np.uint16)
    at_end = np.zeros(size, np.int32)
    # Per node: the state reached and the pieces cut when its text cannot grow.
    rest, cut = np.zeros(size, np.int32), np.zeros(size, np.int32)
    level = list(children[0].items())
    for byte, child in level:
        next_state[0, byte] = child
    parents = [(0, byte, child) for byte, child in level]
    while parents:
        deeper = []
        for parent, byte, node in parents:
            if complete[node]:
                rest[node], cut[node] = 0, 1
            else:
                # What the parent leaves over takes this byte too.
                rest[node] = next_state[rest[parent], byte]
                cut[node] = cut[parent] + pieces[rest[parent], byte]
            next_state[node] = next_state[rest[node]]
            pieces[node] = pieces[rest[node]] + cut[node]
            at_end[node] = cut[node] + at_end[rest[node]]
            for b, child in children[node].items():
                next_state[node, b], pieces[node, b] = child, 0
                deeper.append((node, b, child))
        parents = deeper
    begin = 0
    for byte in prefix:
        assert not pieces[begin, byte], "the prefix must begin a piece"
        begin = int(next_state[begin, byte])
    return Automaton(next_state.reshape(-1), pieces.reshape(-1), at_end, begin)


def byte_level_pieces(path: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file as bytes.

    Such files write every byte as a printable character: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


@lru_cache(maxsize=1)
def _automaton(path: str) -> Automaton:
    """Built once in each Python worker."""
    return build_automaton(byte_level_pieces(path), b" ")


def pieces_per_word(texts: pa.Array, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """The number of pieces of each word, and the position of each row's first word."""
    words = split_words(texts, lower=False)
    steps = in_step(words)
    order, _ = next(steps)
    state = np.full(len(order), automaton.begin, np.int64)
    count = np.zeros(len(order), np.int64)
    for _, byte in steps:
        at = state[: len(byte)] * 256 + byte
        count[: len(byte)] += automaton.pieces[at]
        state[: len(byte)] = automaton.next_state[at]
    total = np.empty_like(count)
    total[order] = count + automaton.at_end[state]
    return total, words.first


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` per row of ``docs``.

    Each word is matched with the space before it, as byte-level vocabularies
    write words.  Null and empty texts have no tokens.  Repeated rows are
    counted each, an empty table gives an empty result, and other columns of
    ``docs`` are ignored.  ``vocabulary_path`` must be readable on executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(vocabulary_path)
        for batch in batches:
            for part in slices(batch, "text"):
                pieces, first = pieces_per_word(part["text"], automaton)
                total = np.concatenate([[0], np.cumsum(pieces)])
                yield pa.record_batch(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(total[first]))], names=["doc_id", "n_words", "n_tokens"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of words and word pieces of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(tables.read(spark, tables_dir, "documents"), path)
