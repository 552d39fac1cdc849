"""Packing tokenised documents into training sequences, best fit first.

Documents and the gaps left in open sequences are both kept sorted by size.
In each round the longest documents not yet placed look up their successor
among the gaps, the smallest gap that still holds them.  Documents of one
length compete for the same gaps; their rank within the length decides who
gets which.  The gaps shrink, and the next round follows.

Documents of equal length are interchangeable and so are equal gaps.  A round
therefore works on counts per size, at most one entry per token of a sequence,
while ranks are worked out and applied where the documents are.  The number of
rounds depends on the sequence length alone.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import tables

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: The vocabulary, and its byte-level ranks in a form that is faster to use; both give the same ids.
VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer cuts text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Only text with two white-space characters in a row needs the pattern's look-ahead, which is slow.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")
_SPACE_RUN = re.compile(r"\s\s")


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> Callable[[str], bytes]:
    """Turns a text into token ids as little-endian 32-bit numbers; built once in each Python worker."""
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(os.path.dirname(ranks_path), VOCABULARY), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    for token in added:
        ranks.pop(token.encode(), None)
    any_text, single_spaced = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
        for name, pattern in (("any", SPLIT), ("single-spaced", SPLIT_SINGLE_SPACED))
    )

    def encode(text: str) -> bytes:
        if any(token in text for token in added):
            ids = array("I", any_text.encode(text, allowed_special="all"))
        else:
            ids = array("I", (any_text if _SPACE_RUN.search(text) else single_spaced).encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    return encode


def tokenized_pieces(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token ids of whole documents, cut into pieces that fit a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids`` (little-endian 32-bit numbers).  Every document ends with the id
    0.  All pieces but the first are as long as a sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                total = len(ids) // 4
                first = (total - 1) % sequence_tokens + 1
                edges = [0, *range(first, total + 1, sequence_tokens)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * start : 4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), *([part] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names) if rows else empty

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    types = [arrow_id, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: len(names)]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names=names)
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all items, given how many there are of each length.

    Returns rows ``(length, first_rank, per_sequence, first_sequence,
    offset)``: from ``first_rank`` on, items of ``length`` fill sequences from
    ``first_sequence`` on, ``per_sequence`` in each, starting at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(gap: int, first: int, available: int) -> None:
            """Put as many items as fit into the sequences from ``first`` on."""
            nonlocal rank, left
            each = gap // length
            full = min(available, left // each)
            for items, sequences in ((each, full), (left - full * each if full < available else 0, 1)):
                if items and sequences:
                    placed.append((length, rank, items, first, capacity - gap))
                    gaps.setdefault(gap - items * length, []).append((first, sequences))
                    rank, left, first, available = rank + items * sequences, left - items * sequences, first + sequences, available - sequences
            if available:
                gaps.setdefault(gap, []).append((first, available))

        for gap in sorted(g for g in gaps if g >= length):
            for first, available in gaps.pop(gap) if left else ():
                fill(gap, first, available)
            if not left:
                break
        if left:
            new = -(-left // (capacity // length))
            opened += new
            fill(capacity, opened - new, new)
    return placed


def place_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to saved ``pieces`` with ``length`` and ``part``.

    ``part`` is any number that splits the rows evenly; ranks are counted
    within each part first, so a length shared by many documents is no burden.
    """
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tables.saved(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    by_length = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit(by_length, sequence_tokens)), np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            _, first_rank, per_sequence, first_sequence, offset = plan[row].T
            nth = rank - first_rank
            kept = [(n, batch[n]) for n in batch.schema.names if n != "rank"]
            added = [("sequence_id", pa.array(first_sequence + nth // per_sequence)), ("offset", pa.array(offset + nth % per_sequence * length))]
            yield pa.RecordBatch.from_arrays([a for _, a in kept + added], names=[n for n, _ in kept + added])

    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(in_part).cast("long") - 1)
        .join(starts.drop("n"), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    Reads ``doc_id`` and ``text`` and returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset`` and, if asked for,
    the token ``ids``.  Pieces fill a sequence from offset 0 without gaps.
    Null and empty texts hold only the closing id.  Repeated rows are packed
    each, ties are broken by id, and an empty table gives no sequences.
    """
    pieces = tables.saved(tokenized_pieces(docs, ranks_path, sequence_tokens, with_ids).withColumn("part", F.spark_partition_id()))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else [])]
    return place_pieces(pieces, sequence_tokens).select(*columns)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(tables.read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
