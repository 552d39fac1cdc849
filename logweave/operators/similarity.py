"""MinHash signatures and LSH bands as Spark column expressions.

A message's shingles are its distinct lower-cased words, where every word
holding a digit (a number, an id, a duration) counts as the same word, so
one template with different numbers has one shingle set.  Each
of ``bands * rows`` hash functions is ``xxhash64(seed, shingle)`` and the
signature keeps its minimum over the shingles; two messages share a band
with probability about ``1 - (1 - J**rows) ** bands`` for Jaccard similarity
``J``.  All of it is built-in JVM expressions evaluated inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shingles(message: str | Column) -> Column:
    """Distinct lower-cased words; any word holding a digit becomes ``#``."""
    m = F.col(message) if isinstance(message, str) else message
    words = F.filter(F.split(F.lower(m), r"\s+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit("#")).otherwise(w)))


def minhash(sh: Column, seed: int) -> Column:
    """One MinHash value of a shingle array."""
    return F.array_min(F.transform(sh, lambda s: F.xxhash64(F.lit(seed), s)))


def band_keys(sh: Column, bands: int = 6, rows: int = 4, salt: int = 1_000_003) -> Column:
    """An array of ``bands`` band keys; equal keys mean an equal band of the signature."""
    keys = []
    for b in range(bands):
        parts = [minhash(sh, salt + b * rows + r) for r in range(rows)]
        keys.append(F.xxhash64(F.lit(b), *parts))
    return F.array(*keys)


def presence_bits(hashes: str) -> Column:
    """A 64-bit number with a bit set for each value of an array of hashes."""
    return F.expr(f"aggregate({hashes}, 0L, (b, k) -> b | shiftleft(1L, cast(k & 63 as int)))")


def most_in_common(size: Column, bits: Column, other_size: Column, other_bits: Column) -> Column:
    """The most values that two arrays can share: each bit that only one has stands for a value the other lacks."""
    lacking = lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b)))
    return F.least(size - lacking(bits, other_bits), other_size - lacking(other_bits, bits))


def similarity_threshold(bands: int, rows: int) -> float:
    """Jaccard similarity at which a pair is found with probability about one half."""
    return (1.0 / bands) ** (1.0 / rows)
