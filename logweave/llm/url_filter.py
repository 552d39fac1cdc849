"""URL filtering with path rules and an exact Bloom filter cascade.

A plain Bloom filter of a block list also blocks some keys that are not on it.
The cascade removes those errors for every key the corpus holds.  Level 1
encodes the listed keys.  Level 2 encodes the keys of the corpus that level 1
wrongly accepts, level 3 the listed keys that level 2 wrongly accepts, and so
on until no errors are left.  A key's answer is set by the first level that
rejects it.  The levels are a few bits per listed key and travel inside the
query, so pages are judged where they are read, without a join.

The block list names hosts.  A host is listed for a telling word in its name, or
if most of its pages carry the text of pages on other hosts, which only the
whole corpus can tell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables

#: (host, path, verdict); a rule covers its host and all subdomains.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Whole words in a host name that put a site on the block list.
BLOCKED_HOST_WORDS = (
    "adult", "ads", "bet", "bets", "casino", "escort", "loan", "loans", "pill", "pills",
    "poker", "porn", "sex", "spam", "viagra", "warez", "xxx",
)
HASHES = 4
BITS_PER_KEY = 8
#: Listed keys per cascade; longer lists are split by key, each part with a cascade of its own.
MAX_CASCADE_KEYS = 4_000_000
#: Share of copied pages above which a host is listed, and the characters from which a text counts as copied.
COPIED_SHARE = 0.5
COPIED_CHARS = 100


def host_of(url: Column) -> Column:
    """The lower-cased host after the first ``://``; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=URL_RULES) -> Column:
    """The longest rule that covers the URL as ``struct(rule, verdict)``, or null."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
        found = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(size)) for i in range(HASHES)]


def _bloom_filter(keys: DataFrame, level: int, bits_per_key: int) -> tuple[int, str] | None:
    """The level's size in bits and its 64-bit words as text, or None without keys."""
    n = keys.count()
    if not n:
        return None
    words = math.ceil(n * bits_per_key / 64)
    bit = F.explode(F.array(*_bits(F.col("key"), level, words * 64)))
    filled = (
        keys.select(bit.alias("bit"))
        .groupBy(F.floor(F.col("bit") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
    )
    row = filled.agg(F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias("words")).select(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(words - 1)), lambda i: F.coalesce(F.try_element_at("words", i.cast("long")), F.lit(0))), ",").alias("text")
    )
    return words * 64, row.first()["text"]


def _accepts(key: Column, level: int, bloom: tuple[int, str]) -> Column:
    size, text = bloom
    words = F.split(F.lit(text), ",").cast("array<bigint>")
    tests = [F.getbit(F.get(words, F.floor(b / 64).cast("int")), (b % 64).cast("int")) == 1 for b in _bits(key, level, size)]
    accepted = tests[0]
    for test in tests[1:]:
        accepted = accepted & test
    return accepted


def build_cascade(universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[tuple[int, str]]:
    """The levels for a table of distinct keys ``(key, listed)``.

    Exact for every key of ``universe``; null keys are left out and count as
    not listed.  Without listed keys there are no levels.
    """
    levels: list[tuple[int, str]] = []
    inside, outside = universe.filter("listed"), universe.filter("not listed and key is not null")
    while (bloom := _bloom_filter(inside, len(levels), bits_per_key)) is not None:
        wrong = outside.filter(_accepts(F.col("key"), len(levels), bloom))
        levels.append(bloom)
        inside, outside = tables.saved(wrong), inside
    return levels


def is_listed(key: Column, levels: list[tuple[int, str]]) -> Column:
    """Whether ``key``, one of the universe's keys, is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in range(len(levels) - 1, -1, -1):
        answer = F.when(_accepts(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def on_block_list(pages: DataFrame, host: str, universe: DataFrame, max_keys: int = MAX_CASCADE_KEYS) -> DataFrame:
    """Add ``_listed``: whether the page's host is listed in ``universe`` ``(key, listed)``."""
    universe = tables.saved(universe)
    parts = max(1, math.ceil(universe.filter("listed").count() / max_keys))
    judged = None
    for part in range(parts):
        inside = lambda rows, key: rows if parts == 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == part)
        levels = build_cascade(inside(universe, "key"))
        found = inside(pages, host).withColumn("_listed", F.coalesce(is_listed(F.col(host), levels), F.lit(False)))
        found = found if parts == 1 else tables.saved(found)
        judged = found if judged is None else judged.unionByName(found)
    return judged


def text_digest(html: Column) -> Column:
    """A digest of the page's article, or of all its text without one; null for short texts."""
    html = F.coalesce(html, F.lit(""))
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*)</article\s*>", 1)
    whole = F.regexp_replace(html, r"(?is)<(script|style|head|nav|footer)\b.*?</\1\s*>", " ")
    text = F.btrim(F.regexp_replace(F.when(article != "", article).otherwise(whole), r"(?:<[^>]*>|\s)+", " "))
    return F.when(F.length(text) >= COPIED_CHARS, F.xxhash64(text))


def copying_hosts(pages: DataFrame) -> DataFrame:
    """``(key, copies)`` for every host of ``pages`` ``(host, digest)``: whether most of its pages have a text that other hosts have."""
    held = tables.saved(pages.groupBy("host", "digest").agg(F.count(F.lit(1)).alias("n")))
    shared = held.filter("digest is not null").groupBy("digest").agg(F.min("host").alias("lowest"), F.max("host").alias("highest")).filter("lowest <> highest")
    marked = held.join(shared.select("digest", F.lit(True).alias("shared")), "digest", "left")
    copied = F.coalesce(F.sum(F.when(F.col("shared"), F.col("n"))), F.lit(0))
    return marked.groupBy(F.col("host").alias("key")).agg((copied > COPIED_SHARE * F.sum("n")).alias("copies"))


def judge_urls(pages: DataFrame, rules=URL_RULES, blocked_words=BLOCKED_HOST_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages`` (``page_id, url, html``).

    The longest matching rule decides.  Other pages are blocked if their host
    is on the block list: the hosts whose name holds one of ``blocked_words``
    as a whole word, and those whose pages are mostly copies of other hosts'.
    A null URL or one without ``://`` has an empty host and path and is
    allowed.  Null pages are no copies, repeated rows are each judged, an empty
    table gives an empty result, and further columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    name_words = F.split("key", r"[^a-z0-9]+")
    hosts = copying_hosts(pages.select(host_of(F.col("url")).alias("host"), text_digest(F.col("html")).alias("digest")))
    named = F.arrays_overlap(name_words, F.array(*map(F.lit, blocked_words)))
    universe = hosts.select("key", ((F.col("key") != "") & (named | F.col("copies"))).alias("listed"))
    judged = on_block_list(urls, "host", universe).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_listed"), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return judge_urls(tables.read(spark, tables_dir, "pages"))
