"""Judge web addresses by rules and by an exact block list held in a cascade of Bloom filters.

The first filter holds the listed keys. Over a known universe of keys its false positives can be
listed too, and go into a second filter; listed keys that this one wrongly holds go into a third,
and so on until no error is left. A key is listed exactly if the number of filters it passes in a
row is odd. Testing a key reads a few bits and needs no join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import store

HASHES = 7
BITS_PER_KEY = 10
MOST_BYTES = 64_000_000  # filters travel with the plan; a longer list is joined instead
BUCKET = 32768  # bits in one bitmap of bitmap_construct_agg


class Rule(NamedTuple):
    """``host`` stands for itself and its subdomains, ``path`` for all paths that begin with it."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: str, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), F.col(key)), F.lit(size)) for i in range(HASHES)]


def _filter_bits(keys: DataFrame, level: int, size: int) -> bytes:
    """The Bloom filter of ``keys``, seven bits a byte so that a byte reads as one ASCII character."""
    places = keys.select(F.explode(F.array(*_places("key", level, size))).alias("p"))
    parts = (places.groupBy(F.bitmap_bucket_number(F.col("p") + 1).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("p") + 1)).alias("bits")).collect())
    bits = np.zeros(-(-size // BUCKET) * BUCKET, np.uint8)
    for row in parts:
        at = (row["bucket"] - 1) * BUCKET
        bits[at:at + BUCKET] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    bits = np.resize(bits, -(-len(bits) // 7) * 7).reshape(-1, 7)
    return (bits @ (1 << np.arange(7))).astype(np.uint8).tobytes()


def _passes(key: str, level: int, bits: bytes, size: int) -> Column:
    """Whether the filter of ``level`` holds the key."""
    held = F.lit(bytearray(bits))
    passed = F.lit(True)
    for p in _places(key, level, size):
        byte = F.ascii(F.substring(held, (p / 7).cast("int") + 1, F.lit(1)).cast("string"))
        passed = passed & (F.getbit(byte, (p % 7).cast("int")) == 1)
    return passed


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[tuple[bytes, int]] | None:
    """Filters that tell listed keys from all others of ``universe`` (both tables: key).

    None if the first filter would exceed MOST_BYTES. Later ones are smaller, as each holds only the
    errors of the one before.
    """
    marked = store(universe.select("key").where("key is not null").distinct()
                   .join(listed.select("key", F.lit(True).alias("listed")).distinct(), "key", "left")
                   .select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "keys")
    levels: list[tuple[bytes, int]] = []
    inside, outside = marked.where("listed"), marked.where("not listed")
    while n := inside.count():
        size = n * BITS_PER_KEY + 64
        if size > MOST_BYTES * 7:
            return None
        level = len(levels)
        levels.append((_filter_bits(inside, level, size), size))
        inside, outside = store(outside.where(_passes("key", level, *levels[-1])), "errors"), inside
    return levels


def is_listed(key: str, levels: list[tuple[bytes, int]]) -> Column:
    """Whether the cascade lists the key; exact for every key of its universe."""
    answer = F.lit(False)
    for level in reversed(range(len(levels))):
        # Stopped by an even filter: not listed. Stopped by an odd one: listed.
        answer = F.when(_passes(key, level, *levels[level]), answer if level + 1 < len(levels)
                        else F.lit(level % 2 == 0)).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every row of ``pages`` (page_id, url).

    The longest rule that fits decides; without one, an address whose host and path are in
    ``listed`` (key) is blocked and any other allowed. A url that is null or has no ``://`` has an
    empty host and path, fits no rule and is judged by the key ''. Null keys are ignored; repeated
    rows are judged alike; other columns are ignored.
    """
    rows = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    rows = rows.withColumn("key", F.concat("host", "path"))
    levels = build_cascade(rows, listed)
    if levels is None:
        marks = listed.select("key", F.lit(True).alias("listed")).distinct()
        rows = rows.join(marks, "key", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        rows = rows.withColumn("listed", is_listed("key", levels))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "listed")
