"""Allow and block lists for URLs, looked up in a cascade of Bloom filters.

A plain Bloom filter sometimes takes an unlisted key for a listed one.  Here the keys
that can ever be asked are known: those of the corpus's own URLs.  So the wrong hits
of the first filter are found and put in a second one, the listed keys that the second
one hits go in a third, and so on until a level has no wrong hits.  Walking down the
levels then gives the exact answer for every URL of the corpus, as an expression
without a join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bitmaps import bitmap, has_bit
from crease.sources.tables import read_table

BITS_PER_KEY = 12
HASHES = 4
# A level takes 12 bits a key; with this many keys a filter has 75 MB.
MAX_KEYS = 50_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The rules of the page filter: action, host, start of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Cascade:
    """Exact membership of ``listed`` keys for all keys of ``universe`` (both have a column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[Column, int]] = []
        inside, outside = listed.distinct().checkpoint(), universe
        while count := inside.count():
            if count > MAX_KEYS:
                raise ValueError(f"{count} keys exceed the {MAX_KEYS} of one filter; split the list by host")
            bits = 1 << max(10, math.ceil(math.log2(count * BITS_PER_KEY)))
            places = inside.select(F.explode(F.array(*self._places(F.col("key"), len(self.levels), bits))).alias("place"))
            self.levels.append((bitmap(places, "place", bits, stored=True), bits))
            wrong = outside.where(self._hit(F.col("key"), len(self.levels) - 1))
            if len(self.levels) == 1:
                wrong = wrong.join(inside, "key", "left_anti").distinct()
            inside, outside = wrong.checkpoint(), inside

    @staticmethod
    def _places(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]

    def _hit(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        return reduce(Column.__and__, (has_bit(words, p) for p in self._places(key, level, bits)))

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed.  A miss at a level settles the answer: no, yes, no, ..."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._hit(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule ``(action, host, path)`` that fits.

    A rule fits its host and all subdomains, for paths that start with the rule's path;
    of equally long rules the one with the longer host decides, then ``block``.  URLs
    that no rule lists get ``default``.  NULL or a URL without ``://`` has an empty host
    and path.

    Returns ``<id_col>, host, path, rule, verdict``.
    """
    spark = pages.sparkSession
    parts = pages.select(pages[id_col], url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    # The parts of a URL a rule can name: its last labels and the start of its path.
    shapes = sorted({(host.count(".") + 1, len(path)) for _, host, path in rules})
    keys = [F.when(F.length("path") >= size, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)))
            for labels, size in shapes]
    universe = parts.select(F.explode(F.array(*keys) if keys else F.array(F.lit(None).cast("string"))).alias("key")) \
        .where("key is not null").distinct()
    found = []
    for action in sorted({r[0] for r in rules}):
        listed = spark.createDataFrame([(host + path,) for a, host, path in rules if a == action], "key string")
        cascade = Cascade(listed, universe)
        found += [F.when(key.isNotNull() & cascade.contains(key),
                         F.struct(F.length(key).alias("size"), (F.length(key) - size).alias("host_size"),
                                  F.lit(action).alias("action"), key.alias("rule")))
                  for key, (_, size) in zip(keys, shapes)]
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<action:string,rule:string>")
    return parts.withColumn("best", best).select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return filter_urls(read_table(spark, root, "pages"), PAGE_RULES)
