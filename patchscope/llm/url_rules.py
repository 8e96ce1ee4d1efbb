"""Allow and block rules for URLs, looked up in Bloom filter cascades.

A cascade holds a list of keys exactly for a known universe of keys. Its first
filter encodes the listed keys; the next one the unlisted keys of the universe
that the first wrongly accepts; the next the listed keys that the second
accepts, and so on until none is left. A key belongs to the list if the first
filter that rejects it is an even one. Looking up URLs so needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.llm.shared import stored

#: Bits per encoded key and hash functions of each filter: about 1 % of other
#: keys pass.
BITS_PER_KEY = 10
HASHES = 7

#: A list's filters are sent to every executor, so its size is checked.
MOST_LISTED = 50_000_000


@dataclass(frozen=True)
class Cascade:
    """Bit arrays of the levels, as 64-bit words."""

    levels: tuple[np.ndarray, ...]

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Membership of keys given by their hashes, one column per level."""
        undecided = np.ones(len(keys), dtype=bool)
        found = np.full(len(keys), len(self.levels) % 2 == 1)
        for level, words in enumerate(self.levels):
            rejected = undecided & ~_passes(words, keys[:, level])
            found[rejected] = level % 2 == 1
            undecided &= ~rejected
        return found


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each key: one row per key."""
    hashes = hashes.view(np.uint64)
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    return (low[:, None] + high[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)


def _passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _positions(hashes, 64 * len(words))
    return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def _filter(keys: DataFrame, level: int) -> np.ndarray:
    """A Bloom filter of ``keys``; executors merge the bits before the driver gets them."""
    count = keys.count()
    if count > MOST_LISTED:
        raise ValueError(f"{count} keys are too many for a filter that every executor holds")
    size = max(1, -(-count * BITS_PER_KEY // 64))

    def bits(batches):
        for batch in batches:
            at = np.unique(_positions(batch["hash"].to_numpy(np.int64), 64 * size))
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bit": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    found = (
        keys.select(F.xxhash64("key", F.lit(level)).alias("hash"))
        .mapInPandas(bits, "word long, bit long")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    words = np.zeros(size, dtype=np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


def _passing(words: np.ndarray):
    """A UDF that tells which hashes a filter accepts."""

    def passes(hashes: pd.Series) -> pd.Series:
        return pd.Series(_passes(words, hashes.to_numpy(np.int64)))

    return F.pandas_udf(passes, "boolean")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` keys from all others in ``universe``.

    Both have one string column ``key`` without repeats.
    """
    inside = listed.select("key")
    outside = universe.select("key").join(inside, "key", "left_anti")
    levels: list[np.ndarray] = []
    while not levels or not inside.isEmpty():
        level = len(levels)
        words = _filter(inside, level)
        levels.append(words)

        passing = _passing(words)(F.xxhash64("key", F.lit(level)))
        inside, outside = stored(outside.where(passing), "cascade-level"), inside
    return Cascade(tuple(levels))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _candidates(max_labels: int, path_lengths: list[int]) -> Column:
    """The rule keys that would fit a URL, longest first."""
    hosts = F.expr(
        f"transform(sequence(1, least({max_labels}, size(labels))), n -> "
        "array_join(slice(labels, size(labels) - n + 1, n), '.'))"
    )
    lengths = ", ".join(map(str, path_lengths))
    return F.expr(
        f"array_sort(array_distinct(flatten(transform(hosts, host -> transform(filter(array({lengths}), "
        "n -> n <= length(path)), n -> concat(host, substring(path, 1, n)))))), "
        "(a, b) -> case when length(a) <> length(b) then length(b) - length(a) when a < b then -1 when a > b then 1 else 0 end)"
    ), hosts


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    ``rules`` has ``rule`` (a host and the start of a path, like
    ``example.org/es/``) and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains where the path starts with the rule's. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``; a URL without a rule is not listed and so allowed. Null and
    malformed URLs have empty parts. Every row of ``pages`` gives one row.
    """
    spark = pages.sparkSession
    shape = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("path"),
    )
    bounds = shape.agg(F.max("labels").alias("labels"), F.collect_set("path").alias("paths")).first()
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"))
    host, path = url_parts(F.col("url"))
    keys, hosts = _candidates(bounds["labels"] or 1, sorted(bounds["paths"]) or [0])
    keyed = (
        parts.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("hosts", hosts)
        .select("page_id", "host", "path", keys.alias("keys"))
    )
    listed = {v: rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")).distinct() for v in ("allow", "block")}
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    cascades = {v: build_cascade(keys_of, universe) for v, keys_of in listed.items()}
    depth = max(len(c.levels) for c in cascades.values())
    shared = spark.sparkContext.broadcast(cascades)

    def lookup(keys: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        sizes = keys.map(len).to_numpy()
        table = np.array([h for row in hashes for h in row], dtype=np.int64).reshape(-1, depth)
        found = {v: c.listed(table) for v, c in shared.value.items()}
        rows, start = [], 0
        for row, size in zip(keys, sizes):
            at = next((at for at in range(size) if found["allow"][start + at] or found["block"][start + at]), None)
            rows.append((None, None) if at is None else (row[at], "block" if found["block"][start + at] else "allow"))
            start += size
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    levels = ", ".join(f"xxhash64(key, {level})" for level in range(depth))
    hashes = F.expr(f"flatten(transform(keys, key -> array({levels})))")
    judged = keyed.withColumn("hit", F.pandas_udf(lookup, "rule string, verdict string")("keys", hashes))
    return judged.select(
        "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", F.lit("allow")).alias("verdict")
    )
