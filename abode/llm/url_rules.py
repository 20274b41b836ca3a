"""URL filtering by listed hosts and paths: a blocked Bloom filter before an exact join.

A listed entry such as ``example.com/en/`` stands for a host with its subdomains
and the beginning of a path. A URL is looked up by host first: each ending of its host
that is listed gives the lengths of the paths listed there, and only beginnings of
those lengths are looked up. So a URL's cost follows from the entries of its own
host. The filter holds the hashes of hosts and entries in blocks of 512 bits, so
that each look-up touches one cache line, and lets few others pass; exact joins
remove those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_ENTRY = 16
HASHES = 6
# The filter goes to every task, so it has at most this many blocks (100 MB). With more than 50
# million hosts and entries it lets more of the others pass.
MOST_BLOCKS = 1_600_000
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """The host with any port, lower-cased (A-Z); empty for a null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The word and the bit in it for each of HASHES bits, all in one block of eight words."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = (h >> np.uint64(32)) % np.uint64(blocks)
    step = (h & np.uint64(0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
    place = np.stack([step >> np.uint64(9 * i) & np.uint64(511) for i in range(HASHES)])
    return (block * np.uint64(8) + (place >> np.uint64(6))).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def bloom_filter(entries: DataFrame, count: int) -> np.ndarray:
    """A blocked Bloom filter of the column ``hash``; tasks set the bits of their rows, and Spark merges equal words."""
    blocks = min(count * BITS_PER_ENTRY // 512 + 1, MOST_BLOCKS)

    def set_bits(frames):
        for frame in frames:
            word, bit = _bits(frame["hash"].to_numpy(), blocks)
            yield pd.DataFrame({"word": word.ravel(), "bits": bit.ravel().view(np.int64)})

    words = entries.select("hash").mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(blocks * 8, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Give every URL the verdict of the longest listed entry that fits it.

    Reads ``url`` of ``pages``; ``listed`` has ``entry`` (host, then path) and
    ``verdict``. An entry fits its host and all subdomains, if the URL's path
    begins with the entry's. Returns the rows of ``pages`` with ``host``, ``path``,
    ``rule`` (the entry, or null) and ``verdict`` (``otherwise`` without an entry),
    which replace columns of those names. If an entry is listed twice, its
    alphabetically first verdict holds. Null entries are ignored.
    """
    host = F.translate(F.regexp_extract("entry", "^[^/]*", 0), UPPER, LOWER)
    path = F.regexp_extract("entry", r"(?s)^[^/]*(.*)", 1)
    entries = (
        listed.where("entry is not null").select(host.alias("_host"), path.alias("_path"), "verdict")
        .groupBy("_host", "_path").agg(F.min("verdict").alias("_verdict"))
        .select("_host", F.concat("_host", "_path").alias("_rule"), F.length("_path").alias("_length"), "_verdict")
    )
    hosts = entries.groupBy("_host").agg(F.collect_set("_length").alias("_lengths"), F.count("*").alias("_entries"))
    # One row for each number of labels in a host: a few, however long the list.
    depths = hosts.groupBy(F.size(F.split("_host", r"\.")).alias("labels")).agg(F.sum(F.col("_entries") + 1).alias("n")).collect()
    kept = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host("url"), "path": url_path("url")})
    if not depths:
        return kept.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    hashes = hosts.select(F.xxhash64("_host").alias("hash")).unionByName(entries.select(F.xxhash64("_rule").alias("hash")))
    words = bloom_filter(hashes, sum(d["n"] for d in depths))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        word, bit = _bits(hashes.to_numpy(), len(words) // 8)
        return pd.Series((words[word] & bit != 0).all(axis=0))

    parts = F.size(F.split("host", r"\."))
    endings = F.array(*[F.when(parts >= d["labels"], F.substring_index("host", ".", -d["labels"])) for d in depths])
    below = kept.select("host", "path", F.explode(F.array_compact(endings)).alias("_host")).where(possible(F.xxhash64("_host")))
    lengths = F.filter("_lengths", lambda n: n <= F.length("path"))
    tried = below.join(hosts, "_host").select("host", "path", "_host", F.explode(lengths).alias("_n"))
    tried = tried.select("host", "path", F.concat("_host", F.substring(F.col("path"), F.lit(1), F.col("_n"))).alias("_key"))
    tried = tried.where(possible(F.xxhash64("_key")))
    best = F.max(F.struct(F.length("_rule"), "_rule", "_verdict"))
    found = (
        tried.join(entries, tried["_key"] == entries["_rule"]).groupBy(F.col("host").alias("_h"), F.col("path").alias("_p"))
        .agg(best.alias("_best")).select("_h", "_p", F.col("_best._rule").alias("rule"), F.col("_best._verdict").alias("_v"))
    )
    judged = kept.join(found, (kept["host"] == found["_h"]) & (kept["path"] == found["_p"]), "left")
    return judged.withColumn("verdict", F.coalesce("_v", F.lit(otherwise))).drop("_h", "_p", "_v")
