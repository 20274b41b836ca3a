"""Importance resampling against a plain version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from abode.llm.importance import draw_like_target, ranked
from abode.llm.store import written

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, longest, buckets=500, percent=10, least_words=20, seed=2024):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs], len(words)

    own = {i: features(text) for i, text in docs}
    have, want = Counter(b for f, _ in own.values() for b in f), Counter(b for text in target for b in features(text)[0])
    n_have, n_want = sum(have.values()), sum(want.values())
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (n_have + buckets) / ((have[b] + 1) * (n_want + buckets))))
    rows = {}
    for i, (found, _) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in own if own[i][1] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {(i, *row) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_version(spark, longest):
    rng = random.Random(12)
    words = ["River", "stone", "É", "né", "a1", "2", "x-y", "the", "of", "sky"]
    docs = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words[i % 5 :], k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(901, None), (902, ""), (903, "x" * 300_000), (904, "the " * 50_000)]
    target = [" ".join(rng.choices(words[6:], k=30)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("mine") for c in ("score", "rank", "row", "segment")})
    asked = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_like_target(table.repartition(5), asked, longest=longest, buckets=500)
    assert {tuple(r) for r in got.collect()} == plain(docs, target, longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_odd_tables(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = draw_like_target(docs, docs.limit(0), percent=100, least_words=5).orderBy("rank").collect()
    assert len(got) == 4 and [r.rank for r in got] == [None, 1, 2, 3] and got[0].doc_id is None
    assert draw_like_target(docs.limit(0), docs).count() == 0


def test_ranks_are_exact_over_many_segments_with_ties(spark):
    rows = spark.range(0, 20_000, 1, 7).select((F.xxhash64("id") % 3).alias("tied"), F.col("id").alias("row"))
    got = ranked(written(rows, "rows"), ["tied", "row"], most=12_345, segment_rows=100).collect()
    order = sorted((r.tied, r.row) for r in got)
    place = {pair: i + 1 if i < 12_345 else None for i, pair in enumerate(order)}
    assert len(got) == 20_000 and all(r["rank"] == place[r.tied, r.row] for r in got)
