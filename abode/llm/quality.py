"""Quality rules on text statistics, with an isolation forest for what the fixed rules miss.

The forest is grown on a bounded sample of labelled documents. Random splits
isolate a document with unusual statistics after a short path. The score above
which a document is dropped is set so that nearly all labelled good documents stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.words import Words, byte_runs, mixed, slices, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# What the forest judges a document by: characters per word and symbols per character. Good documents
# repeat lines and words now and then, so repetition is left to the fixed rules.
FEATURES = ("word_length", "symbols")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _seen_twice(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has it twice or more, and whether it comes after an equal one there."""
    key = hashes + mixed(owner.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return twice, later


def _statistics(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """STATISTICS and FEATURES of n texts."""

    def per_text(flag: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flag, dtype=np.int64)))
        return np.diff(total[words.text])

    data = words.data
    chars = (data & 0xC0) != 0x80
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] = 1
    np.subtract.at(inside, words.end, 1)
    word_chars = per_text(chars & (np.cumsum(inside[:-1], dtype=np.int8) > 0))

    begin = np.unique(np.concatenate((words.text[:-1], np.flatnonzero(data == 10) + 1)))
    end = np.append(begin[1:], len(data))
    end -= (end > begin) & (data[np.maximum(end, 1) - 1] == 10) if len(data) else 0
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    line_of = np.searchsorted(words.text, begin, "right") - 1
    duplicate = np.bincount(line_of[_seen_twice(line_of, byte_runs(data, begin, end))[1]], minlength=n)

    at = words.starts(3)
    twice = at[_seen_twice(words.owner[at], words.shingles(3, at))[0]]
    repeated = np.zeros(len(words.start), bool)
    for j in range(3):
        repeated[twice + j] = True
    repeat = np.bincount(words.owner[repeated], minlength=n)

    count, symbols = words.counts, per_text(_SYMBOL[data])
    features = np.stack([word_chars / np.maximum(count, 1), symbols / np.maximum(word_chars, 1)], axis=1)
    return np.stack([count, word_chars, symbols, duplicate, repeat]), features


@dataclass
class IsolationForest:
    """Trees as arrays: feature (-1 at a leaf), threshold, left child (the right one follows it), path length."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    usual: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """2 to the power of minus the mean path length over its usual value: near 1 for outliers."""
        total = np.zeros(len(x))
        for feature, threshold, child, depth in zip(self.feature, self.threshold, self.child, self.depth, strict=True):
            node = np.zeros(len(x), np.int64)
            live = np.arange(len(x)) if feature[0] >= 0 else np.zeros(0, np.int64)
            while len(live):
                at = node[live]
                node[live] = child[at] + (x[live, feature[at]] >= threshold[at])
                live = live[feature[node[live]] >= 0]
            total += depth[node]
        return 2.0 ** (-total / (len(self.feature) * self.usual))


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, trees: int = 200, rows: int = 64, seed: int = 3) -> IsolationForest:
    """Grow trees by random splits, each on ``rows`` rows of ``x`` drawn at random."""
    rng = np.random.default_rng(seed)
    rows = min(rows, len(x))
    most, size = int(np.ceil(np.log2(max(rows, 2)))), 2 * rows
    feature, child = np.full((trees, size), -1), np.zeros((trees, size), np.int64)
    threshold, depth = np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo, free = [(0, 0, x[rng.choice(len(x), rows, replace=False)])], 1
        while todo:
            node, level, own = todo.pop()
            low, high = own.min(axis=0), own.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == most or not len(varied):
                depth[t, node] = level + _usual_path(len(own))
                continue
            f = rng.choice(varied)
            cut = rng.uniform(low[f], high[f]) or high[f]
            right = own[:, f] >= cut
            if right.all():
                cut = high[f]
                right = own[:, f] >= cut
            feature[t, node], threshold[t, node], child[t, node] = f, cut, free
            todo += [(free, level + 1, own[~right]), (free + 1, level + 1, own[right])]
            free += 2
    return IsolationForest(feature, threshold, child, depth, max(_usual_path(rows), 1e-9))


def _measure(columns: list[str], forest: IsolationForest | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, features = _statistics(words_of(part.column("text")), part.num_rows)
                new = dict(zip(STATISTICS, map(pa.array, counts), strict=True))
                if forest is None:
                    new["features"] = pa.array(list(features), pa.list_(pa.float64()))
                else:
                    new["anomaly"] = pa.array(forest.score(features))
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in columns], columns)

    return run


def _failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def good_anomalies(docs: DataFrame, labels: DataFrame, forest: IsolationForest) -> DataFrame:
    """``anomaly`` of the labelled good documents that pass the fixed rules.

    Texts are measured where they are read, so only ids and scores are shuffled.
    """
    shape = docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("n_words", "n_repeat_words")), F.lit(0.0).alias("anomaly"))
    measured = docs.select("doc_id", "text").mapInArrow(_measure(shape.columns, forest), shape.schema)
    return measured.where(~_failed()).select("doc_id", "anomaly").join(labels.where("_quality = 1"), "doc_id").select("anomaly")


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, keep_good: float = 0.995) -> DataFrame:
    """Judge every whole text by fixed rules and by how unusual its statistics are.

    Reads ``doc_id`` and ``text`` of ``docs``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Returns the rows of ``docs`` with the columns in
    STATISTICS, ``base_failed`` (fewer than 50 words, or more than half of them in
    repeated three-word windows), ``anomaly`` (0 to 1) and ``kept``, which replace
    columns of those names. The forest is grown on about ``sample_rows`` labelled
    documents at most that pass the fixed rules. Of all labelled good documents
    that pass them, a share ``keep_good`` stays. Without any, the fixed rules decide alone. A null
    text has no words and fails.
    """
    names = [*STATISTICS, "base_failed", "anomaly", "kept"]
    docs = docs.drop(*names)
    longs = {c: F.lit(0).cast("long") for c in STATISTICS}
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", "text")
    shape = texts.select(*[c.alias(n) for n, c in longs.items()], F.array(F.lit(0.0)).alias("features"))
    sample = texts.join(picked, "doc_id").select("text").mapInArrow(_measure(shape.columns, None), shape.schema).where(~_failed())
    measured = np.array([r["features"] for r in sample.select("features").collect()]).reshape(-1, len(FEATURES))
    forest = grow_forest(measured if len(measured) else np.zeros((2, len(FEATURES))))
    most = good_anomalies(texts, labels, forest).agg(F.percentile_approx("anomaly", keep_good, 100_000)).first()[0]
    most = 1.0 if most is None else most
    scored = docs.withColumns(longs).withColumn("anomaly", F.lit(0.0))
    return (
        docs.mapInArrow(_measure(scored.columns, forest), scored.schema)
        .withColumn("base_failed", _failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= most))
    )
