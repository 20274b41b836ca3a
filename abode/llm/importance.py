"""Drawing the documents that are most like a target text, by importance resampling.

Runs of words are counted in a fixed number of hashed buckets, once over all
documents and once over the target texts. The two arrays of counts give an array
of gains, and a document weighs the mean gain of its runs. Gumbel noise, seeded
by doc_id, turns the highest sums into a weighted sample without replacement.

The sums are ranked by parallel sorting by regular sampling: every task sorts
its own run and gives evenly spaced samples, the samples give splitters, the
runs are cut there and exchanged, each segment is merged by one task, and
running counts of the segments give every row its exact rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.store import written
from abode.llm.words import lower_words, slices, word_class

_WORD = word_class("0123456789")
# Regular samples over all runs and segments made of them, at most: they bound what the driver sorts and sends.
SAMPLES = 200_000
SEGMENTS = 10_000


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and the number of words of each text."""
    words, owner = lower_words(texts, _WORD)
    found, owners, runs = [], [], words
    for k in range(longest):
        if k:
            runs = pc.binary_join_element_wise(runs[:-1], words[k:], pa.scalar(" ", pa.large_string()))
        distinct = runs.dictionary_encode()
        hashed = np.array([zlib.crc32(run) % buckets for run in distinct.dictionary.cast(pa.large_binary()).to_pylist()], np.int64)
        whole = owner[: len(runs)] == owner[k:]
        found.append(hashed[distinct.indices.to_numpy()[whole]])
        owners.append(owner[k:][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _bucket_counts(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                total += np.bincount(_features(part.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def _counted(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features in each bucket over all texts: one number per bucket reaches the driver."""
    counts = texts.select("text").mapInArrow(_bucket_counts(longest, buckets), "bucket long, n long")
    rows = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return total


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, smoothed by one, rounded down."""
    buckets = len(all_counts)
    up = (target_counts + 1.0) * (all_counts.sum() + buckets)
    down = (all_counts + 1.0) * (target_counts.sum() + buckets)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                bucket, owner, n_words = _features(part.column("text"), longest, len(gains))
                n = np.bincount(owner, minlength=part.num_rows)
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(owner, gains[bucket], part.num_rows).astype(np.int64)
                columns = [part.column("doc_id"), *map(pa.array, (n, n_words, total // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "n_words", "weight"])

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that the document and the seed decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _regular_samples(step: int):
    """Every ``step``-th row of a sorted run, from the middle of the first step on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, batch.num_rows, step)))
            skip = (skip - batch.num_rows) % step

    return run


def _cut(keys: list[str], splitters: list[tuple[int, ...]]):
    """Number the segments of a sorted run: a row's segment is how many splitters do not come after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k).to_numpy() for k in keys]
            edges = np.zeros(batch.num_rows + 1, np.int64)
            if batch.num_rows:
                first, last = (bisect_right(splitters, tuple(c[i] for c in columns)) for i in (0, -1))
                edges[0] = first
                for splitter in splitters[first:last]:
                    # Narrowed down column by column, as the run is sorted by all of them.
                    low, high = 0, batch.num_rows
                    for column, value in zip(columns, splitter, strict=True):
                        part = column[low:high]
                        low, high = low + np.searchsorted(part, value), low + np.searchsorted(part, value, "right")
                    edges[low] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.cumsum(edges[:-1]))], [*batch.schema.names, "segment"])

    return run


def ranked(rows: DataFrame, keys: list[str], most: int, segment_rows: int = 10_000) -> DataFrame:
    """Rank the first ``most`` rows in the ascending order of ``keys``; the others get a null ``rank``.

    ``keys`` are long columns without nulls. They should tell all rows apart, as
    equal rows share a segment. ``rows`` must read the same each time, so pass a
    written table. Only segments with rows to rank are exchanged.
    """
    total = rows.count()
    runs = rows.sortWithinPartitions(*keys)
    step = max(1, total // SAMPLES)
    samples = sorted(tuple(r) for r in runs.select(*keys).mapInArrow(_regular_samples(step), rows.select(*keys).schema).collect())
    segments = min(-(-total // segment_rows), SEGMENTS)
    splitters = sorted({samples[len(samples) * i // segments] for i in range(1, segments)})
    cut = written(runs.mapInArrow(_cut(keys, splitters), rows.withColumn("segment", F.lit(0).cast("long")).schema), "segments")
    before, offsets = 0, []
    for segment, n in sorted(tuple(r) for r in cut.groupBy("segment").count().collect()):
        if before < most:
            offsets.append((segment, before))
        before += n
    last = offsets[-1][0] if offsets else -1
    table = F.broadcast(cut.sparkSession.createDataFrame(offsets, "segment long, before long"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*keys))
    merged = cut.where(F.col("segment") <= last).withColumn("place", place).join(table, "segment")
    rank = F.col("before") + F.col("place")
    merged = merged.select(*rows.columns, F.when(rank <= most, rank).alias("rank"))
    return merged.unionByName(cut.where(F.col("segment") > last).select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents, each the likelier the more its words are those of ``target``.

    Reads ``doc_id`` (long) and ``text`` of ``docs`` and ``text`` of ``target``;
    other columns are ignored. Words are runs of ASCII letters (A-Z in lower
    case), digits and characters beyond ASCII; features are runs of 1 to
    ``longest`` words. Returns for every row ``doc_id``, ``n_features``, ``weight``
    (mean gain of its features, 0 without any), ``score`` (weight plus noise) and
    ``rank`` (1 for the highest score, ties to the smaller doc_id; null if not drawn).

    Only documents of ``least_words`` words or more can be drawn, and the share is
    one of their number, rounded down. A row without doc_id is scored but never
    drawn nor counted. Repeated rows are drawn one by one. With an empty target
    all buckets gain by their rarity alone.
    """
    gains = bucket_gains(_counted(docs, longest, buckets), _counted(target, longest, buckets))
    weighed = docs.select("doc_id", "text").mapInArrow(_weights(gains, longest), "doc_id long, n_features long, n_words long, weight long")
    scored = written(
        weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumns(
            {"down": -F.col("score"), "row": F.monotonically_increasing_id()}
        ),
        "scored",
    )
    can = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))
    able, columns = scored.where(can), ["doc_id", "n_features", "weight", "score", "rank"]
    drawn = ranked(able, ["down", "doc_id", "row"], able.count() * percent // 100).select(columns)
    return drawn.unionByName(scored.where(~can).withColumn("rank", F.lit(None).cast("long")).select(columns))
