"""Shards of nearly equal size from sampled splitters.

Records are ordered by a hash of their key. A sample, in which a record's chance
grows with its size, gives splitters that cut the order into many ranges of about
equal bytes. In a range that is filled beyond its share, frequent keys are moved
into parts of their own; all other keys keep their places.
Exact totals of the ranges then place every record on one line of bytes, which is
cut into shards. So shards differ by about one record, whatever the sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.store import written

# Rows in a range, about, and the least number of ranges to a shard.
RANGE_ROWS = 1_000_000
RANGES_PER_SHARD = 4
# Sampled rows to a range.
SAMPLE_ROWS = 20


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of the keys by bytes, from a sample of about ``SAMPLE_ROWS * ranges`` rows."""
    chance = F.col("_size") * F.lit(SAMPLE_ROWS * ranges / max(total, 1))
    dice = F.pmod(F.xxhash64("_key", "_tie"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sample = records.where(dice < chance).select("_key", F.greatest(chance, F.lit(1.0)).alias("weight")).toPandas()
    sample = sample.sort_values("_key")
    reach = np.cumsum(sample["weight"].to_numpy())
    if not len(reach):
        return np.zeros(0, np.int64)
    at = np.searchsorted(reach, reach[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample["_key"].to_numpy()[at])


def shard_by_size(records: DataFrame, size: Column, key: Column, shards: int) -> DataFrame:
    """Deal ``records`` to ``shards`` shards of nearly equal total ``size``.

    ``size`` is a positive number of bytes. Records with equal ``key`` lie next to
    each other, so each border between shards parts one group at most, apart from
    those that are too large for a range. Null sizes count as 0. Returns all columns with ``shard`` (int, from 0)
    and ``slot`` (long, from 0 without gaps in each shard), which replace columns
    of those names. Equal rows get slots of their own. Null keys are equal.
    """
    kept = records.drop("shard", "slot")
    names = kept.columns
    tie = F.xxhash64(*names)
    keyed = written(kept.withColumns({"_size": F.coalesce(size.cast("long"), F.lit(0)), "_key": F.xxhash64(key), "_tie": tie}), "records")
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    ranges = max(RANGES_PER_SHARD * shards, rows // RANGE_ROWS)
    edges = _splitters(keyed, total, ranges)

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), "right"))

    ranged = keyed.withColumn("_range", range_of("_key"))
    shares = F.sum("_size") * F.lit(ranges / max(total, 1))
    overfull = ranged.groupBy("_range").agg(shares.alias("_shares")).where("_shares > 2").select("_range")
    # Keys with more than a range's share are fewer than ``ranges``, whatever the number of records.
    large = ranged.join(F.broadcast(overfull), "_range", "left_semi").groupBy("_key").agg(F.ceil(shares).alias("_parts")).where("_parts > 1")
    earlier_keys = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    large = large.withColumn("_first_part", F.coalesce(F.sum("_parts").over(earlier_keys), F.lit(0)) + 1)
    own_part = F.col("_first_part") + F.pmod(F.xxhash64("_tie", F.lit(1)), F.col("_parts"))
    ranged = ranged.join(F.broadcast(large), "_key", "left").withColumn("_part", F.coalesce(own_part, F.lit(0)))
    sums = ranged.groupBy("_range", "_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range", "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_bytes", "_rows")]
    )
    inside = Window.partitionBy("_range", "_part").orderBy("_key", "_tie", *[c for c, t in kept.dtypes if "map" not in t])
    earlier = F.coalesce(F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (
        ranged.withColumns({"_own": earlier, "_nth": F.row_number().over(inside)})
        .join(F.broadcast(offsets), ["_range", "_part"])
        .withColumn("shard", F.floor((F.col("_own") + F.col("_bytes_before") + F.col("_size") / 2) * F.lit(shards / max(total, 1))).cast("int"))
        .withColumn("_nth", F.col("_nth") + F.col("_rows_before"))
        .select(*names, "shard", "_nth")
    )
    placed = written(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(*names, "shard", (F.col("_nth") - F.col("_first")).cast("long").alias("slot"))
