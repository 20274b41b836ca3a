"""Mixing sources to target weights by Poisson replication, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table of sources is sent to every task up to this many rows.
BROADCAST_SOURCES = 10_000


def _cumulative(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), … of a Poisson variable, as far as double precision tells them from 1."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.array().cast("array<double>").alias("all"), F.lit(0.0).alias("sum"), (-rate).alias("log"))

    def more(state: Column, k: Column) -> Column:
        now = state["sum"] + F.exp(state["log"])
        return F.struct(
            F.concat(state["all"], F.array(now)).alias("all"),
            now.alias("sum"),
            (state["log"] + F.log(rate) - F.log(k + F.lit(1.0))).alias("log"),
        )

    return F.aggregate(F.sequence(F.lit(0), most), start, more, lambda s: s["all"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """Mean number of copies for the documents of each source.

    Copies add up to as many documents as ``docs`` has, on average, in the
    proportions of ``weights`` (0 for a source not listed), or else of each
    source's count to the power ``temperature``. Null is a source of its own,
    listed under the key None.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("w", F.pow(F.col("n").cast("double"), F.lit(temperature)))
    else:
        spark = docs.sparkSession
        listed = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "s string, w double")
        weighted = counts.join(listed, F.col("source").eqNullSafe(F.col("s")), "left").select("source", "n", F.coalesce("w", F.lit(0.0)).alias("w"))
    total = weighted.agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    return weighted.join(F.broadcast(total)).select("source", (F.col("w") / F.col("all_w") * F.col("all_n") / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times so that sources reach their weights.

    Reads ``doc_id``, ``source`` and ``text``. A document's number comes from its
    source's mean rate (see ``source_rates``) and a hash of the document and
    ``seed``, so a rerun gives the same copies. Returns the rows of ``docs`` with
    ``copy`` (int, from 0), which replaces a column of that name, in one random
    order over all sources. Documents with the number 0 are left out: that is how
    a source loses weight. Rows that are equal get equal numbers.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs.select("source"), weights, temperature).where("rate > 0")
    table = rates.select(F.col("source").alias("_source"), _cumulative(F.col("rate")).alias("_upto"))
    if table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    dice = F.pmod(F.xxhash64("doc_id", F.crc32("text"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    number = F.size(F.filter("_upto", lambda p: p <= F.col("_dice")))
    place = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return (
        docs.withColumn("_dice", dice)
        .join(table, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_number", number)
        .where("_number > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_number") - 1)))
        .select(*docs.columns, "copy")
        .orderBy(place)
    )
