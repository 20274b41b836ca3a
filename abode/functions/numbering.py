"""Distributed dense numbering of rows in a total order.

A plain ``row_number()`` over an unpartitioned window moves the whole table to
one task. Here the order is cut into blocks: each block is numbered by its own
window task, and blocks are shifted by a running total of block sizes that is
computed over the small table of block counts. Every task holds at most one
block, so the work spreads however large the table or a single group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order_keys: Sequence[str],
    block: Column,
    tiebreak: Sequence[Column],
    partition_keys: Sequence[str] = (),
    start: int = 1,
    name: str = "row_number",
) -> DataFrame:
    """Add ``name``: a dense number in the order (order_keys, block, tiebreak).

    Numbers start at ``start`` and restart for each value of ``partition_keys``,
    which, like their blocks, must not be null.
    ``block`` must not decrease along the order given by ``tiebreak``: it is a
    coarse prefix of that order (a row position divided by a block width, or the
    first digits of a hash), and it bounds how many rows one window task sees.
    ``order_keys`` are ascending column names; nulls sort first. ``tiebreak`` is
    computed where a block is numbered, so long keys made from short columns are not sent.
    """
    group = [*partition_keys, *order_keys, "_blk"]
    blocked = df.withColumn("_blk", block)
    counts = blocked.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
    running = (
        Window.partitionBy(*partition_keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in [*order_keys, "_blk"]])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*group, F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group).orderBy(*tiebreak)
    numbered = blocked.repartition(*group).withColumn("_rn", F.row_number().over(within))
    # Plain equality lets the join keep the rows where they were numbered.
    same = [numbered[c] == offsets[c] for c in partition_keys]
    cond = same + [numbered[c].eqNullSafe(offsets[c]) for c in order_keys]
    cond.append(numbered["_blk"] == offsets["_blk"] if same else numbered["_blk"].eqNullSafe(offsets["_blk"]))
    joined = numbered.join(offsets, cond, "inner")
    out_cols = [numbered[c] for c in df.columns]
    return joined.select(
        *out_cols, (offsets["_off"] + numbered["_rn"] + F.lit(start - 1)).cast("long").alias(name)
    )
