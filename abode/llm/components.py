"""Connected components of a graph given by groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.llm.store import written


def components(members: DataFrame) -> DataFrame:
    """Label every node with the smallest node that it is connected to.

    ``members`` has the columns ``node`` and ``team`` (both long); nodes that
    share a team are connected. A team's rows are never gathered: each round
    takes the least label of every team, then of every node, then replaces a
    label by that label's own label, so that long chains halve. Returns ``node``
    and ``label``, one row per node.
    """
    labels = written(members.groupBy("node").agg(F.min("node").alias("label")), "labels")
    total = None
    while True:
        low = members.join(labels, "node").groupBy("team").agg(F.min("label").alias("label"))
        near = members.join(low, "team").groupBy("node").agg(F.min("label").alias("label"))
        ahead = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = written(near.join(ahead, "label").select("node", F.col("next").alias("label")), "labels")
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
