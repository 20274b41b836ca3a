"""Street segments inside request boxes, for the street layer of the price map.

Segments are built with an equi-join of each vertex to the vertex that follows
it on its way (way_id, seq + 1); unlike a window over a whole way, this spreads
evenly however long a way is. Segments then meet request boxes on a grid:
a segment sits in the cell of its first vertex and a box is copied to the cells
it covers, so each (request, segment) pair is found once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BOX_DEG
from ..functions.geo import cell_range
from .boxes import meet_in_cells, with_boxes

# Boxes meet segments on cells of this share of the box.
CELLS_ACROSS = 4


def street_segments(vertices: DataFrame) -> DataFrame:
    """Segments from vertex seq to seq + 1 of each way, except zero-length node repeats."""
    a = vertices.select(
        "way_id",
        "seq",
        F.col("node_id").alias("from_node"),
        F.col("latitude").alias("from_latitude"),
        F.col("longitude").alias("from_longitude"),
        "highway",
        "name",
    )
    b = vertices.select(
        "way_id",
        (F.col("seq") - 1).alias("seq"),
        F.col("node_id").alias("to_node"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
    )
    return a.join(b, ["way_id", "seq"]).where(F.col("from_node") != F.col("to_node"))


def street_edges(requests: DataFrame, vertices: DataFrame, box_deg: float = BOX_DEG) -> DataFrame:
    """Every (request, way, seq) segment whose two ends lie in the request's closed box."""
    size = box_deg / CELLS_ACROSS
    boxes = (
        with_boxes(requests, box_deg)
        .select("request_id", "south", "north", "west", "east")
        .withColumn("cy", F.explode(cell_range(F.col("south"), F.col("north"), size)))
        .withColumn("cx", F.explode(cell_range(F.col("west"), F.col("east"), size)))
    )
    segs = street_segments(vertices).withColumns(
        {
            "cy": F.floor(F.col("from_latitude") / size),
            "cx": F.floor(F.col("from_longitude") / size),
        }
    )

    def inside(lat: str, lon: str):
        return F.col(lat).between(F.col("south"), F.col("north")) & F.col(lon).between(
            F.col("west"), F.col("east")
        )

    joined = meet_in_cells(boxes, segs).where(
        inside("from_latitude", "from_longitude") & inside("to_latitude", "to_longitude")
    )
    return joined.select(
        "request_id",
        "way_id",
        "seq",
        "from_node",
        "to_node",
        "from_latitude",
        "from_longitude",
        "to_latitude",
        "to_longitude",
        "highway",
        "name",
    )
