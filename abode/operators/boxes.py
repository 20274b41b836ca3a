"""Search boxes around requests.

A request at latitude φ and longitude λ searches map features in the box
φ ± box/2, λ ± box/2 (degrees), and sales in that box widened on every side by
radius_km / km_per_deg degrees. There is no cosine correction, and an edge at
exactly 0.0 is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BOX_DEG, KM_PER_DEG, POI_RADIUS_KM

# A cell with more boxes than this is searched by several tasks.
MOST_BOXES = 1000

# The place of a request, beside that of a sale.
CENTRE = ("_rlat", "_rlon")
BOX_COLUMNS = ("south", "north", "west", "east", "pad_south", "pad_north", "pad_west", "pad_east")


def box_pad_deg(radius_km: float = POI_RADIUS_KM, km_per_deg: float = KM_PER_DEG) -> float:
    return radius_km / km_per_deg


def box_edges(lat: Column, lon: Column, half: float) -> tuple[Column, Column, Column, Column]:
    """South, north, west and east edge of the box that reaches ``half`` degrees from a point."""
    return lat - F.lit(half), lat + F.lit(half), lon - F.lit(half), lon + F.lit(half)


def with_boxes(
    requests: DataFrame,
    box_deg: float = BOX_DEG,
    radius_km: float = POI_RADIUS_KM,
    km_per_deg: float = KM_PER_DEG,
) -> DataFrame:
    """Add the unpadded box (south, north, west, east) and the padded sales box."""
    pad = box_pad_deg(radius_km, km_per_deg)
    edges = box_edges(F.col("latitude"), F.col("longitude"), box_deg / 2)
    return requests.withColumns(dict(zip(("south", "north", "west", "east"), edges, strict=True))).withColumns(
        {
            "pad_south": F.col("south") - F.lit(pad),
            "pad_north": F.col("north") + F.lit(pad),
            "pad_west": F.col("west") - F.lit(pad),
            "pad_east": F.col("east") + F.lit(pad),
        }
    )


def request_boxes(requests: DataFrame, **params) -> DataFrame:
    """One row per request with both boxes."""
    return with_boxes(requests, **params).select("request_id", *BOX_COLUMNS)


def meet_in_cells(boxes: DataFrame, located: DataFrame, most: int = MOST_BOXES) -> DataFrame:
    """Every row of ``boxes`` with every row of ``located`` in the same grid cell (cy, cx).

    The boxes of a crowded cell are dealt to parts of about ``most``, and what lies in
    the cell is copied to each part. So the largest task grows with the rows of a cell,
    not with their product.
    """
    cells = boxes.groupBy("cy", "cx").agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts"))
    dealt = boxes.join(cells, ["cy", "cx"]).withColumn("_part", F.pmod(F.xxhash64(*boxes.columns), "_parts"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    copied = located.join(cells, ["cy", "cx"]).withColumn("_part", parts)
    return dealt.drop("_parts").join(copied.drop("_parts"), ["cy", "cx", "_part"]).drop("_part")
