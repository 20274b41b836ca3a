"""Points of interest: selection, box clipping and distance joins.

Distance joins run on a grid in the EPSG:3035 plane with cells as wide as the
radius. A location sits in one cell. Each edge of a feature goes, as a row of its
own, to the cells it comes near, so a large outline is never copied whole. A
cell inside an area also knows that its lower left corner is inside; whether a
location is follows from the edges between it and that corner.

Boxes meet features by envelope. Only where an envelope crosses a box's edge is
the geometry looked up and tested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BOX_DEG, MIN_POI_COUNT, NO_GRID_LATITUDE, POI_KEYS, POI_RADIUS_KM
from ..functions import geo
from .boxes import CENTRE, box_edges, meet_in_cells, with_boxes
from .nearby import ENVELOPE, count_nearby


def relevant_features(features: DataFrame, keys: Sequence[str] = POI_KEYS) -> DataFrame:
    """Features whose tags hold any of ``keys`` exactly (case-sensitive); adds matched_keys."""
    matched = F.array_sort(F.array_intersect(F.map_keys("tags"), F.array(*[F.lit(k) for k in keys])))
    return features.withColumn("matched_keys", matched).where(
        F.col("matched_keys").isNotNull() & (F.size("matched_keys") > 0)
    )


def relevant_pois(features: DataFrame, keys: Sequence[str] = POI_KEYS) -> DataFrame:
    return relevant_features(features, keys).select("osm_type", "feature_id", "geom_type", "matched_keys")


def feature_geometry(features: DataFrame) -> DataFrame:
    """Features with edge arrays in degrees and in metres, the area flag and envelopes.

    Features without any vertex are dropped: they can touch nothing.
    """
    area = geo.is_area(F.col("geom_type"))
    with_edges = features.select(
        "osm_type",
        "feature_id",
        "geom_type",
        area.alias("area"),
        geo.edges(F.col("coordinates"), area).alias("edges_deg"),
        geo.with_edge_vectors(geo.edges(geo.project_vertex_lists(F.col("coordinates")), area)).alias("edges_m"),
    ).where(F.size("edges_deg") > 0)
    dminx, dmaxx, dminy, dmaxy = geo.envelope(F.col("edges_deg"))
    mminx, mmaxx, mminy, mmaxy = geo.envelope(F.col("edges_m"))
    return with_edges.withColumns(
        {
            "deg_minx": dminx,
            "deg_maxx": dmaxx,
            "deg_miny": dminy,
            "deg_maxy": dmaxy,
            "m_minx": mminx,
            "m_maxx": mmaxx,
            "m_miny": mminy,
            "m_maxy": mmaxy,
        }
    )


DEG_ENVELOPE = ENVELOPE
_FEATURE = ("osm_type", "feature_id", "geom_type")


def _touching(pairs: DataFrame, poi_geometry: DataFrame, edges: Sequence[Column], touches: bool = True) -> DataFrame:
    """The rows of ``pairs`` (a box and a feature each) whose geometry touches the box, or else those whose does not."""
    south, north, west, east = edges
    geometry = poi_geometry.select("osm_type", "feature_id", "area", "edges_deg")
    found = geo.feature_touches_box(F.col("edges_deg"), F.col("area"), west, east, south, north)
    return pairs.join(geometry, ["osm_type", "feature_id"]).where(found == touches).select(*pairs.columns)


def _boxes_met(centres: DataFrame, poi_geometry: DataFrame, box_deg: float) -> DataFrame:
    """Every row of ``centres`` with every feature whose envelope meets its closed box, once.

    ``crossed`` is the number of the box's sides that the envelope reaches beyond.
    With one at most, some vertex of the feature lies in the box, so it touches.
    Grid cells of the box size in degrees pair boxes with envelopes; a pair that
    shares several cells is kept only in the cell holding the lower left corner
    of the two envelopes' overlap.
    """
    size = box_deg
    boxes = with_boxes(centres, box_deg).select(*centres.columns, "south", "north", "west", "east")
    b = boxes.withColumn("cy", F.explode(geo.cell_range(F.col("south"), F.col("north"), size))).withColumn(
        "cx", F.explode(geo.cell_range(F.col("west"), F.col("east"), size))
    )
    f = (
        poi_geometry.select("osm_type", "feature_id", "geom_type", *DEG_ENVELOPE)
        .withColumn("cy", F.explode(geo.cell_range(F.col("deg_miny"), F.col("deg_maxy"), size)))
        .withColumn("cx", F.explode(geo.cell_range(F.col("deg_minx"), F.col("deg_maxx"), size)))
    )
    meets = F.expr("deg_minx <= east and deg_maxx >= west and deg_miny <= north and deg_maxy >= south")
    home = (F.floor(F.greatest("west", "deg_minx") / size) == F.col("cx")) & (
        F.floor(F.greatest("south", "deg_miny") / size) == F.col("cy")
    )
    beyond = ("deg_minx < west", "deg_maxx > east", "deg_miny < south", "deg_maxy > north")
    crossed = F.expr(" + ".join(f"int({side})" for side in beyond))
    return meet_in_cells(b, f).where(meets & home).select(*centres.columns, *_FEATURE, crossed.alias("crossed"))


def box_pois_at(centres: DataFrame, poi_geometry: DataFrame, box_deg: float = BOX_DEG) -> DataFrame:
    """Every row of ``centres`` with every point of interest whose geometry touches its closed box.

    ``centres`` holds distinct (latitude, longitude) box centres and may have other columns.
    """
    met = _boxes_met(centres, poi_geometry, box_deg)
    edges = box_edges(F.col("latitude"), F.col("longitude"), box_deg / 2)
    sure = met.where("crossed < 2").drop("crossed")
    return sure.unionByName(_touching(met.where("crossed >= 2").drop("crossed"), poi_geometry, edges))


def box_pois(requests: DataFrame, poi_geometry: DataFrame, box_deg: float = BOX_DEG) -> DataFrame:
    """Every (request, point of interest) whose geometry touches the request's closed box.

    A box depends only on its centre, so the geometry work runs once per
    distinct request location however many requests share it. The location takes
    its requests along, so what is found needs no exchange to return to them.
    """
    centres = requests.groupBy("latitude", "longitude").agg(F.collect_list("request_id").alias("request_ids"))
    found = box_pois_at(centres, poi_geometry, box_deg)
    return found.select(F.explode("request_ids").alias("request_id"), *_FEATURE)


_EDGE = ("ax", "ay", "bx", "by", "dx", "dy", "inv")


def edge_grid(poi_geometry: DataFrame, size: float, carry: Sequence[str] = ()) -> DataFrame:
    """One row per feature edge and grid cell (cx, cy) of side ``size`` that it comes within ``size`` of.

    An area adds one row without an edge for each cell whose lower left corner
    it contains (``corner`` is 1). ``carry`` names columns to take along.
    """
    features = poi_geometry.select(*_FEATURE, "area", *carry, "m_minx", F.inline("edges_m"))
    low_y, high_y = F.least("ay", "by"), F.greatest("ay", "by")
    near_rows = F.explode(geo.cell_range(low_y - size, high_y + size, size))
    near_columns = F.explode(geo.cell_range(F.least("ax", "bx") - size, F.greatest("ax", "bx") + size, size))
    to_centre = geo.segment_distance((F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size, {c: F.col(c) for c in _EDGE})
    # A cell reaches half its diagonal from its centre; 0.71 leaves room for rounding.
    edges = features.withColumn("cy", near_rows).withColumn("cx", near_columns).where(to_centre <= 1.71 * size)

    base = F.col("cy") * F.lit(size)
    crossed = features.where("area").withColumn("cy", F.explode(geo.cell_range(low_y, high_y, size)))
    crossed = crossed.where((F.col("ay") > base) != (F.col("by") > base))
    x_at = F.col("ax") + (base - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    # A ray to the right from each corner of the row left of the crossing meets this edge.
    crossed = crossed.withColumn("x_at", x_at).withColumn("cx", F.explode(geo.cell_range(F.least("m_minx", "x_at"), F.col("x_at"), size)))
    keys = [*_FEATURE, "area", *carry, "cx", "cy"]
    corners = crossed.where(F.col("cx") * F.lit(size) < F.col("x_at")).groupBy(*keys).agg((F.count(F.lit(1)) % 2).alias("corner"))
    none = {c: F.lit(None).cast("double") for c in _EDGE}
    return edges.select(*keys, *_EDGE, F.lit(0).cast("long").alias("corner")).unionByName(corners.where("corner = 1").withColumns(none))


def pois_within(
    points: DataFrame,
    key_cols: Sequence[str],
    poi_geometry: DataFrame,
    radius_km: float = POI_RADIUS_KM,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every (point, feature) pair at most ``radius_km`` apart in the EPSG:3035 plane.

    ``points`` should hold each location once (``key_cols`` unique). Returns the
    key columns, osm_type, feature_id, geom_type, distance_m and the numeric
    columns of ``poi_geometry`` named in ``carry``.
    """
    r = radius_km * 1000.0
    x, y = geo.project_xy(F.col(lon_col), F.col(lat_col))
    p = points.select(*key_cols, x.alias("_px"), y.alias("_py")).withColumns(
        {"cx": F.floor(F.col("_px") / r), "cy": F.floor(F.col("_py") / r)}
    )
    px, py, x0, y0 = F.col("_px"), F.col("_py"), F.col("cx") * F.lit(r), F.col("cy") * F.lit(r)
    edge = {c: F.col(c) for c in _EDGE}

    def met(features: DataFrame) -> DataFrame:
        # The edges are few but meet many points, so they are spread over the tasks by cell first.
        joined = p.join(edge_grid(features, r, carry).repartition("cx", "cy"), ["cx", "cy"])
        return joined.withColumn("distance_m", geo.segment_distance(px, py, edge))

    # A feature of one edge, such as a point, meets each location once and needs no grouping.
    single = ~F.col("area") & (F.size("edges_m") == 1)
    found = [*key_cols, *_FEATURE, "distance_m", *carry]
    alone = met(poi_geometry.where(single)).where(F.col("distance_m") <= F.lit(r)).select(*found)
    # From the cell's corner up to the point's height, then across to the point.
    up = geo.crosses_upward(edge, x0, y0, py)
    across = geo.crosses_rightward(edge, py, x0, px)
    between = F.when(F.col("area") & F.col("ax").isNotNull(), up.cast("int") + across.cast("int")).otherwise(0)
    # Edges out of range that do not tell inside from outside are left out before the grouping.
    edges = met(poi_geometry.where(~single)).withColumn("_turn", (F.col("corner") + between) % 2)
    edges = edges.where((F.col("distance_m") <= F.lit(r)) | (F.col("_turn") == 1))
    # All edges of a pair meet the point in its one cell, so this needs no further exchange.
    pairs = edges.groupBy("cx", "cy", *key_cols, *_FEATURE).agg(
        F.min("distance_m").alias("_edge_m"),
        (F.sum("_turn") % 2 == 1).alias("_inside"),
        *(F.max(c).alias(c) for c in carry),
    )
    distance = F.when(F.col("_inside"), F.lit(0.0)).otherwise(F.col("_edge_m"))
    shaped = pairs.withColumn("distance_m", distance).where(F.col("distance_m") <= F.lit(r)).select(*found)
    return alone.unionByName(shaped)


def postcode_locations(postcodes: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) of postcode rows that have a grid reference."""
    return (
        postcodes.where(F.col("latitude") != F.lit(NO_GRID_LATITUDE).cast("decimal(11,8)"))
        .select("latitude", "longitude")
        .distinct()
    )


def location_poi_pairs(
    postcodes: DataFrame,
    features: DataFrame,
    geom_types: Sequence[str] | None = None,
    radius_km: float = POI_RADIUS_KM,
    keys: Sequence[str] = POI_KEYS,
) -> DataFrame:
    """(location, feature, distance) for postcode locations and relevant features in range."""
    rel = relevant_features(features, keys)
    if geom_types is not None:
        rel = rel.where(F.col("geom_type").isin(*geom_types))
    pairs = pois_within(postcode_locations(postcodes), ["latitude", "longitude"], feature_geometry(rel), radius_km)
    return pairs.select("latitude", "longitude", "osm_type", "feature_id", "distance_m")


def counts_within(
    rows: DataFrame, poi_geometry: DataFrame, radius_km: float = POI_RADIUS_KM, box_deg: float | None = None
) -> DataFrame:
    """``rows`` with ``poi_count``, the number of features in range of their latitude and longitude.

    With ``box_deg``, only features that touch the box around (_rlat, _rlon) count.
    """
    r = radius_km * 1000.0
    edges = edge_grid(poi_geometry, r, DEG_ENVELOPE)
    if box_deg is None:
        return count_nearby(rows, edges, "poi_count", r)
    centres = rows.select(*[F.col(c).alias(n) for c, n in zip(CENTRE, ("latitude", "longitude"))]).distinct()
    # A point whose envelope meets a box lies in it.
    shapes = poi_geometry.where(F.col("geom_type") != "Point")
    met = _boxes_met(centres, shapes, box_deg).where("crossed >= 2").drop("crossed")
    missed = _touching(met, shapes, box_edges(F.col("latitude"), F.col("longitude"), box_deg / 2), touches=False)
    missed = missed.withColumnsRenamed({"latitude": CENTRE[0], "longitude": CENTRE[1]})
    cells = edge_grid(shapes, r).select(*_FEATURE, "cx", "cy").distinct()
    return count_nearby(rows, edges, "poi_count", r, cells.join(missed, list(_FEATURE)), box_deg / 2)


def postcode_poi_counts(
    postcodes: DataFrame, features: DataFrame, radius_km: float = POI_RADIUS_KM, keys=POI_KEYS
) -> DataFrame:
    """Number of relevant features within the radius of every postcode location, 0 included."""
    return counts_within(postcode_locations(postcodes), poi_geometry(features, keys), radius_km)


def _at_least(min_count: int) -> Column:
    return F.greatest("poi_count", F.lit(min_count)).cast("long").alias("poi_count")


def sales_poi_counts(
    comparables: DataFrame,
    requests: DataFrame,
    poi_geometry: DataFrame,
    radius_km: float = POI_RADIUS_KM,
    min_count: int = MIN_POI_COUNT,
    clip_to_box: bool = True,
    box_deg: float = BOX_DEG,
) -> DataFrame:
    """Attach poi_count to every comparable row of every request.

    The count is at least ``min_count``. ``comparables`` are read more than once and sent
    whole to the features near them, so pass them stored and without columns not needed
    later. Those that carry their request's place are not joined to ``requests``; the
    result leaves it out. ``poi_geometry`` is ``poi_geometry(features)``.
    """
    rows = comparables
    if clip_to_box and CENTRE[0] not in comparables.columns:
        centres = requests.select("request_id", *[F.col(c).alias(n) for c, n in zip(("latitude", "longitude"), CENTRE)])
        rows = comparables.join(centres, "request_id")
    counted = counts_within(rows, poi_geometry, radius_km, box_deg if clip_to_box else None)
    return counted.select(*[c for c in comparables.columns if c not in CENTRE], _at_least(min_count))


def request_point_poi_counts(
    requests: DataFrame,
    poi_geometry: DataFrame,
    radius_km: float = POI_RADIUS_KM,
    min_count: int = MIN_POI_COUNT,
    box_deg: float = BOX_DEG,
) -> DataFrame:
    """Features of each request's box within the radius of the request's own point."""
    points = requests.select("request_id", "latitude", "longitude", F.col("latitude").alias(CENTRE[0]), F.col("longitude").alias(CENTRE[1]))
    return counts_within(points, poi_geometry, radius_km, box_deg).select("request_id", _at_least(min_count))


def poi_geometry(features: DataFrame, keys: Sequence[str] = POI_KEYS) -> DataFrame:
    """Geometry of the relevant features: the shared input of every distance count."""
    return feature_geometry(relevant_features(features, keys))
