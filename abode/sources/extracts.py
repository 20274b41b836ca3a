"""Loading the map-feature and street extracts and validating the request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conform import parse_iso_date
from .writes import overwrite

FEATURE_COLUMNS = ("osm_type", "feature_id", "tags", "geom_type", "coordinates")
STREET_COLUMNS = ("way_id", "seq", "node_id", "latitude", "longitude", "highway", "name")
REQUEST_COLUMNS = (
    "request_id",
    "latitude",
    "longitude",
    "query_date",
    "property_type",
    "submitted_at",
    "problem",
)


def features_table(raw: DataFrame) -> DataFrame:
    """One row per map feature (osm_type, feature_id).

    Overlapping extract tiles repeat a feature identically, so any copy is the
    feature. Values are kept as given: tag case, empty or null tags, unclosed
    rings, repeated vertices and empty coordinate lists all stay.
    """
    return raw.dropDuplicates(["osm_type", "feature_id"]).select(*FEATURE_COLUMNS)


def street_vertex_table(raw: DataFrame) -> DataFrame:
    """One row per way vertex (way_id, seq); exact repeated rows collapse."""
    return raw.dropDuplicates(["way_id", "seq"]).select(*STREET_COLUMNS)


def request_table(raw: DataFrame) -> DataFrame:
    """The request feed with dates parsed and the first reason a request cannot be served.

    ``problem`` is null for a valid request, else 'coordinates', 'query_date' or
    'property_type', whichever applies first. Property types are kept as given:
    an unknown or lower-case type is valid and simply matches no sale.
    """
    dedup = raw.dropDuplicates(["request_id"])
    lat, lon = F.col("latitude"), F.col("longitude")
    parsed = parse_iso_date(F.col("query_date"))
    bad_coords = (
        lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    )
    problem = (
        F.when(bad_coords, F.lit("coordinates"))
        .when(parsed.isNull(), F.lit("query_date"))
        .when(F.col("property_type").isNull(), F.lit("property_type"))
    )
    return dedup.select(
        "request_id",
        "latitude",
        "longitude",
        parsed.alias("query_date"),
        "property_type",
        "submitted_at",
        problem.alias("problem"),
    )


def valid_requests(raw: DataFrame) -> DataFrame:
    """Requests that can be served, with the columns the valuation reads."""
    return (
        request_table(raw)
        .where(F.col("problem").isNull())
        .select("request_id", "latitude", "longitude", "query_date", "property_type")
    )


def write_requests(checked: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid requests and quarantine the rest to a side table; returns the valid ones."""
    overwrite(checked.where(F.col("problem").isNotNull()), quarantine_path)
    return overwrite(checked.where(F.col("problem").isNull()), valid_path)
