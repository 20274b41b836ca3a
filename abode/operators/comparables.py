"""Locating sales and selecting comparable sales for requests.

A range join of requests to postcodes by box plans as a nested-loop join in
Spark. Here it is an equi-join on grid cells: each request box is copied to the
cells it overlaps, each postcode sits in one cell, and the exact ``between`` test
runs on the few candidates of a cell. Sales are placed first and then meet the
requests on (cell, property_type, date bucket). So sales and requests are
shuffled, but never their pairs, which grow with the product of the two. The date
bucket spreads a very busy postcode over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BOX_DEG, DATE_WINDOW_DAYS, KM_PER_DEG, NO_GRID_LATITUDE, POI_RADIUS_KM
from ..schemas import LOCATED_COLUMNS
from ..sources.writes import materialize
from .boxes import CENTRE, box_pad_deg, meet_in_cells, with_boxes

# The columns that a sale itself gives to a located sale.
SALE_COLUMNS = tuple(c for c in LOCATED_COLUMNS if c not in ("country", "latitude", "longitude"))
# Requests meet sales and postcodes on cells of this share of the widened box.
CELLS_ACROSS = 4
LOCATED_SALE_COLUMNS = (
    "db_id",
    "postcode_db_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build_flag",
    "tenure_type",
    "locality",
    "town_city",
    "district",
    "county",
    "country",
    "latitude",
    "longitude",
)


def _postcode_locations(postcodes: DataFrame) -> DataFrame:
    return postcodes.select(
        F.col("db_id").alias("postcode_db_id"), "postcode", "country", "latitude", "longitude"
    )


def located_sales(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Every sale joined to every directory row of its postcode (inner, case-sensitive).

    Both sides carry postcodes without trailing blanks. Adaptive execution picks
    a broadcast join when the postcode side is small at run time, otherwise a
    sort-merge join whose skewed partitions (a very busy postcode) are split.
    """
    s = sales.select("db_id", *SALE_COLUMNS)
    return s.where(F.col("postcode") != "").join(_postcode_locations(postcodes), "postcode").select(
        *LOCATED_SALE_COLUMNS
    )


def box_postcodes(
    requests: DataFrame,
    postcodes: DataFrame,
    box_deg: float = BOX_DEG,
    radius_km: float = POI_RADIUS_KM,
    km_per_deg: float = KM_PER_DEG,
) -> DataFrame:
    """Every (request, postcode row) whose coordinates lie in the request's padded box.

    Edges are included and coordinates compare as doubles. Status is not filtered.
    """
    cell = (box_deg + 2 * box_pad_deg(radius_km, km_per_deg)) / CELLS_ACROSS
    boxes = _box_cells(with_boxes(requests, box_deg, radius_km, km_per_deg), cell)
    joined = meet_in_cells(boxes, _in_cells(_postcode_locations(postcodes), cell)).where(_in_padded_box())
    return joined.select("request_id", "postcode_db_id", "postcode", "country", "latitude", "longitude")


def _box_cells(boxes: DataFrame, cell: float) -> DataFrame:
    """Each padded box once for every grid cell (cy, cx) it overlaps."""
    rows = F.explode(F.sequence(F.floor(F.col("pad_south") / cell), F.floor(F.col("pad_north") / cell)))
    columns = F.explode(F.sequence(F.floor(F.col("pad_west") / cell), F.floor(F.col("pad_east") / cell)))
    return boxes.select("request_id", *[c for c in boxes.columns if c.startswith("pad_") or c.startswith("_")], rows.alias("cy")).withColumn("cx", columns)


def _in_cells(locations: DataFrame, cell: float) -> DataFrame:
    """The locations that have a grid reference, with their cell and coordinates as doubles."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    return locations.where(F.col("latitude") != F.lit(NO_GRID_LATITUDE).cast("decimal(11,8)")).withColumns(
        {"_lat": lat, "_lon": lon, "cy": F.floor(lat / cell), "cx": F.floor(lon / cell)}
    )


def _in_padded_box() -> Column:
    return F.col("_lat").between(F.col("pad_south"), F.col("pad_north")) & F.col("_lon").between(F.col("pad_west"), F.col("pad_east"))


def _window_years(requests: DataFrame, window_days: int) -> Column:
    """The calendar years that the requests' date windows touch, as one array found at run time."""
    first, last = F.date_sub("query_date", window_days), F.date_add("query_date", window_days)
    years = requests.select(F.explode(F.sequence(F.year(first), F.year(last))).alias("year"))
    return years.agg(F.collect_set("year")).scalar()


def _sales_in_reach(requests: DataFrame, sales: DataFrame, window_days: int) -> DataFrame:
    """Dated sales with a postcode. Where they carry the ``transfer_year`` that partitions
    their table, only the years that some request needs are read."""
    if "transfer_year" in sales.columns:
        sales = sales.where(F.array_contains(_window_years(requests, window_days), F.col("transfer_year")))
    return sales.where(F.col("date_of_transfer").isNotNull() & (F.col("postcode") != ""))


def request_sale_matches(
    requests: DataFrame,
    sales: DataFrame,
    postcodes: DataFrame,
    box_deg: float = BOX_DEG,
    radius_km: float = POI_RADIUS_KM,
    km_per_deg: float = KM_PER_DEG,
    window_days: int = DATE_WINDOW_DAYS,
    with_centres: bool = False,
) -> DataFrame:
    """Every (request, sale, postcode row) with the sale in the padded box, of the
    request's property type (exact case) and within ``window_days`` of its date.

    Sales with a null date never match; null prices stay. ``with_centres`` adds the
    request's own place as (_rlat, _rlon).
    """
    width = 2 * window_days + 1
    cell = (box_deg + 2 * box_pad_deg(radius_km, km_per_deg)) / CELLS_ACROSS
    first, last = (F.floor(F.unix_date(F.date_add("query_date", days)) / width) for days in (-window_days, window_days))
    wanted = with_boxes(requests, box_deg, radius_km, km_per_deg).withColumns({"_type": F.col("property_type"), "_date": F.col("query_date")})
    centres = CENTRE if with_centres else ()
    wanted = wanted.withColumns({name: F.col(c) for name, c in zip(centres, ("latitude", "longitude"))})
    wanted = _box_cells(wanted.withColumn("_bucket", F.explode(F.sequence(first, last))), cell)
    placed = _sales_in_reach(requests, sales, window_days).select("db_id", *SALE_COLUMNS).join(_postcode_locations(postcodes), "postcode")
    placed = _in_cells(placed, cell).withColumns(
        {"_type": F.col("property_type"), "_bucket": F.floor(F.unix_date("date_of_transfer") / width)}
    )
    joined = placed.join(wanted, ["cy", "cx", "_type", "_bucket"]).where(
        _in_padded_box() & (F.abs(F.datediff("date_of_transfer", "_date")) <= window_days)
    )
    return joined.select("request_id", *LOCATED_SALE_COLUMNS, *centres)


def dedup_located(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Collapse rows equal in all located columns (nulls equal), keeping the least db_id.

    The grouping aggregates partially before the shuffle, so many copies of one
    row (a busy development postcode) shrink on the map side.
    """
    return rows.groupBy(*keys, *LOCATED_COLUMNS).agg(F.min("db_id").alias("db_id"))


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Sales that differ in a located column, each with the least db_id of its copies."""
    return sales.groupBy(*SALE_COLUMNS).agg(F.min("db_id").alias("db_id"))


def distinct_locations(postcodes: DataFrame) -> DataFrame:
    """Directory rows that differ in postcode, country or coordinates."""
    return postcodes.groupBy("postcode", "country", "latitude", "longitude").agg(F.min("db_id").alias("db_id"))


def comparable_sales(
    requests: DataFrame,
    sales: DataFrame,
    postcodes: DataFrame,
    distinct: bool = False,
    window_days: int = DATE_WINDOW_DAYS,
    with_centres: bool = False,
    **params,
) -> DataFrame:
    """De-duplicated located sales near each request, of its type and within its date window.

    Copies collapse before sales meet requests, so no match repeats. ``distinct`` says that
    sales and postcodes come from ``distinct_sales`` and ``distinct_locations`` already.
    """
    if not distinct:
        sales, postcodes = distinct_sales(_sales_in_reach(requests, sales, window_days)), distinct_locations(postcodes)
    matches = request_sale_matches(requests, sales, postcodes, window_days=window_days, with_centres=with_centres, **params)
    return matches.select("request_id", *LOCATED_COLUMNS, "db_id", *(CENTRE if with_centres else ()))


def changed_comparables(requests: DataFrame, before: DataFrame, after: DataFrame, postcodes: DataFrame) -> DataFrame:
    """How many comparable sales each request gains (``added``) and loses (``removed``) from one state of the sales to another.

    Comparables differ only by sales whose located columns occur in one state
    alone, so no others are matched to requests. Requests without a change are left out.
    """
    states = before.select(*SALE_COLUMNS, "db_id", F.lit(0).alias("_state")).unionByName(after.select(*SALE_COLUMNS, "db_id", F.lit(1).alias("_state")))
    held = states.groupBy(*SALE_COLUMNS).agg(F.min("db_id").alias("db_id"), F.min("_state").alias("_first"), F.max("_state").alias("_last"))
    changed = materialize(held.where("_first = _last"))
    sides = [
        comparable_sales(requests, changed.where(F.col("_last") == state), postcodes).select("request_id", F.lit(state).alias("_state"))
        for state in (0, 1)
    ]
    return sides[0].unionByName(sides[1]).groupBy("request_id").agg(
        F.count_if(F.col("_state") == 1).alias("added"), F.count_if(F.col("_state") == 0).alias("removed")
    )


def dedup_located_sales(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Located sales over the whole table with repeated rows collapsed.

    Both sides lose their repeats before they meet. The grouping is on all sales
    columns, so a busy postcode is spread over many tasks.
    """
    return located_sales(distinct_sales(sales), distinct_locations(postcodes)).select(*LOCATED_COLUMNS, "db_id")


def unlocated_sales(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Sales that cannot be placed on the map, with the reason.

    Postcodes are first reduced to one row each (whether any listing has a grid
    reference), so the check never multiplies sales.
    """
    usable = postcodes.groupBy("postcode").agg(
        F.max(
            (F.col("latitude") != F.lit(NO_GRID_LATITUDE).cast("decimal(11,8)")).cast("int")
        ).alias("_usable")
    )
    joined = sales.select("db_id", "postcode").join(usable, "postcode", "left")
    reason = (
        F.when(F.col("postcode") == "", F.lit("empty_postcode"))
        .when(F.col("_usable").isNull(), F.lit("unlisted"))
        .when(F.col("_usable") == 0, F.lit("no_grid_reference"))
    )
    return joined.select("db_id", "postcode", reason.alias("reason")).where(F.col("reason").isNotNull())
