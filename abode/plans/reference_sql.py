"""Reference SQL (DuckDB dialect) that states what each job returns, independently.

Tests run these over the raw tables, registered as views under their own
names, and compare the results with the Spark jobs. They use plain
brute-force joins where the jobs use grid cells, so they check the spatial
plans too. Every statement is self-contained: shared steps are CTE text.
"""

from __future__ import annotations

from ..config import NO_GRID_LATITUDE
from ..functions import geo
from ..schemas import RAW_SCHEMAS
from ..sources.postcodes import COUNTRY_VALUES, WIDTHS
from ..sources.sales import LONG_TEXT_COLUMNS

SALES_TEXT = (
    "property_type, new_build_flag, tenure_type, primary_addressable_object_name, "
    "secondary_addressable_object_name, street, locality, town_city, district, county, "
    "ppd_category_type, record_status"
)


def _violation_list(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_PRICE = (
    "CASE WHEN regexp_full_match(trim(price), '[0-9]+') "
    "AND TRY_CAST(trim(price) AS DECIMAL(38,0)) <= 4294967295 "
    "THEN CAST(trim(price) AS BIGINT) END"
)
_DATE = (
    "CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00') "
    "THEN TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) END"
)

_SALES_CHECKS = [
    ("price", f"({_PRICE}) IS NULL"),
    ("date_of_transfer", f"({_DATE}) IS NULL"),
    ("postcode", "coalesce(length(rtrim(postcode)) > 8, false)"),
    ("property_type", "coalesce(length(property_type) <> 1, true)"),
    ("new_build_flag", "coalesce(length(new_build_flag) <> 1, true)"),
    ("tenure_type", "coalesce(length(tenure_type) <> 1, true)"),
    ("ppd_category_type", "coalesce(length(ppd_category_type) > 2, false)"),
    ("record_status", "coalesce(length(record_status) > 2, false)"),
] + [(c, f"coalesce(strlen({c}) > 255, false)") for c in LONG_TEXT_COLUMNS]

# Distinct sales lines numbered in load order, with raw text and violations.
SALES_CTE = f"""
sales_lines AS (
    SELECT DISTINCT ON (source_file, row_pos) * FROM price_paid
),
numbered_sales AS (
    SELECT row_number() OVER (ORDER BY
             -TRY_CAST(regexp_extract(source_file, 'pp-([0-9]{{4}})-', 1) AS INTEGER) ASC NULLS FIRST,
             TRY_CAST(regexp_extract(source_file, 'pp-[0-9]{{4}}-([0-9]+)', 1) AS INTEGER) ASC NULLS FIRST,
             source_file ASC NULLS FIRST, row_pos) AS db_id,
           *,
           {_violation_list(_SALES_CHECKS)} AS violations
    FROM sales_lines
),
conformed_sales AS (
    SELECT db_id, transaction_unique_identifier, {_PRICE} AS price, {_DATE} AS date_of_transfer,
           rtrim(postcode) AS postcode, {SALES_TEXT}, source_file, violations
    FROM numbered_sales
)"""

_PC_COLS = [f.name for f in RAW_SCHEMAS["postcode_geo"].fields if f.name != "row_pos"]


def _postcode_checks() -> list[tuple[str, str]]:
    out = []
    countries = ", ".join(f"'{c}'" for c in COUNTRY_VALUES)
    for c in _PC_COLS:
        val = "rtrim(postcode)" if c == "postcode" else c
        parts = [] if c in ("easting", "northing") else [f"{c} IS NULL"]
        if c == "status":
            parts.append(f"coalesce({val} NOT IN ('live', 'terminated'), true)")
        if c == "usertype":
            parts.append(f"coalesce({val} NOT IN ('small', 'large'), true)")
        if c == "country":
            parts.append(f"coalesce({val} NOT IN ({countries}), true)")
        if c in WIDTHS:
            parts.append(f"coalesce(length({val}) > {WIDTHS[c]}, false)")
        out.append((c, "(" + " OR ".join(parts or ["false"]) + ")"))
    return out


POSTCODES_CTE = f"""
postcode_lines AS (
    SELECT DISTINCT ON (row_pos) * FROM postcode_geo
),
numbered_postcodes AS (
    SELECT row_number() OVER (ORDER BY row_pos) AS db_id, *,
           {_violation_list(_postcode_checks())} AS violations
    FROM postcode_lines
),
conformed_postcodes AS (
    SELECT db_id, rtrim(postcode) AS postcode, {", ".join(_PC_COLS[1:])}, violations
    FROM numbered_postcodes
)"""

REQUESTS_CTE = """
request_rows AS (
    SELECT DISTINCT ON (request_id) * FROM valuation_requests
),
checked_requests AS (
    SELECT request_id, latitude, longitude,
           CASE WHEN regexp_full_match(query_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(query_date AS DATE) END AS query_date,
           property_type, submitted_at
    FROM request_rows
),
requests_with_problem AS (
    SELECT *,
           CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90
                     OR longitude < -180 OR longitude > 180 THEN 'coordinates'
                WHEN query_date IS NULL THEN 'query_date'
                WHEN property_type IS NULL THEN 'property_type' END AS problem
    FROM checked_requests
),
valid_requests AS (
    SELECT request_id, latitude, longitude, query_date, property_type
    FROM requests_with_problem WHERE problem IS NULL
),
request_boxes AS (
    SELECT request_id, latitude, longitude, query_date, property_type,
           latitude - 0.05E0 AS south, latitude + 0.05E0 AS north,
           longitude - 0.05E0 AS west, longitude + 0.05E0 AS east,
           latitude - 0.05E0 - 1E0/111E0 AS pad_south, latitude + 0.05E0 + 1E0/111E0 AS pad_north,
           longitude - 0.05E0 - 1E0/111E0 AS pad_west, longitude + 0.05E0 + 1E0/111E0 AS pad_east
    FROM valid_requests
)"""

LOCATED_CTE = """
located_sales AS (
    SELECT s.db_id, p.db_id AS postcode_db_id, s.price, s.date_of_transfer, s.postcode,
           s.property_type, s.new_build_flag, s.tenure_type, s.locality, s.town_city,
           s.district, s.county, p.country, p.latitude, p.longitude
    FROM conformed_sales s JOIN conformed_postcodes p ON s.postcode = p.postcode
    WHERE s.postcode <> ''
),
box_postcodes AS (
    SELECT r.request_id, p.db_id AS postcode_db_id, p.postcode, p.country, p.latitude, p.longitude
    FROM request_boxes r JOIN conformed_postcodes p
      ON CAST(p.latitude AS DOUBLE) BETWEEN r.pad_south AND r.pad_north
     AND CAST(p.longitude AS DOUBLE) BETWEEN r.pad_west AND r.pad_east
),
request_sale_matches AS (
    SELECT b.request_id, s.db_id, b.postcode_db_id, s.price, s.date_of_transfer, s.postcode,
           s.property_type, s.new_build_flag, s.tenure_type, s.locality, s.town_city, s.district,
           s.county, b.country, b.latitude, b.longitude
    FROM box_postcodes b
    JOIN request_boxes r ON r.request_id = b.request_id
    JOIN conformed_sales s ON s.postcode = b.postcode AND s.property_type = r.property_type
    WHERE s.date_of_transfer BETWEEN r.query_date - INTERVAL 182 DAY AND r.query_date + INTERVAL 182 DAY
),
comparable_sales AS (
    SELECT request_id, price, date_of_transfer, postcode, property_type, new_build_flag,
           tenure_type, locality, town_city, district, county, country, latitude, longitude,
           min(db_id) AS db_id
    FROM request_sale_matches
    GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# ------------------------------------------------------------------ loading

LOAD_PRICE_PAID_SQL = _with(SALES_CTE) + "\nSELECT * FROM conformed_sales"

PRICE_PAID_VIOLATIONS_SQL = _with(SALES_CTE) + """
SELECT db_id, column_name,
       CASE column_name
         WHEN 'transaction_unique_identifier' THEN transaction_unique_identifier
         WHEN 'price' THEN price WHEN 'date_of_transfer' THEN date_of_transfer
         WHEN 'postcode' THEN postcode WHEN 'property_type' THEN property_type
         WHEN 'new_build_flag' THEN new_build_flag WHEN 'tenure_type' THEN tenure_type
         WHEN 'primary_addressable_object_name' THEN primary_addressable_object_name
         WHEN 'secondary_addressable_object_name' THEN secondary_addressable_object_name
         WHEN 'street' THEN street WHEN 'locality' THEN locality WHEN 'town_city' THEN town_city
         WHEN 'district' THEN district WHEN 'county' THEN county
         WHEN 'ppd_category_type' THEN ppd_category_type WHEN 'record_status' THEN record_status
       END AS raw_value
FROM (SELECT *, unnest(violations) AS column_name FROM numbered_sales)
"""

LOAD_POSTCODES_SQL = _with(POSTCODES_CTE) + "\nSELECT * FROM conformed_postcodes"

POSTCODE_VIOLATIONS_SQL = _with(POSTCODES_CTE) + (
    "\nSELECT db_id, column_name, CASE column_name "
    + " ".join(f"WHEN '{c}' THEN CAST({c} AS VARCHAR)" for c in _PC_COLS)
    + " END AS raw_value FROM (SELECT *, unnest(violations) AS column_name FROM numbered_postcodes)"
)

LOAD_VALUATION_REQUESTS_SQL = _with(REQUESTS_CTE) + "\nSELECT * FROM requests_with_problem"

LOAD_STREET_VERTICES_SQL = """
SELECT way_id, seq, node_id, latitude, longitude, highway, name
FROM (SELECT DISTINCT ON (way_id, seq) * FROM street_vertices)
"""

LOAD_MAP_FEATURES_SQL = """
SELECT osm_type, feature_id, tags, geom_type, coordinates
FROM (SELECT DISTINCT ON (osm_type, feature_id) * FROM map_features)
"""

SALES_CLUSTERED_LAYOUT_SQL = _with(SALES_CTE) + (
    "\nSELECT db_id, CAST(year(date_of_transfer) AS INTEGER) AS transfer_year FROM conformed_sales"
)

TABLE_PREVIEW_SQL = _with(SALES_CTE) + (
    "\nSELECT * EXCLUDE (violations) FROM conformed_sales ORDER BY db_id LIMIT 5"
)

PRICE_PAID_JDBC_READ_SQL = _with(SALES_CTE) + (
    "\nSELECT * EXCLUDE (violations, source_file) FROM conformed_sales"
)

# ------------------------------------------------------------------ comparables

REQUEST_BOXES_SQL = _with(REQUESTS_CTE) + """
SELECT request_id, south, north, west, east, pad_south, pad_north, pad_west, pad_east FROM request_boxes
"""

BOX_POSTCODES_SQL = _with(SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE) + """
SELECT request_id, postcode_db_id, postcode, latitude, longitude FROM box_postcodes
"""

LOCATED_SALES_SQL = _with(SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE) + "\nSELECT * FROM located_sales"

REQUEST_SALE_MATCHES_SQL = _with(SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE) + (
    "\nSELECT * FROM request_sale_matches"
)

COMPARABLE_SALES_SQL = _with(SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE) + (
    "\nSELECT * FROM comparable_sales"
)

DEDUP_LOCATED_SALES_SQL = _with(SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE) + """
SELECT price, date_of_transfer, postcode, property_type, new_build_flag, tenure_type, locality,
       town_city, district, county, country, latitude, longitude, min(db_id) AS db_id
FROM located_sales GROUP BY ALL
"""

UNLOCATED_SALES_SQL = _with(SALES_CTE, POSTCODES_CTE) + f"""
SELECT s.db_id, s.postcode,
       CASE WHEN s.postcode = '' THEN 'empty_postcode'
            WHEN count(p.db_id) = 0 THEN 'unlisted'
            ELSE 'no_grid_reference' END AS reason
FROM conformed_sales s LEFT JOIN conformed_postcodes p ON s.postcode = p.postcode
GROUP BY s.db_id, s.postcode
HAVING s.postcode = '' OR count(p.db_id) = 0
    OR count(*) FILTER (WHERE p.latitude <> {NO_GRID_LATITUDE}) = 0
"""

# ------------------------------------------------------------------ points of interest

RELEVANT_POIS_SQL = """
SELECT osm_type, feature_id, geom_type, matched_keys
FROM (
  SELECT *, list_sort(list_filter(map_keys(tags),
         lambda k: k IN ('amenity', 'buildings', 'historic', 'leisure', 'shop', 'tourism'))) AS matched_keys
  FROM (SELECT DISTINCT ON (osm_type, feature_id) * FROM map_features)
)
WHERE len(matched_keys) > 0
"""


def _projection_sql(lon: str, lat: str) -> tuple[str, str]:
    """EPSG:3035 x and y as SQL expressions of longitude and latitude in degrees."""
    phi = f"radians(CAST({lat} AS DOUBLE))"
    lam = f"(radians(CAST({lon} AS DOUBLE)) - {geo.LON0!r})"
    s = f"sin({phi})"
    q = (
        f"({1 - geo.E2!r} * ({s} / (1.0 - {geo.E2!r} * {s} * {s}) "
        f"- ln((1.0 - {geo.E!r} * {s}) / (1.0 + {geo.E!r} * {s})) / {2 * geo.E!r}))"
    )
    beta = f"asin({q} / {geo.QP!r})"
    import math

    sb0, cb0 = repr(math.sin(geo.BETA0)), repr(math.cos(geo.BETA0))
    big_b = f"({geo.RQ!r} * sqrt(2.0 / (1.0 + {sb0} * sin({beta}) + {cb0} * cos({beta}) * cos({lam}))))"
    x = f"({geo.FALSE_EASTING!r} + {big_b} * {geo.D!r} * cos({beta}) * sin({lam}))"
    y = f"({geo.FALSE_NORTHING!r} + ({big_b} / {geo.D!r}) * ({cb0} * sin({beta}) - {sb0} * cos({beta}) * cos({lam})))"
    return x, y


_PX, _PY = _projection_sql("longitude", "latitude")

PROJECT_POSTCODES_SQL = _with(POSTCODES_CTE) + f"""
SELECT db_id AS postcode_db_id, postcode, {_PX} AS x, {_PY} AS y
FROM conformed_postcodes WHERE latitude <> {NO_GRID_LATITUDE}
"""

_VX, _VY = _projection_sql("v.x", "v.y")

PROJECT_FEATURE_VERTICES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (osm_type, feature_id) * FROM map_features),
lists AS (
  SELECT osm_type, feature_id, generate_subscripts(coordinates, 1) - 1 AS list_no,
         unnest(coordinates) AS verts FROM f
),
verts AS (
  SELECT osm_type, feature_id, list_no, generate_subscripts(verts, 1) - 1 AS vertex_no,
         unnest(verts) AS v FROM lists
)
SELECT osm_type, feature_id, CAST(list_no AS INTEGER) AS list_no, CAST(vertex_no AS INTEGER) AS vertex_no,
       {_VX} AS x, {_VY} AS y
FROM verts
"""

POINT_POI_PAIRS_SQL = _with(POSTCODES_CTE) + f""",
locs AS (
  SELECT DISTINCT latitude, longitude FROM conformed_postcodes WHERE latitude <> {NO_GRID_LATITUDE}
),
loc_xy AS (SELECT latitude, longitude, {_PX} AS px, {_PY} AS py FROM locs),
pts AS (
  SELECT osm_type, feature_id, coordinates[1][1] AS v
  FROM (SELECT DISTINCT ON (osm_type, feature_id) * FROM map_features)
  WHERE geom_type = 'Point' AND len(coordinates) > 0 AND len(coordinates[1]) > 0
    AND len(list_filter(map_keys(tags),
        lambda k: k IN ('amenity', 'buildings', 'historic', 'leisure', 'shop', 'tourism'))) > 0
),
pt_xy AS (SELECT osm_type, feature_id, {_VX} AS fx, {_VY} AS fy FROM pts)
SELECT latitude, longitude, osm_type, feature_id, sqrt((px - fx) ^ 2 + (py - fy) ^ 2) AS distance_m
FROM loc_xy, pt_xy
WHERE sqrt((px - fx) ^ 2 + (py - fy) ^ 2) <= 1000.0
"""

# ------------------------------------------------------------------ streets

STREET_EDGES_SQL = _with(REQUESTS_CTE) + """,
v AS (SELECT DISTINCT ON (way_id, seq) * FROM street_vertices),
seg AS (
  SELECT a.way_id, a.seq, a.node_id AS from_node, b.node_id AS to_node,
         a.latitude AS from_latitude, a.longitude AS from_longitude,
         b.latitude AS to_latitude, b.longitude AS to_longitude, a.highway, a.name
  FROM v a JOIN v b ON a.way_id = b.way_id AND b.seq = a.seq + 1
  WHERE a.node_id <> b.node_id
)
SELECT r.request_id, seg.way_id, seg.seq, seg.from_node, seg.to_node, seg.from_latitude,
       seg.from_longitude, seg.to_latitude, seg.to_longitude, seg.highway, seg.name
FROM request_boxes r JOIN seg
  ON seg.from_latitude BETWEEN r.south AND r.north AND seg.from_longitude BETWEEN r.west AND r.east
 AND seg.to_latitude BETWEEN r.south AND r.north AND seg.to_longitude BETWEEN r.west AND r.east
"""

# ------------------------------------------------------------------ audits

SOURCE_FILE_AUDIT_SQL = f"""
WITH lines AS (
  SELECT source_file, row_pos, count(*) AS copies, any_value(price) AS price,
         any_value(date_of_transfer) AS date_of_transfer
  FROM price_paid GROUP BY source_file, row_pos
),
parsed AS (
  SELECT source_file, copies, {_PRICE} AS p, {_DATE} AS d,
         TRY_CAST(regexp_extract(source_file, 'pp-([0-9]{{4}})-', 1) AS INTEGER) AS file_year
  FROM lines
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_lines,
       count(*) FILTER (WHERE p IS NULL) AS bad_prices,
       count(*) FILTER (WHERE d IS NULL) AS bad_dates,
       count(*) FILTER (WHERE d IS NOT NULL AND year(d) < file_year) AS late_rows
FROM parsed GROUP BY source_file
"""


def _missing_profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            is_text = field.dataType.typeName() == "string"
            blank = f"count(*) FILTER (WHERE trim({field.name}) = '')" if is_text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count, "
                f"CAST({blank} AS BIGINT) AS blank_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_profile_sql()

POSTCODE_FANOUT_AUDIT_SQL = _with(SALES_CTE, POSTCODES_CTE) + """,
listed AS (
  SELECT postcode, count(*) AS rows, count(DISTINCT (latitude, longitude)) AS locations
  FROM conformed_postcodes GROUP BY postcode HAVING count(*) >= 2
),
per_pc AS (SELECT postcode, count(*) AS n FROM conformed_sales GROUP BY postcode)
SELECT l.postcode, l.rows, l.locations, coalesce(s.n, 0) AS sales
FROM listed l LEFT JOIN per_pc s ON l.postcode = s.postcode
"""

# ------------------------------------------------------------------ updates

_UPDATE_VALUES = (
    "price, date_of_transfer, postcode, property_type, new_build_flag, tenure_type, "
    "primary_addressable_object_name, secondary_addressable_object_name, street, locality, "
    "town_city, district, county, ppd_category_type"
)

UPDATES_CTE = f"""
update_rows AS (
  SELECT transaction_unique_identifier, {_PRICE} AS price, {_DATE} AS date_of_transfer,
         rtrim(postcode) AS postcode, property_type, new_build_flag, tenure_type,
         primary_addressable_object_name, secondary_addressable_object_name, street, locality,
         town_city, district, county, ppd_category_type, record_status, published_at, row_pos
  FROM (SELECT DISTINCT ON (row_pos) * FROM price_paid_updates)
),
loaded_keys AS (SELECT DISTINCT transaction_unique_identifier FROM conformed_sales),
decided AS (
  SELECT u.*,
         coalesce(last_value(CASE WHEN record_status IN ('A', 'D') THEN record_status END IGNORE NULLS)
                    OVER (PARTITION BY u.transaction_unique_identifier ORDER BY published_at, row_pos
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'A',
                  k.transaction_unique_identifier IS NOT NULL) AS present_before
  FROM update_rows u LEFT JOIN loaded_keys k USING (transaction_unique_identifier)
),
applied AS (
  SELECT * FROM decided
  WHERE record_status = 'A' OR (record_status IN ('C', 'D') AND present_before)
),
last_applied AS (
  SELECT * FROM applied
  QUALIFY row_number() OVER (PARTITION BY transaction_unique_identifier
                             ORDER BY published_at DESC, row_pos DESC) = 1
)"""

APPLY_PRICE_PAID_UPDATES_SQL = _with(SALES_CTE, UPDATES_CTE) + f"""
SELECT transaction_unique_identifier, {_UPDATE_VALUES}, record_status, published_at AS last_published_at
FROM last_applied WHERE record_status <> 'D'
UNION ALL
SELECT transaction_unique_identifier, {_UPDATE_VALUES}, 'A' AS record_status,
       CAST(NULL AS TIMESTAMPTZ) AS last_published_at
FROM (SELECT DISTINCT ON (transaction_unique_identifier) * FROM conformed_sales) s
WHERE transaction_unique_identifier NOT IN (SELECT transaction_unique_identifier FROM last_applied)
"""

UNAPPLIED_UPDATES_SQL = _with(SALES_CTE, UPDATES_CTE) + """
SELECT row_pos, transaction_unique_identifier, record_status, published_at
FROM decided WHERE record_status IN ('C', 'D') AND NOT present_before
"""

SALES_HISTORY_SQL = _with(SALES_CTE, UPDATES_CTE) + f"""
, first_loaded AS (
  SELECT transaction_unique_identifier, {_UPDATE_VALUES} FROM conformed_sales
  QUALIFY row_number() OVER (PARTITION BY transaction_unique_identifier ORDER BY db_id) = 1
),
events AS (
  SELECT transaction_unique_identifier, {_UPDATE_VALUES}, 'A' AS record_status,
         CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS row_pos FROM first_loaded
  UNION ALL
  SELECT transaction_unique_identifier, {_UPDATE_VALUES}, record_status, published_at, row_pos FROM applied
)
SELECT e.transaction_unique_identifier,
       (SELECT count(*) FROM events b
        WHERE b.transaction_unique_identifier = e.transaction_unique_identifier AND b.record_status <> 'D'
          AND (b.row_pos IS NULL OR (e.row_pos IS NOT NULL AND (b.valid_from, b.row_pos) <= (e.valid_from, e.row_pos)))) AS version,
       {_UPDATE_VALUES}, record_status, valid_from,
       (SELECT min(n.valid_from) FROM events n
        WHERE n.transaction_unique_identifier = e.transaction_unique_identifier AND n.row_pos IS NOT NULL
          AND (e.row_pos IS NULL OR (n.valid_from, n.row_pos) > (e.valid_from, e.row_pos))) AS valid_to
FROM events e WHERE record_status <> 'D'
"""

STREAM_LOAD_PRICE_PAID_SQL = _with(SALES_CTE) + (
    "\nSELECT * EXCLUDE (db_id, violations) FROM conformed_sales"
)

ORACLES = {
    "stream_load_price_paid": STREAM_LOAD_PRICE_PAID_SQL,
    "load_price_paid": LOAD_PRICE_PAID_SQL,
    "price_paid_violations": PRICE_PAID_VIOLATIONS_SQL,
    "load_postcodes": LOAD_POSTCODES_SQL,
    "postcode_violations": POSTCODE_VIOLATIONS_SQL,
    "load_valuation_requests": LOAD_VALUATION_REQUESTS_SQL,
    "load_street_vertices": LOAD_STREET_VERTICES_SQL,
    "sales_clustered_layout": SALES_CLUSTERED_LAYOUT_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "request_boxes": REQUEST_BOXES_SQL,
    "box_postcodes": BOX_POSTCODES_SQL,
    "located_sales": LOCATED_SALES_SQL,
    "request_sale_matches": REQUEST_SALE_MATCHES_SQL,
    "comparable_sales": COMPARABLE_SALES_SQL,
    "dedup_located_sales": DEDUP_LOCATED_SALES_SQL,
    "unlocated_sales": UNLOCATED_SALES_SQL,
    "relevant_pois": RELEVANT_POIS_SQL,
    "project_postcodes": PROJECT_POSTCODES_SQL,
    "project_feature_vertices": PROJECT_FEATURE_VERTICES_SQL,
    "point_poi_pairs": POINT_POI_PAIRS_SQL,
    "street_edges": STREET_EDGES_SQL,
    "source_file_audit": SOURCE_FILE_AUDIT_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "postcode_fanout_audit": POSTCODE_FANOUT_AUDIT_SQL,
    "apply_price_paid_updates": APPLY_PRICE_PAID_UPDATES_SQL,
    "unapplied_updates": UNAPPLIED_UPDATES_SQL,
    "sales_history": SALES_HISTORY_SQL,
    "stream_price_paid_updates": APPLY_PRICE_PAID_UPDATES_SQL,
}


# ------------------------------------------------------------------ shapes and counts

_KEYS = "('amenity', 'buildings', 'historic', 'leisure', 'shop', 'tourism')"
_AX, _AY = _projection_sql("ax_deg", "ay_deg")
_BX, _BY = _projection_sql("bx_deg", "by_deg")

# Every edge of every relevant feature, in degrees and in metres (brute force, no grid).
FEATURE_EDGES_CTE = f"""
feat AS (SELECT DISTINCT ON (osm_type, feature_id) * FROM map_features),
rel AS (
  SELECT osm_type, feature_id, geom_type, coordinates,
         geom_type IN ('Polygon', 'MultiPolygon') AS area
  FROM feat WHERE len(list_filter(map_keys(tags), lambda k: k IN {_KEYS})) > 0
),
rings AS (SELECT osm_type, feature_id, geom_type, area, unnest(coordinates) AS ring FROM rel),
ring_n AS (SELECT *, len(ring) AS n FROM rings WHERE len(ring) > 0),
edge_idx AS (
  SELECT *, unnest(CASE WHEN area THEN range(1, n + 1) ELSE range(1, greatest(n - 1, 1) + 1) END) AS i
  FROM ring_n
),
edges_deg AS (
  SELECT osm_type, feature_id, geom_type, area,
         ring[i].x AS ax_deg, ring[i].y AS ay_deg,
         ring[CASE WHEN area THEN (i % n) + 1 ELSE least(i + 1, n) END].x AS bx_deg,
         ring[CASE WHEN area THEN (i % n) + 1 ELSE least(i + 1, n) END].y AS by_deg
  FROM edge_idx
),
feature_edges AS (
  SELECT *, {_AX} AS x1, {_AY} AS y1, {_BX} AS x2, {_BY} AS y2 FROM edges_deg
)"""


def _seg_dist(px: str, py: str) -> str:
    t = (
        f"CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0 ELSE "
        f"greatest(0.0, least(1.0, (({px} - x1) * (x2 - x1) + ({py} - y1) * (y2 - y1)) / "
        f"((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END"
    )
    return f"sqrt((x1 + ({t}) * (x2 - x1) - {px}) ^ 2 + (y1 + ({t}) * (y2 - y1) - {py}) ^ 2)"


def _crosses(px: str, py: str, ax="x1", ay="y1", bx="x2", by="y2") -> str:
    return (
        f"CASE WHEN (({ay} > {py}) <> ({by} > {py})) AND "
        f"{px} < {ax} + ({py} - {ay}) * ({bx} - {ax}) / ({by} - {ay}) THEN 1 ELSE 0 END"
    )


def _pair_distances(points_cte: str, key_cols: str) -> str:
    """(keys, feature, distance) for every point and relevant feature, brute force."""
    return f""",
point_xy AS (SELECT {key_cols}, {_PX} AS px, {_PY} AS py FROM {points_cte}),
pair_edges AS (
  SELECT {key_cols}, osm_type, feature_id, geom_type, area,
         {_seg_dist("px", "py")} AS d, {_crosses("px", "py")} AS c
  FROM point_xy, feature_edges
),
pair_dist AS (
  SELECT {key_cols}, osm_type, feature_id, any_value(geom_type) AS geom_type,
         CASE WHEN bool_or(area) AND sum(c) % 2 = 1 THEN 0.0 ELSE min(d) END AS distance_m
  FROM pair_edges GROUP BY ALL
)"""


_LOCS_CTE = f""",
locs AS (SELECT DISTINCT latitude, longitude FROM conformed_postcodes WHERE latitude <> {NO_GRID_LATITUDE})"""

SHAPE_POI_PAIRS_SQL = (
    _with(POSTCODES_CTE, FEATURE_EDGES_CTE)
    + _LOCS_CTE
    + _pair_distances("locs", "latitude, longitude")
    + """
SELECT latitude, longitude, osm_type, feature_id, distance_m FROM pair_dist
WHERE geom_type IN ('LineString', 'Polygon', 'MultiPolygon') AND distance_m <= 1000.0
"""
)

POSTCODE_POI_COUNTS_SQL = (
    _with(POSTCODES_CTE, FEATURE_EDGES_CTE)
    + _LOCS_CTE
    + _pair_distances("locs", "latitude, longitude")
    + """
SELECT l.latitude, l.longitude, count(p.feature_id) AS poi_count
FROM locs l LEFT JOIN (SELECT * FROM pair_dist WHERE distance_m <= 1000.0) p
  ON l.latitude = p.latitude AND l.longitude = p.longitude
GROUP BY l.latitude, l.longitude
"""
)


def _seg_in_box() -> str:
    """Closed segment (degrees) meets the closed request box: Liang-Barsky clipping."""

    def slab(a: str, b: str, lo: str, hi: str) -> tuple[str, str]:
        d = f"({b} - {a})"
        t1, t2 = f"(({lo} - {a}) / {d})", f"(({hi} - {a}) / {d})"
        inside = f"({a} >= {lo} AND {a} <= {hi})"
        enter = f"(CASE WHEN {d} = 0 THEN CASE WHEN {inside} THEN 0.0 ELSE 2.0 END ELSE least({t1}, {t2}) END)"
        leave = f"(CASE WHEN {d} = 0 THEN CASE WHEN {inside} THEN 1.0 ELSE -1.0 END ELSE greatest({t1}, {t2}) END)"
        return enter, leave

    xin, xout = slab("ax_deg", "bx_deg", "west", "east")
    yin, yout = slab("ay_deg", "by_deg", "south", "north")
    return f"greatest(0.0, {xin}, {yin}) <= least(1.0, {xout}, {yout})"


BOX_POIS_CTE = f"""
box_pois AS (
  SELECT r.request_id, e.osm_type, e.feature_id, any_value(e.geom_type) AS geom_type
  FROM request_boxes r, feature_edges e
  GROUP BY r.request_id, e.osm_type, e.feature_id
  HAVING bool_or({_seg_in_box()})
      OR (bool_or(e.area)
          AND sum({_crosses("r.west", "r.south", "ax_deg", "ay_deg", "bx_deg", "by_deg")}) % 2 = 1)
)"""

BOX_POIS_SQL = _with(REQUESTS_CTE, FEATURE_EDGES_CTE, BOX_POIS_CTE) + """
SELECT request_id, osm_type, feature_id, geom_type FROM box_pois
"""

SALES_POI_COUNTS_CTE = f"""
comp_xy AS (
  SELECT request_id, db_id, latitude, longitude, {_PX} AS px, {_PY} AS py FROM comparable_sales
),
comp_edges AS (
  SELECT c.request_id, c.db_id, c.latitude, c.longitude, e.osm_type, e.feature_id,
         bool_or(e.area) AS area, min({_seg_dist("c.px", "c.py")}) AS d,
         sum({_crosses("c.px", "c.py")}) AS crossings
  FROM comp_xy c
  JOIN box_pois b ON b.request_id = c.request_id
  JOIN feature_edges e ON e.osm_type = b.osm_type AND e.feature_id = b.feature_id
  GROUP BY ALL
),
sales_poi_counts AS (
  SELECT c.request_id, c.db_id, c.latitude, c.longitude,
         greatest(1, count(*) FILTER (WHERE (CASE WHEN e.area AND e.crossings % 2 = 1 THEN 0.0 ELSE e.d END) <= 1000.0)) AS poi_count
  FROM comparable_sales c
  LEFT JOIN comp_edges e ON e.request_id = c.request_id AND e.db_id = c.db_id
   AND e.latitude = c.latitude AND e.longitude = c.longitude
  GROUP BY c.request_id, c.db_id, c.latitude, c.longitude
)"""

_ALL_VALUATION = (SALES_CTE, POSTCODES_CTE, REQUESTS_CTE, LOCATED_CTE, FEATURE_EDGES_CTE, BOX_POIS_CTE)

SALES_POI_COUNTS_SQL = _with(*_ALL_VALUATION, SALES_POI_COUNTS_CTE) + "\nSELECT * FROM sales_poi_counts"

REQUEST_POINT_POI_COUNTS_SQL = _with(REQUESTS_CTE, FEATURE_EDGES_CTE, BOX_POIS_CTE) + f""",
req_xy AS (SELECT request_id, {_PX} AS px, {_PY} AS py FROM valid_requests),
req_edges AS (
  SELECT q.request_id, e.osm_type, e.feature_id, bool_or(e.area) AS area,
         min({_seg_dist("q.px", "q.py")}) AS d, sum({_crosses("q.px", "q.py")}) AS crossings
  FROM req_xy q
  JOIN box_pois b ON b.request_id = q.request_id
  JOIN feature_edges e ON e.osm_type = b.osm_type AND e.feature_id = b.feature_id
  GROUP BY ALL
)
SELECT q.request_id,
       greatest(1, count(*) FILTER (WHERE (CASE WHEN e.area AND e.crossings % 2 = 1 THEN 0.0 ELSE e.d END) <= 1000.0)) AS poi_count
FROM valid_requests q LEFT JOIN req_edges e ON e.request_id = q.request_id
GROUP BY q.request_id
"""

# ------------------------------------------------------------------ model

TRAINING_CTE = """
training AS (
  SELECT c.request_id,
         CAST(row_number() OVER (PARTITION BY c.request_id
              ORDER BY md5('42:' || c.request_id || ':' || c.db_id), c.db_id, c.latitude, c.longitude) - 1
              AS INTEGER) AS position,
         c.db_id,
         CAST(c.latitude AS DOUBLE) - r.latitude AS d_lat,
         CAST(c.longitude AS DOUBLE) - r.longitude AS d_lon,
         p.poi_count,
         CAST(date_diff('day', r.query_date, c.date_of_transfer) AS INTEGER) AS days,
         1.0E0 AS one,
         c.price,
         count(*) OVER (PARTITION BY c.request_id) AS n
  FROM comparable_sales c
  JOIN valid_requests r ON r.request_id = c.request_id
  JOIN sales_poi_counts p ON p.request_id = c.request_id AND p.db_id = c.db_id
   AND p.latitude = c.latitude AND p.longitude = c.longitude
  WHERE c.price IS NOT NULL
),
split AS (SELECT *, position < CAST(ceil(0.8 * n) AS BIGINT) AS in_train FROM training)"""

_FEATS = ("d_lat", "d_lon", "poi_count", "days", "one")


def _ridge_cte() -> str:
    """Moment sums per request, then an unrolled 5 x 5 Cholesky solve, one layer per step."""
    sums = ", ".join(
        f"sum(CAST({_FEATS[i]} AS DOUBLE) * CAST({_FEATS[j]} AS DOUBLE)) AS a{i}{j}"
        for i in range(5)
        for j in range(i + 1)
    )
    tsum = ", ".join(f"sum(CAST({_FEATS[i]} AS DOUBLE) * CAST(price AS DOUBLE)) AS t{i}" for i in range(5))
    layers = [f"m0 AS (SELECT request_id, count(*) AS m, {sums}, {tsum} FROM split WHERE in_train GROUP BY request_id)"]
    steps = []
    for i in range(5):
        for j in range(i + 1):
            acc = " - ".join([f"a{i}{j}" + (" + 0.01 * m" if i == j else "")] + [f"l{i}{k} * l{j}{k}" for k in range(j)])
            steps.append(f"sqrt({acc}) AS l{i}{j}" if i == j else f"({acc}) / l{j}{j} AS l{i}{j}")
    for i in range(5):
        acc = " - ".join([f"t{i}"] + [f"l{i}{k} * z{k}" for k in range(i)])
        steps.append(f"({acc}) / l{i}{i} AS z{i}")
    for i in reversed(range(5)):
        acc = " - ".join([f"z{i}"] + [f"l{k}{i} * b{k}" for k in range(i + 1, 5)])
        steps.append(f"({acc}) / l{i}{i} AS b{i}")
    for n, step in enumerate(steps, start=1):
        layers.append(f"m{n} AS (SELECT *, {step} FROM m{n - 1})")
    last = len(steps)
    layers.append(
        f"ridge AS (SELECT request_id, m AS n_train, b0 AS b_lat, b1 AS b_lon, b2 AS b_poi, "
        f"b3 AS b_days, b4 AS b_one FROM m{last})"
    )
    return ",\n".join(layers)


RIDGE_CTE = _ridge_cte()

SCORES_CTE = """
holdout AS (
  SELECT s.request_id, s.position, s.db_id, s.price,
         s.d_lat * r.b_lat + s.d_lon * r.b_lon + s.poi_count * r.b_poi + s.days * r.b_days + s.one * r.b_one
           AS predicted
  FROM split s JOIN ridge r ON r.request_id = s.request_id WHERE NOT s.in_train
),
sizes AS (
  SELECT v.request_id, coalesce(t.n, 0) AS n, CAST(ceil(0.8 * coalesce(t.n, 0)) AS BIGINT) AS n_train
  FROM valid_requests v LEFT JOIN (SELECT request_id, count(*) AS n FROM split GROUP BY request_id) t
    ON t.request_id = v.request_id
),
metrics AS (
  SELECT z.request_id, count(h.position) AS n_test,
         sqrt(avg((h.price - h.predicted) ^ 2)) AS rmse,
         CAST(max(h.price) - min(h.price) AS BIGINT) AS price_range
  FROM sizes z LEFT JOIN holdout h ON h.request_id = z.request_id
  WHERE z.n >= 1 GROUP BY z.request_id
),
metrics2 AS (
  SELECT *, CASE WHEN rmse IS NOT NULL AND price_range <> 0 THEN rmse / price_range END AS nrmse FROM metrics
),
status AS (
  SELECT z.request_id, z.n, z.n_train, m.rmse, m.price_range, m.nrmse,
         CASE WHEN z.n = 0 THEN 'no_data'
              WHEN z.n < 50 OR coalesce(m.nrmse > 0.5, false) OR coalesce(m.price_range = 0 AND m.rmse > 0, false)
                THEN 'inaccurate' ELSE 'ok' END AS status
  FROM sizes z LEFT JOIN metrics2 m ON m.request_id = z.request_id
)"""

_MODEL = _with(*_ALL_VALUATION, SALES_POI_COUNTS_CTE, TRAINING_CTE, RIDGE_CTE, SCORES_CTE)

TRAINING_ROWS_SQL = _MODEL + (
    "\nSELECT request_id, position, db_id, d_lat, d_lon, poi_count, days, one, price FROM split"
)
TRAIN_TEST_ASSIGNMENT_SQL = _MODEL + "\nSELECT request_id, position, db_id, n, in_train FROM split"
SAMPLE_SIZES_SQL = _MODEL + "\nSELECT request_id, n, n_train FROM sizes"
RIDGE_COEFFICIENTS_SQL = _MODEL + "\nSELECT * FROM ridge"
HOLDOUT_SCORES_SQL = _MODEL + "\nSELECT * FROM holdout"
VALIDATION_METRICS_SQL = _MODEL + "\nSELECT request_id, n_test, rmse, price_range, nrmse FROM metrics2"
REQUEST_STATUS_SQL = _MODEL + "\nSELECT request_id, n, nrmse, status FROM status"
FITTED_VALUES_SQL = _MODEL + """
SELECT s.request_id, s.position, s.db_id, s.price,
       s.d_lat * r.b_lat + s.d_lon * r.b_lon + s.poi_count * r.b_poi + s.days * r.b_days + s.one * r.b_one AS fitted
FROM split s JOIN ridge r ON r.request_id = s.request_id WHERE s.in_train
"""
MODEL_REPORT_SQL = _MODEL + """
SELECT z.request_id, z.n, z.n_train, r.b_lat, r.b_lon, r.b_poi, r.b_days, r.b_one, z.rmse, z.nrmse
FROM status z JOIN ridge r ON r.request_id = z.request_id WHERE z.n >= 1
"""

ORACLES.update(
    {
        "shape_poi_pairs": SHAPE_POI_PAIRS_SQL,
        "postcode_poi_counts": POSTCODE_POI_COUNTS_SQL,
        "box_pois": BOX_POIS_SQL,
        "sales_poi_counts": SALES_POI_COUNTS_SQL,
        "request_point_poi_counts": REQUEST_POINT_POI_COUNTS_SQL,
        "training_rows": TRAINING_ROWS_SQL,
        "train_test_assignment": TRAIN_TEST_ASSIGNMENT_SQL,
        "sample_sizes": SAMPLE_SIZES_SQL,
        "ridge_coefficients": RIDGE_COEFFICIENTS_SQL,
        "holdout_scores": HOLDOUT_SCORES_SQL,
        "validation_metrics": VALIDATION_METRICS_SQL,
        "request_status": REQUEST_STATUS_SQL,
        "fitted_values": FITTED_VALUES_SQL,
        "model_report": MODEL_REPORT_SQL,
    }
)

REQUEST_POINT_CTE = f"""
req_xy AS (SELECT request_id, {_PX} AS px, {_PY} AS py FROM valid_requests),
req_edges AS (
  SELECT q.request_id, e.osm_type, e.feature_id, bool_or(e.area) AS area,
         min({_seg_dist("q.px", "q.py")}) AS d, sum({_crosses("q.px", "q.py")}) AS crossings
  FROM req_xy q
  JOIN box_pois b ON b.request_id = q.request_id
  JOIN feature_edges e ON e.osm_type = b.osm_type AND e.feature_id = b.feature_id
  GROUP BY ALL
),
request_point AS (
  SELECT q.request_id,
         greatest(1, count(*) FILTER (WHERE (CASE WHEN e.area AND e.crossings % 2 = 1 THEN 0.0 ELSE e.d END) <= 1000.0)) AS poi_count
  FROM valid_requests q LEFT JOIN req_edges e ON e.request_id = q.request_id
  GROUP BY q.request_id
)"""

VALUE_REQUESTS_SQL = _with(
    *_ALL_VALUATION, SALES_POI_COUNTS_CTE, TRAINING_CTE, RIDGE_CTE, SCORES_CTE, REQUEST_POINT_CTE
) + """
SELECT z.request_id, z.n, z.n_train, p.poi_count,
       CASE WHEN z.n > 0 THEN r.b_poi * p.poi_count + r.b_one END AS predicted_price,
       z.rmse, z.nrmse, z.status
FROM status z
JOIN request_point p ON p.request_id = z.request_id
LEFT JOIN ridge r ON r.request_id = z.request_id
"""

MAP_LAYERS_SQL = _with(*_ALL_VALUATION) + """,
price_range AS (
  SELECT request_id, min(price) AS price_min, max(price) AS price_max FROM comparable_sales GROUP BY request_id
),
layer_rows AS (
  SELECT request_id, 'sale' AS layer, db_id, CAST(NULL AS VARCHAR) AS osm_type, CAST(NULL AS BIGINT) AS feature_id,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, price
  FROM comparable_sales
  UNION ALL
  SELECT request_id, 'poi', NULL, osm_type, feature_id, NULL, NULL, NULL FROM box_pois
)
SELECT l.request_id, l.layer, l.db_id, l.osm_type, l.feature_id, l.latitude, l.longitude, l.price,
       p.price_min, p.price_max, r.south, r.north, r.west, r.east
FROM layer_rows l JOIN request_boxes r ON r.request_id = l.request_id
LEFT JOIN price_range p ON p.request_id = l.request_id
"""

ORACLES.update(
    {
        "value_requests": VALUE_REQUESTS_SQL,
        "stream_valuation_requests": VALUE_REQUESTS_SQL,
        "map_layers": MAP_LAYERS_SQL,
    }
)


# ------------------------------------------------------------------ market

# Every used sale meets every kind, sales without one nearby with a count of 0.
POI_KIND_PRICES_SQL = (
    _with(SALES_CTE, POSTCODES_CTE, FEATURE_EDGES_CTE)
    + _LOCS_CTE
    + _pair_distances("locs", "latitude, longitude")
    + f""",
kinds AS (
  SELECT * FROM (
    SELECT osm_type, feature_id, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM feat
  ) WHERE tag_key IN {_KEYS} AND tag_value IS NOT NULL
),
single AS (
  SELECT postcode, any_value(latitude) AS latitude, any_value(longitude) AS longitude
  FROM conformed_postcodes GROUP BY postcode HAVING count(*) = 1 AND max(latitude) <> {NO_GRID_LATITUDE}
),
used AS (
  SELECT latitude, longitude,
         ln(price) - avg(ln(price)) OVER (PARTITION BY property_type, town_city, year(date_of_transfer)) AS relative
  FROM conformed_sales JOIN single USING (postcode) WHERE price > 0 AND date_of_transfer IS NOT NULL
),
counts AS (
  SELECT latitude, longitude, tag_key, tag_value, count(*) AS c
  FROM pair_dist JOIN kinds USING (osm_type, feature_id) WHERE distance_m <= 1000.0 GROUP BY ALL
),
per_kind AS (SELECT tag_key, tag_value, count(*) AS n_features FROM kinds GROUP BY ALL)
SELECT k.tag_key, k.tag_value, k.n_features, count(c.c) AS n_near,
       CASE WHEN min(coalesce(c.c, 0)) < max(coalesce(c.c, 0)) AND max(abs(relative)) > 1e-12
            THEN corr(coalesce(c.c, 0), relative) END AS correlation
FROM per_kind k CROSS JOIN used u
LEFT JOIN counts c ON c.latitude = u.latitude AND c.longitude = u.longitude AND c.tag_key = k.tag_key AND c.tag_value = k.tag_value
GROUP BY ALL
"""
)

ORACLES["poi_kind_prices"] = POI_KIND_PRICES_SQL
