"""Declared schemas of the raw inputs and the conformed tables.

Raw inputs are read with these schemas, never inferred, so a changed upstream
file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The 16 columns of a yearly sales file, in file order.
SALES_FILE_COLUMNS = (
    "transaction_unique_identifier",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build_flag",
    "tenure_type",
    "primary_addressable_object_name",
    "secondary_addressable_object_name",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
)

SALES_FILE_SCHEMA = T.StructType([T.StructField(c, S) for c in SALES_FILE_COLUMNS])

# Staged sales lines: the file columns plus the file they came from and their position in it.
RAW_SALES_SCHEMA = T.StructType(
    SALES_FILE_SCHEMA.fields
    + [T.StructField("source_file", S), T.StructField("row_pos", T.LongType())]
)

RAW_UPDATES_SCHEMA = T.StructType(
    SALES_FILE_SCHEMA.fields
    + [T.StructField("published_at", T.TimestampType()), T.StructField("row_pos", T.LongType())]
)

# The 17 columns of the postcode directory file, in file order.
POSTCODE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("postcode", S),
        T.StructField("status", S),
        T.StructField("usertype", S),
        T.StructField("easting", T.LongType()),
        T.StructField("northing", T.LongType()),
        T.StructField("positional_quality_indicator", T.IntegerType()),
        T.StructField("country", S),
        T.StructField("latitude", T.DecimalType(11, 8)),
        T.StructField("longitude", T.DecimalType(10, 8)),
        T.StructField("postcode_no_space", S),
        T.StructField("postcode_fixed_width_seven", S),
        T.StructField("postcode_fixed_width_eight", S),
        T.StructField("postcode_area", S),
        T.StructField("postcode_district", S),
        T.StructField("postcode_sector", S),
        T.StructField("outcode", S),
        T.StructField("incode", S),
    ]
)

RAW_POSTCODE_SCHEMA = T.StructType(
    POSTCODE_FILE_SCHEMA.fields + [T.StructField("row_pos", T.LongType())]
)

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

RAW_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("osm_type", S),
        T.StructField("tags", T.MapType(S, S)),
        T.StructField("geom_type", S),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(VERTEX))),
    ]
)

RAW_STREET_VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("highway", S),
        T.StructField("name", S),
    ]
)

RAW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("query_date", S),
        T.StructField("property_type", S),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "price_paid": RAW_SALES_SCHEMA,
    "price_paid_updates": RAW_UPDATES_SCHEMA,
    "postcode_geo": RAW_POSTCODE_SCHEMA,
    "map_features": RAW_FEATURE_SCHEMA,
    "street_vertices": RAW_STREET_VERTEX_SCHEMA,
    "valuation_requests": RAW_REQUEST_SCHEMA,
}

# Columns a located sale carries; de-duplication compares all of them.
LOCATED_COLUMNS = (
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

# Columns of the conformed sales table other than the key and violations.
SALES_COLUMNS = SALES_FILE_COLUMNS
