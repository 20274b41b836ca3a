"""Data-quality audits over the raw and conformed tables.

Every audit is one or two grouped aggregations that combine partially on the
map side; none sorts or collects a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.conform import parse_price, parse_transfer_date
from ..sources.sales import file_year

PROPERTY_TYPES = ("D", "S", "T", "F", "O")


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, and string values that are empty or only blanks.

    One pass per table computes every column's counts; the single result row is
    then unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            col = F.col(f"`{field.name}`")
            aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(F.trim(col) == "").alias(f"_b{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"_b{i}"))
            entries.append(
                F.struct(
                    F.lit(field.name.lower()).alias("column_name"),
                    F.col(f"_n{i}").cast("long").alias("null_count"),
                    F.col(f"_b{i}").cast("long").alias("blank_count"),
                )
            )
        one = df.agg(*aggs)
        parts.append(
            one.select(
                F.lit(name.lower()).alias("table_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.explode(F.array(*entries)).alias("e"),
            ).select("table_name", "e.column_name", "row_count", "e.null_count", "e.blank_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_file_audit(raw_sales: DataFrame) -> DataFrame:
    """Per sales file: lines read, distinct lines, bad prices, bad dates and late registrations."""
    lines = raw_sales.groupBy("source_file", "row_pos").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("price").alias("price"),
        F.first("date_of_transfer").alias("date_of_transfer"),
    )
    price = parse_price(F.col("price"))
    date = parse_transfer_date(F.col("date_of_transfer"))
    late = date.isNotNull() & (F.year(date) < file_year(F.col("source_file")))
    return lines.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.count_if(price.isNull()).cast("long").alias("bad_prices"),
        F.count_if(date.isNull()).cast("long").alias("bad_dates"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("late_rows"),
    )


def postcode_fanout_audit(postcodes: DataFrame, sales: DataFrame) -> DataFrame:
    """Postcodes listed more than once, with their distinct locations and sales touched."""
    listed = (
        postcodes.groupBy("postcode")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("latitude", "longitude").alias("locations"),
        )
        .where(F.col("rows") >= 2)
    )
    per_postcode = sales.groupBy("postcode").agg(F.count(F.lit(1)).alias("_sales"))
    return listed.join(per_postcode, "postcode", "left").select(
        "postcode",
        F.col("rows").cast("long"),
        F.col("locations").cast("long"),
        F.coalesce("_sales", F.lit(0)).cast("long").alias("sales"),
    )


def price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per property type and year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a huge group costs no more memory than a small one. Its
    rank error is at most n / accuracy.
    """
    ok = sales.where(
        F.col("price").isNotNull()
        & F.col("date_of_transfer").isNotNull()
        & F.col("property_type").isin(*PROPERTY_TYPES)
    )
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    agg = ok.groupBy("property_type", F.year("date_of_transfer").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "property_type",
        F.col("year").cast("int"),
        F.col("n").cast("long"),
        F.col("_q")[0].cast("long").alias("p05"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p95"),
    )


def feature_geometry_audit(features: DataFrame) -> DataFrame:
    """Features whose geometry is broken or degenerate, with the sorted list of problems."""
    coords = F.col("coordinates")
    area = F.col("geom_type").isin("Polygon", "MultiPolygon")
    line = F.col("geom_type") == "LineString"

    def same(a, b):
        return (a["x"] == b["x"]) & (a["y"] == b["y"])

    unclosed = area & F.exists(
        coords, lambda r: (F.size(r) > 0) & ~same(r[0], F.element_at(r, -1))
    )
    repeated = F.exists(
        coords,
        lambda r: F.exists(
            F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
            lambda i: (i < F.size(r)) & same(r[i - 1], r[i]),
        ),
    )
    too_few = (line & F.exists(coords, lambda r: F.size(r) < 2)) | (
        area & F.exists(coords, lambda r: F.size(r) < 4)
    )
    checks = [
        ("no_coordinates", F.size(coords) == 0),
        ("repeated_vertex", repeated),
        ("too_few_vertices", too_few),
        ("unclosed_ring", unclosed),
    ]
    problems = F.array_sort(
        F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]), lambda v: v.isNotNull())
    )
    return features.select("osm_type", "feature_id", "geom_type", problems.alias("problems")).where(
        F.size("problems") > 0
    )
