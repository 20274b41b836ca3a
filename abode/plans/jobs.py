"""Runnable jobs: each takes a SparkSession and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that must write
a table write it under the session's shared checkpoint folder (see
``abode.config.scratch_root``) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import dataset_folder
from ..functions import geo
from ..operators import boxes, comparables, model, pois, streets, updates
from ..sources import current_sales, extracts, postcodes, sales
from ..sources.writes import materialize, overwrite, write_once
from . import audits, backtest, maps, markets, valuation
from .inputs import Inputs


# ---------------------------------------------------------------- loading


def load_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed, numbered sales with violations, written once for lookup by date and postcode."""
    conformed = sales.conform_sales(Inputs(spark, folder).raw("price_paid"))
    return sales.write_sales(conformed, dataset_folder(spark, folder, "sales")).drop("transfer_year")


def load_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed sales from the text lines of the yearly files, written once."""
    conformed = sales.conform_sales_lines(spark.read.parquet(f"{folder}/sales_file_lines.parquet"))
    return sales.write_sales(conformed, dataset_folder(spark, folder, "sales_from_lines")).drop("db_id", "transfer_year")


def load_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed, numbered postcode directory with violations, written once."""
    conformed = postcodes.conform_postcodes(Inputs(spark, folder).raw("postcode_geo"))
    return postcodes.write_postcodes(conformed, dataset_folder(spark, folder, "postcodes"))


def load_postcode_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed postcodes from the text lines of the directory file, written once."""
    conformed = postcodes.conform_postcode_lines(spark.read.parquet(f"{folder}/postcode_file_lines.parquet"))
    return postcodes.write_postcodes(conformed, dataset_folder(spark, folder, "postcodes_from_lines")).drop("db_id")


def load_map_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per map feature, written once."""
    return Inputs(spark, folder).features


def load_street_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per street vertex, written once."""
    table = extracts.street_vertex_table(Inputs(spark, folder).raw("street_vertices"))
    return write_once(table, dataset_folder(spark, folder, "street_vertices"))


def load_valuation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Checked requests; valid ones and quarantined ones are written to separate tables."""
    checked = extracts.request_table(Inputs(spark, folder).raw("valuation_requests"))
    extracts.write_requests(
        checked,
        dataset_folder(spark, folder, "requests_valid"),
        dataset_folder(spark, folder, "requests_quarantine"),
    )
    return checked


def price_paid_violations(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_paid_violations(Inputs(spark, folder).raw("price_paid"))


def postcode_violations(spark: SparkSession, folder: str) -> DataFrame:
    return postcodes.postcode_violations(Inputs(spark, folder).raw("postcode_geo"))


def sales_clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The transfer year under which the loaded table, clustered by postcode, keeps each sale."""
    return Inputs(spark, folder).sales_by_year.select("db_id", "transfer_year")


def table_preview(spark: SparkSession, folder: str, limit: int | None = 5) -> DataFrame:
    """The ``limit`` sales with the smallest db_id (all of them for None)."""
    s = Inputs(spark, folder).sales
    if limit is None:
        return s
    return s.orderBy("db_id").limit(limit)


# ---------------------------------------------------------------- comparables


def request_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return boxes.request_boxes(Inputs(spark, folder).requests)


def box_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return comparables.box_postcodes(i.requests, i.postcodes).select(
        "request_id", "postcode_db_id", "postcode", "latitude", "longitude"
    )


def located_sales(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return comparables.located_sales(i.sales, i.postcodes)


def unlocated_sales(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return comparables.unlocated_sales(i.sales, i.postcodes)


def request_sale_matches(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return comparables.request_sale_matches(i.requests, i.sales_by_year, i.postcodes)


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Comparables of the current batch of requests, overwriting the located-sales table."""
    i = Inputs(spark, folder)
    result = comparables.comparable_sales(i.requests, i.sales_by_year, i.postcodes)
    return overwrite(result, dataset_folder(spark, folder, "located_sales"))


def dedup_located_sales(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return comparables.dedup_located_sales(i.sales, i.postcodes)


# ---------------------------------------------------------------- points of interest


def relevant_pois(spark: SparkSession, folder: str) -> DataFrame:
    return pois.relevant_pois(Inputs(spark, folder).features)


def box_pois(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pois.box_pois(i.requests, i.poi_geometry)


def point_poi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pois.location_poi_pairs(i.postcodes, i.features, ["Point"])


def shape_poi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pois.location_poi_pairs(i.postcodes, i.features, ["LineString", "Polygon", "MultiPolygon"])


def postcode_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pois.postcode_poi_counts(i.postcodes, i.features)


def sales_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    comps = comparables.comparable_sales(i.requests, i.sales_by_year, i.postcodes)
    comps = materialize(comps.select("request_id", "db_id", "latitude", "longitude"))
    return pois.sales_poi_counts(comps, i.requests, i.poi_geometry)


def request_point_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pois.request_point_poi_counts(i.requests, i.poi_geometry)


# ---------------------------------------------------------------- model


def _fit(spark: SparkSession, folder: str) -> valuation.Valuation:
    i = Inputs(spark, folder)
    return valuation.fit(i.requests, i.sales_by_year, i.postcodes, i.poi_geometry)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    v = _fit(spark, folder)
    return v.rows.select(
        "request_id", "position", "db_id", "d_lat", "d_lon", "poi_count", "days", "one", "price"
    )


def train_test_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).rows.select("request_id", "position", "db_id", "n", "in_train")


def sample_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Priced comparables of each request; needs no points of interest."""
    i = Inputs(spark, folder)
    comps = comparables.comparable_sales(i.requests, i.sales_by_year, i.postcodes)
    return model.sample_sizes(i.requests, comps.where(F.col("price").isNotNull()))


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).coefficients


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).scores


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).metrics


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).status


def compare_model_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the valuation model by ridge penalty and left-out features."""
    v = _fit(spark, folder)
    return model.compare_settings(v.rows, v.sizes)


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).report()


def fitted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder).fitted()


def value_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Value the whole request feed: invalid requests are quarantined, predictions written."""
    i = Inputs(spark, folder)
    checked = extracts.request_table(i.raw("valuation_requests"))
    overwrite(checked.where(F.col("problem").isNotNull()), dataset_folder(spark, folder, "requests_quarantine"))
    result = valuation.value_requests(i.requests, i.sales_by_year, i.postcodes, i.poi_geometry)
    return overwrite(result, dataset_folder(spark, folder, "predictions"))


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Error percentiles of the back-test by property type and reliability status."""
    i = Inputs(spark, folder)
    return backtest.backtest_summary(valuation_backtest(spark, folder), i.sales)


def valuation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return backtest.valuation_backtest(i.sales, i.postcodes, i.poi_geometry)


def value_requests_current(spark: SparkSession, folder: str) -> DataFrame:
    """Value the request feed against the sales as changed by the monthly updates."""
    i = Inputs(spark, folder)
    current = updates.current_sales_with_ids(i.sales, i.raw("price_paid_updates"))
    return valuation.value_requests(i.requests, current, i.postcodes, i.poi_geometry)


def refresh_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored valuations whose comparable sales the monthly updates changed, and report them."""
    i = Inputs(spark, folder)
    stored = value_requests(spark, folder)
    after = materialize(updates.current_sales_with_ids(i.sales, i.raw("price_paid_updates")))
    valuations, report = valuation.refresh_valuations(stored, i.requests, i.sales, after, i.postcodes, i.poi_geometry)
    overwrite(valuations, dataset_folder(spark, folder, "predictions"))
    return report


# ---------------------------------------------------------------- market


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly price level of each county, from properties sold more than once."""
    return markets.repeat_sales_index(Inputs(spark, folder).sales)


def poi_kind_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of points of interest go with higher or lower prices nearby."""
    i = Inputs(spark, folder)
    return markets.poi_kind_prices(i.sales, i.postcodes, i.features)


def national_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out sales with the prices that one model of all places predicts."""
    i = Inputs(spark, folder)
    return markets.national_price_model(i.sales, i.postcodes, pois.postcode_poi_counts(i.postcodes, i.features))


# ---------------------------------------------------------------- maps


def street_edges(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return streets.street_edges(i.requests, i.street_vertices)


def map_layers(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return maps.map_layers(i.requests, i.sales_by_year, i.postcodes, i.poi_geometry)


def project_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    pc = Inputs(spark, folder).postcodes.where(postcodes.has_grid_reference())
    x, y = geo.project_xy(F.col("longitude"), F.col("latitude"))
    return pc.select(F.col("db_id").alias("postcode_db_id"), "postcode", x.alias("x"), y.alias("y"))


def project_feature_vertices(spark: SparkSession, folder: str) -> DataFrame:
    f = Inputs(spark, folder).features
    lists = f.select("osm_type", "feature_id", F.posexplode("coordinates").alias("list_no", "vertices"))
    verts = lists.select(
        "osm_type", "feature_id", "list_no", F.posexplode("vertices").alias("vertex_no", "v")
    )
    x, y = geo.project_xy(F.col("v.x"), F.col("v.y"))
    return verts.select(
        "osm_type",
        "feature_id",
        F.col("list_no").cast("int"),
        F.col("vertex_no").cast("int"),
        x.alias("x"),
        y.alias("y"),
    )


# ---------------------------------------------------------------- updates


def apply_price_paid_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales after the monthly updates; those merged by an earlier run are not merged again."""
    i = Inputs(spark, folder)
    table = dataset_folder(spark, folder, "sales_current")
    current_sales.start_current_sales(i.sales, table)
    current_sales.merge_updates(i.raw("price_paid_updates"), table)
    return current_sales.current_sales_table(spark, table)


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every sale with the time it held, so that a past valuation can be repeated."""
    i = Inputs(spark, folder)
    history = updates.sales_history(i.sales, i.raw("price_paid_updates"))
    return overwrite(history, dataset_folder(spark, folder, "sales_history"))


def unapplied_updates(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return updates.unapplied_updates(i.sales, i.raw("price_paid_updates"))


# ---------------------------------------------------------------- audits


RAW_TABLES = (
    "price_paid",
    "price_paid_updates",
    "postcode_geo",
    "map_features",
    "street_vertices",
    "valuation_requests",
)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return audits.missing_value_profile({t: i.raw(t) for t in RAW_TABLES})


def source_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_file_audit(Inputs(spark, folder).raw("price_paid"))


def postcode_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return audits.postcode_fanout_audit(i.postcodes, i.sales)


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.price_quantiles(Inputs(spark, folder).sales)


def feature_geometry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feature_geometry_audit(Inputs(spark, folder).features)
