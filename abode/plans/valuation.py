"""End-to-end valuation: comparables, features, per-request ridge, validation, prediction.

A whole feed of requests is valued by one Spark plan keyed by request_id; a
single request is the one-row case, and no request's result depends on the
others in the batch. The comparables with their counts, and the training rows
built from them, each feed several later stages, so both are checkpointed once
to the shared checkpoint folder: that cuts the lineage, keeps the expensive
joins from running again, and survives lost executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import model
from ..operators.boxes import CENTRE
from ..operators.comparables import changed_comparables, comparable_sales
from ..operators.pois import request_point_poi_counts, sales_poi_counts
from ..sources.writes import materialize


# What the model needs of a comparable sale.
MODEL_COLUMNS = ("request_id", "db_id", "price", "date_of_transfer", "latitude", "longitude")


@dataclass
class Valuation:
    """The stages of one valuation run; each attribute is a DataFrame."""

    requests: DataFrame
    comparables: DataFrame
    rows: DataFrame
    sizes: DataFrame
    coefficients: DataFrame
    scores: DataFrame
    metrics: DataFrame

    @property
    def status(self) -> DataFrame:
        return model.request_status(self.sizes, self.metrics)

    def fitted(self) -> DataFrame:
        return model.fitted_values(self.rows, self.coefficients)

    def report(self) -> DataFrame:
        """Coefficients, sample sizes and validation errors per request with n >= 1."""
        return (
            self.sizes.where(F.col("n") >= 1)
            .join(self.coefficients.drop("n_train"), "request_id")
            .join(self.metrics.select("request_id", "rmse", "nrmse"), "request_id", "left")
            .select("request_id", "n", "n_train", *model.COEFFICIENTS, "rmse", "nrmse")
        )


def fit(
    requests: DataFrame,
    sales: DataFrame,
    postcodes: DataFrame,
    poi_geometry: DataFrame,
    checkpoint: bool = True,
    distinct: bool = False,
) -> Valuation:
    """Build comparables, training rows and models for every request.

    ``distinct`` says that sales and postcodes have no repeated located rows.
    """
    comps = comparable_sales(requests, sales, postcodes, distinct=distinct, with_centres=True).select(*MODEL_COLUMNS, *CENTRE)
    if checkpoint:
        comps = materialize(comps)
    with_counts = sales_poi_counts(comps, requests, poi_geometry)
    if checkpoint:
        with_counts = materialize(with_counts)
    rows = model.training_rows(with_counts, requests)
    if checkpoint:
        rows = materialize(rows)
    sizes = model.sample_sizes(requests, rows)
    coefficients = model.ridge_coefficients(rows)
    scores = model.holdout_scores(rows, coefficients)
    metrics = model.validation_metrics(sizes, scores)
    return Valuation(requests, comps, rows, sizes, coefficients, scores, metrics)


PREDICTION_COLUMNS = ("request_id", "n", "n_train", "poi_count", "predicted_price", "rmse", "nrmse", "status")


def predictions(v: Valuation, poi_geometry: DataFrame) -> DataFrame:
    """One price per request: the model at zero offset and zero days, with its count of
    points of interest around the request point. Null when there is no data; no clamp."""
    point = request_point_poi_counts(v.requests, poi_geometry)
    joined = (
        v.sizes.join(point, "request_id", "left")
        .join(v.metrics.select("request_id", "rmse", "price_range", "nrmse"), "request_id", "left")
        .join(v.coefficients.select("request_id", "b_poi", "b_one"), "request_id", "left")
    )
    price = F.when(F.col("n") > 0, F.col("b_poi") * F.col("poi_count") + F.col("b_one"))
    return joined.select(
        "request_id",
        "n",
        "n_train",
        "poi_count",
        price.alias("predicted_price"),
        "rmse",
        "nrmse",
        model.status_column().alias("status"),
    )


def value_requests(
    requests: DataFrame,
    sales: DataFrame,
    postcodes: DataFrame,
    poi_geometry: DataFrame,
    checkpoint: bool = True,
    distinct: bool = False,
) -> DataFrame:
    """Value every request of the feed."""
    return predictions(fit(requests, sales, postcodes, poi_geometry, checkpoint, distinct), poi_geometry)


def refresh_valuations(
    stored: DataFrame,
    requests: DataFrame,
    before: DataFrame,
    after: DataFrame,
    postcodes: DataFrame,
    poi_geometry: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Value anew the requests whose comparable sales changed from ``before`` to ``after``.

    ``stored`` has the valuations over the sales ``before``. Returns all valuations,
    those of other requests as they were, and a report with one row for each
    request valued anew: its change of comparables, its old and new price and status.
    """
    changes = materialize(changed_comparables(requests, before, after, postcodes))
    stale = requests.join(changes, "request_id", "left_semi")
    renewed = materialize(value_requests(stale, after, postcodes, poi_geometry))
    valuations = stored.join(changes, "request_id", "left_anti").unionByName(renewed)

    def outcome(table: DataFrame, when: str) -> DataFrame:
        return table.select("request_id", F.col("predicted_price").alias(f"{when}_price"), F.col("status").alias(f"{when}_status"))

    report = changes.join(outcome(stored, "old"), "request_id").join(outcome(renewed, "new"), "request_id")
    return valuations, report.select("request_id", "added", "removed", "old_price", "new_price", "old_status", "new_status")
