"""The conformed inputs of every job, built lazily from a folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import dataset_folder
from ..operators import pois
from ..sources import extracts, postcodes, sales
from ..sources.raw import read_raw
from ..sources.writes import write_once


class Inputs:
    """Raw and conformed tables of one data folder.

    Analysis jobs read the loaded tables: the conformed sales, postcodes and
    features are written once under the shared checkpoint folder (the load
    jobs' output) and read back from there, laid out for lookups. A rerun finds
    the committed tables and does not load again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @cached_property
    def sales_by_year(self) -> DataFrame:
        """Conformed sales without violations, with the ``transfer_year`` that partitions them."""
        conformed = sales.conform_sales(self.raw("price_paid"))
        path = dataset_folder(self.spark, self.folder, "sales")
        return sales.write_sales(conformed, path).drop("violations")

    @property
    def sales(self) -> DataFrame:
        """Conformed sales without violations."""
        return self.sales_by_year.drop("transfer_year")

    @cached_property
    def postcodes(self) -> DataFrame:
        """Conformed postcodes without violations."""
        conformed = postcodes.conform_postcodes(self.raw("postcode_geo"))
        path = dataset_folder(self.spark, self.folder, "postcodes")
        return postcodes.write_postcodes(conformed, path).drop("violations")

    @cached_property
    def features(self) -> DataFrame:
        table = extracts.features_table(self.raw("map_features"))
        return write_once(table, dataset_folder(self.spark, self.folder, "features"))

    @cached_property
    def poi_geometry(self) -> DataFrame:
        """Edges, envelopes and area flag of every relevant feature, built once."""
        table = pois.poi_geometry(self.features)
        return write_once(table, dataset_folder(self.spark, self.folder, "poi_geometry"))

    @cached_property
    def street_vertices(self) -> DataFrame:
        return extracts.street_vertex_table(self.raw("street_vertices"))

    @cached_property
    def requests(self) -> DataFrame:
        """Valid requests only."""
        return extracts.valid_requests(self.raw("valuation_requests"))
