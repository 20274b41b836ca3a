"""Default parameters of the valuation method and session helpers.

Every default below is a keyword argument somewhere in the library; this module
only gives them one home so that jobs and tests agree.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Height and width of a request's search box, in degrees.
BOX_DEG = 0.1
# Radius around a location within which points of interest are counted, in km.
POI_RADIUS_KM = 1.0
# Crude kilometres-per-degree factor used to pad the sales box by the radius.
KM_PER_DEG = 111.0
# Comparable sales lie within this many days either side of the request date (26 weeks).
DATE_WINDOW_DAYS = 182
# Map-feature tag keys that make a feature a point of interest. "buildings" (plural)
# is deliberate: it is the key the method has always used.
POI_KEYS = ("amenity", "buildings", "historic", "leisure", "shop", "tourism")
# Share of shuffled training rows used for fitting; the count is rounded up.
TRAIN_SHARE = "0.8"
# Ridge penalty; the fitted system is (X'X + m * alpha * I) b = X'y.
RIDGE_ALPHA = 0.01
# Reliability thresholds: fewer rows than this, or a larger held-out NRMSE, is flagged.
MIN_SAMPLE = 50
MAX_NRMSE = 0.5
# Seed mixed into the reproducible shuffle of training rows.
SHUFFLE_SEED = 42
# Floor applied to per-sale point-of-interest counts (a sale with none counts 1).
MIN_POI_COUNT = 1
# Latitude written for postcodes that have no grid reference.
NO_GRID_LATITUDE = "99.99999900"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with
    no setting gets a fresh private folder, so single-machine runs still work.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="abode-"))
    return sc.getCheckpointDir().rstrip("/")


# Part of every loaded table's folder; raise it when a table's layout or rules change.
LAYOUT_VERSION = 3

# Raw tables that each loaded table is made from. Tables not listed are replaced on every run.
LOADED_FROM = {
    "sales": "price_paid",
    "sales_current": "price_paid",
    "sales_from_lines": "sales_file_lines",
    "postcodes": "postcode_geo",
    "postcodes_from_lines": "postcode_file_lines",
    "features": "map_features",
    "poi_geometry": "map_features",
    "street_vertices": "street_vertices",
}


def _input_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(found))


def dataset_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Output folder for table ``name`` made from the input folder ``source_dir``.

    A loaded table's folder follows the input files: a rerun on unchanged files
    finds the committed table, and a new, larger or later file loads afresh.
    """
    source = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    key = f"{source} {LAYOUT_VERSION}"
    if name in LOADED_FROM:
        key += _input_state(spark, f"{source}/{LOADED_FROM[name]}.parquet")
    return f"{scratch_root(spark)}/abode-{hashlib.sha1(key.encode()).hexdigest()[:16]}/{name}"
