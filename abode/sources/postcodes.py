"""Loading the postcode directory into the conformed, numbered postcode table.

Postcodes are not unique in the directory: a postcode may be listed again as a
terminated row elsewhere, and every listing is kept. Only exact repeats of a
file line (same ``row_pos``) collapse. ``db_id`` numbers rows by ``row_pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from ..config import NO_GRID_LATITUDE
from ..functions.conform import longer_than_chars, parse_decimal, parse_whole, rtrim_blanks, violations
from ..functions.numbering import number_rows
from ..schemas import POSTCODE_FILE_SCHEMA
from .writes import write_once

BLOCK_ROWS = 1 << 20

POSTCODE_COLUMNS = tuple(f.name for f in POSTCODE_FILE_SCHEMA.fields)

# Allowed values of the enumerated postcode columns.
STATUS_VALUES = ("live", "terminated")
USERTYPE_VALUES = ("small", "large")
COUNTRY_VALUES = (
    "England",
    "Wales",
    "Scotland",
    "Northern Ireland",
    "Channel Islands",
    "Isle of Man",
)

# Declared widths, in characters, of the postcode text columns.
WIDTHS = {
    "postcode": 8,
    "postcode_fixed_width_seven": 7,
    "postcode_fixed_width_eight": 8,
    "postcode_area": 2,
    "postcode_district": 4,
    "postcode_sector": 6,
    "outcode": 4,
    "incode": 3,
}

NULLABLE = ("easting", "northing")


def postcode_violations_column() -> Column:
    """Sorted names of the postcode columns whose raw value breaks the declared schema."""
    checks = []
    for c in POSTCODE_COLUMNS:
        value = rtrim_blanks(F.col(c)) if c == "postcode" else F.col(c)
        cond = F.lit(False)
        if c not in NULLABLE:
            cond = cond | F.col(c).isNull()
        if c == "status":
            cond = cond | ~F.coalesce(value.isin(*STATUS_VALUES), F.lit(False))
        elif c == "usertype":
            cond = cond | ~F.coalesce(value.isin(*USERTYPE_VALUES), F.lit(False))
        elif c == "country":
            cond = cond | ~F.coalesce(value.isin(*COUNTRY_VALUES), F.lit(False))
        if c in WIDTHS:
            cond = cond | longer_than_chars(value, WIDTHS[c])
        checks.append((c, cond))
    return violations(checks)


def number_postcodes(raw: DataFrame) -> DataFrame:
    lines = raw.dropDuplicates(["row_pos"])
    return number_rows(
        lines,
        order_keys=[],
        block=F.floor(F.col("row_pos") / BLOCK_ROWS),
        tiebreak=[F.col("row_pos")],
        name="db_id",
    )


def conform_postcodes(raw: DataFrame) -> DataFrame:
    """The conformed postcode table: db_id, the 17 typed columns and violations."""
    numbered = number_postcodes(raw)
    cols = [
        rtrim_blanks(F.col(c)).alias(c) if c == "postcode" else F.col(c) for c in POSTCODE_COLUMNS
    ]
    return numbered.select("db_id", *cols, postcode_violations_column().alias("violations"))


def conform_postcode_lines(lines: DataFrame) -> DataFrame:
    r"""Conformed, numbered postcodes from the text lines of a headerless, unquoted file.

    ``lines`` has row_pos and line. Repeated lines count once, and \N stands for
    null. A number that is not plain decimal text, or that its column cannot
    hold exactly, is null and listed in violations. A line without exactly 17
    fields keeps a row whose postcode columns are null and whose violations are
    ['line'].
    """
    once = lines.groupBy("line").agg(F.min("row_pos").alias("row_pos"))
    split = once.select("row_pos", F.split("line", ",", -1).alias("_f"))
    split = split.withColumn("_good", F.coalesce(F.size("_f") == len(POSTCODE_COLUMNS), F.lit(False)))
    typed, unread = [], []
    for i, field in enumerate(POSTCODE_FILE_SCHEMA.fields):
        text = F.when(F.col("_good"), F.nullif(F.get("_f", F.lit(i)), F.lit(r"\N")))
        if isinstance(field.dataType, StringType):
            value = text
        elif isinstance(field.dataType, DecimalType):
            value = parse_decimal(text, field.dataType)
        else:
            value = parse_whole(text, field.dataType.simpleString())
        typed.append(value.alias(field.name))
        if field.name in NULLABLE:
            unread.append((field.name, text.isNotNull() & value.isNull()))
    numbered = number_rows(
        split.select("row_pos", "_good", *typed, violations(unread).alias("_unread")),
        order_keys=[],
        block=F.floor(F.col("row_pos") / BLOCK_ROWS),
        tiebreak=[F.col("row_pos")],
        name="db_id",
    )
    listed = F.array_sort(F.concat(postcode_violations_column(), "_unread"))
    return numbered.select(
        "db_id",
        *[rtrim_blanks(F.col(c)).alias(c) if c == "postcode" else F.col(c) for c in POSTCODE_COLUMNS],
        F.when(F.col("_good"), listed).otherwise(F.array(F.lit("line"))).alias("violations"),
    )


def has_grid_reference() -> Column:
    return F.col("latitude") != F.lit(NO_GRID_LATITUDE).cast("decimal(11,8)")


def postcode_violations(raw: DataFrame) -> DataFrame:
    """One row per (db_id, column) that broke the schema, with the value as text."""
    numbered = number_postcodes(raw)
    flagged = numbered.select(
        "db_id", postcode_violations_column().alias("v"), *POSTCODE_COLUMNS
    ).where(F.size("v") > 0)
    as_text = F.create_map(
        *[x for c in POSTCODE_COLUMNS for x in (F.lit(c), F.col(c).cast("string"))]
    )
    return flagged.select("db_id", F.explode("v").alias("column_name"), as_text.alias("_raw")).select(
        "db_id", "column_name", F.col("_raw")[F.col("column_name")].alias("raw_value")
    )


def write_postcodes(conformed: DataFrame, path: str) -> DataFrame:
    """Write the conformed postcodes once, laid out for lookup by latitude and by postcode.

    Rows are range-partitioned and sorted by latitude, so box lookups skip row
    groups by their statistics; a Parquet bloom filter on postcode serves
    equality lookups on postcode.
    """
    laid_out = conformed.repartitionByRange("latitude", "db_id").sortWithinPartitions("latitude", "db_id")
    return write_once(
        laid_out,
        path,
        options={
            "parquet.bloom.filter.enabled#postcode": "true",
            "parquet.bloom.filter.expected.ndv#postcode": "1000000",
        },
    )
