"""Loading the yearly sales files into the conformed, numbered sales table.

Files are named ``pp-YYYY-N.csv``; the load order, which ``db_id`` follows, is
file year descending, part 1 before part 2, then line position in the file.
Exact repeats of a line (a file tail appended twice) collapse; every other line
is kept, with values that break the declared schema nulled and listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conform import (
    longer_than_bytes,
    longer_than_chars,
    parse_price,
    parse_transfer_date,
    rtrim_blanks,
    violations,
)
from ..functions.numbering import number_rows
from ..schemas import SALES_FILE_COLUMNS
from .writes import write_once

# Rows per numbering block: bounds the rows one window task numbers.
BLOCK_ROWS = 1 << 20

# Free-text sales columns, limited to 255 UTF-8 bytes.
LONG_TEXT_COLUMNS = (
    "transaction_unique_identifier",
    "primary_addressable_object_name",
    "secondary_addressable_object_name",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
)


def file_year(source_file: Column) -> Column:
    """Year named in a sales file name ``pp-YYYY-N.csv``."""
    return F.regexp_extract(source_file, r"pp-([0-9]{4})-", 1).try_cast("int")


def file_part(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"pp-[0-9]{4}-([0-9]+)", 1).try_cast("int")


def conform_sales_columns(raw: DataFrame) -> list[Column]:
    """Typed sales columns (without db_id) computed from raw text columns."""
    out = []
    for c in SALES_FILE_COLUMNS:
        if c == "price":
            out.append(parse_price(F.col("price")).alias("price"))
        elif c == "date_of_transfer":
            out.append(parse_transfer_date(F.col(c)).alias(c))
        elif c == "postcode":
            out.append(rtrim_blanks(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def sales_violations() -> Column:
    """Sorted names of the raw sales columns that break the declared schema."""

    def one_char(c: str) -> Column:
        return F.coalesce(F.char_length(F.col(c)) != 1, F.lit(True))

    checks = [
        ("price", parse_price(F.col("price")).isNull()),
        ("date_of_transfer", parse_transfer_date(F.col("date_of_transfer")).isNull()),
        ("postcode", longer_than_chars(rtrim_blanks(F.col("postcode")), 8)),
        ("property_type", one_char("property_type")),
        ("new_build_flag", one_char("new_build_flag")),
        ("tenure_type", one_char("tenure_type")),
        ("ppd_category_type", longer_than_chars(F.col("ppd_category_type"), 2)),
        ("record_status", longer_than_chars(F.col("record_status"), 2)),
    ]
    checks += [(c, longer_than_bytes(F.col(c), 255)) for c in LONG_TEXT_COLUMNS]
    return violations(checks)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, row_pos): repeated file lines collapse."""
    return raw.dropDuplicates(["source_file", "row_pos"])


def number_sales(lines: DataFrame) -> DataFrame:
    """Add db_id from 1 in load order over distinct lines."""
    keyed = lines.withColumn("_neg_year", -file_year(F.col("source_file"))).withColumn(
        "_part", file_part(F.col("source_file"))
    )
    numbered = number_rows(
        keyed,
        order_keys=["_neg_year", "_part", "source_file"],
        block=F.floor(F.col("row_pos") / BLOCK_ROWS),
        tiebreak=[F.col("row_pos")],
        name="db_id",
    )
    return numbered.drop("_neg_year", "_part")


def conform_sales(raw: DataFrame) -> DataFrame:
    """The conformed sales table: db_id, the 16 typed columns, source_file, violations."""
    numbered = number_sales(distinct_lines(raw))
    return numbered.select(
        "db_id", *conform_sales_columns(numbered), "source_file", sales_violations().alias("violations")
    )


# A field is bare, without comma or quote, or wholly in quotes with quotes inside doubled.
_FIELD = r'(?:"[^"]*(?:""[^"]*)*+"|[^",]*)'
_LINE = rf"(?s)\A{_FIELD}(?:,{_FIELD}){{{len(SALES_FILE_COLUMNS) - 1}}}\z"


def conform_sales_lines(lines: DataFrame) -> DataFrame:
    """Conformed, numbered sales from the text lines of headerless, quoted files.

    ``lines`` has source_file, row_pos and line. Repeated lines of a file count
    once. An empty field is an empty text. A line that is not 16 well-formed fields
    keeps a row whose sales columns are null and whose violations are ['line'].
    """
    once = lines.groupBy("source_file", "line").agg(F.min("row_pos").alias("row_pos"))
    # With a comma in front, every field is found after a comma, empty ones too.
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(f",({_FIELD})"), 1)
    plain = F.transform(
        fields, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    good = F.coalesce(F.col("line").rlike(_LINE), F.lit(False))
    split = once.select("source_file", "row_pos", good.alias("_good"), plain.alias("_f"))
    raw = number_sales(
        split.select("source_file", "row_pos", "_good", *[F.when(F.col("_good"), F.get("_f", F.lit(i))).alias(c) for i, c in enumerate(SALES_FILE_COLUMNS)])
    )
    listed = F.when(F.col("_good"), sales_violations()).otherwise(F.array(F.lit("line")))
    return raw.select("db_id", *conform_sales_columns(raw), "source_file", listed.alias("violations"))


def price_paid_violations(raw: DataFrame) -> DataFrame:
    """One row per (db_id, column) that broke the schema, with the raw text as read."""
    numbered = number_sales(distinct_lines(raw))
    flagged = numbered.select("db_id", sales_violations().alias("v"), *SALES_FILE_COLUMNS).where(
        F.size("v") > 0
    )
    raw_map = F.create_map(*[x for c in SALES_FILE_COLUMNS for x in (F.lit(c), F.col(c))])
    return flagged.select(
        "db_id", F.explode("v").alias("column_name"), raw_map.alias("_raw")
    ).select("db_id", "column_name", F.col("_raw")[F.col("column_name")].alias("raw_value"))


def write_sales(conformed: DataFrame, path: str) -> DataFrame:
    """Write the conformed sales once, laid out for lookup by transfer date and postcode.

    The table is partitioned by ``transfer_year`` (null without a date) and sorted
    by postcode within each year: a lookup by date reads only its years, and
    Parquet row-group statistics skip most of a year for a postcode. db_id in the
    range key splits a very common postcode across files.
    """
    layout = ("transfer_year", "postcode", "db_id")
    with_year = conformed.withColumn("transfer_year", F.year("date_of_transfer"))
    laid_out = with_year.repartitionByRange(*layout).sortWithinPartitions(*layout)
    return write_once(laid_out, path, partition_by=["transfer_year"])
