"""Small raw tables for tests. All sales, places and requests are made up."""

import datetime as dt
from decimal import Decimal

from abode.schemas import RAW_POSTCODE_SCHEMA, RAW_SALES_SCHEMA, RAW_UPDATES_SCHEMA


def _sale(key, price, day="2019-05-01", postcode="AB1 2CD", kind="F", status="A", house="1"):
    return (key, str(price), f"{day} 00:00", postcode, kind, "N", "L", house, "", "HIGH STREET", "", "TOWN", "D", "C", "A", status)


def raw_sales(spark, sales):
    """One line per dict of ``_sale`` arguments, all in one file."""
    return spark.createDataFrame([(*_sale(**s), "pp-2019-1.csv", n) for n, s in enumerate(sales, 1)], RAW_SALES_SCHEMA)


def raw_updates(spark, updates):
    """One record per (row_pos, month of 2021 in which it was published, dict of ``_sale`` arguments)."""
    rows = [(*_sale(**s), dt.datetime(2021, month, 1), pos) for pos, month, s in updates]
    return spark.createDataFrame(rows, RAW_UPDATES_SCHEMA)


def raw_postcodes(spark, places):
    """One directory row per (postcode, latitude, longitude); no latitude means no grid reference."""
    rows = []
    for n, (postcode, lat, lon) in enumerate(places, 1):
        grid = (1, 1, 1) if lat else (None, None, 9)
        out, inner = postcode.split(" ")
        rows.append((postcode, "live", "small", *grid, "England", Decimal(lat or "99.999999"), Decimal(lon or "0"),
                     out + inner, (out + inner)[:7], postcode.ljust(8), out[:2], out, f"{out} {inner[0]}", out, inner, n))
    return spark.createDataFrame(rows, RAW_POSTCODE_SCHEMA)
