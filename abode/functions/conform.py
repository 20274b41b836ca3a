"""Column expressions that hold raw text to the declared schemas.

Bad values never drop a row: they become null and their column is listed in a
sorted ``violations`` array, so data-quality review can find them later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Largest value of an unsigned 32-bit integer column.
UINT32_MAX = 4294967295


def parse_price(raw: Column) -> Column:
    """Whole pounds from price text: digits only after trimming blanks, at most 2^32 - 1."""
    text = F.trim(raw)
    as_number = text.try_cast("decimal(38,0)")
    ok = text.rlike("^[0-9]+$") & (as_number <= F.lit(UINT32_MAX))
    return F.when(ok, as_number.cast("long"))


def parse_transfer_date(raw: Column) -> Column:
    """Date from text 'yyyy-MM-dd 00:00' when it names a real calendar date, else null."""
    ok = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00$")
    return F.when(ok, F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))


def parse_iso_date(raw: Column) -> Column:
    """Date from text exactly 'yyyy-MM-dd' when it names a real calendar date, else null."""
    ok = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(raw, "yyyy-MM-dd"))


def parse_whole(raw: Column, kind: str) -> Column:
    """Whole number from digits with an optional minus, null if ``kind`` cannot hold it."""
    return F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(kind))


def parse_decimal(raw: Column, kind: DecimalType) -> Column:
    """Decimal from plain text, null if ``kind`` cannot hold it exactly; no exponents."""
    exact = rf"\A-?[0-9]+(?:\.[0-9]{{1,{kind.scale}}}0*)?\z"
    return F.when(raw.rlike(exact), raw.try_cast(kind))


def rtrim_blanks(raw: Column) -> Column:
    """Text without trailing blanks (keys are compared after this)."""
    return F.rtrim(raw)


def violations(checks: Iterable[tuple[str, Column]]) -> Column:
    """Sorted array of the column names whose check is true; empty when none is."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(flagged, lambda v: v.isNotNull()))


def longer_than_chars(col: Column, width: int) -> Column:
    return F.coalesce(F.char_length(col) > width, F.lit(False))


def longer_than_bytes(col: Column, width: int) -> Column:
    return F.coalesce(F.octet_length(col) > width, F.lit(False))
