"""Parsing of order timestamps written as text.

All parsing stays in `timestamp_ntz` and `date`, so no session time zone is
ever applied, and every function yields NULL instead of failing on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FRACTION_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DAY_FIRST_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
SERIAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"

# Spreadsheet serial dates count days from this origin; 2958465 is 9999-12-31.
SERIAL_ORIGIN = "1899-12-30 00:00:00"
SERIAL_LIMIT = 2958466


def order_date(text: Column) -> Column:
    """Date written by the first 10 characters as yyyy-MM-dd, NULL if not a real date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_TEXT), head.try_cast("date"))


def order_timestamp(text: Column) -> Column:
    """Timestamp written by the first 19 characters as yyyy-MM-dd HH:mm:ss.

    A text that is only yyyy-MM-dd gives midnight of that day; anything else
    (other layouts, impossible dates or times) gives NULL.
    """
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(DATETIME_TEXT), head.try_cast("timestamp_ntz")).when(
        text.rlike(DATE_TEXT), text.try_cast("date").cast("timestamp_ntz")
    )


def canonical_timestamp_text(cell: Column) -> Column:
    """Read a workbook timestamp cell into `yyyy-MM-dd HH:mm:ss` text.

    Accepted, after trimming surrounding spaces: yyyy-MM-dd HH:mm:ss with an
    optional fraction (dropped), yyyy-MM-dd (midnight), dd/MM/yyyy HH:mm, and a
    spreadsheet serial number of days since 1899-12-30 whose fraction is the
    time of day, rounded to the nearest second.  Anything else gives NULL.
    """
    s = F.trim(cell)
    iso = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    day_only = s.try_cast("date").cast("timestamp_ntz")
    day_first = F.concat(
        F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"),
        F.substring(s, 1, 2), F.lit(" "), F.substring(s, 12, 5), F.lit(":00"),
    ).try_cast("timestamp_ntz")
    days = s.try_cast("decimal(38,18)")
    seconds = F.round(days * F.lit(86400), 0).cast("bigint")
    serial = F.when(
        days < F.lit(SERIAL_LIMIT),
        F.timestamp_add("SECOND", seconds, F.lit(SERIAL_ORIGIN).cast("timestamp_ntz")),
    )
    parsed = (
        F.when(s.rlike(DATETIME_FRACTION_TEXT), iso)
        .when(s.rlike(DATE_TEXT), day_only)
        .when(s.rlike(DAY_FIRST_TEXT), day_first)
        .when(s.rlike(SERIAL_TEXT), serial)
    )
    return F.date_format(parsed, "yyyy-MM-dd HH:mm:ss")
