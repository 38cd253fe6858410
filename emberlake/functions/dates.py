"""Date keys and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END_KEY = 20991231  # expiration key of a version that is still current
MISSING_DATE_KEY = -9999  # key of an absent date
NOT_YET_DATE_KEY = 0  # key of a date that has not occurred yet
MISSING_LABEL = "<missing>"


def date_key(d: Column) -> Column:
    """yyyymmdd integer of the calendar date of a date or timestamp."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def key_to_date(key: Column) -> Column:
    return F.to_date(key.cast("string"), "yyyyMMdd")


def fiscal_year(d: Column, start_month: int = 7) -> Column:
    """Fiscal year named for the calendar year in which it ends."""
    return F.year(F.add_months(d, 13 - start_month))


def fiscal_quarter(d: Column, start_month: int = 7) -> Column:
    return F.quarter(F.add_months(d, 13 - start_month))


def fiscal_year_quarter(d: Column, start_month: int = 7) -> Column:
    """Label such as ``Q2FY22`` (quarter, then the last two digits of the fiscal year)."""
    return F.concat(
        F.lit("Q"),
        fiscal_quarter(d, start_month).cast("string"),
        F.lit("FY"),
        F.lpad(F.pmod(fiscal_year(d, start_month), F.lit(100)).cast("string"), 2, "0"),
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp with or without a zone.

    Timestamps without a zone are taken as written (they are UTC in this estate).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` at microsecond precision (negative when reversed)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)


def parse_mixed_timestamp(text: Column, formats=("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
                                                "yyyy-MM-dd'T'HH:mm:ssX",
                                                "yyyy-MM-dd'T'HH:mm:ss.SSSX",
                                                "yyyy-MM-dd HH:mm:ss",
                                                "yyyy-MM-dd")) -> Column:
    """First format that parses wins; unparseable text gives NULL."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])
