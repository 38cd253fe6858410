"""Date dimension: one row per day with calendar, fiscal, week and holiday attributes,
plus the two special rows for "not yet occurred" (key 0) and "missing" (key -9999).

The dimension is bounded by its date range (31,776 days for 2013-2099), so joining to
it with a broadcast is safe whatever the size of the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import (
    MISSING_DATE_KEY,
    MISSING_LABEL,
    NOT_YET_DATE_KEY,
    date_key,
    fiscal_quarter,
    fiscal_year,
    fiscal_year_quarter,
)

DEFAULT_START = dt.date(2013, 1, 1)
DEFAULT_END = dt.date(2099, 12, 31)

# Holiday rules: (name, month, kind, arg). "fixed" days move Saturday to Friday and
# Sunday to Monday; "nth" is the arg-th given weekday of the month (-1 is the last);
# "after_thanksgiving" is the Friday after the fourth Thursday of November.
HOLIDAY_RULES = [
    ("New Year's Day", 1, "fixed", 1),
    ("Martin Luther King Jr. Day", 1, "nth", ("Mon", 3)),
    ("Presidents Day", 2, "nth", ("Mon", 3)),
    ("Memorial Day", 5, "nth", ("Mon", -1)),
    ("Independence Day", 7, "fixed", 4),
    ("Labor Day", 9, "nth", ("Mon", 1)),
    ("Thanksgiving Day", 11, "nth", ("Thu", 4)),
    ("Day after Thanksgiving", 11, "after_thanksgiving", None),
    ("Christmas Eve", 12, "fixed", 24),
    ("Christmas Day", 12, "fixed", 25),
]


def _calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date"))


def _week_columns(d: Column) -> dict[str, Column]:
    iso_day = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")  # Monday 1 .. Sunday 7
    iso_week = F.weekofyear(d)
    iso_year = F.expr("extract(YEAROFWEEK FROM date)")
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    # %W: week number with Monday as the first day; days before the first Monday are week 0.
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    week_monday = F.when(d < first_monday, F.lit(0)).otherwise(
        (F.floor(F.datediff(d, first_monday) / 7) + 1).cast("int")
    )
    # Weeks start on Monday and week 1 contains 1 January, so a year's last days may be in
    # week 1 of the next year.
    sunday = F.date_add(d, 7 - iso_day)
    week_jan1 = F.when(F.year(sunday) > F.year(d), 1).otherwise(
        (F.floor((F.dayofyear(d) - 1 + F.weekday(jan1)) / 7) + 1).cast("int"))

    def label(year: Column, week: Column) -> Column:
        return F.concat(F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0"), F.lit("ww"), week.cast("string"), F.lit("."),
                        iso_day.cast("string"))

    return {
        "iso_year": iso_year.cast("int"),
        "iso_week": iso_week.cast("int"),
        "iso_day": iso_day,
        "week_of_year_monday": week_monday,
        "week_of_year_jan1": week_jan1,
        "work_week_label": label(iso_year, iso_week),
        "american_week_label": label(F.year(d), week_monday),
    }


def holidays(spark: SparkSession, first_year: int, last_year: int, rules=HOLIDAY_RULES) -> DataFrame:
    """One row per (date, holiday name) for the years and rules given."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    parts = []
    for name, month, kind, arg in rules:
        first = F.make_date(F.col("year"), F.lit(month), F.lit(1))
        if kind == "fixed":
            day = F.make_date(F.col("year"), F.lit(month), F.lit(arg))
            dow = F.dayofweek(day)  # Sunday 1, Saturday 7
            observed = F.when(dow == 7, F.date_sub(day, 1)).when(dow == 1, F.date_add(day, 1)).otherwise(day)
        elif kind == "nth":
            weekday, n = arg
            if n > 0:
                observed = F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))
            else:
                last = F.last_day(first)
                observed = F.date_sub(F.next_day(last, weekday), 7)
        else:
            thanksgiving = F.date_add(F.next_day(F.date_sub(first, 1), "Thu"), 21)
            observed = F.date_add(thanksgiving, 1)
        parts.append(years.select(observed.alias("date"), F.lit(name).alias("holiday_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    fiscal_start_month: int = 7,
    with_holidays: bool = True,
) -> DataFrame:
    """The calendar rows of the date dimension, keyed by yyyymmdd ``date_key``."""
    cal = _calendar(spark, start, end)
    d = F.col("date")
    dow = F.dayofweek(d)
    cols = {
        "date_key": date_key(d),
        "date_string": F.date_format(d, "yyyy-MM-dd"),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_name": F.date_format(d, "EEEE"),
        "month_year": F.date_format(d, "MMM-yyyy"),
        "day_of_year": F.dayofyear(d),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "is_weekday": (~dow.isin(1, 7)).cast("tinyint"),
        "is_weekend": dow.isin(1, 7).cast("tinyint"),
        "fiscal_year": fiscal_year(d, fiscal_start_month),
        "fiscal_quarter": fiscal_quarter(d, fiscal_start_month),
        "fiscal_year_quarter": fiscal_year_quarter(d, fiscal_start_month),
        "fiscal_month": ((F.month(d) - fiscal_start_month + 12) % 12 + 1).cast("int"),
    }
    out = cal.withColumns(cols).withColumns(_week_columns(d))
    if with_holidays:
        # One year more: its New Year may be observed on 31 December.
        hol = holidays(spark, start.year, end.year + 1).groupBy("date").agg(
            F.array_join(F.array_sort(F.collect_set("holiday_name")), ", ").alias("holiday_name")
        )
        out = out.join(F.broadcast(hol), "date", "left").withColumn(
            "is_holiday", F.col("holiday_name").isNotNull().cast("tinyint")
        )
    return out


def with_special_rows(dim: DataFrame) -> DataFrame:
    """Add keys 0 (not yet occurred) and -9999 (missing), and first-seen label order.

    ``fiscal_year_quarter_order`` and ``month_year_order`` number labels from 0 in
    the order of their first day; the special rows get -1.
    """
    fq = dim.groupBy("fiscal_year_quarter").agg(F.min("date").alias("__first"))
    fq = fq.withColumn("fiscal_year_quarter_order", (F.dense_rank().over(Window.orderBy("__first")) - 1).cast("int")).drop("__first")
    my = dim.groupBy("month_year").agg(F.min("date").alias("__first"))
    my = my.withColumn("month_year_order", (F.dense_rank().over(Window.orderBy("__first")) - 1).cast("int")).drop("__first")
    ranked = dim.join(F.broadcast(fq), "fiscal_year_quarter", "left").join(F.broadcast(my), "month_year", "left")
    special = dim.sparkSession.createDataFrame(
        [(NOT_YET_DATE_KEY, "Not yet occurred"), (MISSING_DATE_KEY, "Missing")],
        "date_key int, label string",
    )
    fill = {}
    for f in ranked.schema.fields:
        if f.name == "date_key":
            continue
        if f.dataType.simpleString() == "string":
            fill[f.name] = F.col("label") if f.name == "date_string" else F.lit(MISSING_LABEL)
        elif f.name.endswith("_order"):
            fill[f.name] = F.lit(-1).cast(f.dataType)
        else:
            fill[f.name] = F.lit(None).cast(f.dataType)
    special_rows = special.select("date_key", *[fill[c].alias(c) for c in ranked.columns if c != "date_key"])
    return ranked.unionByName(special_rows)


def resolve_date_key(ts: Column) -> Column:
    """yyyymmdd key of a timestamp, or -9999 when it is NULL."""
    return F.coalesce(date_key(ts), F.lit(MISSING_DATE_KEY))
