"""Calendar dimension: day spine, date parts, holiday flags and month-end spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.functions import business_key, date_key

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_spine(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``full_date``."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def month_end_spine(spark: SparkSession, first_month: dt.date, months: int) -> DataFrame:
    """``months`` consecutive month-ends starting with ``first_month``'s, column ``snapshot_date``."""
    first = F.trunc(F.lit(first_month), "month")
    return spark.range(months).select(
        F.last_day(F.add_months(first, F.col("id").cast("int"))).alias("snapshot_date")
    )


def merge_holidays(holidays: DataFrame) -> DataFrame:
    """One row per holiday date with merged country flags and a combined name.

    A date given as several rows (one per country, or repeated) is flagged for
    a country when any of its rows is. Names are trimmed, de-duplicated and
    joined with `` / ``: names from US-flagged rows first, then the others,
    each group in ascending order.
    """
    us = F.coalesce(F.col("is_holiday_us"), F.lit(False))
    uk = F.coalesce(F.col("is_holiday_uk"), F.lit(False))
    name = business_key("holiday_name")
    merged = holidays.groupBy("holiday_date").agg(
        F.bool_or(us).alias("is_holiday_us"),
        F.bool_or(uk).alias("is_holiday_uk"),
        F.array_sort(F.collect_set(F.when(us, name))).alias("_us_names"),
        F.array_sort(F.collect_set(F.when(~us, name))).alias("_other_names"),
    )
    names = F.concat(F.col("_us_names"), F.array_except("_other_names", "_us_names"))
    return merged.select(
        "holiday_date",
        "is_holiday_us",
        "is_holiday_uk",
        F.when(F.size(names) > 0, F.array_join(names, " / ")).alias("holiday_name"),
    )


def build_dim_date(
    spine: DataFrame,
    holidays: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Calendar rows with date parts and holiday flags.

    Fiscal year and quarter equal the calendar ones; ``week_number`` is the
    ISO week while ``year`` stays the calendar year. Holiday dates outside
    ``start``..``end`` are ignored; after that filter the merged holidays hold
    at most one row per calendar day, a proven bound, so they are broadcast.
    """
    d = F.col("full_date")
    in_range = holidays.where(F.col("holiday_date").between(F.lit(start), F.lit(end)))
    merged = merge_holidays(in_range)
    joined = spine.join(
        F.broadcast(merged), spine["full_date"] == merged["holiday_date"], "left"
    )
    return joined.select(
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
        F.weekofyear(d).alias("week_number"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
        F.coalesce(F.col("is_holiday_us"), F.lit(False)).alias("is_holiday_us"),
        F.coalesce(F.col("is_holiday_uk"), F.lit(False)).alias("is_holiday_uk"),
        F.col("holiday_name"),
    )
