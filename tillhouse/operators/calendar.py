"""The calendar dimension."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import times
from tillhouse.functions.sql import literal, aliased_columns

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)

FISCAL_YEAR_STARTS = 7


class DateRange(NamedTuple):
    """The inclusive date range of a calendar."""

    first: date = FIRST_DAY
    last: date = LAST_DAY


def calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension: one row per day, with ISO weeks and fiscal years labelled by their end year."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    fiscal_date = f"add_months(full_date, {13 - FISCAL_YEAR_STARTS})"
    return days.select(
        *aliased_columns(full_date=f"date_add({literal(start_date)}, int(id))")
    ).select(
        *aliased_columns(
            date_key=times.date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            month_name=times.month_name("full_date"),
            week="weekofyear(full_date)",
            day_of_month="day(full_date)",
            day_of_week="dayofweek(full_date) - 1",
            day_name=times.day_name("full_date"),
            is_weekend=times.is_weekend("full_date"),
            is_holiday="false",
            fiscal_year=f"year({fiscal_date})",
            fiscal_quarter=f"quarter({fiscal_date})",
        )
    )
