"""Date expressions used by the jobs (the warehouse's date macros among them)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def str_to_date(s: Column) -> Column:
    """yyyyMMdd text to a date; bad text gives null."""
    return F.to_date(F.try_to_timestamp(s, F.lit("yyyyMMdd")))


def int_to_date(i: Column) -> Column:
    return str_to_date(i.cast("string"))


def str_to_timestamp(s: Column) -> Column:
    """yyyyMMddHHmmss text, right-padded with zeros to 14 digits."""
    return F.try_to_timestamp(F.rpad(s, 14, "0"), F.lit("yyyyMMddHHmmss"))


def date_to_int(d: Column) -> Column:
    """A date or timestamp as the integer yyyyMMdd."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def date_to_str(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def end_of_year(d: Column, years: int = 0) -> Column:
    return F.make_date(F.year(d) + years, F.lit(12), F.lit(31))


def month_end_after(d: Column, months: int | Column) -> Column:
    """Last day of the month ``months`` months after ``d``."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.last_day(F.add_months(d, m))


def weekend_to_friday(d: Column) -> Column:
    """Saturday and Sunday move back to the Friday before."""
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_sub(d, 2)).otherwise(d)


def last_workday_of_month(d: Column) -> Column:
    """Last Monday-to-Friday day of the month of ``d``."""
    return weekend_to_friday(F.last_day(d))


def previous_workday(d: Column) -> Column:
    """The Monday-to-Friday day strictly before ``d``."""
    dow = F.dayofweek(d)
    return (
        F.when(dow == 2, F.date_sub(d, 3))  # Monday -> Friday
        .when(dow == 1, F.date_sub(d, 2))   # Sunday -> Friday
        .otherwise(F.date_sub(d, 1))
    )


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (birthday arithmetic)."""
    years = F.year(end) - F.year(start)
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(before, 1).otherwise(0)
