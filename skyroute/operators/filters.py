"""Row filters: quarter, year and quarter, flown legs, round-trip tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import to_double, to_timestamp_iso, to_whole
from .cleaning import in_quarter, quarter_bounds


def filter_quarter(df: DataFrame, date_col: str = "FL_DATE", year: int = 2019, quarter: int = 1,
                   parsed_col: str = "fl_date_ts") -> DataFrame:
    """Rows whose date text falls in the quarter, with the parsed timestamp added.

    Unreadable dates are dropped. Without the date column every row is kept.
    """
    if date_col not in df.columns:
        return df
    start, end = quarter_bounds(year, quarter)
    pre = df.where((F.col(date_col) >= start) & (F.col(date_col) < end))
    parsed = pre.withColumn(parsed_col, to_timestamp_iso(F.col(date_col)))
    return parsed.where(in_quarter(F.col(parsed_col), year, quarter))


def filter_year_quarter(df: DataFrame, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Rows whose YEAR and QUARTER text read as the given whole numbers, parsed values added."""
    out = df.withColumns({"year_num": to_whole(F.col("YEAR")), "quarter_num": to_whole(F.col("QUARTER"))})
    return out.where((F.col("year_num") == year) & (F.col("quarter_num") == quarter))


def filter_not_cancelled(df: DataFrame, cancelled_col: str = "CANCELLED") -> DataFrame:
    """Legs that flew. On raw text this truncates toward zero; on cleaned flights it is CANCELLED = 0."""
    if cancelled_col not in df.columns:
        return df
    x = F.coalesce(to_double(F.col(cancelled_col).cast("string")), F.lit(0.0))
    # Truncating toward zero gives 0 exactly for -1 < x < 1.
    return df.where((x > -1) & (x < 1))


def flown(legs: DataFrame) -> DataFrame:
    """Cleaned legs that were not cancelled."""
    return legs.where(F.col("CANCELLED") == 0) if "CANCELLED" in legs.columns else legs


def filter_round_trip_tickets(tickets: DataFrame) -> DataFrame:
    """Cleaned tickets with ROUNDTRIP = 1; everything when the column is absent."""
    return tickets.where(F.col("ROUNDTRIP") == 1) if "ROUNDTRIP" in tickets.columns else tickets
