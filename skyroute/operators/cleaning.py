"""Cleaning and typing of the three extracts.

Each function takes the raw DataFrame (Parquet or CSV scan, every measure as text) and returns a
lazy, typed DataFrame. Rules apply only to columns that are present, so extra columns pass
through and missing ones are skipped. No shuffle happens here: everything is a projection or a
filter, and the 2019 Q1 date filter is also stated on the raw text so that Parquet row groups
outside the quarter are skipped at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import (
    apply_steps,
    landed_code,
    null_tokens,
    quoted,
    to_double,
    to_timestamp_iso,
    to_whole,
    truncated,
    whole,
)

FLIGHT_CODE_COLUMNS = ["OP_CARRIER", "ORIGIN", "DEST"]
FLIGHT_NUMERIC_COLUMNS = [
    "DEP_DELAY", "ARR_DELAY", "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
    "OCCUPANCY_RATE",
]
TICKET_CODE_COLUMNS = ["ORIGIN", "DEST", "OP_CARRIER"]
TICKET_NUMERIC_COLUMNS = ["ITIN_FARE", "PASSENGERS", "DISTANCE"]
# Columns whose null tokens typing takes care of.
FLIGHT_TYPED_COLUMNS = ["FL_DATE", "CANCELLED", *FLIGHT_CODE_COLUMNS, *FLIGHT_NUMERIC_COLUMNS]
TICKET_TYPED_COLUMNS = ["YEAR", "QUARTER", "ROUNDTRIP", *TICKET_CODE_COLUMNS, *TICKET_NUMERIC_COLUMNS]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names, keeping their case."""
    stripped = [c.strip() for c in df.columns]
    return df if stripped == df.columns else df.toDF(*stripped)


def scan_null_tokens(df: DataFrame, typed: Iterable[str] = ()) -> DataFrame:
    """Turn null tokens into NULL in every string column; other columns pass through.

    So do ``typed`` columns, whose typing treats null tokens as missing itself.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)} - set(typed)
    return df.select(
        [null_tokens(quoted(c)).alias(c) if c in string_cols else quoted(c) for c in df.columns]
    )


def alias_dest(df: DataFrame) -> DataFrame:
    """Rename DESTINATION to DEST unless DEST already exists."""
    if "DEST" not in df.columns and "DESTINATION" in df.columns:
        return df.withColumnRenamed("DESTINATION", "DEST")
    return df


def quarter_bounds(year: int, quarter: int) -> tuple[str, str]:
    """ISO text of the first day of the quarter and of the next quarter."""
    start_month = 3 * (quarter - 1) + 1
    end_year, end_month = (year + 1, 1) if quarter == 4 else (year, start_month + 3)
    return f"{year:04d}-{start_month:02d}-01", f"{end_year:04d}-{end_month:02d}-01"


def in_quarter(ts: Column, year: int, quarter: int) -> Column:
    start, end = quarter_bounds(year, quarter)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def _whole_steps():
    return (to_double, whole)


def _clamp_steps():
    return (to_double, lambda x: F.least(F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).cast("long"))


def _truncate_steps():
    return (to_double, lambda x: truncated(F.coalesce(x, F.lit(0.0))))


def type_flights(df: DataFrame) -> DataFrame:
    """Type the flight columns: codes, doubles, the 0/1 cancellation flag and the date."""
    steps: dict[str, tuple] = {}
    if "FL_DATE" in df.columns:
        steps["FL_DATE"] = (to_timestamp_iso,)
    for c in FLIGHT_CODE_COLUMNS:
        if c in df.columns:
            steps[c] = (landed_code,)
    for c in FLIGHT_NUMERIC_COLUMNS:
        if c in df.columns:
            steps[c] = (to_double,)
    if "CANCELLED" in df.columns:
        steps["CANCELLED"] = _clamp_steps()
    return apply_steps(df, steps)


def clean_flights_all_dates(raw: DataFrame) -> DataFrame:
    """Flights cleaned and typed, every row kept; unreadable dates are NULL."""
    return type_flights(scan_null_tokens(alias_dest(normalize_headers(raw)), FLIGHT_TYPED_COLUMNS))


def flights_in_quarter(raw: DataFrame, year: int = 2019, quarter: int = 1, typed: Iterable[str] = ()) -> DataFrame:
    """Raw flight rows (null tokens applied except in ``typed``, still text) whose FL_DATE lies in the quarter."""
    df = normalize_headers(raw)
    if "FL_DATE" in df.columns:
        start, end = quarter_bounds(year, quarter)
        # A valid ISO date of the quarter always lies in this text range and no null token does;
        # stated on the landed column it becomes a Parquet pushed filter before any parsing.
        df = df.where((F.col("FL_DATE") >= start) & (F.col("FL_DATE") < end))
        # Text of this range that is a date at all is one of the quarter.
        df = df.where(to_timestamp_iso("FL_DATE").isNotNull())
    return scan_null_tokens(alias_dest(df), typed)


def ingest_flights(raw: DataFrame, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Cleaned flight legs dated in the given quarter; cancelled legs and repeats are kept."""
    return type_flights(flights_in_quarter(raw, year, quarter, FLIGHT_TYPED_COLUMNS))


def type_tickets(df: DataFrame) -> DataFrame:
    steps: dict[str, tuple] = {}
    for c in ("YEAR", "QUARTER"):
        if c in df.columns:
            steps[c] = _whole_steps()
    for c in TICKET_CODE_COLUMNS:
        if c in df.columns:
            steps[c] = (landed_code,)
    for c in TICKET_NUMERIC_COLUMNS:
        if c in df.columns:
            steps[c] = (to_double,)
    if "ROUNDTRIP" in df.columns:
        steps["ROUNDTRIP"] = _truncate_steps()
    return apply_steps(df, steps)


def clean_tickets_all_periods(raw: DataFrame) -> DataFrame:
    """Tickets cleaned and typed, DESTINATION renamed DEST in place, every row kept."""
    return type_tickets(scan_null_tokens(alias_dest(normalize_headers(raw)), TICKET_TYPED_COLUMNS))


def tickets_in_quarter(raw: DataFrame, year: int = 2019, quarter: int = 1, typed: Iterable[str] = ()) -> DataFrame:
    """Raw ticket rows (null tokens applied except in ``typed``, still text) whose YEAR and QUARTER match."""
    df = normalize_headers(raw)
    for name, wanted in (("YEAR", year), ("QUARTER", quarter)):
        if name in df.columns:
            df = df.where(to_double(name) == wanted)
    return scan_null_tokens(alias_dest(df), typed)


def ingest_tickets(raw: DataFrame, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Cleaned itineraries of the given year and quarter; repeats and one-way tickets are kept."""
    return type_tickets(tickets_in_quarter(raw, year, quarter, TICKET_TYPED_COLUMNS))


def ingest_airports(raw: DataFrame) -> DataFrame:
    """Airport listing with null tokens applied and IATA_CODE normalised; every row kept."""
    df = scan_null_tokens(normalize_headers(raw))
    if "IATA_CODE" in df.columns:
        df = apply_steps(df, {"IATA_CODE": (landed_code,)})
    return df


# Type names of the column_types table and the Spark type each maps to.
DTYPE_TO_SPARK = {
    "int64": "bigint",
    "Int64": "bigint",
    "float64": "double",
    "object": "string",
    "string": "string",
    "category": "string",
    "bool": "boolean",
    "datetime64[ns]": "timestamp_ntz",
}


def _cast_text(c: Column, spark_type: str) -> Column:
    if spark_type == "double":
        return to_double(c)
    if spark_type == "bigint":
        return to_whole(c)
    if spark_type == "timestamp_ntz":
        return to_timestamp_iso(c)
    if spark_type == "boolean":
        return c.try_cast("boolean")
    return c


def metadata_types(column_types: DataFrame, table: str) -> DataFrame:
    """Distinct applicable ``(column, spark_type)`` entries for one table of a column_types table."""
    mapping = F.create_map(*[F.lit(x) for kv in DTYPE_TO_SPARK.items() for x in kv])
    return (
        column_types.where((F.col("table") == table) & F.col("column").isNotNull())
        .select(F.col("column"), F.element_at(mapping, F.col("dtype")).alias("spark_type"))
        .where(F.col("spark_type").isNotNull())
        .distinct()
    )


def apply_metadata_schema(df: DataFrame, column_types: DataFrame, table: str) -> DataFrame:
    """Cast the columns of ``df`` named in ``column_types`` for ``table``.

    The small type mapping (one row per typed column) is collected to build one projection; the
    data itself never leaves the executors. Conflicting entries for one column raise ValueError.
    """
    wanted = metadata_types(column_types, table).where(F.col("column").isin(df.columns))
    entries = wanted.collect()
    chosen: dict[str, str] = {}
    for row in entries:
        prior = chosen.setdefault(row["column"], row["spark_type"])
        if prior != row["spark_type"]:
            raise ValueError(
                f"conflicting types for {table}.{row['column']}: {prior} and {row['spark_type']}"
            )
    return df.select(
        [
            _cast_text(quoted(c).cast("string"), chosen[c]).cast(chosen[c]).alias(c)
            if c in chosen and df.schema[c].dataType.simpleString() != chosen[c]
            else quoted(c)
            for c in df.columns
        ]
    )
