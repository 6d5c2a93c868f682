"""Writers and the typed reload of the saved route summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

ROUTE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("round_trip_id", T.StringType()),
        T.StructField("completed_round_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("on_time_arr_rate", T.DoubleType()),
        T.StructField("operating_cost", T.DoubleType()),
        T.StructField("operating_profit", T.DoubleType()),
    ]
)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write ``df`` as a CSV folder with a header line in each file, replacing what was there.

    A file whose fields may hold line breaks is read by one task, so files are kept to ``rows_per_file``.

    Fields with commas, quotes or line breaks are quoted with quotes doubled; edge spaces are kept;
    NULL becomes an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_csv`: every column as text, empty fields as NULL."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_route_summary(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved route summary (Parquet folder) with its six typed columns.

    Raises FileNotFoundError naming the path when the summary has not been written.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(
            f"route summary not found at {path}; run the route analysis first"
        ) from err
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in ROUTE_SUMMARY_SCHEMA])


def read_route_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload a route summary saved as CSV with its six typed columns; an empty field is NULL."""
    df = read_csv_text(spark, path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in ROUTE_SUMMARY_SCHEMA])
