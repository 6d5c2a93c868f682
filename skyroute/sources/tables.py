"""Scans of the landed extracts.

Extracts arrive either as Parquet (one folder or file per table) or as raw CSV text. Both scans
keep every cell as text; typing happens in :mod:`skyroute.operators.cleaning` so that the same
cleaning runs on either source and on streams.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Parquet scan of ``<source_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_csv_extract(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column as text and nothing trimmed.

    Doubled quotes inside quoted fields are unescaped. ``multi_line`` allows line breaks inside
    quoted fields, at the cost of reading each file in one task.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """CSV scan of ``<source_dir>/<name>.csv``, line breaks within fields included."""
    path = f"{source_dir.rstrip('/')}/{name}.csv"
    try:
        return read_csv_extract(spark, path, multi_line=True)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"extract not found: {path}") from err


def read_if_there(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Where ``path`` names only some partitions, ``base`` is the folder of the whole table.
    """
    try:
        return spark.read.schema(schema).options(**{"basePath": base} if base else {}).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows where nothing has been written."""
    found = read_if_there(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found
