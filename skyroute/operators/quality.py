"""Data-quality checks and profiles. Checks report findings as rows; they never drop or raise.

Every check is a filter or an aggregate over the table it inspects. The per-column null profile
is one aggregation over all columns (one pass) and an unpivot of its single row; duplicate keys
are found by counting per key and semi-joining the repeated keys back, which keeps a hot key
(such as the 'NAN' code) inside partial aggregation instead of a window over one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import to_double

ISSUE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("IATA_CODE", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _null_aggregates(df: DataFrame) -> list[Column]:
    return [F.count(F.when(_missing(df, c), F.lit(1))).alias(f"c{i}") for i, c in enumerate(df.columns)]


def null_counts(df: DataFrame) -> DataFrame:
    """(column, null_count) for every column, from one aggregation and an unpivot of its row."""
    return _unpivot(df.agg(*_null_aggregates(df)), df.columns)


def _unpivot(wide: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', c{i}" for i, c in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column, null_count)")


def check_nulls(df: DataFrame) -> DataFrame:
    """One row per column holding missing values: (column, issue='nulls', count)."""
    return (
        null_counts(df)
        .where(F.col("null_count") > 0)
        .select("column", F.lit("nulls").alias("issue"), F.col("null_count").alias("count"))
    )


def check_duplicates(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Every row whose key occurs on two or more rows, as the key columns plus issue.

    Missing keys compare equal to each other. With no key columns the result is empty.
    """
    if not key_cols:
        return df.sparkSession.createDataFrame([], "issue string")
    repeated = df.groupBy(*key_cols).count().where(F.col("count") > 1).drop("count")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[k]) for k in key_cols])
    return df.join(repeated, cond, "left_semi").select(*key_cols).withColumn(
        "issue", F.lit("duplicate_key")
    )


IATA_PATTERN = r"\A[A-Z]{3}\z"


def check_iata_format(df: DataFrame, col: str = "IATA_CODE") -> DataFrame:
    """Rows whose code, upper-cased, is not exactly three letters A-Z: (value, issue='bad_iata')."""
    ok = F.upper(F.coalesce(F.col(col), F.lit(""))).rlike(IATA_PATTERN)
    return df.where(~ok).select(F.col(col).alias("value"), F.lit("bad_iata").alias("issue"))


def _not_binary(value: Column) -> Column:
    return ~F.coalesce(value.isin(0.0, 1.0), F.lit(False))


def _outside(value: Column, lower: float, upper: float) -> Column:
    return ((value < lower) | (value > upper)) & ~F.isnan(value)


def check_cancelled_binary(df: DataFrame, col: str = "CANCELLED") -> DataFrame:
    """Rows whose cancellation value is not exactly 0 or 1, missing and junk included."""
    x = to_double(F.col(col).cast("string"))
    return df.where(_not_binary(x)).select(x.alias("value"), F.lit("cancelled_not_binary").alias("issue"))


def check_occupancy_bounds(df: DataFrame, col: str = "OCCUPANCY_RATE", lower: float = 0.0,
                           upper: float = 1.2) -> DataFrame:
    """Rows with an occupancy rate outside [lower, upper]; missing values pass."""
    c = F.col(col)
    return df.where(_outside(c, lower, upper)).select(c.alias("value"), F.lit("occupancy_out_of_bounds").alias("issue"))


def leg_profile(df: DataFrame, lower: float = 0.0, upper: float = 1.2) -> DataFrame:
    """What the missing-value and occupancy checks need, from one pass over the legs.

    One row per task and occupancy rate outside [lower, upper] (NULL for all other legs): the legs, and how many of
    them lack each column. :func:`profiled_nulls` and :func:`profiled_occupancy` read the findings from it.
    """
    rate = F.col("OCCUPANCY_RATE")
    return df.groupBy(F.spark_partition_id().alias("task"), F.when(_outside(rate, lower, upper), rate).alias("value")).agg(
        F.count(F.lit(1)).alias("legs"), *_null_aggregates(df))


def profiled_nulls(profile: DataFrame, names: list[str]) -> DataFrame:
    """:func:`null_counts` of the profiled legs, whose columns are ``names``."""
    return _unpivot(profile.agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(names))]), names)


def profiled_occupancy(profile: DataFrame) -> DataFrame:
    """:func:`check_occupancy_bounds` of the profiled legs: one row for each leg."""
    each = profile.where(F.col("value").isNotNull()).select("value", F.explode(F.sequence(F.lit(1), F.col("legs"))))
    return each.select("value", F.lit("occupancy_out_of_bounds").alias("issue"))


def join_cardinality(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """One row: the most right rows any left key matches, and whether that is at most one.

    Only the distinct left keys meet the per-key right counts, so neither side is multiplied.
    With an empty left side the result is (false, NULL).
    """
    counts = right.where(F.col(right_on).isNotNull()).groupBy(F.col(right_on).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = left.select(F.col(left_on).alias("_k")).distinct()
    matched = keys.join(counts, "_k", "left").select(F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
    return matched.agg(F.max("_n").cast("double").alias("max_matches")).select(
        F.coalesce(F.col("max_matches") <= 1, F.lit(False)).alias("one_to_one"), "max_matches"
    )


def value_text(c: Column) -> Column:
    """A double as the shortest decimal that reads back to it, with a digit after the point.

    Spark's own text is the shortest, but large and small values have an exponent; the point is then
    moved by that many digits.
    """
    text = c.cast("string")
    parts = F.split(F.regexp_replace(text, "^-", ""), "[.E]")
    first, rest, power = F.get(parts, F.lit(0)), F.get(parts, F.lit(1)), F.get(parts, F.lit(2)).try_cast("int")
    digits = F.concat(first, F.when(rest == "0", F.lit("")).otherwise(rest))
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.coalesce(F.nullif(F.substring(whole, power + 2, F.length(whole)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def _value_findings(flights: DataFrame, lower: float, upper: float) -> DataFrame:
    """(value, issue) of ``check_cancelled_binary`` and ``check_occupancy_bounds`` in one scan of two columns."""
    checks = []
    if "CANCELLED" in flights.columns:
        cancelled = to_double(F.col("CANCELLED").cast("string"))
        checks.append((_not_binary(cancelled), cancelled, "cancelled_not_binary"))
    if "OCCUPANCY_RATE" in flights.columns:
        rate = F.col("OCCUPANCY_RATE")
        checks.append((_outside(rate, lower, upper), rate, "occupancy_out_of_bounds"))
    found = [F.when(bad, F.struct(value_text(value).alias("value"), F.lit(issue).alias("issue"))) for bad, value, issue in checks]
    rows = flights.where(reduce(lambda a, b: a | b, [bad for bad, _, _ in checks], F.lit(False)))
    none = F.array().cast("array<struct<value:string,issue:string>>")
    return rows.select(F.inline(F.filter(F.array(*found) if found else none, lambda f: f.isNotNull())))


def issue_log(flights: DataFrame, airports: DataFrame, occupancy_lower: float = 0.0,
              occupancy_upper: float = 1.2) -> DataFrame:
    """Union of the checks over cleaned flights and airports with one fixed schema.

    Flights are read twice: whole for the missing values, and two columns for the values out of range.
    """
    parts = [check_nulls(flights), check_duplicates(airports, ["IATA_CODE"]),
             _value_findings(flights, occupancy_lower, occupancy_upper)]
    if "IATA_CODE" in airports.columns:
        parts.append(check_iata_format(airports))
    log = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return log.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ISSUE_LOG_SCHEMA])


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal, dtype, null_count) for every column of every table."""
    parts = []
    for name, df in tables.items():
        types = df.sparkSession.createDataFrame(
            [(c, i + 1, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))],
            "column_name string, ordinal int, dtype string",
        )
        counts = null_counts(df).withColumnRenamed("column", "column_name")
        parts.append(
            F.broadcast(types).join(counts, "column_name").select(
                F.lit(name).alias("table_name"), "column_name", "ordinal", "dtype", "null_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def unknown_codes(slots: DataFrame, known: DataFrame) -> DataFrame:
    """Per (source_table, code), the uses of codes absent from ``known``.

    ``slots`` has one row per code slot (source_table, code); uses are counted first (partial
    aggregation), and only the distinct codes meet the known list in an anti join.
    """
    used = slots.where(F.col("code").isNotNull()).groupBy("source_table", "code").agg(
        F.count(F.lit(1)).alias("uses")
    )
    return used.join(known.select(F.col("code").alias("code")).distinct(), "code", "left_anti").select(
        "source_table", "code", "uses"
    )
