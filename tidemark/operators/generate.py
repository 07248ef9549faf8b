"""Row generators: integer series and calendar spines.

Both are generated by Spark itself (`range`, `sequence` + `explode`), so
their length is bounded by the requested range, never by an input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATEPARTS = ("day", "week", "month", "quarter", "year", "hour", "minute", "second")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound as `generated_number`."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _step(datepart: str) -> Column:
    if datepart == "quarter":
        return F.expr("INTERVAL 3 MONTH")
    if datepart == "week":
        return F.expr("INTERVAL 7 DAY")
    return F.expr(f"INTERVAL 1 {datepart.upper()}")


def date_spine(bounds: DataFrame, datepart: str, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """One row per period from each bounds row: `date_<datepart>` = start,
    start + 1 period, ... while before end (start included, end excluded).

    `bounds` is typically a one-row aggregate of a table (e.g. its first and
    last dates). An empty range (end not after start, or a NULL bound) is an
    error raised when the spine is evaluated.
    """
    if datepart not in DATEPARTS:
        raise ValueError(f"datepart must be one of {DATEPARTS}")
    start, end = F.col(start_col), F.col(end_col)
    checked = bounds.select(
        F.when(start.isNull() | end.isNull() | (end <= start), F.raise_error(F.lit("date_spine: empty range")))
        .otherwise(start)
        .alias("__start"),
        end.alias("__end"),
    )
    is_date = datepart in ("day", "week", "month", "quarter", "year") and dict(bounds.dtypes)[start_col] == "date"
    upto = F.col("__end") - F.expr("INTERVAL 1 DAY") if is_date else F.col("__end")
    periods = checked.select(F.explode(F.sequence(F.col("__start"), upto, _step(datepart))).alias("p"), "__end")
    return periods.where(F.col("p") < F.col("__end")).select(F.col("p").alias(f"date_{datepart}"))
