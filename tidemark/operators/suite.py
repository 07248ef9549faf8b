"""Running a list of data tests as one suite.

A suite evaluates every test's failure count in one Spark job (one union of
per-test aggregates) and returns one summary row per test with
`failures`, `should_warn` and `should_error`. Thresholds default to
"failures != 0" and take conditions such as '>10' or '!=0'. The offending
rows of every test stay available: `failing_rows` stacks them as
(check_name, row as JSON) so one write keeps all of them.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS: dict[str, Callable] = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_CONDITION = re.compile(r"^\s*(==|=|!=|<>|>=|<=|>|<)\s*(-?\d+)\s*$")


def threshold(condition: str) -> Callable[[Column], Column]:
    """Turn '>10', '!=0' and the like into a predicate on a failures column."""
    m = _CONDITION.match(condition)
    if not m:
        raise ValueError(f"not a threshold condition: {condition!r}")
    op, n = _OPS[m.group(1)], int(m.group(2))
    return lambda col: op(col, F.lit(n))


@dataclass
class Check:
    """One data test: its offending rows and how to count its failures
    (`failures` is an aggregate over the offending rows; None counts them)."""

    name: str
    rows: DataFrame
    failures: Column | None = None
    severity: str = "error"
    warn_if: str = "!=0"
    error_if: str = "!=0"

    def failure_count(self) -> DataFrame:
        expr = F.count(F.lit(1)) if self.failures is None else self.failures
        return self.rows.agg(F.coalesce(expr, F.lit(0)).cast("long").alias("failures")).select(
            F.lit(self.name).alias("check_name"), "failures"
        )


def _flags(checks: Sequence[Check], counted: DataFrame) -> DataFrame:
    """Add should_warn / should_error to (check_name, failures) rows."""
    failures = F.col("failures")
    warn, err = F.lit(False), F.lit(False)
    for chk in checks:
        is_it = F.col("check_name") == chk.name
        warn = F.when(is_it, threshold(chk.warn_if)(failures)).otherwise(warn)
        chk_err = threshold(chk.error_if)(failures) if chk.severity == "error" else F.lit(False)
        err = F.when(is_it, chk_err).otherwise(err)
    return counted.select("check_name", "failures", warn.alias("should_warn"), err.alias("should_error"))


def summarize(checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, failures, should_warn, should_error,
    all failure counts computed in one job. With severity 'warn' a check
    never errors."""
    if not checks:
        raise ValueError("a suite needs at least one check")
    parts = [chk.failure_count() for chk in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _flags(checks, out)


def summarize_written(spark, checks: Sequence[Check], written_rows: DataFrame) -> DataFrame:
    """The summary of a suite whose offending rows were already written by
    `failing_rows`: row-counted checks are counted from the written rows (no
    check is evaluated twice); checks with their own failure aggregate are
    evaluated on their rows."""
    if not checks:
        raise ValueError("a suite needs at least one check")
    counted_names = [c.name for c in checks if c.failures is None]
    names = spark.createDataFrame([(n,) for n in counted_names], "check_name string")
    counts = written_rows.where(F.col("check_name").isin(counted_names)).groupBy("check_name").agg(
        F.count("*").alias("n")
    )
    out = names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures")
    )
    for chk in checks:
        if chk.failures is not None:
            out = out.unionByName(chk.failure_count())
    return _flags(checks, out)


def failing_rows(checks: Sequence[Check]) -> DataFrame:
    """All offending rows of all checks as (check_name, row JSON)."""
    parts = [
        chk.rows.select(F.lit(chk.name).alias("check_name"), F.to_json(F.struct(*chk.rows.columns)).alias("row"))
        for chk in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
