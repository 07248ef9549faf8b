"""Data tests. Each returns the offending rows as a DataFrame (empty when the
test passes); `failures` of a test is the number of those rows unless the
test says otherwise. Every test takes an optional `where` pre-filter on its
model.

Ordered tests (sequential values, mutually exclusive ranges) never open a
window over a whole group in one task: the rows are sorted over all tasks and
each meets its neighbour within its part of the order (`with_neighbour`), so a
group holding a third of the table is spread over as many tasks as any other data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_neighbour


def _filtered(df: DataFrame, where: Column | str | None) -> DataFrame:
    return df if where is None else df.where(where)


# Row-level and per-value tests


def check_unique(df: DataFrame, column: str, where=None) -> DataFrame:
    """Each non-NULL value on more than one row: (unique_field, n_records)."""
    return (
        _filtered(df, where)
        .where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """Each row whose value is NULL."""
    return _filtered(df, where).where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str, where=None) -> DataFrame:
    """Each child row whose non-NULL value no parent row has (an anti join)."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    kids = _filtered(child, where).where(F.col(column).isNotNull())
    return kids.join(keys, kids[column] == keys["__parent_key"], "left_anti")


def check_relationships_where(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """As `check_relationships`, with a filter on each side."""
    return check_relationships(child, column, _filtered(parent, to_condition), field, where=from_condition)


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Each distinct non-NULL value outside `values`: (value_field, n_records)."""
    return (
        _filtered(df, where)
        .where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count("*").alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Each distinct value on the deny list: (value, n_records)."""
    return (
        _filtered(df, where)
        .where(F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n_records"))
    )


def check_expression_is_true(df: DataFrame, expression: Column | str, where=None) -> DataFrame:
    """Rows where the expression is false; NULL (unknown) passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return _filtered(df, where).where(~F.coalesce(e, F.lit(True)))


def check_unique_combination(df: DataFrame, columns: Sequence[str], where=None) -> DataFrame:
    """Each combination on more than one row, NULLs equal to each other."""
    return (
        _filtered(df, where)
        .groupBy(*columns)
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose text is '' (after trimming spaces by default); NULL passes."""
    v = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return _filtered(df, where).where(v == F.lit(""))


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True, where=None
) -> DataFrame:
    """Rows outside the optional bounds; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return _filtered(df, where).where(F.coalesce(bad, F.lit(False)))


def check_columns_equal(df: DataFrame, actual: str, expected: str, null_safe: bool = False, where=None) -> DataFrame:
    """Rows where the two columns differ. By default a NULL on either side
    passes; `null_safe` makes NULL against a value a failure."""
    a, e = F.col(actual), F.col(expected)
    bad = ~a.eqNullSafe(e) if null_safe else F.coalesce(a != e, F.lit(False))
    return _filtered(df, where).where(bad)


# Per-group tests


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups (or the whole table) with no non-NULL value: group columns and
    `rows`. An empty ungrouped table fails."""
    src = _filtered(df, where)
    if not group_by:
        return (
            src.agg(F.count(column).alias("__non_null"), F.count("*").alias("rows"))
            .where(F.col("__non_null") == 0)
            .drop("__non_null")
        )
    return (
        src.groupBy(*group_by)
        .agg(F.count(column).alias("__non_null"), F.count("*").alias("rows"))
        .where(F.col("__non_null") == 0)
        .drop("__non_null")
    )


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value: group
    columns, that value and the group's rows. All-NULL groups pass.

    Distinct values are counted from (group, value) pairs aggregated first,
    so a hot group is reduced on the map side.
    """
    src = _filtered(df, where)
    gb = list(group_by)
    per_value = src.groupBy(*gb, column).agg(F.count("*").alias("__rows"))
    per_group = per_value.groupBy(*gb).agg(
        F.count(column).alias("__distinct"),
        F.max(column).alias(column),
        F.sum("__rows").alias("rows"),
    )
    return per_group.where(F.col("__distinct") == 1).select(*gb, column, F.col("rows").cast("long"))


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = (), where=None
) -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]: group
    columns, share and rows."""
    src = _filtered(df, where)
    agg = [
        F.try_divide(F.count(column).cast("double"), F.count("*").cast("double")).alias("share"),
        F.count("*").alias("rows"),
    ]
    grouped = src.groupBy(*group_by).agg(*agg) if group_by else src.agg(*agg)
    return grouped.where((F.col("share") < at_least) | (F.col("share") > at_most))


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: datetime,
    group_by: Sequence[str] = (),
    ignore_time_component: bool = False,
    where=None,
) -> DataFrame:
    """Newest value per group (or overall) against as_of minus the interval:
    (group columns, most_recent, threshold, failed). `failed` when the
    newest value is NULL or older than the threshold. Returns every group;
    the failing ones are those with `failed`."""
    src = _filtered(df, where)
    value = F.to_date(F.col(field)) if ignore_time_component else F.col(field)
    as_of_col = F.lit(as_of).cast("timestamp")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), as_of_col)
    if ignore_time_component:
        threshold = F.to_date(threshold)
    agg = [F.max(value).alias("most_recent")]
    grouped = src.groupBy(*group_by).agg(*agg) if group_by else src.agg(*agg)
    return grouped.select(
        *group_by,
        "most_recent",
        threshold.alias("threshold"),
        (F.col("most_recent").isNull() | (F.col("most_recent") < threshold)).alias("failed"),
    )


# Table-against-table tests


def _counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count("*").alias(name))
    return df.agg(F.count("*").alias(name))


def check_equal_rowcount(
    model: DataFrame, compare: DataFrame, group_by: Sequence[str] = (), where=None
) -> DataFrame:
    """Groups whose row counts differ; a group on one side only counts 0 on
    the other, and group keys match NULL-safely. Columns: group columns,
    model_rows, compare_rows, difference = |model - compare|; failures is
    the sum of difference."""
    gb = list(group_by)
    a = _counts(_filtered(model, where), gb, "model_rows")
    b = _counts(compare, gb, "compare_rows")
    if gb:
        b = b.select(*[F.col(c).alias(f"__b_{c}") for c in gb], "compare_rows")
        on = F.lit(True)
        for c in gb:
            on = on & a[c].eqNullSafe(b[f"__b_{c}"])
        joined = a.join(b, on, "full").select(
            *[F.coalesce(a[c], b[f"__b_{c}"]).alias(c) for c in gb], "model_rows", "compare_rows"
        )
    else:
        joined = a.unionByName(b, allowMissingColumns=True).agg(
            F.max("model_rows").alias("model_rows"), F.max("compare_rows").alias("compare_rows")
        )
    filled = joined.select(
        *gb,
        F.coalesce("model_rows", F.lit(0)).cast("long").alias("model_rows"),
        F.coalesce("compare_rows", F.lit(0)).cast("long").alias("compare_rows"),
    ).withColumn("difference", F.abs(F.col("model_rows") - F.col("compare_rows")))
    return filled.where(F.col("difference") != 0)


def check_fewer_rows_than(
    model: DataFrame, compare: DataFrame, group_by: Sequence[str] = (), where=None
) -> DataFrame:
    """Row counts (per group or overall) with failures = 0 when the model has
    strictly fewer rows, 1 on a tie, else the excess. Returns every group."""
    gb = list(group_by)
    a = _counts(_filtered(model, where), gb, "model_rows")
    b = _counts(compare, gb, "compare_rows")
    if gb:
        b = b.select(*[F.col(c).alias(f"__b_{c}") for c in gb], "compare_rows")
        on = F.lit(True)
        for c in gb:
            on = on & a[c].eqNullSafe(b[f"__b_{c}"])
        joined = a.join(b, on, "full").select(
            *[F.coalesce(a[c], b[f"__b_{c}"]).alias(c) for c in gb], "model_rows", "compare_rows"
        )
    else:
        joined = a.unionByName(b, allowMissingColumns=True).agg(
            F.max("model_rows").alias("model_rows"), F.max("compare_rows").alias("compare_rows")
        )
    m = F.coalesce("model_rows", F.lit(0)).cast("long")
    c = F.coalesce("compare_rows", F.lit(0)).cast("long")
    return joined.select(
        *gb,
        m.alias("model_rows"),
        c.alias("compare_rows"),
        F.when(m < c, F.lit(0)).when(m == c, F.lit(1)).otherwise(m - c).cast("long").alias("failures"),
    )


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference of two tables on the compared columns
    (repeats ignored, NULLs equal), tagged `which_diff` = 'a_minus_b' or
    'b_minus_a'. Numeric columns are rounded to `precision` places when
    given. Mismatched column sets are an error."""
    if compare_columns is None:
        excl = {c.lower() for c in exclude_columns}
        cols_a = [c for c in a.columns if c.lower() not in excl]
        cols_b = {c.lower() for c in b.columns if c.lower() not in excl}
        if {c.lower() for c in cols_a} != cols_b:
            raise ValueError("the two tables have different columns")
        cols = cols_a
    else:
        cols = list(compare_columns)

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            dtype = df.schema[c].dataType.typeName()
            numeric = dtype in ("decimal", "double", "float")
            out.append(F.round(F.col(c), precision).alias(c) if precision is not None and numeric else F.col(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    a_minus_b = pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
    b_minus_a = pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    return a_minus_b.unionByName(b_minus_a)


def check_cardinality_equality(model: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, rows with it) pairs present on one side only, NULL counted as
    a value: side = 'model' or 'compare', value, num_rows."""
    a = model.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("num_rows"))
    b = to.groupBy(F.col(field).alias("value")).agg(F.count("*").alias("num_rows"))
    return a.subtract(b).select(F.lit("model").alias("side"), "value", "num_rows").unionByName(
        b.subtract(a).select(F.lit("compare").alias("side"), "value", "num_rows")
    )


# Ordered tests


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
    where=None,
    previous_name: str | None = None,
) -> DataFrame:
    """Rows whose value is not the previous value (in value order, within
    the group) plus `interval` (numbers) or plus `interval` `datepart`s
    (timestamps). The first row of each group passes; repeated values fail.
    Columns: group columns, the value, and the previous value."""
    prev = previous_name or f"previous_{column}"
    src = _filtered(df, where).select(*group_by, column)
    with_prev = with_neighbour(src, list(group_by), [F.col(column).asc_nulls_first()], {column: prev}, 1)
    if datepart is None:
        expected = F.col(prev) + F.lit(interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
    bad = F.col(prev).isNotNull() & ~F.col(column).eqNullSafe(expected)
    return with_prev.where(bad)


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ranges that are NULL-bounded, inverted, or overlap (or, by `gaps`,
    leave or close gaps to) the next range in (lower, upper) order within
    their partition.

    `gaps`: 'allowed' needs upper <= next lower, 'not_allowed' needs
    upper == next lower, 'required' needs upper < next lower. Returns the
    partition columns, `keep` columns, lower_bound, upper_bound and
    next_lower_bound of each failing range.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    pb = list(partition_by)
    src = df.select(
        *pb,
        *keep,
        F.col(lower_bound_column).alias("lower_bound"),
        F.col(upper_bound_column).alias("upper_bound"),
    )
    with_next = with_neighbour(
        src,
        pb,
        [F.col("lower_bound").asc_nulls_first(), F.col("upper_bound").asc_nulls_first()],
        {"lower_bound": "next_lower_bound"},
        -1,
    )
    lo, up, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    inverted = (lo > up) if zero_length_range_allowed else (lo >= up)
    if gaps == "allowed":
        overlap = up > nxt
    elif gaps == "not_allowed":
        overlap = up != nxt
    else:
        overlap = up >= nxt
    bad = lo.isNull() | up.isNull() | inverted | (nxt.isNotNull() & overlap)
    return with_next.where(F.coalesce(bad, F.lit(False)))
