"""Reshaping and schema-driven selection: pivot, unpivot, histograms,
value counts, by-name unions, star selects and blank-to-NULL.

All of them read `df.schema` at plan time and emit one declarative plan;
none loops over rows on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import blank_as_null

_COMPARATORS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}

_AGGS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
    "avg": F.avg,
}


def pivot_columns(
    column: str,
    values: Sequence[str],
    *,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    distinct: bool = False,
    aliases: Sequence[str] | None = None,
) -> list[Column]:
    """One conditional aggregate per value: `agg(when(column cmp value,
    then_value).otherwise(else_value))`. A miss contributes `else_value`
    (Spark's own `pivot` would give NULL). Names are prefix+value+suffix."""
    test = _COMPARATORS[cmp]
    out = []
    for i, value in enumerate(values):
        cell = F.when(test(F.col(column), F.lit(value)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            if agg == "count":
                expr = F.count_distinct(cell)
            elif agg == "sum":
                expr = F.sum_distinct(cell)
            else:
                expr = _AGGS[agg](cell)
        else:
            expr = _AGGS[agg](cell)
        name = aliases[i] if aliases else f"{prefix}{value}{suffix}"
        out.append(expr.alias(name))
    return out


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence[str], **kwargs) -> DataFrame:
    """Group by `group_by` and add one pivot column per value."""
    return df.groupBy(*group_by).agg(*pivot_columns(column, values, **kwargs))


def unpivot(
    df: DataFrame,
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str | T.DataType = "string",
) -> DataFrame:
    """Columns to rows: every column not in `exclude` (the ids, kept on each
    row) or `remove` (dropped) becomes a (field_name, value) row, cast to
    `cast_to`; NULL values are kept. One `Expand` over a single scan."""
    lowered_ex = {c.lower() for c in exclude}
    lowered_rm = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in lowered_ex]
    fields = [c for c in df.columns if c.lower() not in lowered_ex and c.lower() not in lowered_rm]
    if not fields:
        raise ValueError("unpivot has no columns left to turn into rows")
    cast_df = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return cast_df.unpivot(ids, fields, field_name, value_name)


def histogram(
    df: DataFrame, column: str, min_value: float, max_value: float, num_buckets: int, bucket_name: str = "bucket"
) -> DataFrame:
    """Equal-width histogram: rows per bucket, bucket 0 below the range and
    num_buckets + 1 at or above its end, NULL for a NULL value. Only
    non-empty buckets appear."""
    bucket = F.width_bucket(
        F.col(column).cast("double"), F.lit(float(min_value)), F.lit(float(max_value)), F.lit(num_buckets)
    ).cast("int")
    return df.groupBy(bucket.alias(bucket_name)).agg(F.count("*").alias("__rows"))


def column_values(
    df: DataFrame,
    column: str,
    where: Column | str | None = None,
    max_records: int | None = None,
    order_by: Sequence[Column] | None = None,
    default: Sequence | None = None,
) -> DataFrame:
    """Distinct values of a column with counts, most frequent first.

    `position` numbers the values in the order of `order_by`, columns over
    `value` and its count `n`; without it the greatest count comes first, then
    the smaller value (NULL last). Where there are no rows, the `default` values
    are returned with a count of 0. Counting is partially aggregated; positions
    come from a distributed sort, and `max_records` uses Spark's bounded top-k.
    """
    from tidemark.operators.ordering import global_row_number

    src = df if where is None else df.where(where)
    counts = src.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    if default is not None and counts.isEmpty():
        counts = df.sparkSession.createDataFrame([(v, 0) for v in default], counts.schema)
    order = [*(order_by or [F.col("n").desc()]), F.col("value").asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
    ranked = global_row_number(counts, order, "position")
    return ranked.select("value", "n", F.col("position").cast("int"))


def union_relations(
    relations: Sequence[DataFrame],
    names: Sequence[str],
    column_override: dict[str, str | T.DataType] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str = "_source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """UNION ALL by column name (case-insensitive).

    Output columns: the source column, then every column in order of first
    appearance. A column an input lacks is NULL there; the first type seen
    wins unless `column_override` names one. `where` filters each input
    before the union. Giving both `include` and `exclude` is an error.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if len(relations) != len(names):
        raise ValueError("one name per relation")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for rel in relations:
        for f in rel.schema.fields:
            k = f.name.lower()
            if (inc and k not in inc) or k in exc or k in types:
                continue
            order.append(f.name)
            types[k] = override.get(k, f.dataType)
    parts = []
    for rel, name in zip(relations, names):
        src = rel if where is None else rel.where(where)
        present = {c.lower(): c for c in src.columns}
        cols = [F.lit(name).alias(source_column_name)]
        for c in order:
            k = c.lower()
            val = F.col(present[k]) if k in present else F.lit(None)
            cols.append(val.cast(types[k]).alias(c))
        parts.append(src.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_star(
    df: DataFrame,
    except_cols: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Every column except `except_cols` (matched ignoring case), in order,
    renamed prefix + name + suffix; an explicit `rename` wins over both."""
    drop = {c.lower() for c in except_cols}
    ren = {k.lower(): v for k, v in (rename or {}).items()}
    cols = [
        F.col(c).alias(ren.get(c.lower(), f"{prefix}{c}{suffix}")) for c in df.columns if c.lower() not in drop
    ]
    if not cols:
        raise ValueError("select_star would select no columns")
    return df.select(*cols)


def blank_to_null(df: DataFrame) -> DataFrame:
    """In every string column the empty string becomes NULL; nothing is
    trimmed, other columns pass through unchanged."""
    return df.select(
        *[
            blank_as_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fold_one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row DataFrames with disjoint columns into one row without
    a join: stack them by name (missing columns NULL) and take each column's
    maximum, which is its only non-NULL value."""
    if not parts:
        raise ValueError("nothing to fold")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def columns_to_rows(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn the named columns of a (typically one-row) DataFrame into
    (name, value) rows; one `Expand`, no extra scan."""
    return one_row.unpivot([], list(names), name_col, value_col)
