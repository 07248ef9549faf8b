"""Positions in a global order without a single-task window.

`Window.orderBy(...)` with no partition moves every row into one task.
`global_row_number` instead range-partitions the rows with a distributed
sort, numbers rows inside each partition, and adds each partition's offset,
taken from a running sum over the per-partition sizes (one row per
partition). `running_sums` adds running totals in the same way, and `with_neighbour` gives each row the values of the row next to it in
that order, across the edges of partitions too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"
_LOCAL = "__local_rn"


def _numbered(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-sorted rows with their partition id and 1-based position inside
    the partition (no shuffle beyond the sort), written once to the
    session's checkpoint folder: every later branch (positions, partition
    sizes, partition edges) reads the same rows instead of sorting again."""
    from tidemark.sources.lake import checkpoint_root

    checkpoint_root(df.sparkSession)
    numbered = (
        df.orderBy(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33) + 1)
    )
    return numbered.checkpoint(eager=True)


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add `name` = 1-based position of each row under `order_by` (give a
    total order for a deterministic result).

    One range-partitioning sort. Inside each sorted partition,
    `monotonically_increasing_id()` counts up by one from the partition's
    base (index << 33), which gives the local position without another
    shuffle; each partition's offset is the running total of the sizes of
    the partitions before it (one row per partition, broadcast).
    """
    numbered = _numbered(df, order_by)
    sizes = numbered.groupBy(_PID).agg(F.max(_LOCAL).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__offset") + F.col(_LOCAL))
        .drop(_PID, _LOCAL, "__offset")
    )


def running_sums(df: DataFrame, order_by: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """Add, for each new name in `sums`, the running total of its column over all rows up to and including each row.

    Totals inside a sorted partition come from a window over that partition; each partition
    starts from the totals of those before it (one row per partition, broadcast). Give a total
    order for a deterministic result. A NULL adds nothing.
    """
    numbered = _numbered(df, order_by)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy(_PID).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"__sum_{n}") for n, c in sums.items()])
    starts = parts.select(_PID, *[F.coalesce(F.sum(f"__sum_{n}").over(before), F.lit(0)).alias(f"__start_{n}") for n in sums])
    within = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    local = numbered.withColumns({f"__local_{n}": F.coalesce(F.sum(c).over(within), F.lit(0)) for n, c in sums.items()})
    totals = [(F.col(f"__start_{n}") + F.col(f"__local_{n}")).alias(n) for n in sums]
    return local.join(F.broadcast(starts), _PID).select(*df.columns, *totals)


def with_neighbour(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], carry: dict[str, str], offset: int
) -> DataFrame:
    """Attach, for every row, the columns `carry` (source -> new name) of the
    row just before it (`offset` 1) or just after it (`offset` -1) in
    (partition_by, order_by) order, or NULL when that row is in another
    partition group or does not exist.

    The rows are range-sorted once; neighbours inside a sorted partition come
    from `lag`/`lead` over that partition (one shuffle keyed by the partition
    id, which keeps the range partitioner's balanced sizes, so a large group
    is still spread over many tasks). The one row per partition whose
    neighbour sits in the adjacent partition takes it from a table of
    partition edges (one row per partition, broadcast).
    """
    if offset not in (1, -1):
        raise ValueError("offset must be 1 (previous row) or -1 (next row)")
    pb = list(partition_by)
    numbered = _numbered(df, [F.col(c).asc_nulls_first() for c in pb] + list(order_by))
    moved = list(dict.fromkeys(pb + list(carry)))
    nb = {c: f"__nb_{i}" for i, c in enumerate(moved)}
    shift = F.lag if offset == 1 else F.lead

    # Neighbours inside each sorted partition.
    within = Window.partitionBy(_PID).orderBy(_LOCAL)
    inner = numbered.select("*", *[shift(F.col(c), 1).over(within).alias(nb[c]) for c in moved])

    # Each partition's last row (previous-row case) or first row (next-row
    # case), handed to the next (or previous) non-empty partition.
    sizes = numbered.groupBy(_PID).agg(F.max(_LOCAL).alias("__n"))
    edge = F.col(_LOCAL) == (F.col("__n") if offset == 1 else F.lit(1))
    edges = numbered.join(F.broadcast(sizes), _PID).where(edge).select(_PID, *[F.col(c).alias(nb[c]) for c in moved])
    receiver = (F.lead if offset == 1 else F.lag)(F.col(_PID), 1).over(Window.orderBy(_PID))
    handed = (
        edges.select(receiver.alias("__to"), *[F.col(nb[c]).alias(f"{nb[c]}_x") for c in moved])
        .where(F.col("__to").isNotNull())
        .withColumnRenamed("__to", _PID)
    )

    rows = inner.join(F.broadcast(sizes), _PID).join(F.broadcast(handed), _PID, "left")
    at_edge = F.col(_LOCAL) == (F.lit(1) if offset == 1 else F.col("__n"))
    filled = {c: F.when(at_edge, F.col(f"{nb[c]}_x")).otherwise(F.col(nb[c])) for c in moved}
    same_group = F.lit(True)
    for c in pb:
        same_group = same_group & F.col(c).eqNullSafe(filled[c])
    return rows.select(*df.columns, *[F.when(same_group, filled[src]).alias(dst) for src, dst in carry.items()])
