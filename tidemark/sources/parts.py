"""Tables stored in parts that are replaced one by one.

Each write lands the parts it holds in a folder of its own, and a manifest, published as a
snapshot, says for every part which write is current. Replacing some parts leaves the files
of all others untouched, readers see either the old or the new manifest, and a write that
fails halfway changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.sources.lake import Lake, new_version

_PART = "__part"


def part_folders(lake: Lake, layer: str, table: str) -> dict[int, str]:
    """The folder that holds each part of a table; none for a table never written."""
    manifest = lake.current(layer, f"{table}_parts")
    return {r["part"]: r["folder"] for r in manifest.collect()} if manifest else {}


def read_parts(lake: Lake, layer: str, table: str, schema: StructType, parts: Collection[int] | None = None) -> DataFrame:
    """The rows of a table, or only of some of its parts."""
    folders = [folder for part, folder in part_folders(lake, layer, table).items() if parts is None or part in parts]
    return lake.spark.read.schema(schema).parquet(*folders) if folders else lake.spark.createDataFrame([], schema)


def replace_parts(lake: Lake, layer: str, table: str, rows: DataFrame, part: Column, replaced: Collection[int] | None = None) -> None:
    """Make `rows` the new content of the parts in `replaced`, or of the whole table.

    `part` gives each row's part as a whole number; all rows must lie in replaced parts.
    """
    target = f"{lake.path(layer, table)}/write={new_version()}"
    # Rebalancing brings the rows of a part together and splits large parts over several files.
    rows.withColumn(_PART, part.cast("int")).hint("rebalance", _PART).write.partitionBy(_PART).parquet(target)
    stored = lake.spark.read.schema(StructType([*rows.schema.fields, StructField(_PART, IntegerType())])).parquet(target)
    written = [r[0] for r in stored.select(_PART).distinct().collect()]
    kept = {} if replaced is None else {p: f for p, f in part_folders(lake, layer, table).items() if p not in replaced}
    if replaced is not None and not set(written) <= set(replaced):
        raise ValueError("rows outside the replaced parts")
    current = kept | {p: f"{target}/{_PART}={p}" for p in written}
    lake.publish(lake.spark.createDataFrame(sorted(current.items()), "part int, folder string").coalesce(1), layer, f"{table}_parts")
