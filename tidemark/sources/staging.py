"""Intermediate tables that cut a job's lineage.

`stage` writes a DataFrame once as Parquet below the session's checkpoint
folder and returns the written rows. Later steps read columns from shared
storage instead of repeating the work, a lost executor costs only the tasks
it was running, and a join on the staged table shuffles both of its sides,
which lets adaptive execution split a hot key. `drop_staged` removes the
folders this process staged once their readers are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.lake import _fs, checkpoint_root

_staged: list[str] = []


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a new folder below `spark.checkpoint.dir` and read it back.

    `compression` names a Parquet codec other than the session's."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    _staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop(df: DataFrame) -> None:
    """Delete the folder of one staged table, once all that was made from it is written."""
    files = df.inputFiles()
    for path in [p for p in _staged if files and f"/{p.rsplit('/', 1)[1]}/" in files[0]]:
        _staged.remove(path)
        fs, folder = _fs(df.sparkSession, path)
        fs.delete(folder, True)


def drop_staged(spark: SparkSession) -> None:
    """Delete the tables this process staged. DataFrames still reading them fail afterwards."""
    while _staged:
        fs, path = _fs(spark, _staged.pop())
        fs.delete(path, True)
