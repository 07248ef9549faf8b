"""Where jobs write: layered table folders under one lake root.

A table is a folder of snapshots. `publish` writes a new snapshot folder and
Spark's output committer marks it with `_SUCCESS` only after every file is in
place; readers take the newest committed snapshot, so they never see a
half-written table and a failed write leaves the previous one current.
Append-only logs (Bronze) are folders of numbered loads with the same commit
marker; re-running a load number replaces exactly that load, so a retry after
a failure does not land rows twice.

The root comes from the session (`spark.tidemark.lake.dir`, else a folder under
`spark.sql.warehouse.dir`), so on a cluster it is the shared storage the
cluster is configured with. On a cluster, a warehouse that looks like Spark's
default folder is used with a warning: all machines have to share it, or each
would write to a folder of its own.
"""

from __future__ import annotations

import time
import uuid
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "spark.tidemark.lake.dir"
SNAPSHOT_PREFIX = "snapshot="
LOAD_PREFIX = "load="
COMMIT_MARKER = "_SUCCESS"


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake, from the session settings."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    one_machine = spark.sparkContext.master.split("[")[0] == "local"
    if not one_machine and warehouse.startswith(("/", "file:")) and warehouse.endswith("/spark-warehouse"):
        warnings.warn(f"tables go to {warehouse}, which all machines of the cluster must share; else set {LAKE_DIR_CONF}", stacklevel=2)
    return warehouse + "/tidemark"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (`spark.checkpoint.dir`).

    Only when the session names none is a folder under the lake root set as
    the checkpoint directory, so `DataFrame.checkpoint` and stream
    checkpoints land on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    root = lake_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of `path` starting with `prefix` whose write
    committed, in name order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                names.append(name)
    return sorted(names)


def new_version() -> str:
    """Sortable, unique snapshot name: wall-clock nanoseconds plus a random tail."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        return cls(spark, (root or lake_root(spark)).rstrip("/"))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # Snapshot tables (Silver, Gold, merged current state, saved cursors)

    def publish(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write `df` as the table's new snapshot and return the written rows."""
        target = f"{self.path(layer, table)}/{SNAPSHOT_PREFIX}{new_version()}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def current(self, layer: str, table: str) -> DataFrame | None:
        """The newest committed snapshot, or None if the table was never written."""
        versions = committed_children(self.spark, self.path(layer, table), SNAPSHOT_PREFIX)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(layer, table)}/{versions[-1]}")

    # Append-only logs (Bronze)

    def append(self, df: DataFrame, layer: str, table: str, load: int) -> DataFrame:
        """Write `df` as load number `load` of an append-only log.

        Re-running the same load number replaces that load only, which makes
        a retried append idempotent.
        """
        target = f"{self.path(layer, table)}/{LOAD_PREFIX}{load:010d}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def read_load(self, layer: str, table: str, load: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(layer, table)}/{LOAD_PREFIX}{load:010d}")

    def loads(self, layer: str, table: str) -> list[int]:
        names = committed_children(self.spark, self.path(layer, table), LOAD_PREFIX)
        return [int(n[len(LOAD_PREFIX):]) for n in names]

    def read_log(self, layer: str, table: str, schema=None, below: int | None = None) -> DataFrame | None:
        """Every committed load of a log (only those numbered below `below`
        when given), with its `load` number as a column."""
        base = self.path(layer, table)
        loads = [n for n in self.loads(layer, table) if below is None or n < below]
        if not loads:
            return None
        reader = self.spark.read.option("basePath", base)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{base}/{LOAD_PREFIX}{n:010d}" for n in loads])
