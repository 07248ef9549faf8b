"""Session settings the jobs are written for.

The jobs assume UTC session time (the landed timestamps are UTC instants),
ANSI casts (bad values fail instead of turning NULL), adaptive execution
(runtime broadcast choice, partition coalescing to ~128 MB and skew-join
splitting) and the RocksDB state store, which keeps the keys seen by the
streaming line dedup on disk instead of in executor memory. Checkpointed
intermediate results are cleaned up by Spark once no longer referenced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark", **conf: str) -> SparkSession:
    """A session with `RECOMMENDED_CONF`, overridden by `conf` (dots spelled
    as in Spark, passed as a dict via `**{"spark.x": "y"}`)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
