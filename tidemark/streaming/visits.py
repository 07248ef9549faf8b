"""Streaming visits: each user's events grouped into visits as they arrive.

A visit is a longest run of a user's events in which each follows the one
before by at most `GAP_HOURS`. Events may arrive in any order and arbitrarily
late; one can start, extend or join visits.

Each micro-batch appends its events to an event log and writes the visits it
changed to a visit log, both as the load numbered by the batch id, so a batch
replayed after a restart rewrites the same loads. A batch reads only stored
visits and events near its own times; Parquet statistics skip the rest.

Time is cut into cells as long as the gap: events of one user in one cell
always share a visit. A user's events are reduced to one row per cell before
any ordering, so a user with a large part of all events is a few sorted rows a
day, and a cell leads back to its visit by an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import EVENTS
from tidemark.sources.lake import Lake
from tidemark.streaming.upsert import BATCH_COL, read_log_below, stream_paths, write_compacted

LAYER = "gold_stream"
# Longest pause within a visit; a divisor of 24, as cells do not cross midnight.
GAP_HOURS = 6
COMPACT_EVERY = 8
VISITS_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, purchases bigint"


def _cell(ts: str) -> Column:
    return F.unix_date(F.col(ts).cast("date")) * (24 // GAP_HOURS) + F.floor(F.hour(ts) / GAP_HOURS).cast("int")


def _moment(value) -> Column:
    """A moment without time zone as a constant that reaches the Parquet filter."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _current_visits(log: DataFrame) -> DataFrame:
    """Newest version of each visit in the log; visits that became part of another have NULL `events`."""
    newest = F.max(F.struct(BATCH_COL, "ended_at", "events", "purchases")).alias("newest")
    return log.groupBy("user_id", "started_at").agg(newest).select("user_id", "started_at", "newest.*")


def _touched_spans(visits: DataFrame, events: DataFrame) -> DataFrame:
    """The visits that hold new events, one row per part they are joined from.

    `part_start` and `part_end` name the earlier visit that the part was, NULL for new events."""
    gap = F.expr(f"INTERVAL {GAP_HOURS} HOURS")
    cells = events.groupBy("user_id", _cell("ts").alias("cell")).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    parts = visits.select("user_id", "started_at", "ended_at", F.lit(False).alias("new")).unionByName(
        cells.select("user_id", "started_at", "ended_at", F.lit(True).alias("new"))
    )
    in_time = Window.partitionBy("user_id").orderBy("started_at", "ended_at", "new")
    end_before = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.coalesce(F.col("started_at") <= end_before + gap, F.lit(False))
    numbered = parts.withColumn("starts", (~follows).cast("int")).withColumn(
        "visit", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    visit = Window.partitionBy("user_id", "visit")
    return numbered.select(
        "user_id",
        F.min("started_at").over(visit).alias("visit_start"),
        F.max("ended_at").over(visit).alias("visit_end"),
        F.when(~F.col("new"), F.col("started_at")).alias("part_start"),
        F.when(~F.col("new"), F.col("ended_at")).alias("part_end"),
        F.max("new").over(visit).alias("touched"),
    ).where("touched").drop("touched")


def _counted(spans: DataFrame, events: DataFrame) -> DataFrame:
    """Visits of `spans` with their distinct events and purchases."""
    cells = spans.select("user_id", "visit_start", "visit_end").distinct().select(
        "*", F.explode(F.sequence(_cell("visit_start"), _cell("visit_end"))).alias("cell")
    )
    held = events.withColumn("cell", _cell("ts")).join(cells, ["user_id", "cell"])
    once = held.groupBy("user_id", "visit_start", "visit_end", "event_id").agg(F.max("purchase").alias("purchase"))
    return once.groupBy("user_id", F.col("visit_start").alias("started_at"), F.col("visit_end").alias("ended_at")).agg(
        F.count("event_id").alias("events"), F.count(F.when(F.col("purchase"), F.col("event_id"))).alias("purchases")
    )


def visits_stream(
    stream: DataFrame, lake: Lake, name: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Run the stream of events until no new rows remain and return the visits table.

    Rows without user or time are left out; repeated rows change nothing."""
    event_log, span_log, visit_log = f"{name}_events", f"{name}_spans", f"{name}_visits"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
            "user_id", "ts", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase")
        )
        new = lake.append(rows.distinct().sortWithinPartitions("ts"), LAYER, event_log, batch_id)
        first, last = new.agg(F.min("ts"), F.max("ts")).first()
        if first is None:
            return
        gap = F.expr(f"INTERVAL {GAP_HOURS} HOURS")
        stored = read_log_below(lake, LAYER, visit_log, below=batch_id)
        if stored is None:
            stored = lake.spark.createDataFrame([], f"{VISITS_SCHEMA}, {BATCH_COL} bigint")
        # A visit's later versions never end earlier, so no newest version is left out before an older one.
        near = stored.where((F.col("ended_at") >= _moment(first) - gap) & (F.col("started_at") <= _moment(last) + gap))
        spans = _touched_spans(_current_visits(near).where("events IS NOT NULL"), new)
        spans = lake.append(spans, LAYER, span_log, batch_id)

        first, last = spans.agg(F.min("visit_start"), F.max("visit_end")).first()
        events = lake.read_log(LAYER, event_log, below=batch_id + 1).where(F.col("ts").between(_moment(first), _moment(last)))
        joined = spans.where("part_start != visit_start").select(
            "user_id",
            F.col("part_start").alias("started_at"),
            F.col("part_end").alias("ended_at"),
            F.lit(None).cast("bigint").alias("events"),
            F.lit(None).cast("bigint").alias("purchases"),
        )
        changed = _counted(spans, events).unionByName(joined).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        lake.append(changed, LAYER, visit_log, batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            log = read_log_below(lake, LAYER, visit_log, below=batch_id + 1)
            write_compacted(lake, LAYER, visit_log, _current_visits(log).where("events IS NOT NULL"), batch_id)

    query = (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_log_below(lake, LAYER, visit_log)
    if log is None:
        return lake.spark.createDataFrame([], VISITS_SCHEMA)
    return _current_visits(log).where("events IS NOT NULL").drop(BATCH_COL)


def visits_from_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Visits kept current from landed event files; a later call goes on where this one stopped."""
    lake, checkpoint, name = stream_paths(spark, "visits", landing_dir)
    stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 4).parquet(landing_dir)
    return visits_stream(stream, lake, name, checkpoint)


# Reference SQL (DuckDB dialect): the visits of all events.

VISITS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT user_id, ts, event_id, coalesce(event_type = 'purchase', false) AS purchase
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL {GAP_HOURS} HOUR THEN 0 ELSE 1 END AS starts
  FROM rows
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (WHERE purchase) AS purchases
FROM numbered GROUP BY user_id, visit
"""
