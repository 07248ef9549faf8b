"""Streaming visits equal a plain grouping of all events, for any order and split into batches."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidemark.schemas import EVENTS
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table
from tidemark.streaming.visits import VISITS_SQL, visits_from_landing, visits_stream

START = dt.datetime(2025, 3, 28, 22)
GAP = dt.timedelta(hours=6)


def plain_visits(rows):
    by_user = defaultdict(list)
    for event, ts, user, kind in rows:
        if user is not None and ts is not None:
            by_user[user].append((ts, event, kind))
    found = []
    for user, events in by_user.items():
        runs = []
        for row in sorted(events, key=lambda x: x[0]):
            if runs and row[0] - runs[-1][-1][0] <= GAP:
                runs[-1].append(row)
            else:
                runs.append([row])
        found += [(user, r[0][0], r[-1][0], len({e for _, e, _ in r}), len({e for _, e, k in r if k == "purchase"})) for r in runs]
    return sorted(found)


def made_up_events(seed):
    """Events at whole hours, so that pauses of exactly the gap occur, with repeated ids and rows without user or time."""
    draw = random.Random(seed)
    rows = [
        (draw.randrange(150), START + dt.timedelta(hours=draw.randrange(400)), draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["purchase", "view", None, "Purchase"]))
        for _ in range(160)
    ]
    return rows + rows[:20] + [(1, None, 1, "view")]


@pytest.mark.parametrize("compact_every", [0, 2])
def test_any_order_of_events_gives_the_same_visits(spark, compact_every):
    rows = made_up_events(compact_every)
    root = tempfile.mkdtemp(prefix="visits-")
    lake = Lake.of(spark, f"{root}/lake")
    for start in range(0, len(rows), 45):
        spark.createDataFrame(rows[start : start + 45], EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        # Each start of the stream goes on where the last one stopped.
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        visits = visits_stream(stream, lake, "v", f"{root}/ck", compact_every)
        assert sorted(tuple(r) for r in visits.collect()) == plain_visits(rows[: start + 45])


def test_one_late_event_joins_two_visits(spark):
    landing = tempfile.mkdtemp(prefix="visits-") + "/landing"
    at = lambda hours: START + dt.timedelta(hours=hours)
    land = lambda rows: spark.createDataFrame(rows, EVENTS).write.mode("append").parquet(landing)
    land([(1, at(0), 7, "view"), (2, at(12), 7, "purchase"), (3, at(30), 7, "view")])
    assert visits_from_landing(spark, landing).count() == 3
    land([(1, at(6), 7, "view")])
    assert sorted(tuple(r) for r in visits_from_landing(spark, landing).collect()) == [(7, at(0), at(12), 2, 1), (7, at(30), at(30), 1, 0)]


def test_visits_equal_reference_sql(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        landing = tempfile.mkdtemp(prefix="visits-") + "/landing"
        events = read_table(spark, source, "events")
        for part in range(2):
            events.where(F.col("event_id") % 2 == part).write.mode("append").parquet(landing)
        assert_same_rows(visits_from_landing(spark, landing), duck(source), VISITS_SQL)
