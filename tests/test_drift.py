"""Drift of loads against exact shares in plain Python."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR
from tidemark.plans import drift
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_raw


def _plain(source_dir):
    found = {}
    for table in {**drift.CODES, **drift.NUMBERS}:
        for column in [*drift.CODES.get(table, []), *drift.NUMBERS.get(table, [])]:
            loads = defaultdict(list)
            for row in pq.read_table(f"{source_dir}/{table}.parquet", columns=[column, "_extracted_at"]).to_pylist():
                value = row[column]
                loads[row["_extracted_at"].date()].append(value.strip(" ").upper() if isinstance(value, str) else value)
            before = []
            for day in sorted(loads):
                own = loads[day]
                if before:
                    a, b = ([v for v in side if v is not None] for side in (own, before))
                    gap = None
                    if a and b and column in drift.CODES.get(table, []):
                        gap = max(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b})
                    elif a and b:
                        counts, gap, x, y = defaultdict(lambda: [0, 0]), 0, 0, 0
                        for side, values in enumerate((a, b)):
                            for v in values:
                                counts[v][side] += 1
                        for v in sorted(counts):
                            x, y = x + counts[v][0], y + counts[v][1]
                            gap = max(gap, abs(x / len(a) - y / len(b)))
                    found[table, column, day] = (len(own), own.count(None) / len(own), before.count(None) / len(before), gap)
                before += own
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_drift_is_near_the_exact_value(spark, dataset):
    want = _plain(f"{DATA_DIR}/{dataset}")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drift.load_profile_drift_job(spark, f"{DATA_DIR}/{dataset}").collect()}
    assert got.keys() == want.keys()
    for key, (rows, null_share, earlier_null_share, gap) in want.items():
        assert got[key][:3] == (rows, pytest.approx(null_share), pytest.approx(earlier_null_share))
        assert got[key][3] == (None if gap is None else pytest.approx(gap, abs=0.02)), key


def test_a_later_run_reads_only_new_loads(spark, scratch, sf001):
    raw, lake = read_raw(spark, sf001), Lake.of(spark, f"{scratch}/drift")
    day = F.lit("2026-01-01").cast("timestamp")
    drift.profile_new_loads(lake, {name: rows.where(F.col("_extracted_at") < day) for name, rows in raw.items()})
    # Old rows are gone, yet new loads are compared with them.
    profile = drift.profile_new_loads(lake, {name: rows.where(F.col("_extracted_at") >= day) for name, rows in raw.items()})
    whole = drift.load_profile_drift_job(spark, sf001)
    assert sorted(drift.load_drift(profile).drop("drift").collect()) == sorted(whole.drop("drift").collect())
    assert drift.profile_new_loads(lake, raw).count() == profile.count()
