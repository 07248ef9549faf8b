"""Discovered references and keys against plain Python over the landed tables and over random rows."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.conftest import DATA_DIR
from tidemark.plans import discovery
from tidemark.schemas import RAW_TABLES


def _plain_keys(rows, columns):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1) if len(rows) > 1 else ():
        for at in combinations(range(len(columns)), size):
            if not any(set(k) <= set(at) for k in keys) and len({tuple(r[i] for i in at) for r in rows}) == len(rows):
                keys.append(at)
    return sorted(tuple(columns[i] for i in k) for k in keys)


@pytest.mark.parametrize("seed", range(4))
def test_smallest_keys_equal_plain_python(spark, monkeypatch, seed):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 10)
    draw = random.Random(seed)
    sizes = [draw.choice([2, 3, 9, 30]) for _ in range(5)]
    rows = [tuple(draw.choice([None, *"abcdefghijklmnopqrstuvwxyz"][:n]) for n in sizes) for _ in range(draw.choice([2, 40, 90]))]
    df = spark.createDataFrame(rows * 2, "a string, b string, c string, d string, e string")
    assert sorted(discovery.smallest_keys(df)) == _plain_keys(rows, df.columns)


def test_one_row_has_no_key(spark):
    assert discovery.smallest_keys(spark.createDataFrame([(1, 2)] * 3, "a int, b int")) == []


def test_keys_of_the_landed_tables(spark, odd_dir):
    found = {(r["table_name"], r["key_columns"], r["column_count"]) for r in discovery.discover_keys_job(spark, odd_dir).collect()}
    want = set()
    for name, table in RAW_TABLES.items():
        rows = pq.read_table(f"{odd_dir}/{name}.parquet", columns=table.source_columns).to_pylist()
        keys = _plain_keys([tuple(r.values()) for r in rows], table.source_columns)
        want |= {(name, ",".join(k), len(k)) for k in keys}
    assert found == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_references_equal_plain_python(spark, dataset):
    tables = {name: pq.read_table(f"{DATA_DIR}/{dataset}/{name}.parquet") for name in discovery.LINKED_TABLES}
    values = {
        (name, f.name): [v for v in table[f.name].to_pylist() if v is not None]
        for name, table in tables.items()
        for f in table.schema
        if str(f.type) == "int64" and f.name != "_generation_id"
    }
    want = set()
    for (name, column), held in values.items():
        for other, table in tables.items():
            ids = set(values[other, table.column_names[0]])
            orphans = sum(v not in ids for v in held)
            if other != name and held and orphans * 20 <= len(held):
                want.add((name, column, other, len(held), orphans, round(len(ids & set(held)) / len(ids), 12)))
    found = {(*tuple(r)[:5], round(r["used_share"], 12)) for r in discovery.discover_references_job(spark, f"{DATA_DIR}/{dataset}").collect()}
    assert found == want and ("raw_payments", "order_id", "raw_orders") in {r[:3] for r in want}


def test_only_sets_that_may_be_keys_are_counted_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 100)
    shared, counted = discovery._shared, []

    def watched(rows, sets, one_in=1):
        if one_in == 1 and rows.count() == 6000:
            counted.extend(sets)
        return shared(rows, sets, *[one_in][: one_in > 1])

    monkeypatch.setattr(discovery, "_shared", watched)
    # Only 300 pairs of rows agree in b, too few for a small sample to hold both rows of one.
    df = spark.range(6000).selectExpr("id AS a", "if(id < 600, id div 2, id) AS b", "id % 7 AS c")
    assert discovery.smallest_keys(df) == counted == [("a",), ("b", "c")]
