"""Finding landed tables by name pattern and reading them as one table."""

import tempfile

import pytest

from tidemark.sources.catalog import like_to_regex, relations_by_pattern, scan_by_pattern


def test_like_patterns_ignore_case():
    assert like_to_regex("RAW_%").match("raw_orders")
    assert like_to_regex("events_2024_01_0_").match("EVENTS_2024_01_03")
    assert not like_to_regex("%order_items").match("raw_orders")


def test_scan_by_pattern_unions_matching_tables(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for day, rows in (("01", [(1, "play"), (2, "pause")]), ("02", [(1, "stop"), (3, "play")]), ("03", [(2, "play"), (3, "stop")])):
        spark.createDataFrame(rows, "user_id int, event string").write.parquet(f"{root}/events_2024_01_{day}.parquet")
    spark.createDataFrame([(9,)], "other int").write.parquet(f"{root}/sessions.parquet")
    assert relations_by_pattern(spark, root, "EVENTS_%") == ["events_2024_01_01", "events_2024_01_02", "events_2024_01_03"]
    out = scan_by_pattern(spark, root, "events_%", exclude="%_03")
    assert out.columns == ["_source_relation", "user_id", "event"]
    assert sorted(tuple(r) for r in out.collect()) == [
        ("events_2024_01_01", 1, "play"),
        ("events_2024_01_01", 2, "pause"),
        ("events_2024_01_02", 1, "stop"),
        ("events_2024_01_02", 3, "play"),
    ]
    with pytest.raises(ValueError):
        scan_by_pattern(spark, root, "nothing_%")
