"""Property tests: column functions and dedup against plain-Python statements
of the same rules, on generated batches of rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import url_host, url_parameter, url_path
from tidemark.operators.dedup import latest_per_key

TOKENS = ["http://", "https://", "android-app://", "category=", "a", "b", "/", "?", "&", "=", ":", "8", "#", ".", " "]
urls = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_host(u):
    for p in ("android-app://", "http://", "https://"):
        u = u.replace(p, "")
    return u.split("/")[0].split("?")[0]


def py_path(u):
    for p in ("http://", "https://"):
        u = u.replace(p, "")
    if "/" in u:
        return u[u.index("/") + 1 :].split("?")[0]
    return "" if "?" in u else u


def py_param(u, name):
    token = f"{name}="
    if token not in u:
        return None
    value = u.split(token)[1].split("&")[0]
    return value or None


@SETTINGS
@given(st.lists(urls, min_size=1, max_size=40))
def test_url_cuts_match_the_text_rules(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "u string")
    got = [tuple(r) for r in df.select("u", url_host("u"), url_path("u"), url_parameter("u", "category")).collect()]
    assert got == [(u, py_host(u), py_path(u), py_param(u, "category")) for u in batch]


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3), st.integers(0, 1000)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@SETTINGS
@given(rows)
def test_latest_per_key_keeps_the_newest_version(spark, batch):
    df = spark.createDataFrame(batch, "k int, version int, payload int").repartition(3)
    got = {(r.k, r.version, r.payload) for r in latest_per_key(df, "k", "version", "payload").collect()}
    want = {}
    for k, version, payload in batch:
        if k is not None and (k not in want or (version, payload) > want[k]):
            want[k] = (version, payload)
    assert got == {(k, v, p) for k, (v, p) in want.items()}
    assert df.where(F.col("k").isNull()).count() + len(got) <= len(batch)
