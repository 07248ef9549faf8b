"""Near-duplicate documents by SimHash fingerprints and chained segment filtering.

A fingerprint has 64 bits; bit i is 1 if it is set in more than half of the
hashes of the document's word shingles. Documents link when their fingerprints
differ in at most `MAX_BITS` (3) bits.

Candidates come from the pigeonring principle. The fingerprint is a ring of four
16-bit segments. If two fingerprints differ in at most 3 bits, some segment
starts a chain whose running difference stays within its share of the budget:
0 bits after one segment, 1 after two, 2 after three, 3 after four. The join
key is what that implies exactly: the first segment, plus the half of the second
segment that holds no difference (8 keys of 24 bits for each fingerprint). Rows
of one key are then held against the chain's budgets and the full distance.

Scale: equal fingerprints are collapsed first, so copies cost one row. A key with
many different fingerprints is split into slices, and every two slices meet in
one group of at most 2 x `SLICE_ROWS` rows, which returns a spanning forest of its
links instead of all pairs. No link is lost and no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Most fingerprints of one key that a task compares with each other; splits the work, not the result.
SLICE_ROWS = 2048
#: Hashes whose bits are counted at once, so that a very long text needs little memory.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[n - 1 :] - 1).tolist())], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[k : k + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) for every row; a NULL text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, fingerprint bigint")


def _ring_keys(fingerprint: str) -> F.Column:
    """Per chain start and half of the second segment: the 24 bits that a linked fingerprint shares."""
    keys = []
    for start in range(4):
        turned = _turn(F.col(fingerprint), 16 * start)
        first = F.shiftrightunsigned(turned, 48)
        second = F.shiftrightunsigned(turned, 32).bitwiseAND(0xFFFF)
        for half, bits in enumerate((F.shiftright(second, 8), second.bitwiseAND(0xFF))):
            keys.append(F.lit((start * 2 + half) << 24) + F.shiftleft(first, 8) + bits)
    return F.array(*keys)


def _turn(value: F.Column, bits: int) -> F.Column:
    return value if not bits else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _near(x: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether differences `x`, turned so that the chain starts at the top, keep every budget of the chain."""
    keep = np.bitwise_count(x) <= max_bits
    for segments in (2, 3):
        keep &= np.bitwise_count(x >> np.uint64(64 - 16 * segments)) <= segments * max_bits // 4
    return keep


def spanning_links(values: np.ndarray, start: int, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Positions of linked values of one key: enough links to connect all that are connected, not every pair."""
    bits = np.uint64(16 * start)
    turned = (values << bits) | (values >> (np.uint64(64) - bits)) if start else values
    left, links = np.arange(len(values)), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = _near(turned[left] ^ turned[at], max_bits)
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                todo += found.tolist()
    return links


def _links_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, pair, fingerprint, node) sorted by key and pair; a group may go over several batches."""
    held: tuple[np.ndarray, ...] | None = None

    def links(columns: tuple[np.ndarray, ...], upto: int) -> pa.RecordBatch:
        key, pair, value, node = (c[:upto] for c in columns)
        edges = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [upto]))
        several = ends - starts > 1
        found = [
            (node[a + i], node[a + j])
            for a, b in zip(starts[several].tolist(), ends[several].tolist())
            for i, j in spanning_links(value[a:b].view(np.uint64), int(key[a] >> 25))
        ]
        out = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        new = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new))
        last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
        if len(last):
            upto = int(last[-1]) + 1
            yield links(held, upto)
            held = tuple(c[upto:] for c in held)
    if held is not None:
        yield links(held, len(held[0]))


def fingerprint_links(groups: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Links (a, b) between the nodes of different fingerprints at most 3 bits apart, from rows
    (fingerprint, node) with each fingerprint once. The links connect all that are connected."""
    keyed = groups.select("fingerprint", "node", F.explode(_ring_keys("fingerprint")).alias("key"))
    heavy = stage(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > slice_rows))
    slices = F.coalesce(F.ceil(F.col("n") / slice_rows), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    other = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    met = keyed.join(heavy, "key", "left").select("key", "fingerprint", "node", own.alias("own"), slices.alias("slices"), other.alias("other"))
    pair = F.least("own", "other") * F.col("slices") + F.greatest("own", "other")
    rows = met.select("key", pair.alias("pair"), "fingerprint", "node").repartition("key", "pair")
    return rows.sortWithinPartitions("key", "pair").mapInArrow(_links_of_groups, "a bigint, b bigint")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id reachable over links of at most 3 bits, the
    row's own included. Empty texts share fingerprint 0 and link like any other.
    Rows with a NULL id are left out, since nothing could refer to them; rows
    that repeat an id each get a row. An empty table gives an empty result.
    Ids must be integers.
    """
    marked = stage(with_fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words))
    groups = stage(marked.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")))
    component = connected_components(fingerprint_links(groups), "a", "b").withColumnRenamed("component", "root")
    rooted = stage(groups.join(component, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return marked.join(rooted, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and the id of its near-duplicate group."""
    found = simhash_components(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, all columns: the one with the smallest doc_id.

    Rows with a NULL doc_id take part and stay only if no other row of their group has an id. Of rows
    that share an id, the hash of the text decides, and of equal rows any one stays.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"), F.col("__row").alias("row"))
    marked = with_fingerprints(rows.select(key.alias("key"), "text"), "key", shingle_words=shingle_words)
    # Ids may repeat or be missing, so the fingerprints themselves are the nodes.
    groups = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("first")).withColumn("node", F.col("fingerprint")))
    component = connected_components(fingerprint_links(groups), "a", "b").withColumnRenamed("component", "root")
    rooted = groups.join(component, "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("first").alias("first"))
    return rows.join(rooted.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*docs.columns)
