"""Exact nearest vectors by inner product, found by branch and bound over columns.

Candidates lie column by column. For a query, inner products grow block of dimensions by
block, largest query mass first. What the missing dimensions can still add is at most the
product of the two remaining norms, so candidates whose best case stays below the k-th
best worst case are dropped and the columns compacted before the next block.

Queries are broadcast in blocks of bounded size against all candidates, each task returns
k rows for a query, and a window ranks those. Candidates are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TOP_K = 5
SCALE = 256
#: One in so many vectors is a query, by its id.
QUERY_EVERY = 50
#: Queries in one broadcast, about.
BLOCK_QUERIES = 8192
BLOCK_DIMENSIONS = 16


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) for each component; NULL if the vector is NULL or has a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Columns:
    """Candidates in vertical layout with the squared norm of each block of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T, dtype=np.float64)
        self.blocks = [slice(a, a + BLOCK_DIMENSIONS) for a in range(0, vectors.shape[1], BLOCK_DIMENSIONS)]
        self.mass = np.array([(self.columns[b] ** 2).sum(axis=0) for b in self.blocks]).reshape(len(self.blocks), len(ids))

    def best(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates with a score of at least `floor`; ties go to smaller ids."""
        own = np.array([query[b] @ query[b] for b in self.blocks])
        order = np.argsort(-own, kind="stable")
        alive = np.flatnonzero(self.ids != query_id)
        score, rest, own_rest = np.zeros(len(alive)), self.mass[:, alive].sum(axis=0), own.sum()
        for b in order:
            dimensions = self.blocks[b]
            part = self.columns[dimensions] if len(alive) == self.columns.shape[1] else self.columns[dimensions][:, alive]
            score = score + query[dimensions] @ part
            rest, own_rest = rest - self.mass[b, alive], own_rest - own[b]
            reach = np.sqrt(np.maximum(rest * own_rest, 0)) * (1 + 1e-9) + 0.5 * (b != order[-1])
            if len(alive) > k:
                worst = score - reach
                floor = max(floor, np.partition(worst, len(worst) - k)[len(worst) - k])
            keep = score + reach >= floor
            if not keep.all():
                alive, score, rest = alive[keep], score[keep], rest[keep]
        top = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[top]], score[top]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = TOP_K, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k candidates of largest inner product.

    Both tables have rows (vec_id, vector) of whole numbers. A candidate with the query's
    own id does not count. Fewer than k candidates are all returned; ties go to the smaller
    vec_id. NULL ids and vectors take no part, and vectors of different lengths do not meet.
    Scores are exact while squared norms stay below 2^53.
    """
    spark = candidates.sparkSession
    queries, candidates = (t.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").where("vec_id is not null and vector is not null") for t in (queries, candidates))
    blocks = max(1, -(-queries.count() // block_queries))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().collect()
        held = spark.sparkContext.broadcast([(r["vec_id"], np.array(r["vector"], dtype=np.float64)) for r in rows])
        part = candidates.mapInArrow(_searcher(held, k), "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(held, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = held.value
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in queries]
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths = vectors.value_lengths().to_numpy()
            values = vectors.flatten().to_numpy()
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                rows = values[np.repeat(lengths == length, lengths)].reshape(len(at), length)
                columns = Columns(ids[at], rows)
                for i, (query_id, query) in enumerate(queries):
                    if len(query) == length:
                        had_ids, had = best[i]
                        new_ids, new = columns.best(query_id, query, k, had[k - 1] if len(had) == k else -np.inf)
                        both_ids, both = np.concatenate((had_ids, new_ids)), np.concatenate((had, new))
                        top = np.lexsort((both_ids, -both))[:k]
                        best[i] = both_ids[top], both[top]
        out = [np.repeat([q for q, _ in queries], [len(x) for x, _ in best]), *(np.concatenate([b[c] for b in best] or [[]]) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in out], ["query_id", "vec_id", "score"])

    return search


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
