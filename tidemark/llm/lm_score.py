"""Language-model scores of documents by stupid backoff over the corpus itself.

A word pair that other documents hold too scores its share among the pairs of its first
word; any other word scores `BACKOFF` times its own share of the corpus. A document never
vouches for itself: its own pairs are taken out of the counts.

Every word and every pair counts, at any corpus size. Both are n-grams with a 64-bit hash,
dealt into buckets by hash, whose number grows with the corpus. They are counted there, and there
the counts meet each document's own n-grams; what they add to the score is summed per document.
N-grams that occur once add nothing and are left out of the counts. The n-grams of many documents
travel as one row per bucket, which takes less room and time than a row for each.

N-grams with at least `FREQUENT_SHARE` of all words are sent to every task and scored where
the text is read, so no frequent one gathers its documents in a task. There are at most
2 / `FREQUENT_SHARE` of them in a corpus of any size, and they make up about half of what
documents hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.staging import drop, stage
from tidemark.sources.tables import read_table

BACKOFF = 0.4
#: Words whose n-grams a task holds at once, about; one longer text is held whole.
WORDS_AT_ONCE = 1 << 19
#: Different words whose hashes a task remembers.
WORDS_KNOWN = 1 << 18
#: Least share of all words at which an n-gram counts as frequent: at most 1,000,000 words and as many pairs.
FREQUENT_SHARE = 1e-6
#: Bytes of text for each bucket of n-grams, and the least number of buckets.
BYTES_A_BUCKET = 1 << 23
LEAST_BUCKETS = 16
_TURN = 21


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


class WordHashes(dict):
    """Signed 64-bit hashes of words, each computed once; never 0, which stands for no word."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) or 1
        self[word] = value = value - (value >> 63 << 64)
        return value

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > WORDS_KNOWN:
            self.clear()
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bits = second.view(np.uint64)
    return first ^ ((bits << np.uint64(_TURN)) | (bits >> np.uint64(64 - _TURN))).view(np.int64)


def _pair_hash(first: str, second: str) -> Column:
    turned = F.shiftleft(second, _TURN).bitwiseOR(F.shiftrightunsigned(second, 64 - _TURN))
    return F.col(first).bitwiseXOR(turned)


def _hashed_texts(batch: pa.RecordBatch, column: int, hashes: WordHashes) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The texts of a batch as word hashes, in runs of about `WORDS_AT_ONCE` words, with the first row of each run."""
    start, held, size = 0, [], 0
    for row, text in enumerate(batch.column(column)):
        held.append(hashes.of(text.as_py()))
        size += len(held[-1])
        if size >= WORDS_AT_ONCE:
            yield start, held
            start, held, size = row + 1, [], 0
    if held:
        yield start, held


def _dealt(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts `grams` bucket by bucket, and where each bucket ends in it, after a 0."""
    bucket = (grams % buckets).astype(np.min_scalar_type(buckets))
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def _bucket_rows(buckets: int, **columns: tuple[np.ndarray, pa.Array]) -> pa.RecordBatch:
    """One row per bucket, with a list of each column's values; a column is given by its lists' ends and its values."""
    lists = {name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values) for name, (ends, values) in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(buckets, dtype=np.int32)), **lists})


def _counts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists (first, second, n) per bucket of pairs, of single words with 0 as second, and of all words together with 0 as both."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for _, texts in _hashed_texts(batch, 0, hashes):
                words, n_words = np.unique(np.concatenate(texts), return_counts=True)
                first, second = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
                pairs, at, n_pairs = np.unique(_pair_hashes(first, second), return_index=True, return_counts=True)
                # Pairs with the same first word lie together, so the shuffle files compress better.
                order = np.argsort(first[at])
                pairs, at, n_pairs = pairs[order], at[order], n_pairs[order]
                none = np.zeros(1, np.int64)
                order, ends = _dealt(np.concatenate([none, words, pairs]), buckets)
                columns = (np.concatenate(x)[order] for x in ((none, words, first[at]), (none, np.zeros_like(words), second[at]), ([n_words.sum()], n_words, n_pairs)))
                yield _bucket_rows(buckets, **{name: (ends, pa.array(c, pa.int64())) for name, c in zip(("first", "second", "n"), columns)})

    return counts


def _bucket_counts(rows: pa.Table) -> pa.Table:
    """(first, second, n) of the words and pairs of one bucket that occur more than once, and of all words together."""
    first, second, n = (pc.list_flatten(rows[c]).to_numpy() for c in ("first", "second", "n"))
    grams = _pair_hashes(first, second)
    order = np.argsort(grams)
    starts = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
    at, n = order[starts], np.add.reduceat(n[order], starts) if len(starts) else n
    kept = (n > 1) | (first[at] == 0) & (second[at] == 0)
    return pa.table({"first": first[at][kept], "second": second[at][kept], "n": n[kept]})


def _gains(grams: np.ndarray, times: np.ndarray, counts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which of `grams` are in `counts` (gram in rising order, n, par), and what each of them adds to the score (0 for the others)."""
    known, n, par = counts
    gains = np.zeros(len(grams))
    if not len(known):
        return gains > 0, gains
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    is_known = known[at] == grams
    at, times = at[is_known], times[is_known]
    others = np.where(np.isnan(par[at]), n[at], n[at] - times)
    gains[is_known] = np.where(others > 0, times * (np.log(np.maximum(others, 1)) - np.nan_to_num(par[at])), 0.0)
    return is_known, gains


def _held(frequent: Broadcast, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per bucket for each run of texts: `holders`, `grams` and `times` list the different words and pairs
    of each document that fall into the bucket and are not frequent. `ids`, `n_words` and `parts` list a share of
    the documents, with their lengths and what their frequent n-grams add to the score."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start, texts in _hashed_texts(batch, 1, hashes):
                found = [np.unique(x, return_counts=True) for t in texts for x in (t, _pair_hashes(t[:-1], t[1:]))]
                rows = np.repeat(np.arange(len(found)) // 2, [len(grams) for grams, _ in found])
                grams, times = (np.concatenate(x) for x in zip(*found))
                is_frequent, gains = _gains(grams, times, frequent.value)
                parts = np.bincount(rows, weights=gains, minlength=len(texts))
                rare = np.flatnonzero(~is_frequent)
                order, ends = _dealt(grams[rare], buckets)
                rare = rare[order]
                shares = np.arange(buckets + 1) * len(texts) // buckets
                yield _bucket_rows(
                    buckets,
                    holders=(ends, batch.column(0).take(pa.array(start + rows[rare]))),
                    grams=(ends, pa.array(grams[rare])),
                    times=(ends, pa.array(times[rare].astype(np.int32))),
                    ids=(shares, batch.column(0).slice(start, len(texts))),
                    n_words=(shares, pa.array([len(t) for t in texts], pa.int64())),
                    parts=(shares, pa.array(parts, pa.float64())),
                )

    return held


def _bucket_scores(held: pa.Table, counts: pa.Table) -> pa.Table:
    """Rows (id, n_words, part) of one bucket: its share of the documents, and what each n-gram adds to its holder's score."""
    holders, grams, times, ids, n_words, parts = (pc.list_flatten(held[c]) for c in ("holders", "grams", "times", "ids", "n_words", "parts"))
    counts = counts.sort_by("gram")
    _, gains = _gains(grams.to_numpy(), times.to_numpy(), tuple(counts[c].to_numpy() for c in ("gram", "n", "par")))
    adds = gains != 0
    added = pa.table({"id": holders.filter(pa.array(adds)), "n_words": pa.nulls(int(adds.sum()), pa.int64()), "part": gains[adds]})
    return pa.concat_tables([pa.table({"id": ids, "n_words": n_words, "part": parts}), added])


def _buckets(docs: DataFrame, text_col: str) -> int:
    return max(LEAST_BUCKETS, (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BYTES_A_BUCKET)


def gram_counts(docs: DataFrame, buckets: int, text_col: str = "text") -> tuple[DataFrame, int]:
    """(gram, n, par) for each word and pair that occurs more than once in `docs`, and the number of all words.

    `par` is the logarithm of the count at which a pair scores no more than backing off; NULL for words.
    """
    runs = docs.select(text_col).mapInArrow(_counts(buckets), "bucket int, first array<bigint>, second array<bigint>, n array<bigint>")
    counted = stage(runs.groupBy("bucket").applyInArrow(_bucket_counts, "first bigint, second bigint, n bigint"))
    total = counted.where("first = 0 and second = 0").agg(F.sum("n")).first()[0] or 0
    words = counted.where("first != 0 and second = 0").select(F.col("first").alias("gram"), "n", F.lit(None).cast("double").alias("par"))
    log_count = lambda side: words.select(F.col("gram").alias(side), F.log("n").alias(f"log_{side}"))
    pairs = counted.where("second != 0").join(log_count("first"), "first").join(log_count("second"), "second")
    par = F.col("log_first") + F.col("log_second") + float(np.log(BACKOFF / max(total, 1)))
    grams = stage(words.unionByName(pairs.select(_pair_hash("first", "second").alias("gram"), "n", par.alias("par"))))
    drop(counted)
    return grams, total


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """(id, n_words, log_score, perplexity) for each id of `docs`.

    `log_score` is the sum of the natural logarithms of the words' scores; `perplexity` is
    exp(-log_score / n_words), NULL without words. NULL and empty texts have no words and a
    score of 0. Rows that repeat an id are scored together. `frequent_share` changes where an
    n-gram is scored, not how.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_col)
    buckets = _buckets(docs, text_col)
    grams, total = gram_counts(docs, buckets, text_col)
    is_frequent = F.col("n") >= frequent_share * total
    frequent = grams.where(is_frequent).toArrow().sort_by("gram")
    frequent = docs.sparkSession.sparkContext.broadcast(tuple(frequent.column(name).to_numpy() for name in ("gram", "n", "par")))

    held = texts.mapInArrow(
        _held(frequent, buckets),
        f"bucket int, holders array<{kind}>, grams array<bigint>, times array<int>, ids array<{kind}>, n_words array<bigint>, parts array<double>",
    )
    rare = grams.where(~is_frequent).withColumn("bucket", F.pmod("gram", F.lit(buckets)).cast("int"))
    parts = held.groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(_bucket_scores, f"id {kind}, n_words bigint, part double")
    sums = parts.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("part").alias("part"), F.count_if(F.col("n_words") > 0).alias("texts"))
    # The score if every word occurred once and backed off; the first word of a text has nothing to back off from.
    alone = (F.col("n_words") - F.col("texts")) * float(np.log(BACKOFF)) - F.col("n_words") * float(np.log(max(total, 1)))
    scores = sums.select("id", "n_words", (F.col("part") + alone).alias("log_score"))
    perplexity = F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words")))
    return scores.select(F.col("id").alias(id_col), "n_words", "log_score", perplexity.alias("perplexity"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language-model score and perplexity of every document under the whole corpus."""
    return backoff_scores(read_table(spark, source_dir, "documents"))
