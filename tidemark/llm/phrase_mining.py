"""Phrases whose words keep together, mined per language by best-first growth.

A phrase that occurs `a` times and is cut in two parts with counts l and r scores
2 a / (l + r), in millionths; its weakest cut counts. Phrases grow word by word from
frequent words. Whatever a phrase p grows into occurs at most f(p) times and still starts
with p's first word, so it scores at most 2 f(p) / (f(first word) + f(p)). That bound puts
the most promising phrases first: only those whose bound reaches a language's threshold are
grown, the threshold being the score of a bigram far down its ranking. If too few phrases
above it survive, the threshold is lowered for that language, until its last wanted score is
settled. Everything at or above the threshold is known exactly, ties included.

Each step of growth is one pass over the texts. Which phrases to count is told to the tasks
by bit filters of fixed size, at any size of the corpus; what a filter lets through by
accident is counted too and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

LIMIT = 2000
LEAST_COUNT = 30
LONGEST = 4
#: A phrase is left out if a longer one accounts for at least so many percent of its occurrences.
COVERED_PERCENT = 80
SCORE_UNIT = 1_000_000
#: The first threshold of a language is the score of its bigram of this rank, in limits; each further one lies so many times deeper.
FIRST_DEPTH, DEEPER = 4, 8
#: Bits of a filter: 16 MB.
FILTER_BITS = 1 << 27
#: Words whose phrases a task counts at once, about; one longer text is held whole.
WORDS_AT_ONCE = 1 << 19
#: Different words that a task remembers from one count to the next.
WORDS_HELD = 1 << 19

# Upper case to lower case, tab to space, all marks that end a piece to a full stop.
_TEXT_BYTES = bytes(32 if b == 9 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()
_BREAK = 0
_BATCH_ROWS = 1 << 16


class Words(dict):
    """Numbers of the words a task meets, from 1 on; a full stop is the break between pieces."""

    def __init__(self) -> None:
        self[b"."] = _BREAK
        self.texts, self.hashes = [b"."], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.texts)
        self.texts.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").translate(_TEXT_BYTES).replace(b".", b" . ").split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


def _keys(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """64-bit keys of phrases, given word by word as hashes."""
    keys = np.full(len(words[0]), xxhash.xxh64_intdigest(lang), dtype=np.uint64)
    for hashes in words:
        keys = (keys ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _filter(phrases: DataFrame) -> Broadcast:
    """A bit filter of fixed size that holds all of `phrases`, which have equally many words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                of_lang = batch.column(1).filter(pc.equal(batch.column(0), lang)).cast(pa.binary())
                columns = zip(*(phrase.split(b" ") for phrase in of_lang.to_pylist()))
                keys = _keys(lang.as_py(), [np.array(list(map(xxhash.xxh64_intdigest, words)), dtype=np.uint64) for words in columns])
                yield pa.RecordBatch.from_arrays([pa.array((keys & np.uint64(FILTER_BITS - 1)).astype(np.int64) + 1)], ["bit"])

    bits = phrases.select("lang", "phrase").mapInArrow(places, "bit bigint")
    pages = bits.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    held = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in pages.collect():
        page = np.frombuffer(row["bits"], dtype=np.uint8)
        held[(row["page"] - 1) * len(page) :][: len(page)] = page
    return phrases.sparkSession.sparkContext.broadcast(held)


def _starts(hashes: np.ndarray, lang: str, ids: np.ndarray, length: int, parts: dict[int, Broadcast], grown: Broadcast | None) -> np.ndarray:
    """Where in `ids` the phrases to count start."""
    starts = np.arange(len(ids) - length + 1)
    for j in range(length):
        starts = starts[ids[starts + j] != _BREAK]
    held = lambda bits, first, size: _holds(bits.value, _keys(lang, [hashes[ids[starts + first + j]] for j in range(size)]))
    for size, bits in parts.items():
        for first in range(length - size + 1):
            starts = starts[held(bits, first, size)]
    return starts[held(grown, 0, length - 1) | held(grown, 1, length - 1)] if grown else starts


def _distinct(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each different phrase, and how often it occurs."""
    same = ids[starts]
    for j in range(1, length):
        if j > 1:
            same = np.unique(same, return_inverse=True)[1]
        same = same << 32 | ids[starts + j]
    _, first, times = np.unique(same, return_index=True, return_counts=True)
    return starts[first], times


def _counter(length: int, parts: dict[int, Broadcast], grown: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(words: Words, held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes = np.array(words.hashes, dtype=np.uint64)
        for lang, texts in held.items():
            ids = np.concatenate([x for text in texts for x in (text, [_BREAK])])
            starts = _starts(hashes, lang, ids, length, parts, grown)
            first, times = _distinct(ids, starts, length)
            phrases = list(map(b" ".join, zip(*(map(words.texts.__getitem__, ids[first + j].tolist()) for j in range(length)))))
            if length == 1:
                phrases, times = [*phrases, None], np.append(times, len(starts))
            for row in range(0, len(phrases), _BATCH_ROWS):
                some = phrases[row : row + _BATCH_ROWS]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), pa.array(some, pa.string()), pa.array(times[row : row + _BATCH_ROWS])], ["lang", "phrase", "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids = words.of(text.as_py())
                held.setdefault(lang.as_py(), []).append(ids)
                size += len(ids)
                if size >= WORDS_AT_ONCE:
                    yield from counts(words, held)
                    words, held, size = words if len(words) < WORDS_HELD else Words(), {}, 0
        yield from counts(words, held)

    return count


def _count(texts: DataFrame, length: int, parts: dict[int, Broadcast], least: int, grown: Broadcast | None = None) -> DataFrame:
    """(lang, phrase, a) for phrases of `length` words that occur at least `least` times.

    Only phrases count whose parts of each length in `parts` are all in that filter, and that
    are in `grown` without their first or without their last word. For single words, one more
    row per language with a NULL phrase holds the number of all words.
    """
    found = texts.mapInArrow(_counter(length, parts, grown), "lang string, phrase string, a bigint")
    return stage(found.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | F.col("phrase").isNull()))


def _first(length: int | str) -> Column:
    return F.expr(f"substring_index(phrase, ' ', {length})")


def _last(length: int | str) -> Column:
    return F.expr(f"substring_index(phrase, ' ', -({length}))")


def _score(a: str, left: str, right: str) -> Column:
    """2 a / (left + right) in millionths, rounded down, exact at any size of the counts."""
    return F.expr(f"{2 * SCORE_UNIT} * cast({a} as decimal(20,0)) div (cast({left} as decimal(20,0)) + cast({right} as decimal(20,0)))")


def _scored(phrases: DataFrame, length: int, counts: DataFrame) -> DataFrame:
    """Phrases with their weakest cut (l, r, score) and the best score of anything they grow into (bound).

    Where `counts` lacks the right part of a cut, it is listed in `open` and taken to occur no more
    often than the phrase, so the score may be too high. Phrases with an unknown left part are left
    out: they lie below the threshold, or that part would have been grown.
    """
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(length - 1))))
    cuts = cuts.withColumn("left", _first("k")).withColumn("right", _last(f"{length} - k"))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "known"), ["lang", "right"], "left").withColumn("r", F.coalesce("known", "a"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"),
        F.max(F.when(F.col("k") == 1, F.col("l"))).alias("head"),
        F.collect_list(F.when(F.col("known").isNull(), F.col("right"))).alias("open"),
        F.count("*").alias("cuts"),
    )
    return stage(scored.where(F.col("cuts") == length - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", _score("a", "head", "a").alias("bound"), "open"))


def _thresholds(bigrams: DataFrame, depth: int) -> DataFrame:
    """(lang, threshold): the score of each language's bigram of rank `depth`, 0 if it has fewer."""
    best = bigrams.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc()))).where(F.col("nth") <= depth)
    return stage(best.groupBy("lang").agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("threshold")))


def _grow(texts: DataFrame, words: DataFrame, bigrams: DataFrame, frequent: Broadcast, thresholds: DataFrame, longest: int, least: int) -> DataFrame:
    """All phrases that reach their language's threshold and are not covered by longer ones."""
    reach = lambda phrases, value: phrases.join(thresholds, "lang").where(F.col(value) >= F.col("threshold"))
    plain = lambda phrases: phrases.select("lang", "phrase", "a")
    counts = plain(words).unionByName(plain(bigrams))
    level, found, longer = bigrams, reach(bigrams, "score"), []
    for length in range(3, longest + 1):
        frontier = reach(level, "bound")
        counted = _count(texts, length, {2: frequent}, least, grown=_filter(frontier))
        level = _scored(counted, length, counts.unionByName(counted))
        parts = stage(reach(level, "score").select("lang", F.explode("open").alias("phrase")).distinct())
        for size in range(3, length):
            of_size = parts.where(F.size(F.split("phrase", " ")) == size)
            if not of_size.isEmpty():
                counts = counts.unionByName(_count(texts, size, {size: _filter(of_size)}, least).join(of_size, ["lang", "phrase"], "left_semi"))
        if not parts.isEmpty():
            level = _scored(counted, length, counts.unionByName(counted))
        counts = counts.unionByName(counted)
        longer += [counted.select("lang", part(length - 1).alias("phrase"), F.col("a").alias("longer")) for part in (_first, _last)]
        found = found.unionByName(reach(level, "score"))
    covers = texts.sparkSession.createDataFrame([], "lang string, phrase string, longer bigint")
    for part in longer:
        covers = covers.unionByName(part)
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20,0)) >= {COVERED_PERCENT} * cast(a as decimal(20,0))")
    return stage(found.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer", "bound", "open"))


def mine_phrases(docs: DataFrame, limit: int = LIMIT, least: int = LEAST_COUNT, longest: int = LONGEST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `limit` best phrases of 2 to `longest` words.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut (the first such cut), `n`
    all words of the language. Only phrases found at least `least` times count, and only those that
    no longer one covers by `COVERED_PERCENT`. Ties go to the greater `a`, then to the phrase first
    in byte order. Phrases never run across `.,;:!?` or line ends. A NULL language is `und`; NULL and
    empty texts have no words. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = _count(texts, 1, {}, least)
    words = counted.where("phrase is not null")
    pairs = _count(texts, 2, {1: _filter(words)}, least)
    bigrams, frequent = _scored(pairs, 2, words), _filter(pairs)

    best_first = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    found, thresholds, depth = None, _thresholds(bigrams, FIRST_DEPTH * limit), FIRST_DEPTH * limit
    while True:
        survivors = _grow(texts, words, bigrams, frequent, thresholds, longest, least)
        ranked = survivors.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= limit)
        reached = ranked.groupBy("lang").agg(F.count("*").alias("reached"))
        short = thresholds.join(reached, "lang", "left").where((F.col("threshold") > 0) & (F.coalesce("reached", F.lit(0)) < limit)).select("lang")
        short = stage(short)
        ranked = ranked.join(short, "lang", "left_anti")
        found = ranked if found is None else found.unionByName(ranked)
        if short.isEmpty():
            break
        # Go on with the languages whose last wanted score may lie below their threshold.
        depth *= DEEPER
        texts, bigrams = texts.join(short, "lang", "left_semi"), bigrams.join(short, "lang", "left_semi")
        thresholds = _thresholds(bigrams, depth)
    totals = counted.where("phrase is null").select("lang", F.col("a").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return mine_phrases(read_table(spark, source_dir, "documents"))
