"""Finding benchmark passages inside training documents.

A document is aligned with a test item by Smith-Waterman over words, which also scores
copies with words changed, added or left out. It is aligned if it shares enough word pairs
with the item. How many follows from the least score: a copy of score s has s more matching
words than edits, and each edit starts at most one new run of matching words, so at least
s - 1 of the item's pairs are still in it, wherever the edits are. No copy is passed over.

Test items are read in blocks of bounded size and each block's index is broadcast, so
documents are never shuffled and a passage found in a third of them costs no task more
than its share. More items mean more blocks, not a larger broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

MIN_WORDS = 3
#: Least alignment score, as a share of the score of an exact copy of the item.
MIN_SCORE = 0.6
#: Characters of test items in one broadcast index, about.
BLOCK_CHARS = 8_000_000
MATCHES = "array<struct<item_id:bigint,score:double,first_word:int,last_word:int>>"

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class ItemIndex:
    """A block of test items: their words as numbers, and each different word pair with the items that hold it."""

    ids: list[int]
    vocabulary: dict[str, int]  # from 1; 0 is any other word
    items: list[np.ndarray]
    least_score: np.ndarray  # of each item, in words
    least_pairs: np.ndarray  # different pairs of each item that any copy of that score shares
    pairs: np.ndarray  # sorted codes
    ends: np.ndarray  # where the holders of each pair end in `holders`, after a 0
    holders: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str | None]], min_score: float = MIN_SCORE) -> ItemIndex:
        vocabulary: dict[str, int] = {}
        texts = [(i, words) for i, text in rows if len(words := words_of(text)) >= MIN_WORDS]
        items = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], dtype=np.int64) for _, words in texts]
        base = len(vocabulary) + 1
        codes = [np.unique(x[:-1] * base + x[1:]) for x in items]
        lengths, different = (np.array([len(x) for x in xs], dtype=np.int64) for xs in (items, codes))
        least_score = np.ceil(min_score * lengths).astype(np.int64)
        every = np.concatenate([np.empty(0, np.int64), *codes])
        pairs, n = np.unique(every, return_counts=True)
        holders = np.repeat(np.arange(len(items)), different)[np.argsort(every, kind="stable")]
        least_pairs = np.maximum(different - (lengths - least_score), 1)
        return cls([i for i, _ in texts], vocabulary, items, least_score, least_pairs, pairs, np.concatenate(([0], np.cumsum(n))), holders)

    def numbers(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), dtype=np.int64, count=len(words))

    def candidates(self, numbers: np.ndarray) -> np.ndarray:
        """The items that share enough different pairs with a text."""
        a, b = numbers[:-1], numbers[1:]
        codes = np.unique((a * (len(self.vocabulary) + 1) + b)[(a > 0) & (b > 0)])
        if not len(codes):
            return codes
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        at = at[self.pairs[at] == codes]
        n = self.ends[at + 1] - self.ends[at]
        places = np.arange(n.sum()) + np.repeat(self.ends[at] - np.cumsum(n) + n, n)
        items, shared = np.unique(self.holders[places], return_counts=True)
        return items[shared >= self.least_pairs[items]]

    def matches(self, text: str | None) -> list[dict]:
        numbers, out = self.numbers(text), []
        for item in self.candidates(numbers).tolist():
            score, first, last = align(self.items[item], numbers)
            if score >= self.least_score[item]:
                out.append({"item_id": self.ids[item], "score": score / len(self.items[item]), "first_word": first, "last_word": last})
        return sorted(out, key=lambda m: m["item_id"])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score (match 1, change or gap -1), first and last word in `text`.

    One row of the score table at a time, so memory follows the text's length alone.
    """
    steps = np.arange(len(text) + 1)
    row, start = np.zeros(len(text) + 1, dtype=np.int64), steps.copy()
    best = (0, 0, -1)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, 1, -1)
        new, begun = np.zeros_like(row), steps.copy()
        down = row[1:] - 1
        new[1:] = np.maximum(np.maximum(diagonal, down), 0)
        begun[1:] = np.where(new[1:] == 0, steps[1:], np.where(diagonal >= down, start[:-1], start[1:]))
        # A gap to the right costs 1 a word: the best start of one is a running maximum.
        lifted = new + steps
        leader = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == leader, steps, 0))
        new, start = leader - steps, begun[source]
        row = new
        end = int(np.argmax(row))
        if row[end] > best[0]:
            best = (int(row[end]), int(start[end]), end - 1)
    return best


def _matcher(index):
    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        return texts.map(index.value.matches)

    return matches


def benchmark_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE, block_chars: int = BLOCK_CHARS
) -> Column:
    """A column for `docs`: the test items (item_id, text) found in each text, with score and place in words.

    NULL and empty texts hold no item; items of fewer than 3 words or NULL text are
    never found; items with equal texts are all named. Without items the column is an
    empty array.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex.build([(r["item_id"], r["text"]) for r in rows], min_score)
        found.append(_matcher(spark.sparkContext.broadcast(index))(F.col(text_col)))
    return F.concat(*found) if found else F.array().cast(MATCHES)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark passage found in a document: ids, alignment score (1 for an exact copy) and place in words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, source_dir, "benchmark"))
    return docs.select("doc_id", F.inline(found))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage, all columns."""
    return docs.withColumn("__found", benchmark_matches(docs, items)).where(F.size("__found") == 0).select(*docs.columns)
