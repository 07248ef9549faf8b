"""Licence notices in texts: named licences, and passages close to the wording of a known notice.

Notices are found by an exact set-similarity join. A text block matches a notice when it
holds at least `MIN_CONTAINMENT` of the notice's different words. All words of notices are
ordered by how often the whole corpus has them, rarest first. A block that matches must

* hold one of the notice's first words in that order (prefix filter),
* hold enough words of notices at all (length filter), and
* have enough words left after the first shared one on both sides (position filter);

only blocks that pass all three are compared in full, and no match is lost. Blocks are twice
as long as the longest notice and start at every notice length, so that each passage as long
as a notice lies whole in a block, wherever lines break.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

MIN_CONTAINMENT = Fraction(4, 5)

#: Names of licences as they stand in a text, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The customary notices of well-known licences, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License at.
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
}

# Upper case to lower case, other ASCII but letters and digits to spaces; all else is part of a word.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class Notices:
    """An index of notices over their words in global order, rarest first."""

    def __init__(self, notices: dict[str, str], counts: dict[bytes, int], least: Fraction = MIN_CONTAINMENT):
        sets = {label: set(words_of(text.encode("utf-8"))) for label, text in notices.items()}
        order = sorted(set().union(*sets.values()), key=lambda w: (counts.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(order)}
        self.block = max((len(words_of(text.encode("utf-8"))) for text in notices.values()), default=1)
        self.of = {label: np.array(sorted(self.rank[w] for w in words)) for label, words in sets.items() if words}
        self.needed = {label: math.ceil(least * len(ranks)) for label, ranks in self.of.items()}
        self.first = {label: ranks[: len(ranks) - self.needed[label] + 1] for label, ranks in self.of.items()}
        self.any_first = np.zeros(len(order) + 1, dtype=bool)
        for ranks in self.first.values():
            self.any_first[ranks] = True

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The share of each notice's words in the block that holds most of them, where that is enough."""
        ranks = np.fromiter((self.rank.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        found: dict[str, float] = {}
        at = np.flatnonzero(self.any_first[ranks])
        for start in np.unique(np.concatenate((at // self.block, at // self.block - 1)).clip(0)).tolist():
            held = np.unique(ranks[start * self.block : (start + 2) * self.block])
            held = held[held >= 0]
            for label, notice in self.of.items():
                share = self._share(label, notice, held)
                if share:
                    found[label] = max(share, found.get(label, 0.0))
        return found

    def _share(self, label: str, notice: np.ndarray, held: np.ndarray) -> float:
        needed = self.needed[label]
        if len(held) < needed:
            return 0.0
        shared = np.flatnonzero(np.isin(self.first[label], held, assume_unique=True))
        if not len(shared):
            return 0.0
        left = min(len(notice) - shared[0], len(held) - np.searchsorted(held, notice[shared[0]]))
        if left < needed:
            return 0.0
        common = int(np.isin(notice, held, assume_unique=True).sum())
        return common / len(notice) if common >= needed else 0.0


class Phrases:
    """Places where the words of a phrase stand consecutively."""

    def __init__(self, phrases: dict[str, str]):
        self.starting: dict[bytes, list[tuple[list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            words = words_of(phrase.encode("utf-8"))
            self.starting.setdefault(words[0], []).append((words, label))

    def places(self, words: list[bytes]) -> list[tuple[int, str]]:
        """(index of the first word, label) of each place, in order."""
        found = []
        for first, phrases in self.starting.items():
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                found += [(at, label) for phrase, label in phrases if words[at : at + len(phrase)] == phrase]
        return sorted(found)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes | None]]]:
    for batch in batches:
        yield batch, (text.as_py() for text in batch.column(column).cast(pa.binary()))


def word_counts(docs: DataFrame, words: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each of `words`, a bounded set, occurs in all of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(words, 0)
        for _, texts in _texts(batches, 0):
            for text in texts:
                for word in filter(totals.__contains__, words_of(text)):
                    totals[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    least: Fraction = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licences that each text names or whose notice it holds.

    One row for each row of `docs`: the id; `n_words`; `places` of phrases as an array of
    (first word from 0, label); `notices` as an array of (label, share of its words). Words are
    runs of ASCII letters and digits, upper case as lower case, and all non-ASCII characters.
    NULL and empty texts have no words and empty arrays. Equal rows give equal results.
    """
    vocabulary = {word for text in notices.values() for word in words_of(text.encode("utf-8"))}
    index, named = Notices(notices, word_counts(docs, vocabulary, text_col), least), Phrases(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches, 1):
            rows = [(len(words), named.places(words), sorted(index.matches(words).items())) for words in map(words_of, texts)]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "places", "notices"])

    place, notice = pa.struct([("word", pa.int64()), ("label", pa.string())]), pa.struct([("label", pa.string()), ("share", pa.float64())])
    kinds = pa.int64(), pa.list_(place), pa.list_(notice)
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"id {kind}, n_words bigint, places array<struct<word: bigint, label: string>>, notices array<struct<label: string, share: double>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, columns).withColumnRenamed("id", id_col)


def licenses_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences of every document: labels of names and notices, where names stand, and a score.

    The score is 1 where a licence is named, else the greatest share of a notice's words, 0 without any.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.size("places") > 0
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
