"""Toxicity scores from weak supervision.

Many weak voters look at a text: a lexicon of insults, and word starts that the
labelled documents tie to toxic text (an inflected language hides an insult behind
many endings). A generative label model, fitted by expectation maximisation, estimates
how often each voter fires in toxic and in clean text and which voters fire together
beyond that; correlated voters share their say. Its posterior labels, not the raw votes,
train a linear classifier over a wider set of terms, and the classifier scores every text.

Fitting reads a bounded sample of labelled documents (`SAMPLE_ROWS`). Scoring is one pass
over the whole texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Common insults in English, German, French and Spanish.
INSULTS = (
    "clown disgusting dumb fool idiot imbecile loser moron pathetic scum stupid trash worthless "
    "abschaum blöd dumm dummkopf idiotin trottel versager widerlich "
    "abruti connard débile imbécile minable nul ordure stupide "
    "basura estúpido idiota imbécil inútil patético perdedor tonto"
).split()

#: Most labelled documents that fitting reads.
SAMPLE_ROWS = 20_000
#: Lengths of word starts that may become terms.
START_CHARS = (5, 6, 7)
#: A term needs this many toxic documents, and to be this many times as common in them as in clean ones.
MIN_TOXIC, MIN_LIFT = 4, 4.0
VOTERS, TERMS = 150, 1000
#: How often an annotation is taken to be right, as one more voter.
ANNOTATION_ACCURACY = 0.97
SHARE_OF_TOXIC = 0.1

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Weights of terms: ' word ' is a whole word and ' wor' the start of one."""

    terms: list[str]
    weights: list[float] = field(default_factory=list)
    bias: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "finder"}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            finder.add_word(term, i)
        finder.make_automaton()
        return finder

    def hits(self, text: str | None) -> list[int]:
        """The terms that a text holds, each once."""
        return sorted({i for _, i in self.finder.iter(f" {' '.join(words_of(text))} ")}) if self.terms else []

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[i] for i in self.hits(text))))))


def term_counts(texts: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of each class of rows (text, toxic) that hold a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(words_of(text))
                counts[int(toxic)].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in START_CHARS if len(w) > n})
        for at, per_term in enumerate(counts):
            n, none = pa.array(per_term.values(), pa.int64()), pa.array([0] * len(per_term), pa.int64())
            toxic, clean = (n, none) if at else (none, n)
            yield pa.RecordBatch.from_arrays([pa.array(per_term, pa.string()), toxic, clean], ["term", "toxic", "clean"])

    found = texts.mapInArrow(count, "term string, toxic bigint, clean bigint")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def label_posteriors(votes: np.ndarray, annotated: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is toxic, and each voter's correlation with the others.

    `votes` has a row for each document and a 1 where a voter fires; `annotated` is the
    annotation, 0 or 1. Accuracies are learnt from how the voters agree.
    """
    votes = votes.astype(np.float64)
    sure = np.log(ANNOTATION_ACCURACY / (1 - ANNOTATION_ACCURACY))
    said = np.where(annotated == 1, sure, -sure)
    toxic, shared = 1 / (1 + np.exp(-said)), np.zeros(votes.shape[1])
    for _ in range(rounds):
        rates = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (toxic, 1 - toxic)]
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        # Voters that fire together within a class tell the same thing more than once.
        together = np.zeros((votes.shape[1],) * 2)
        for p, rate in zip((toxic, 1 - toxic), rates):
            both = (votes * p[:, None]).T @ votes / max(p.sum(), 1) - np.outer(rate, rate)
            spread = np.sqrt(rate * (1 - rate)) + 1e-6
            together = np.maximum(together, both / np.outer(spread, spread))
        np.fill_diagonal(together, 0)
        shared = np.where(together > 0.2, together, 0).sum(axis=1)
        say = 1 / (1 + shared)
        prior = np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))
        new = 1 / (1 + np.exp(-np.clip(prior + said + votes @ (fires * say) + (1 - votes) @ (silent * say), -30, 30)))
        if np.abs(new - toxic).max() < 1e-4:
            break
        toxic = new
    return toxic, shared


def fit_linear(hits: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps over slices of the rows: weights and bias."""
    size = hits.shape[1] + 1
    ridge, w = np.full(size, penalty), np.zeros(size)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        slope, curve = -ridge * w, np.diag(ridge)
        for at in range(0, len(hits), 2048):
            part = hits[at : at + 2048]
            x = np.column_stack([part, np.ones(len(part))]).astype(np.float64)
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += x.T @ (target[at : at + 2048] - p)
            curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, toxic), `toxic` 0 or 1; other values are left out.

    The caller bounds the rows: their votes, not their texts, are read to the driver.
    Without rows of both classes the lexicon alone decides.
    """
    labelled = labelled.where("toxic in (0, 1)").cache()
    classes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    lexicon = [f" {w} " for w in INSULTS]
    if len(classes) < 2:
        labelled.unpersist()
        return ToxicityModel(lexicon, [4.0] * len(lexicon), -2.0)
    lift = ((F.col("toxic") + 0.5) / classes[1]) / ((F.col("clean") + 0.5) / classes[0])
    mined = (
        term_counts(labelled).where((F.col("toxic") >= MIN_TOXIC) & (lift >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "term").limit(TERMS)
    )
    terms = list(dict.fromkeys(lexicon + [r["term"] for r in mined.collect()]))
    model = ToxicityModel(terms)

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(model.hits)

    rows = labelled.select("toxic", found("text").alias("hits")).collect()
    labelled.unpersist()
    hits = np.zeros((len(rows), len(terms)), dtype=np.uint8)
    for i, row in enumerate(rows):
        hits[i, row["hits"]] = 1
    posterior, _ = label_posteriors(hits[:, : len(lexicon) + VOTERS], np.array([r["toxic"] for r in rows]))
    weights, bias = fit_linear(hits, posterior)
    return ToxicityModel(terms, weights.tolist(), bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) for at most `rows` labelled documents, drawn by a hash of their id, outside the held-out fifth."""
    chosen = labels.where(~is_held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most `rows` rows


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no fitting may read."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Probability that a text is toxic; NULL and empty texts score as texts without any term."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(F.col(text_col))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_toxicity(labelled_sample(docs, read_table(spark, source_dir, "labels")))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = 0.5) -> DataFrame:
    """`docs` without the documents that score `reject_from` or more, all columns."""
    return docs.withColumn("__toxic", toxicity_score(model)).where(F.col("__toxic") < reject_from).select(*docs.columns)
