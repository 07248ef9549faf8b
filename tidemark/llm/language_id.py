"""Language of web pages from several kinds of evidence.

Bayes' rule fuses what a page's text says (letter triples, learnt from documents of known
language), which language its markup declares, and where it lies. How far a declaration is
to be trusted is measured against the texts. The prior of a host is smoothed by the prior of
its address suffix and that by the prior of all pages, so a host with few pages leans on its
suffix; a page never counts towards its own prior.

Host and suffix counts are grouped sums of the texts' votes. The host priors are a staged
table, so a host with a third of all pages is split by the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

#: Documents that the text model learns from, about.
SAMPLE_DOCUMENTS = 10_000
TRIPLE_CODES = 1 << 14
#: Letter triples of a text overlap and repeat, so together they weigh as much as this many independent ones.
TEXT_WEIGHT = 60.0
#: Pages' worth of its parent's prior that a host or suffix starts with.
PARENT_WEIGHT = 5.0
HASH_SLOTS = 1 << 30

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.IGNORECASE | re.DOTALL)
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/:?#]+)"
_DECLARED = r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b"


def triple_counts(text: str) -> np.ndarray:
    """How often each code of a letter triple occurs in a text."""
    letters = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    codes = (letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) * 2654435761 >> 12
    return np.bincount(codes % TRIPLE_CODES, minlength=TRIPLE_CODES)


@dataclass
class TextModel:
    languages: list[str]
    log_rates: np.ndarray  # a row for each code, a column for each language

    def evidence(self, text: str) -> list[float]:
        """Log-likelihood of a text in each language; 0 for all if it has no letters."""
        counts = triple_counts(text)
        total = counts.sum()
        found = np.flatnonzero(counts)
        mean = counts[found] @ self.log_rates[found] / max(total, 1)
        return ((mean - mean.max()) * min(total, TEXT_WEIGHT)).tolist()


def fit_text_model(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> TextModel:
    """Learn from rows (doc_id, text, lang); rows without text or language do not count.

    Every language of the rows is learnt, each from an equal part of the sample or from all it has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[language] = totals.get(language, 0) + triple_counts(text)
        for language, counts in totals.items():
            codes = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes), pa.array(counts[codes])], ["lang", "code", "n"])

    known = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = F.lit(0.0)
    for language, n in sizes.items():
        shares = F.when(F.col("lang") == language, sample_documents / len(sizes) / n).otherwise(shares)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_SLOTS)) / HASH_SLOTS < shares)
    rows = sample.select("text", "lang").mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((TRIPLE_CODES, len(languages)), 0.5)
    counts[rows["code"].to_numpy(dtype=np.int64), [languages.index(x) for x in rows["lang"]]] += rows["n"].to_numpy(dtype=np.float64)
    return TextModel(languages, np.log(counts / counts.sum(axis=0)))


def _posterior(log_weights: Column) -> Column:
    """Turn an array of log weights into probabilities."""
    top = F.array_max(log_weights)
    weights = F.transform(log_weights, lambda x: F.exp(x - top))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, languages: list[str]) -> Column:
    return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0.0)) for i in range(len(languages))])


def _smoothed(counts: Column, pages: Column, parent: Column) -> Column:
    """A prior from counts and `PARENT_WEIGHT` pages of the parent's prior."""
    return F.zip_with(counts, parent, lambda n, p: (F.greatest(n, F.lit(0.0)) + PARENT_WEIGHT * p) / (F.greatest(pages, F.lit(0.0)) + PARENT_WEIGHT))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, url, host, declared, text_lang, lang, probability) for every row of `pages`.

    `docs` (doc_id, text, lang) teaches the languages. NULL or empty html has no text evidence and no
    declaration, so its host decides; a NULL url lies on the host ''. Without any document of
    known language, `text_lang`, `lang` and `probability` are NULL.
    """
    model = fit_text_model(docs)
    languages = model.languages
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    declared = F.nullif(F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1)), F.lit(""))
    known = pages.select("page_id", "url", host.alias("host"), declared.alias("declared"), "html")
    if not languages:
        none = F.lit(None)
        return known.drop("html").select("*", none.cast("string").alias("text_lang"), none.cast("string").alias("lang"), none.cast("double").alias("probability"))

    @F.pandas_udf("array<double>")
    def evidence(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: model.evidence(unescape(_MARKUP.sub(" ", html or ""))))

    read = stage(known.withColumn("text", evidence("html")).drop("html").withColumn("vote", _posterior(F.col("text"))))
    suffix = F.substring_index("host", ".", -1).alias("suffix")
    hosts = stage(read.groupBy("host").agg(F.count("*").alias("pages"), _sums("vote", languages).alias("votes")).select("*", suffix))
    everywhere = hosts.agg(F.sum("pages").alias("pages"), _sums("votes", languages).alias("votes")).first()
    total = everywhere["pages"] or 0
    overall = F.array(*[F.lit((v + 1) / (total + len(languages))) for v in everywhere["votes"]])
    suffixes = hosts.groupBy("suffix").agg(F.sum("pages").alias("n"), _sums("votes", languages).alias("v"))
    suffixes = stage(suffixes.select("suffix", _smoothed(F.col("v"), F.col("n"), overall).alias("suffix_prior")))
    priors = stage(hosts.join(suffixes, "suffix").select("host", "pages", "votes", "suffix_prior"))

    # Declarations have at most three letters, which bounds this table and the map made of it.
    said = read.where("declared is not null").groupBy("declared").agg(_sums("vote", languages).alias("votes")).collect()
    log_rates = {}
    if said:
        votes = np.array([r["votes"] for r in said]) + 0.1
        log_rates = {r["declared"]: x for r, x in zip(said, np.log(votes / votes.sum(axis=0)).tolist())}
    trust = read.sparkSession.createDataFrame(list(log_rates.items()), "declared string, declared_log array<double>")

    others = F.zip_with("votes", "vote", lambda all_votes, own: all_votes - own)
    prior = _smoothed(others, F.col("pages") - 1, F.col("suffix_prior"))
    silent = F.array(*[F.lit(0.0)] * len(languages))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.col("text"), F.coalesce("declared_log", silent)), F.transform(prior, lambda p: F.log(p)))
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda weights: F.get(names, (F.array_position(weights, F.array_max(weights)) - 1).cast("int"))
    joined = read.join(priors, "host").join(F.broadcast(trust), "declared", "left").withColumn("fused", _posterior(fused))
    has_text = F.array_min("text") < 0
    return joined.select(
        "page_id", "url", "host", "declared", F.when(has_text, best(F.col("vote"))).alias("text_lang"), best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability")
    )


def languages_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, with its probability."""
    return page_languages(read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "documents"))
