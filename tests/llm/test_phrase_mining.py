"""Phrase mining against a plain version that counts and scores every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm.phrase_mining import mine_phrases


def _plain(rows, limit, least, longest=4):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, b in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * b >= 80 * f[p[i : i + n]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(found)


def _texts(seed):
    draw = random.Random(seed)
    words = ["Der", "of", "the", "é", "no-1", "\x00z", "ab", "straße", "İ", *(f"w{i}" for i in range(12))]
    fixed = [" ".join(draw.choices(words, k=draw.randint(2, 6))) for _ in range(8)]
    for _ in range(150):
        parts = [draw.choice(fixed) if draw.random() < 0.5 else draw.choice(words) for _ in range(draw.randint(0, 40))]
        yield draw.choice(["en", "en", "de", None, "und"]), "".join(p + draw.choice([" ", "  ", "\t", " ", " ", ", ", ".\n"]) for p in parts)
    yield from [("en", None), (None, ""), ("fr", "too few words"), ("en", ".,;")]


@pytest.mark.parametrize("limit, least", [(5, 4), (40, 8), (2000, 2)])
def test_best_phrases_equal_the_plain_version(spark, limit, least):
    rows = list(_texts(limit))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'x' as phrase", "1 as a").repartition(3)
    assert sorted(tuple(r) for r in mine_phrases(docs, limit, least).collect()) == _plain(rows, limit, least)


def test_an_empty_table_gives_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
