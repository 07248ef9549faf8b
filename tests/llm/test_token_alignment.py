"""Token alignment against a plain version that compares every pair of token ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import token_alignment

MODELS = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The tokens of both sides end together at most words.",
    "Größe, naïveté und 東京 — 👩‍🚀 in one line",
    "  two spaces,\ttabs\n\nand lines  ",
    "a special <|endoftext|> string and </s> are plain text",
    "this mark ▁ is written like a space",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaabababababab",
    "x",
    " ",
    "\x00 and \x07",
    "",
    None,
    "The tokens of both sides end together at most words.",
]


def _plain(texts):
    """(ids of A, ids of B, groups as text, linked pairs) of each text."""
    encoders = [load(open(path, "rb").read()) for load, path in zip((token_alignment.byte_level_tokenizer, token_alignment.piece_tokenizer), MODELS)]
    for text in texts:
        sides = [(encode([text])[0], spelled) for encode, spelled in encoders] if text else []
        if not text or any(b"".join(spelled[i] for i in ids) != f" {text}".encode() for ids, spelled in sides):
            yield [], [], "", []
            continue
        (a, ends_a), (b, ends_b) = ((ids, np.cumsum([len(spelled[i]) for i in ids]).tolist()) for ids, spelled in sides)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        yield a, b, ";".join(groups), links


@given(st.sets(st.integers(1, 200)), st.sets(st.integers(1, 200)))
def test_shared_ends_are_the_common_values(a, b):
    a, b = (np.array([0, *sorted(x), 201]) for x in (a, b))
    assert a[token_alignment.shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_the_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "'x' as pairs", "1 as id").repartition(3)
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, *MODELS).collect()}
    plain = list(_plain(TEXTS))
    count = Counter(link for *_, links in plain for link in links)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert sorted(found) == list(range(len(TEXTS)))
    for doc, (a, b, groups, links) in enumerate(plain):
        expected = (len(a), len(b), len(links), groups, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
        assert tuple(found[doc])[1:] == expected
    assert [doc for doc, (a, *_) in enumerate(plain) if not a] == [4, 9, 10]


def test_both_engines_of_a_byte_level_model_agree():
    from tokenizers import Tokenizer

    parts = ["The", "don't", "'S", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85", "½", "٣", "é", "東", "👩\u200d🚀", "𐐷", "<|endoftext|>", "1", "_", "\x00", " " * 1200]
    draw = random.Random(2)
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(3000)]
    plain = Tokenizer.from_file(MODELS[0])
    plain.encode_special_tokens = True
    encode, _ = token_alignment.byte_level_tokenizer(open(MODELS[0], "rb").read())
    assert encode(texts) == [plain.encode(" " + t, add_special_tokens=False).ids for t in texts]
    assert len(encode([" " * 100_000])[0]) == 100_001


def test_documents_get_a_digest_of_their_groups(spark, tmp_path):
    spark.createDataFrame([(7, TEXTS[0]), (8, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    ((a, b, groups, links),) = _plain(TEXTS[:1])
    n = len(links)
    times = sum(Counter(links)[x] for x in links)
    assert tuple(rows[7])[:5] == (7, len(a), len(b), n, n) and rows[7]["count_sum"] == times
    assert rows[7]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
    assert tuple(rows[8]) == (8, 0, 0, 0, 0, 0, 0, "")


def test_an_empty_table_gives_no_rows(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *MODELS).count() == 0
