"""Alignment of the tokens that two tokenizers make of the same text.

Where a token of each tokenizer ends at the same byte, the text has a shared cut. The
cuts are found by divide and conquer: a shared end near the middle is located by bisecting
both lists of ends, then both halves are searched in the same way; a stretch without any
shared end is one leaf. Between two neighbouring cuts lies a group: the smallest run of
tokens of both sides that covers the same bytes. All texts of a batch are searched as one
long text, all stretches of a level at once.

The two tokens that end at a cut are linked. How often each pair is linked in the whole
corpus tells which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

#: Characters of text that a task aligns at once, about; one longer text is aligned whole.
CHARACTERS_AT_ONCE = 1 << 20
#: How byte-level vocabularies of this kind cut a text before merging.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer runs of white space overflow the stack of the faster engine.
_LONG_SPACE = re.compile(r"\s{1000}")
_SPACE_MARK = "▁"

#: Encodes texts without their leading space into lists of token ids.
Encoder = Callable[[list[str]], list[list[int]]]


def byte_level_tokenizer(model: bytes) -> tuple[Encoder, list[bytes]]:
    """The encoder of a byte-level BPE model (JSON) and each id's bytes. Special tokens in a text are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write visible Latin-1 characters as themselves, the other bytes as characters from 256 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    vocabulary = json.loads(model)["model"]
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in vocabulary["vocab"].items() if set(piece) <= byte_of.keys()}
    merged = [vocabulary["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in vocabulary["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    special = {t["content"]: t["id"] for t in json.loads(model)["added_tokens"]}
    spelled = dict(map(reversed, (ranks | {t.encode("utf-8"): i for t, i in special.items()}).items()))
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    quick = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids if _LONG_SPACE.search(text) else quick.encode_ordinary(text)

    return lambda texts: [ids(" " + t) for t in texts], [spelled.get(i, b"") for i in range(max(spelled) + 1)]


def piece_tokenizer(model: bytes) -> tuple[Encoder, list[bytes]]:
    """The encoder of a SentencePiece model, which puts a space before each text itself, and each id's bytes."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    spelled = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace(_SPACE_MARK, " ").encode("utf-8") for i, p in enumerate(pieces)]
    return lambda texts: tokenizer.encode(texts, num_threads=1), spelled


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The positions in `a` of all values that `b` holds too.

    Both are strictly rising and have the same first and last value.
    """
    shared = np.zeros(len(a), dtype=bool)
    shared[[0, -1]] = True
    low, high = np.array([1]), np.array([len(a) - 1])
    while (wide := low < high).any():
        low, high = low[wide], high[wide]
        cut = _cut_near_middle(a, b, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        shared[cut] = True
        low, high = np.stack((low, cut + 1), axis=1).ravel(), np.stack((cut, high), axis=1).ravel()
    return np.flatnonzero(shared)


def _cut_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch low..high-1 of `a`, the position of a value that `b` holds too, or -1 if there is none.

    From the middle, each side leaps to its first end at or beyond the other's until both meet: to the right first, then to the left.
    """
    cut, middle = np.full(len(low), -1), (low + high) // 2
    for side, start, step in (("left", middle, 0), ("right", middle - 1, -1)):
        at = np.flatnonzero((cut < 0) & (start >= low))
        i = start[at]
        while len(at):
            j = np.searchsorted(b, a[i], side) + step
            met = b[j] == a[i]
            cut[at[met]] = i[met]
            at, j = at[~met], j[~met]
            i = np.searchsorted(a, b[j], side) + step
            inside = (i >= low[at]) & (i < high[at])
            at, i = at[inside], i[inside]
    return cut


class Aligner:
    """Aligns batches of texts for two tokenizers given by their loaders and model files."""

    def __init__(self, first: tuple[Encoder, list[bytes]], second: tuple[Encoder, list[bytes]]):
        self.sides = first, second
        self.lengths = [np.array([len(token) for token in spelled]) for _, spelled in self.sides]
        # Each id as text with what can follow it: a token of its side, the other side, the next group.
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.lengths))) for mark in ",|;"]

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Each side's ids for each text; none for a text that either side does not spell out byte for byte."""
        texts = [t or "" for t in texts]
        sides = [encode(texts) for encode, _ in self.sides]
        for t, text in enumerate(texts):
            plain = f" {text}".encode("utf-8")
            if not text or any(b"".join(map(spelled.__getitem__, ids[t])) != plain for ids, (_, spelled) in zip(sides, self.sides)):
                sides[0][t] = sides[1][t] = []
        return tuple(sides)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of both sides, groups, the groups as text, the different linked pairs and their links."""
        tokens = self.tokens(texts)
        ids = [np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in tokens]
        ends = [np.concatenate(([0], np.cumsum(self.lengths[s][ids[s]]))) for s in (0, 1)]
        starts = [np.cumsum([0, *map(len, side)]) for side in tokens]
        cut = shared_ends(*ends)
        cuts = cut, np.searchsorted(ends[1], ends[0][cut])
        of_text = np.searchsorted(cut, starts[0])
        pairs = ids[0][cuts[0][1:] - 1] << 32 | ids[1][cuts[1][1:] - 1]

        order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        for s, before in ((0, cuts[1][:-1]), (1, cuts[0][1:])):
            marked = ids[s] * 3
            marked[cuts[s][1:] - 1] += s + 1
            order[np.arange(len(marked)) + np.repeat(before, np.diff(cuts[s]))] = marked
        written = list(map(self.written.__getitem__, order.tolist()))

        for t in range(len(texts)):
            (a, a_end), (b, b_end), (g, g_end) = (x[t : t + 2].tolist() for x in (*starts, of_text))
            links = np.unique(pairs[g:g_end], return_counts=True)
            yield a_end - a, b_end - b, g_end - g, "".join(written[a + b : a_end + b_end])[:-1], *links


def _align(models: tuple[bytes, bytes]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_tokenizer(models[0]), piece_tokenizer(models[1]))
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHARACTERS_AT_ONCE or row == batch.num_rows:
                    *columns, pairs, times = zip(*aligner.align(texts))
                    offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(kind))) for x, kind in ((pairs, np.int64), (times, np.int32))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3]), *lists],
                        ["id", "n_first", "n_second", "n_groups", "groups", "pairs", "times"],
                    )
                    start, texts, size = row, [], 0

    return align


def align_tokens(docs: DataFrame, byte_level_model: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens under a byte-level BPE model (first) and a SentencePiece model (second), aligned.

    One row for each row of `docs`: the id; `n_first` and `n_second` tokens; `n_groups`;
    `groups` as text, such as `a1,a2|b1;a3|b2,b3` in ids of both sides; `n_links`, the pairs of
    tokens that end together; `n_best`, those of them in which the first token is the one (or one
    of those) that the second is linked to most often in all of `docs`; `count_sum`, how often the
    linked pairs are linked in all of `docs`, summed over the links.

    Both sides read the text after one space. NULL and empty texts have no tokens, nor do texts
    that either model does not spell out byte for byte. Rows that repeat an id are aligned and
    counted each. The model files are read on the driver.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    models = tuple(open(path, "rb").read() for path in (byte_level_model, piece_model))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {kind}, n_first bigint, n_second bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"
    aligned = stage(texts.mapInArrow(_align(models), columns), compression="zstd")

    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    # Of two tokens that end together, one ends with the other's bytes. So both vocabularies' bytes, some hundred
    # thousand, bound the number of pairs at any size of the corpus.
    table = counts.orderBy("pair").toPandas()
    best = table["n"] == table.groupby(table["pair"] & 0xFFFFFFFF)["n"].transform("max")
    known = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy(), best.to_numpy()))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        pair, n, is_best = known.value
        at, repeats = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy()
        ends = np.cumsum(np.concatenate(([0], pairs.value_lengths().to_numpy())))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[at] * repeats)))[ends]) for x in (is_best.astype(np.int64), n)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    weighed = aligned.withColumn("links", weigh("pairs", "times"))
    return weighed.select(F.col("id").alias(id_col), "n_first", "n_second", "n_groups", "groups", F.col("n_groups").alias("n_links"), "links.n_best", "links.count_sum")


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document align between two public vocabularies, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, source_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
