"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the plain forms. A character-level bidirectional LSTM with CRF transitions,
trained on those spans and on rewritten forms of them, adds the ones that no pattern
describes: spaces or brackets around the separators, other digit grouping, no country code.
It reads overlapping windows, so close that any number or IP address lies whole inside one; an
e-mail address may have any length and is completed from its characters. The spans of all windows of a text are reconciled together, by
choosing the set without overlaps that has the highest total score.

A span of any kind has a digit or an at sign, which may be written as 'at' in brackets, so only
windows that have one are read; no span can lie in the others. One pass over the whole texts, without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sampling import hashed_sample
from tidemark.llm.sequence_tagger import SequenceTagger
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents that the tagger learns from, about.
SAMPLE_DOCUMENTS = 6000
#: A tagged number has at most 19 digits and fewer other characters, so 37 characters; WINDOW - STRIDE must be more.
WINDOW, STRIDE = 64, 16
WINDOWS_AT_ONCE = 4096
#: Least log-odds of a tagged span against plain text.
MIN_ODDS = 2.0

_SIGNS = "@.+-() _%,:/[]\n"
_SYMBOLS = 5 + len(_SIGNS)  # padding, digit, lower, upper, other
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAY_HOLD = re.compile(r"[@0-9]")
_MAY_HOLD_REWRITTEN = re.compile(r"[@0-9]|[\[(]at[\])]", re.IGNORECASE)
_AT = re.compile(r"\s?[\[(]at[\])]\s?|\s@\s?|@\s", re.IGNORECASE)
_BRACKETED_DOT = re.compile(r"\s?[\[(]\.[\])]\s?|\s\.\s?|\.\s")

_DOMAIN_REST = re.compile(r"(?:[A-Za-z0-9-]|(?:\.|\[\.\]|\(\.\))(?=[A-Za-z0-9]))*+")

Span = tuple[int, int, int]  # start, end, kind


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_valid(kind: int, text: str) -> bool:
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    n = len(digits := _digits(text))
    return 12 <= n <= 19 and passes_luhn(digits) if kind == 2 else 9 <= n <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign to both sides, so that a long text without spaces takes linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """The spans that the patterns find, by start and kind."""
    if not _MAY_HOLD.search(text):
        return []
    found = [(a, b, 0) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _is_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _symbol_table() -> np.ndarray:
    table = np.full(128, 4, dtype=np.int64)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    for i, sign in enumerate(_SIGNS):
        table[ord(sign)] = 5 + i
    return table


_TABLE = _symbol_table()


def _symbols(text: str) -> np.ndarray:
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32), 127)]


def rewritten(text: str, kind: int, way: int) -> str:
    """Another way to write a plain span."""
    if kind == 0:
        return text.replace("@", (" @ ", "[at]", "@ ")[way % 3])
    if kind == 1:
        return text.replace(".", (" . ", "[.]", "[.]")[way % 3])
    digits = _digits(text)
    if kind == 2:
        return (". "[way % 2 :][:1] if way % 3 else "/").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return (f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"00{digits[:-10]} {local[:3]} {local[3:]}")[way % 3]


def _tag(kind: int, first: bool) -> int:
    return 1 + 2 * kind + (not first)


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the plain spans of texts, as they are and rewritten, and around other digits."""
    xs, ys = [], []
    for n, text in enumerate(texts):
        spans = plain_spans(text)
        spans = [s for i, s in enumerate(spans) if not i or s[0] >= spans[i - 1][1]]
        places = [(a, b, kind, way) for a, b, kind in spans for way in (None, None, n, n + 1)]
        covered = [range(a, b) for a, b, _ in spans]
        places += [(m.start(), m.start(), -1, None) for m in _MAY_HOLD.finditer(text) if not any(m.start() in r for r in covered)][:4]
        for i, (a, b, kind, way) in enumerate(places):
            shown = text[a:b] if way is None else rewritten(text[a:b], kind, way)
            lead = (a * 7 + i * 13) % max(1, WINDOW - min(len(shown), WINDOW - 1))
            before = text[max(0, a - lead) : a]
            window = (before + shown + text[b : b + WINDOW])[:WINDOW]
            y = np.zeros(WINDOW, dtype=np.int64)
            base = a - len(before)
            for start, end, k in [(a, a + len(shown), kind)] * (kind >= 0) + [s for s in spans if s[1] <= a]:
                inside = range(max(0, start - base), min(WINDOW, end - base))
                if len(inside):
                    y[inside.start : inside.stop] = _tag(k, False)
                    y[inside.start] = _tag(k, True)
            for start, end, k in (s for s in spans if s[0] >= b and (s[0], s[2]) != (a, kind)):
                at = start - b + len(before) + len(shown)
                if at < WINDOW:
                    y[at : at + end - start] = _tag(k, False)
                    y[at] = _tag(k, True)
            x = np.zeros(WINDOW, dtype=np.int64)
            x[: len(window)] = _symbols(window)
            xs.append(x)
            ys.append(y)
    return np.array(xs).reshape(-1, WINDOW).T, np.array(ys).reshape(-1, WINDOW).T


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> SequenceTagger | None:
    """Train on about `sample_documents` texts, drawn by a hash of their id; None if none of them has a span.

    Only the surroundings of such signs are read to the driver, not whole texts.
    """
    sample = hashed_sample(docs, id_col, sample_documents).select(F.col(text_col).alias("text")).where(F.col("text").rlike("@|[0-9].{0,3}[0-9]"))
    around = F.regexp_extract_all("text", F.lit(r"(?s)[^@0-9]{0,64}[@0-9].{0,160}"), F.lit(0))
    rows = sample.select(F.slice(around, 1, 8).alias("parts")).collect()
    x, y = training_windows([part for row in rows for part in row["parts"]])
    if not y.any():
        return None
    tagger = SequenceTagger.new(_SYMBOLS, 1 + 2 * len(KINDS))
    tagger.fit(x, y)
    return tagger


def _whole_address(text: str, a: int, b: int) -> tuple[int, int]:
    """The e-mail address of which text[a:b] is a part that holds the at sign."""
    a, b = b - len(text[a:b].lstrip()), a + len(text[a:b].rstrip())
    while a and text[a - 1] in _LOCAL:
        a -= 1
    return a, _DOMAIN_REST.match(text, b).end()


def _window_spans(tagger: SequenceTagger, texts: list[str]) -> list[list[tuple[float, Span]]]:
    """Scored spans of every window of each text."""
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]

    def read(windows: list[tuple[int, int, np.ndarray]]) -> None:
        scores = tagger.emissions(np.stack([w for _, _, w in windows], axis=1))
        tags = tagger.decode(scores)
        for n in np.flatnonzero(tags.any(axis=0)).tolist():
            text, offset, _ = windows[n]
            row = tags[:, n]
            starts = [t for t in np.flatnonzero(row).tolist() if row[t] % 2 or t == 0 or row[t - 1] not in (row[t], row[t] - 1)]
            for a in starts:
                kind, b = (int(row[a]) - 1) // 2, a + 1
                while b < WINDOW and row[b] == _tag(kind, False):
                    b += 1
                span = offset + a, offset + b
                if kind == 0:
                    span = _whole_address(texts[text], *span)
                    whole = _holds(kind, texts[text][slice(*span)])
                else:
                    # A span cut by the window's edge lies whole in another window.
                    whole = (a or not offset) and (b < WINDOW or offset + b >= len(texts[text]))
                if whole and (odds := tagger.odds(scores[a:b, n], row[a:b])) >= MIN_ODDS:
                    found[text].append((odds, (*span, kind)))

    waiting: list[tuple[int, int, np.ndarray]] = []
    for n, text in enumerate(texts):
        signs = np.fromiter((m.start() for m in _MAY_HOLD_REWRITTEN.finditer(text)), dtype=np.int64)
        if len(signs):
            slots = np.unique(np.maximum(signs[:, None] // STRIDE - np.arange(WINDOW // STRIDE), 0))
            for slot in slots.tolist():
                window = np.zeros(WINDOW, dtype=np.int64)
                part = text[slot * STRIDE : slot * STRIDE + WINDOW]
                window[: len(part)] = _symbols(part)
                waiting.append((n, slot * STRIDE, window))
                if len(waiting) == WINDOWS_AT_ONCE:
                    read(waiting)
                    waiting = []
    if waiting:
        read(waiting)
    return found


def reconcile(scored: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlaps of the highest total score."""
    spans = sorted({s: score for score, s in sorted(scored)}.items(), key=lambda x: (x[0][1], x[0]))
    ends = [s[1] for s, _ in spans]
    best, last = [0.0], []
    for i, (span, score) in enumerate(spans):
        before = bisect_right(ends, span[0], 0, i)
        taken = best[before] + score > best[i]
        best.append(best[before] + score if taken else best[i])
        last.append(before if taken else None)
    chosen, i = [], len(spans)
    while i:
        if last[i - 1] is None:
            i -= 1
        else:
            chosen.append(spans[i - 1][0])
            i = last[i - 1]
    return chosen[::-1]


def _holds(kind: int, text: str) -> bool:
    """Whether a tagged span is what its kind says once its separators are written plainly."""
    if kind < 2:
        plain = _BRACKETED_DOT.sub(".", _AT.sub("@", text))
        whole = plain_spans(plain)
        return (0, len(plain), kind) in whole
    digits = _digits(text)
    separators = len(re.findall(r"[^0-9]+", text))
    return len(digits) * 2 > len(text) and _is_valid(kind, text) and separators >= 1 and not re.search(r"[A-Za-z]", text)


def find_spans(texts: list[str], tagger: SequenceTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the plain spans and all spans. Tagged spans never touch plain ones or other letters and digits."""
    out = []
    for text, scored in zip(texts, _window_spans(tagger, texts) if tagger else [[]] * len(texts)):
        plain = plain_spans(text)
        added = []
        for a, b, kind in reconcile(scored):
            a, b = a + len(text[a:b]) - len(text[a:b].lstrip()), b - len(text[a:b]) + len(text[a:b].rstrip())
            alone = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
            if a < b and alone and _holds(kind, text[a:b]) and not any(a < e and s < b for s, e, _ in plain):
                added.append((a, b, kind))
        out.append((plain, sorted(plain + added, key=lambda s: (s[0], s[2]))))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)


def personal_data(docs: DataFrame, tagger: SequenceTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, plain, spans) for every row of `docs`.

    The counts and `plain` cover what the patterns find, `spans` also what the tagger adds;
    both list kind:start:end in characters, end exclusive. NULL and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], tagger)
            counts = [pa.array([sum(s[2] == k for s in plain) for plain, _ in found], pa.int64()) for k in range(len(KINDS))]
            texts = [pa.array([written(pair[i]) for pair in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *texts], ["id", *(f"n_{k}" for k in KINDS), "plain", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"id {kind}, {', '.join(f'n_{k} bigint' for k in KINDS)}, plain string, spans string"
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(scan, columns).withColumnRenamed("id", id_col)


def personal_data_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the plain spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = personal_data(docs, fit_tagger(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
