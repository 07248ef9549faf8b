"""Removal of lines that many documents repeat.

A line's key is the line without surrounding ASCII white space and with A-Z in
lower case. Keys of at least 20 characters found in at least 3 documents lose all
their lines except in the document with the largest id.

Keys travel as 128-bit hashes, never as text. The hashes are range-partitioned
with the document id as a secondary key, so a line that every document carries is
spread over many tasks. The largest document id of each key is found by a grouped
maximum and joined back; the lines of all other documents go. The
operator returns one compressed bitmap for each touched document instead of
texts: words of 64 lines, of which only those that lose a line are stored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.staging import stage
from tidemark.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
ASCII_SPACE = " \t\n\x0b\f\r"


def split_lines(text: str) -> Column:
    """The lines of a text; NULL or empty is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """(id, content, keep) for each document that loses lines.

    `keep` maps the number of a word of 64 lines to its bits, lowest bit first;
    1 keeps the line, and a word without entry keeps all its lines. `content` is
    the xxhash64 of the text, which tells rows apart that repeat an id. Rows
    with a NULL id neither count nor lose lines. An empty table has no bitmaps.
    """
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.posexplode(split_lines(text_col)).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "content", "pos", _line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "content", "pos")
    )
    ordered = (
        stage(lines)
        .repartitionByRange("h1", "h2", F.col("id").desc())
        .sortWithinPartitions("h1", "h2", F.col("id").desc(), "pos")
    )
    found = stage(ordered.groupBy("h1", "h2", "id").agg(F.collect_list(F.struct("content", "pos")).alias("places")))
    repeated = stage(
        found.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_documents)
    )
    lost = found.join(repeated, ["h1", "h2"]).where(F.col("id") < F.col("keeper")).select("id", F.inline("places"))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = lost.groupBy("id", "content", F.expr("pos div 64").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("id", "content").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "kept") -> DataFrame:
    """Add `name`: the lines of each document that its bitmap keeps, in order."""
    mark = {c: F.col(c).alias(f"__{c}") for c in bitmaps.columns}
    on = (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__content"))
    words = F.transform(
        F.sequence(F.lit(0), F.expr(f"size(split(coalesce(`{text_col}`, ''), '\\n', -1)) div 64").cast("int")),
        lambda w: F.coalesce(F.try_element_at("__keep", w.cast("bigint")), F.lit(-1).cast("bigint")),
    )
    joined = docs.join(bitmaps.select(*mark.values()), on, "left").withColumn("__words", F.when(F.col("__keep").isNotNull(), words))
    kept = F.filter(
        split_lines(text_col),
        lambda line, i: F.getbit(F.get(F.col("__words"), F.floor(i / 64).cast("int")), i % 64) == 1,
    )
    joined = joined.withColumn(name, F.when(F.col("__words").isNull(), split_lines(text_col)).otherwise(kept))
    return joined.drop("__words", *[f"__{c}" for c in bitmaps.columns])


def line_dedup_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of lines, how many it lost, and the SHA-256 of the text that stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    kept = with_kept_lines(docs, keep_bitmaps(docs))
    lines = F.size(split_lines("text")).cast("bigint")
    return kept.select(
        "doc_id", lines.alias("n_lines"), (lines - F.size("kept")).alias("n_dropped"), F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines removed from `text`; every document stays, `n_chars` follows its text."""
    kept = with_kept_lines(docs, keep_bitmaps(docs), name="__kept")
    text = F.when(F.col("text").isNotNull(), F.array_join("__kept", "\n"))
    changed = kept.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.coalesce(F.char_length("text"), F.lit(0))
        changed = changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
