"""Removing lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_lake.llm.staging import written
from content_lake.sources.tables import read_table

BLANKS = b" \t\n\x0b\f\r"
SALTS = 16  # parts into which the documents of one very common line are dealt


def line_digests(text: str, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line's key; None for keys shorter than ``min_chars`` code points.

    A key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    keys = [line.strip(BLANKS).lower() for line in text.encode("utf-8").split(b"\n")]
    long = [len(k) >= min_chars and (k.isascii() or len(k.decode("utf-8")) >= min_chars) for k in keys]
    return [xxhash.xxh3_128_digest(k) if ok else None for k, ok in zip(keys, long)]


def shared_lines(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """doc_id and the array ``dropped`` of the line hashes that the document loses."""

    @F.pandas_udf("array<binary>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list({d for d in line_digests(t or "", min_chars) if d}) for t in texts])

    lines = written(documents.select("doc_id", F.explode(digests("text")).alias("line")), "document_lines")
    # documents are counted per (line, document) first, so a very common line is never gathered in one task
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("line", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(common, ["line", "salt"]).where(F.col("doc_id") != F.col("keeper")).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))


def without_shared_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """doc_id, ``n_lines`` before dropping, ``n_dropped`` and the ``text`` that is left, per document row.

    A line of at least ``min_chars`` characters that ``min_documents`` documents hold is
    dropped everywhere but in the one with the largest doc_id; case and white space at its
    ends don't matter. The other lines stay as they are, in order. A null text is one empty
    line. Rows with equal doc_id count as one document; rows without one keep all lines.
    """

    @F.pandas_udf("text string, n_dropped long")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in batches:
            rows = []
            for text, drop in zip(texts, drops):
                if drop is None:  # nothing to drop: the text stays where it is
                    rows.append((None, 0))
                    continue
                gone, lines = set(drop), text.split("\n")
                left = [line for line, digest in zip(lines, line_digests(text, min_chars)) if digest not in gone]
                rows.append(("\n".join(left), len(lines) - len(left)))
            yield pd.DataFrame(rows, columns=["text", "n_dropped"])

    text = F.coalesce("text", F.lit(""))
    told = documents.select("doc_id", text.alias("text")).join(shared_lines(documents, min_chars, min_documents), "doc_id", "left")
    changed = told.withColumn("kept", kept(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped"))
    return changed.select(
        "doc_id", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        "kept.n_dropped", F.coalesce("kept.text", "text").alias("text"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their shared lines: line counts and the SHA-256 of what is left."""
    left = without_shared_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
