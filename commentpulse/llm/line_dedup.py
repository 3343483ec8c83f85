"""Removal of lines that many documents share.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Keys of at least 20 characters that occur in at least three
documents lose all their lines, except in the document with the largest id.

Only 128-bit hashes of the keys are exploded and counted; lines themselves
never leave their document, which is put together again from the lines that
stay, in their order.

A null or empty text is one empty line.  Rows with the same id count as one
document.  Rows without an id are neither counted nor changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from commentpulse.llm.texts import documents, struct_of_row, struct_of_text
from commentpulse.sources import workdir

MIN_CHARS = 20
MIN_DOCS = 3


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """The hashed key of every line; None for keys that are too short to count."""
    keys = (line.strip().lower() for line in text.split(b"\n"))
    # A character has at most four bytes.
    return [
        xxh3_128_digest(key)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        else None
        for key in keys
    ]


def key_worker(min_chars: int) -> Callable[[bytes], tuple]:
    return lambda text: (list(set(line_keys(text, min_chars)) - {None}),)


def drop_worker(min_chars: int) -> Callable[[bytes, list[bytes] | None], tuple]:
    def of_row(text: bytes, dropped: list[bytes] | None) -> tuple:
        if not dropped:
            return text, text.count(b"\n") + 1, 0
        gone, lines = set(dropped), text.split(b"\n")
        kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
        return b"\n".join(kept), len(lines), len(lines) - len(kept)

    return of_row


def drop_shared_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: key, kept_text, n_lines (before), n_dropped.

    The keys are written once to the shared work folder.  A line that a third
    of all documents holds is counted within tasks first, and its occurrences
    then meet the one row that describes it in a join that adaptive execution
    can split.
    """
    spark = docs.sparkSession
    work = workdir.run_dir(spark, "line-dedup")
    keys = struct_of_text(F.col(text), "keys array<binary>", key_worker, min_chars)["keys"]
    held = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.explode(keys).alias("line"))
    held.write.parquet(os.path.join(work, "lines"))
    lines = spark.read.parquet(os.path.join(work, "lines"))

    counted = lines.groupBy("line").agg(F.countDistinct("id").alias("n_docs"), F.max("id").alias("last_id"))
    counted.filter(F.col("n_docs") >= min_docs).drop("n_docs").write.parquet(os.path.join(work, "shared"))
    shared = spark.read.parquet(os.path.join(work, "shared"))

    dropped = (
        lines.join(shared, "line").filter("id < last_id").groupBy("id").agg(F.collect_set("line").alias("dropped_lines"))
    )
    whole = docs.select(F.col(key).alias("doc_key"), F.col(text).alias("whole_text"))
    joined = whole.join(dropped, F.col("doc_key") == F.col("id"), "left")
    kept = struct_of_row(
        [F.coalesce(F.col("whole_text").cast("binary"), F.lit(b"")), F.col("dropped_lines")],
        "kept_text binary, n_lines bigint, n_dropped bigint",
        drop_worker,
        min_chars,
    )
    result = joined.select(F.col("doc_key").alias(key), kept.alias("kept"))
    return result.select(key, F.col("kept.kept_text").cast("string").alias("kept_text"), "kept.n_lines", "kept.n_dropped")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its lines were dropped and a digest of what stays."""
    result = drop_shared_lines(documents(spark, tables_dir))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
