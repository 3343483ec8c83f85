"""Exact duplicate removal against a persistent index of text digests.

The index is a table with one row per distinct text ever seen: the SHA-256 of
the text after each run of ASCII white space became one space, and the id of
the document that stays.  It is bucketed and sorted by digest, so a new batch
meets it in a sort-merge anti-join that reads the index in place; only the
batch's own digests are shuffled.  Digests that the index lacks are appended.

A null text counts as empty.  Rows that share text and id are one group like
any other; a null id never becomes the id that stays unless the group has no
other.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.texts import documents
from commentpulse.sources import workdir


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white space runs made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


@dataclass(frozen=True)
class DigestIndex:
    """A digest table in a folder that every executor reaches.

    ``buckets`` is fixed when the folder is first used; choose it so that one
    bucket of the grown index suits one task.
    """

    spark: SparkSession
    path: str
    buckets: int = 64

    @property
    def table(self) -> str:
        """A name of its own for each folder, whatever the folder's last part is."""
        return "digest_index_" + sha256(os.path.normpath(self.path).encode()).hexdigest()[:32]

    def open(self) -> DataFrame:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (digest, keep_id) that the index lacks.

        A batch that is run again after a failure finds its digests and adds nothing.
        """
        known = self.open().select("digest").hint("merge")
        new = groups.join(known, "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept, digest.

    ``keep_id`` is the id that stays for this text: the smallest of this batch,
    or an earlier batch's if the index already had the text.  ``group_size``
    counts the batch's rows with the text.

    Digests are written once to the shared work folder, so texts are read once
    and lost executors cost no second pass over them.  The last join reads
    plain files on both sides; a text that a third of all rows share is then
    split over many tasks by adaptive execution.
    """
    spark = docs.sparkSession
    work = workdir.run_dir(spark, "exact-dedup")
    digests = os.path.join(work, "digests")
    docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest")).write.parquet(digests)
    rows = spark.read.parquet(digests)
    groups = rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append_new(groups)

    decided = os.path.join(work, "decided")
    groups.drop("keep_id").join(index.open().hint("merge"), "digest").write.parquet(decided)
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return rows.join(spark.read.parquet(decided), "digest").select(
        F.col("id").alias(key), "keep_id", "group_size", kept.alias("kept"), "digest"
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays, from a fresh index."""
    index = DigestIndex(spark, workdir.run_dir(spark, "digest-index"))
    found = deduplicate(documents(spark, tables_dir), index)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def keep_first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no smaller id has.

    Each row is judged by its own id and text: an id that drops with one text
    can stay with another, and a row without an id drops if any other id has
    its text.  Rows that repeat both id and text are all kept or all dropped
    together.
    """
    index = DigestIndex(docs.sparkSession, workdir.run_dir(docs.sparkSession, "digest-index"))
    dropped = deduplicate(docs, index, key, text).filter(~F.col("kept"))
    dropped = dropped.select(F.col(key).alias("dropped_id"), F.col("digest").alias("dropped_digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("digest") == F.col("dropped_digest"))
    return rows.join(dropped, same, "left_anti").select("row.*")
