"""Producer-side jobs: the comment CSV dump to raw topic messages.

The producer reads the comment CSV files, keeps records with a usable body,
numbers them in file order, stamps them with the ingest wall clock and
publishes each as a nine-key JSON message.  A load test first copies every
record fifty times, as records, so that each copy counts as new comments.

The ``*_records`` functions take parsed records (``file_name, record_no`` and
the dump's four fields), so they run the same on a CSV folder read with
:func:`commentpulse.sources.csvfiles.read_comment_csv` and on the stored
``dump_rows`` table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.sentiment import SentimentLexicon, add_sentiment_score, sentiment_label
from commentpulse.operators import enrich as enrich_ops
from commentpulse.operators import ingest, metrics
from commentpulse.schema import DUMP_FIELDS, RAW_FIELDS, SCORED_FIELDS
from commentpulse.sources import csvfiles, tables, topics, workdir

FILE_ORDER = ["file_name", "record_no"]
COPY_ORDER = ["copy", "file_name", "record_no"]
AMPLIFY_TIMES = 50
# Partitions of a folder-backed raw topic, as a small broker topic would have.
TOPIC_PARTITIONS = 4


def kept_messages(records: DataFrame) -> DataFrame:
    """Records mapped to raw-message fields, without blank or deleted bodies."""
    keep = tuple(c for c in ("copy", *FILE_ORDER) if c in records.columns)
    return ingest.drop_blank_deleted(ingest.map_comments(records, keep))


def numbered_messages(records: DataFrame) -> DataFrame:
    """Kept records with gapless ``comment_id`` (and ``position``) in file order, and their ``total`` number.

    Replicated records (with a ``copy`` column) are numbered copy by copy.
    """
    kept = kept_messages(records)
    order = COPY_ORDER if "copy" in kept.columns else FILE_ORDER
    return ingest.sequence_ids(kept, order, position="position", total="total")


def raw_messages(records: DataFrame) -> DataFrame:
    """``position``, ``total`` and the nine raw fields of every kept record, stamped now."""
    stamped = ingest.stamp_ingest_time(numbered_messages(records))
    return stamped.select("position", "total", *RAW_FIELDS)


def topic_rows(messages: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Raw messages as topic rows: JSON ``value``, spread round-robin over ``partitions``.

    ``offset`` is the message's place within its partition, gapless from 0.
    """
    return messages.select(
        (F.col("position") % partitions).cast("int").alias("partition"),
        F.floor(F.col("position") / partitions).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.encode(F.to_json(F.struct(*RAW_FIELDS)), "UTF-8").alias("value"),
    )


def publish_records(records: DataFrame, topic: str, times: int = 1, partitions: int = TOPIC_PARTITIONS) -> None:
    """Publish every kept record (each ``times`` times) as a raw message to ``topic``."""
    messages = raw_messages(records)
    if times > 1:
        # Numbered once; a copy's position follows from its record's, so copies are never joined or shuffled.
        position = F.col("copy").cast("bigint") * F.col("total") + F.col("position")
        messages = ingest.replicate(ingest.spread(messages), times).withColumn("position", position)
        messages = messages.withColumn("comment_id", F.concat(F.lit("m_"), F.col("position")))
    topics.publish(topic_rows(messages, partitions), topic)


@contextmanager
def stored_records(spark: SparkSession, csv_path: str) -> Iterator[DataFrame]:
    """The numbered records of the CSV files at ``csv_path``, stored while they are in use.

    Numbering and publishing read the records several times.  A CSV file is
    parsed by one task, and only once; the stored copy is read by many.
    """
    scratch = workdir.Scratch(spark, "csv-records")
    try:
        yield csvfiles.read_comment_csv(spark, csv_path, store=lambda parsed: scratch.store(parsed, "records"))
    finally:
        scratch.drop("records")


def ingest_csv(spark: SparkSession, csv_path: str, topic: str, times: int = 1) -> None:
    """Producer job: the CSV files at ``csv_path`` published to ``topic``.

    Short or empty records are dropped, never fatal; the call returns once
    every message is written.
    """
    with stored_records(spark, csv_path) as records:
        publish_records(records, topic, times)


def amplify_csv(spark: SparkSession, csv_path: str, out_path: str, times: int = AMPLIFY_TIMES) -> None:
    """Load-test job: overwrite ``out_path`` with every record of ``csv_path`` ``times`` times.

    The files are gzipped: a record's copies follow one another, so all of them take little more room than one.
    """
    copies = ingest.replicate(ingest.spread(csvfiles.read_fields(spark, csv_path)), times).select(*DUMP_FIELDS)
    csvfiles.write_comment_csv(copies, out_path, compression="gzip")


def score_records(records: DataFrame, lexicon: SentimentLexicon) -> DataFrame:
    """The 17 scored fields of every kept record, without going through a topic."""
    messages = raw_messages(records).drop("position", "total")
    cleaned = enrich_ops.drop_empty_clean(enrich_ops.add_clean_text(messages))
    return enrich_ops.score_rows(cleaned, lexicon).select(*SCORED_FIELDS)


def enrich_csv(spark: SparkSession, csv_path: str, lexicon: SentimentLexicon, archive: str) -> None:
    """Batch path: append the scored records of ``csv_path`` to the Parquet ``archive``."""
    with stored_records(spark, csv_path) as records:
        score_records(records, lexicon).write.mode("append").parquet(archive)


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """The nine raw fields of every message on ``topic``."""
    return enrich_ops.decode(topics.read_topic(spark, topic), ()).select(*RAW_FIELDS)


# --- reports over the stored dump -----------------------------------------------


def map_dump_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records with a usable body, as raw-message fields."""
    return kept_messages(tables.dump_rows(spark, tables_dir))


def number_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, record_no, comment_id`` of every kept dump record."""
    return numbered_messages(tables.dump_rows(spark, tables_dir)).select(*FILE_ORDER, "comment_id")


def replicate_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump record fifty times, with its ``copy`` number."""
    return ingest.replicate(tables.dump_rows(spark, tables_dir), AMPLIFY_TIMES)


def write_comment_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's four fields written as a CSV folder and read back."""
    out = workdir.run_dir(spark, "comment-csv")
    csvfiles.write_comment_csv(tables.dump_rows(spark, tables_dir).select(*DUMP_FIELDS), out)
    return csvfiles.read_comment_csv(spark, out).select(*DUMP_FIELDS)


def votes_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each community votes on positive, negative and neutral comments of the dump."""
    lexicon = SentimentLexicon.from_frames(tables.lexicon(spark, tables_dir), tables.modifiers(spark, tables_dir))
    kept = ingest.drop_blank_deleted(ingest.map_comments(tables.dump_rows(spark, tables_dir), ("controversiality", "score")))
    cleaned = enrich_ops.drop_empty_clean(enrich_ops.add_clean_text(kept))
    labelled = add_sentiment_score(cleaned, lexicon).withColumn("sentiment_label", sentiment_label("sentiment_score"))
    return metrics.votes_by_sentiment(labelled)


# --- the same reports stated in SQL over dump_rows, for checking ---------------

# A body is usable when it is not null, holds a character outside Unicode
# White_Space and U+001C-U+001F, and is not exactly '[deleted]'.
_USABLE_BODY_SQL = (
    "body IS NOT NULL"
    " AND regexp_matches(body, '[^\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')"
    " AND body <> '[deleted]'"
)

KEPT_DUMP_MESSAGES_SQL = f"""
SELECT file_name, record_no, COALESCE(subreddit, '') AS subreddit, 'kaggle_user' AS author,
       body AS content, '' AS parent_post, 'comment' AS type, '' AS parent_id, '' AS link_id
FROM dump_rows
WHERE {_USABLE_BODY_SQL}
"""

DUMP_COMMENT_IDS_SQL = f"""
SELECT file_name, record_no,
       'm_' || CAST(ROW_NUMBER() OVER (ORDER BY file_name, record_no) - 1 AS VARCHAR) AS comment_id
FROM dump_rows
WHERE {_USABLE_BODY_SQL}
"""

DUMP_COPIES_SQL = """
SELECT CAST(copy AS INTEGER) AS copy, file_name, record_no, subreddit, body, controversiality, score
FROM dump_rows, (SELECT unnest(range(50)) AS copy)
"""

DUMP_CSV_FIELDS_SQL = """
SELECT NULLIF(subreddit, '') AS subreddit, NULLIF(body, '') AS body,
       NULLIF(controversiality, '') AS controversiality, NULLIF(score, '') AS score
FROM dump_rows
"""
