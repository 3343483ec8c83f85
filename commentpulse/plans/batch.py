"""Batch reports over a tables directory.

Each function takes a Spark session and a tables directory (see
:mod:`commentpulse.sources.tables`) and returns a lazy DataFrame.  The scored
rows are the raw topic messages run through the same enrichment the consumer
applies to the live stream, so these reports are what the stream would have
produced for the captured topic.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.codec import encode_json
from commentpulse.functions.sentiment import SentimentLexicon, add_sentiment_score, sentiment_label, type_weight
from commentpulse.functions.text import clean_text
from commentpulse.functions.timefn import event_time
from commentpulse.operators import enrich as enrich_ops
from commentpulse.operators import metrics, window, words
from commentpulse.schema import ARRIVAL_ORDER, SCORED_FIELDS
from commentpulse.sources import tables, workdir

ARRIVAL_KEY = ("timestamp", "partition", "offset")


def load_lexicon(spark: SparkSession, tables_dir: str) -> SentimentLexicon:
    return SentimentLexicon.from_frames(tables.lexicon(spark, tables_dir), tables.modifiers(spark, tables_dir))


def scored_messages(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ARRIVAL_KEY) -> DataFrame:
    """Scored rows of the captured topic, with ``keep`` topic columns first."""
    return enrich_ops.enrich(tables.topic_messages(spark, tables_dir), load_lexicon(spark, tables_dir), keep)


# --- record-level transforms -------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine raw fields of every topic message, with its partition and offset."""
    return enrich_ops.decode(tables.topic_messages(spark, tables_dir))


def clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned body and thread title of every decoded message."""
    decoded = decode_messages(spark, tables_dir)
    return decoded.select(
        "partition",
        "offset",
        clean_text("content").alias("content_clean"),
        clean_text("parent_post").alias("parent_post_clean"),
    )


def event_time_from_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every decoded message, or null when unusable."""
    decoded = decode_messages(spark, tables_dir)
    return decoded.select("partition", "offset", "created_utc", event_time("created_utc").alias("event_time"))


def _scored_every_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = load_lexicon(spark, tables_dir)
    decoded = decode_messages(spark, tables_dir)
    cleaned = decoded.select("partition", "offset", "type", clean_text("content").alias("content_clean"))
    return add_sentiment_score(cleaned, lex).drop("content_clean")


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment score of every message's cleaned body (0.0 for none)."""
    return _scored_every_message(spark, tables_dir).select("partition", "offset", "sentiment_score")


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label of every message."""
    scored = _scored_every_message(spark, tables_dir)
    return scored.select("partition", "offset", "sentiment_score", sentiment_label("sentiment_score").alias("sentiment_label"))


def weight_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type weight and weighted score of every message."""
    scored = _scored_every_message(spark, tables_dir).withColumn("weight", type_weight("type"))
    return scored.select(
        "partition", "offset", "type", "weight", (F.col("sentiment_score") * F.col("weight")).alias("weighted_score")
    )


def enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows: decoded, cleaned, filtered, scored, labelled, weighted and timed."""
    return scored_messages(spark, tables_dir, ("partition", "offset"))


def encode_scored_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored row as the JSON object the live feed carries."""
    scored = scored_messages(spark, tables_dir, ("partition", "offset"))
    return scored.select("partition", "offset", encode_json(SCORED_FIELDS).alias("value"))


def message_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages counted by the first reason enrichment drops them, or as kept."""
    return enrich_ops.drop_reason_counts(tables.topic_messages(spark, tables_dir))


# --- aggregates over all scored rows -----------------------------------------


def global_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.global_mean(scored_messages(spark, tables_dir, ()))


def community_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.community_mean(scored_messages(spark, tables_dir, ()))


def top_positive_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_communities(community_mean_sentiment(spark, tables_dir), 5, highest=True)


def top_negative_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_communities(community_mean_sentiment(spark, tables_dir), 5, highest=False)


def tokenize_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned tokens of every scored row's cleaned body."""
    return words.tokenize(scored_messages(spark, tables_dir, ("partition", "offset")))


def filter_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.filter_stop_words(tokenize_clean_text(spark, tables_dir))


def _kept_tokens(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    scored = scored_messages(spark, tables_dir, ARRIVAL_KEY)
    return words.filter_stop_words(words.tokenize(scored, keep=ARRIVAL_KEY + extra))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept word and where it first appeared."""
    counts = words.word_counts(_kept_tokens(spark, tables_dir))
    return counts.select(
        "word",
        "n",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("first.pos").cast("int").alias("first_pos"),
    )


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(words.word_counts(_kept_tokens(spark, tables_dir)), 10)


def top_words_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _kept_tokens(spark, tables_dir, ("subreddit",)).filter(F.col("subreddit").isNotNull())
    counts = words.word_counts(toks, by=("subreddit",))
    return words.top_words(counts, 10, by=("subreddit",))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sentiment_distribution(scored_messages(spark, tables_dir, ()))


def community_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.community_summary(scored_messages(spark, tables_dir, ()))


def community_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.volume_trend(scored_messages(spark, tables_dir, ()), "1 hour")


def hourly_platform_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.platform_trend(scored_messages(spark, tables_dir, ()), "1 hour")


def daily_top_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_top_communities(scored_messages(spark, tables_dir, ()), 5)


def community_sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a community's mood moves: its mean each day against its previous active day."""
    return metrics.community_shifts(scored_messages(spark, tables_dir, ()))


def thread_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.thread_sentiment(scored_messages(spark, tables_dir, ()))


# --- the latest-arrivals window ------------------------------------------------


def latest_comments(spark: SparkSession, tables_dir: str, n: int = 3000) -> DataFrame:
    """The ``n`` scored rows that arrived last on the topic."""
    return _latest_with_time(spark, tables_dir, n).select(*window.WINDOW_COLUMNS)


def _latest_with_time(spark: SparkSession, tables_dir: str, n: int = 3000) -> DataFrame:
    lex = load_lexicon(spark, tables_dir)

    def scored(raw: DataFrame) -> DataFrame:
        return enrich_ops.enrich(raw, lex, ARRIVAL_KEY)

    latest = window.latest_derived_rows(tables.topic_messages(spark, tables_dir), scored, n, ARRIVAL_ORDER)
    return latest.select("timestamp", *window.WINDOW_COLUMNS)


def min_rows_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window.min_rows_gate(latest_comments(spark, tables_dir), 10)


def latest_top_positive_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    gated = window.min_rows_gate(latest_comments(spark, tables_dir), 10)
    return metrics.top_communities(metrics.community_mean(gated), 5, highest=True)


def latest_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    gated = window.min_rows_gate(latest_comments(spark, tables_dir), 10)
    labelled = gated.withColumn("sentiment_label", sentiment_label("sentiment_score"))
    return metrics.sentiment_distribution(labelled)


def archive_report(archive: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Dashboard metrics over archived rows with ``start <= event_time < end``.

    The range is a plain filter on ``event_time``, which Parquet scans push down
    (and prune by, when the archive is partitioned by date).
    """
    in_range = archive.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    if "event_date" in archive.columns:
        first, last = (time.astimezone(timezone.utc).date() for time in (start, end))
        days = F.col("event_date").between(F.lit(first), F.lit(last))
        in_range = in_range.filter(days)
    return window.dashboard_metrics(in_range)


def write_report_archive(scored: DataFrame, path: str) -> None:
    """Append scored rows to a Parquet archive partitioned by UTC event date.

    The raw order key stays with each row, so reports can break ties by
    arrival; a date range then reads only the folders of its days.  Rebalancing
    makes few files a day, however many tasks scored the rows.
    """
    dated = scored.withColumn("event_date", metrics.utc_day("event_time")).hint("rebalance", "event_date")
    dated.write.mode("append").partitionBy("event_date").parquet(path)


REPORT_START = datetime(2026, 4, 3, tzinfo=timezone.utc)
REPORT_END = datetime(2026, 4, 10, tzinfo=timezone.utc)


def archive_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard metrics over archived rows of 2026-04-03 up to 2026-04-10 (UTC)."""
    path = workdir.run_dir(spark, "report-archive")
    write_report_archive(scored_messages(spark, tables_dir, ARRIVAL_KEY), path)
    return archive_report(spark.read.parquet(path), REPORT_START, REPORT_END)
