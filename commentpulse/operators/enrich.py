"""The enrichment chain: raw topic messages to scored rows.

Every step is a narrow, row-local transformation, so the same function serves
a batch DataFrame and a streaming one, and a batch plan is a single stage with
no shuffle.  Filters sit right after the columns they test are computed, so
dropped rows are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.codec import decode_value, is_undecodable
from commentpulse.functions.sentiment import (
    DEFAULT_RULES,
    ScoringRules,
    SentimentLexicon,
    add_sentiment_score,
    sentiment_label,
    type_weight,
)
from commentpulse.functions.text import clean_text
from commentpulse.functions.timefn import event_time
from commentpulse.schema import RAW_FIELDS, SCORED_FIELDS

# Columns of a topic row carried through enrichment to identify and order it.
TOPIC_KEY = ("partition", "offset")


def decode(messages: DataFrame, keep: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    """``keep`` columns and the nine raw fields of each message."""
    parsed = messages.select(*keep, decode_value("value").alias("_m"))
    return parsed.select(*keep, *[F.col("_m")[n].alias(n) for n in RAW_FIELDS])


def add_clean_text(decoded: DataFrame) -> DataFrame:
    return decoded.withColumns(
        {
            "content_clean": clean_text("content"),
            "parent_post_clean": clean_text("parent_post"),
        }
    )


def has_text(c: Column | str = "content_clean") -> Column:
    """True when cleaned text is neither null nor empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(col) > 0, F.lit(False))


def drop_empty_clean(df: DataFrame) -> DataFrame:
    return df.filter(has_text())


def drop_untimed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_time").isNotNull())


def score_rows(
    df: DataFrame,
    lexicon: SentimentLexicon,
    rules: ScoringRules = DEFAULT_RULES,
    processed_at: Column | None = None,
) -> DataFrame:
    """Add processing time, score, label, weight, weighted score and (if absent) event time."""
    stamped = df.withColumn("processed_at", F.current_timestamp() if processed_at is None else processed_at)
    scored = add_sentiment_score(stamped, lexicon, "content_clean", "sentiment_score", rules)
    labelled = scored.withColumns(
        {
            "sentiment_label": sentiment_label("sentiment_score"),
            "weight": type_weight("type"),
        }
    ).withColumn("weighted_score", F.col("sentiment_score") * F.col("weight"))
    if "event_time" in df.columns:
        return labelled
    return labelled.withColumn("event_time", event_time("created_utc"))


def usable_messages(messages: DataFrame, keep: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    """``keep``, the nine raw fields, cleaned body and title, and event time of
    every message with a non-empty cleaned body and a usable event time.

    The checks run on values computed once: each message becomes an array of
    at most one struct, filtered, and expanded by a generator.  A plain
    filter on the computed columns would be pushed below their projection by
    the optimizer and the cleaning recomputed there, before any repartition.
    """
    parsed = messages.select(*keep, decode_value("value").alias("_m"))
    m = F.col("_m")
    staged = F.struct(
        *[m[n].alias(n) for n in RAW_FIELDS],
        clean_text(m["content"]).alias("content_clean"),
        clean_text(m["parent_post"]).alias("parent_post_clean"),
        event_time(m["created_utc"]).alias("event_time"),
    )
    kept = F.filter(F.array(staged), lambda r: has_text(r["content_clean"]) & r["event_time"].isNotNull())
    return parsed.select(*keep, F.inline(kept))


def enrich(
    messages: DataFrame,
    lexicon: SentimentLexicon,
    keep: tuple[str, ...] = TOPIC_KEY,
    rules: ScoringRules = DEFAULT_RULES,
    processed_at: Column | None = None,
) -> DataFrame:
    """Scored rows of raw topic messages: ``keep`` columns then the 17 scored fields.

    A message is dropped when its cleaned body is null or empty, or when its
    event time is unusable.  Repeated messages stay separate rows.
    """
    scored = score_rows(usable_messages(messages, keep), lexicon, rules, processed_at)
    return scored.select(*keep, *SCORED_FIELDS)


def drop_reason(decoded_clean_timed: DataFrame) -> Column:
    """The first reason enrichment drops a message, or ``kept``."""
    return (
        F.when(is_undecodable(decoded_clean_timed), F.lit("undecodable"))
        .when(~has_text(), F.lit("no_text"))
        .when(F.col("event_time").isNull(), F.lit("no_time"))
        .otherwise(F.lit("kept"))
    )


def drop_reason_counts(messages: DataFrame) -> DataFrame:
    """``reason, n``: how many messages each first drop reason (or ``kept``) covers."""
    decoded = decode(messages, ())
    checked = decoded.select(
        *RAW_FIELDS,
        clean_text("content").alias("content_clean"),
        event_time("created_utc").alias("event_time"),
    )
    return checked.groupBy(drop_reason(checked).alias("reason")).agg(F.count(F.lit(1)).alias("n"))
