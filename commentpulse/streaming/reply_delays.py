"""How often and how soon comments are answered, kept up on the stream.

Comments and replies are read as two streams and joined where a reply comes
within the time limit.  Both carry a watermark, so the join forgets a comment
once no reply to it can still count, and a reply once its comment cannot still
come.  Every answer is appended to a table by the file sink, once each, and the
number of comments is a small running total.  The report reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentpulse.streaming.aggregates import result_writer
from commentpulse.streaming.versions import read_version

ANSWER_HOURS = 48
#: How far messages may come behind later ones.
LATENESS = "1 day"

BY = ["subreddit", "sentiment_label"]
TOTALS_SCHEMA = "subreddit string, sentiment_label string, n bigint"
ANSWERS_SCHEMA = "partition int, offset bigint, subreddit string, sentiment_label string, asked_at timestamp, replied_at timestamp"


def answered(comments: DataFrame, replies: DataFrame, hours: int = ANSWER_HOURS, lateness: str = LATENESS) -> DataFrame:
    """Each comment (``partition, offset, timestamp``) with each reply that names it in time.

    The state holds a waiting comment once, and of a reply its time and what it answers.
    """
    asked = comments.filter(F.col("subreddit").isNotNull()).select(
        "partition", "offset", *BY, F.col("timestamp").alias("asked_at")
    )
    told = replies.filter(F.col("parent_offset").isNotNull()).select(
        F.col("parent_partition").alias("to_partition"),
        F.col("parent_offset").alias("to_offset"),
        F.col("timestamp").alias("replied_at"),
    )
    in_time = F.expr(
        "partition = to_partition AND offset = to_offset"
        f" AND replied_at >= asked_at AND replied_at <= asked_at + interval {hours} hours"
    )
    joined = asked.withWatermark("asked_at", lateness).join(told.withWatermark("replied_at", lateness), in_time)
    return joined.select("partition", "offset", *BY, "asked_at", "replied_at")


def start(comments: DataFrame, replies: DataFrame, tables: str, checkpoints: str) -> list[StreamingQuery]:
    """Bring the tables under ``tables`` up to all input now there; started again, both queries go on where they stopped."""
    answers = (
        answered(comments, replies)
        .writeStream.format("parquet")
        .option("path", f"{tables}/answers")
        .option("checkpointLocation", f"{checkpoints}/answers")
    )
    totals = comments.filter(F.col("subreddit").isNotNull()).groupBy(*BY).agg(F.count("*").alias("n"))
    counted = result_writer(totals, f"{tables}/totals", f"{checkpoints}/totals")
    return [writer.trigger(availableNow=True).start() for writer in (answers, counted)]


def report(totals: DataFrame, answers: DataFrame) -> DataFrame:
    """``subreddit, sentiment_label, n, n_answered, avg_minutes``; only the first reply to a comment counts."""
    first = answers.groupBy("partition", "offset", *BY, "asked_at").agg(F.min("replied_at").alias("replied_at"))
    waited = F.sum(F.unix_micros("replied_at") - F.unix_micros("asked_at"))
    delays = first.groupBy(*BY).agg(F.count("*").alias("n_answered"), (waited / F.count("*") / F.lit(60e6)).alias("avg_minutes"))
    return totals.join(delays, BY, "left").select(*BY, "n", F.coalesce("n_answered", F.lit(0)).alias("n_answered"), "avg_minutes")


def read_report(spark, tables: str) -> DataFrame:
    answers = spark.read.schema(ANSWERS_SCHEMA).parquet(f"{tables}/answers")
    return report(read_version(spark, f"{tables}/totals", TOTALS_SCHEMA), answers)
