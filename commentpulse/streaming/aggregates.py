"""Stateful aggregates over the scored stream.

Both keep Spark's own streaming state in the query's checkpoint, so a
restart neither loses nor double-counts a micro-batch.  Partial aggregation
runs before the state shuffle, so a community holding a third of the rows
sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commentpulse.operators import metrics
from commentpulse.streaming.versions import Versions

# How long after an hour ends its window stays open for late comments.
DEFAULT_LATENESS = "2 days"


def community_means(scored: DataFrame) -> DataFrame:
    """``subreddit, n, avg_score``: running volume and exact mean per community."""
    return (
        scored.filter(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n"), metrics.exact_mean("sentiment_score").alias("avg_score"))
    )


def result_writer(result: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Write the complete ``result`` after every batch as a new version of ``table``.

    A replayed batch writes its version again, so the newest one is always
    the result after the latest committed batch.
    """
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(Versions(table).write)
        .option("checkpointLocation", checkpoint)
    )


def community_means_writer(scored: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Keep the newest version of ``table`` equal to the per-community means of all batches."""
    return result_writer(community_means(scored), table, checkpoint)


def volume_trend(scored: DataFrame, lateness: str = DEFAULT_LATENESS, width: str = "1 hour") -> DataFrame:
    """Per community and hourly event-time window: volume and mean score.

    A window is emitted once the watermark (latest event time seen minus
    ``lateness``) passes its end; rows later than that are not counted, which
    is what keeps the state bounded on an endless stream.
    """
    return metrics.volume_trend(scored.withWatermark("event_time", lateness), width)


def volume_trend_writer(
    scored: DataFrame, path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, every: str | None = None
) -> DataStreamWriter:
    """Append each closed hourly window to the Parquet table at ``path``."""
    writer = (
        volume_trend(scored, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(processingTime=every) if every else writer
