"""Community totals served from two views: archived comments and those that came since.

The batch view totals what arrived before a boundary, the live view what
arrived from it on.  Arrival decides, never event time, so every comment is
in exactly one of them, wherever the boundary lies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commentpulse.operators.metrics import SCORE_UNITS, score_units
from commentpulse.streaming.aggregates import result_writer

TOTALS_SCHEMA = "subreddit string, n bigint, units bigint"


def community_totals(scored: DataFrame) -> DataFrame:
    """Rows and summed score, in whole ten-thousandths, of each community."""
    named = scored.filter(F.col("subreddit").isNotNull())
    return named.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"), F.sum(score_units()).alias("units"))


def batch_view(archive: DataFrame, boundary: datetime) -> DataFrame:
    return community_totals(archive.filter(F.col("timestamp") < F.lit(boundary)))


def live_view_writer(feed: DataFrame, boundary: datetime, table: str, checkpoint: str) -> DataStreamWriter:
    """Keep the totals of feed messages since ``boundary``; one delivered again counts once.

    The state holds the order key of every message since the boundary.  Each
    batch run starts a new view with a later boundary, which bounds it.
    """
    recent = feed.filter(F.col("timestamp") >= F.lit(boundary)).dropDuplicates(["partition", "offset"])
    return result_writer(community_totals(recent), table, checkpoint)


def merged_totals(batch: DataFrame, live: DataFrame) -> DataFrame:
    """``subreddit, n_batch, n_live, avg_score`` over both views together."""
    both = batch.withColumn("live", F.lit(0)).unionByName(live.withColumn("live", F.lit(1)))
    return both.groupBy("subreddit").agg(
        F.sum(F.col("n") * (1 - F.col("live"))).alias("n_batch"),
        F.sum(F.col("n") * F.col("live")).alias("n_live"),
        (F.sum("units") / (F.sum("n") * F.lit(float(SCORE_UNITS)))).alias("avg_score"),
    )
