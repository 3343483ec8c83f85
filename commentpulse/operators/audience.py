"""How many people took part, answered for any range of hours from small stored summaries.

Each hour and community keeps a count of its comments and a sketch of its
authors.  A sketch takes a few kilobytes however many authors it covers, and
sketches of several hours or communities merge without counting anyone twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's cells: a standard error of about 1.6%.
SKETCH_BITS = 12


def hourly_authors(scored: DataFrame) -> DataFrame:
    """``hour, subreddit, n, authors``: one summary per UTC hour of event time and community."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    author = F.when(F.col("author") != "", F.col("author"))
    return scored.groupBy(hour.alias("hour"), "subreddit").agg(
        F.count("*").alias("n"), F.hll_sketch_agg(author, SKETCH_BITS).alias("authors")
    )


def authors_in_ranges(hourly: DataFrame, ranges: list[tuple[datetime, datetime]]) -> DataFrame:
    """``range_start, range_end, subreddit, n, n_authors`` for each range (its end not included) and community.

    The row without a community covers all comments of the range.  Ranges
    begin and end on whole hours.
    """
    spans = F.array(*[F.struct(F.lit(start).alias("range_start"), F.lit(end).alias("range_end")) for start, end in ranges])
    within = F.filter(spans, lambda span: (F.col("hour") >= span["range_start"]) & (F.col("hour") < span["range_end"]))
    in_range = hourly.select(F.inline(within), "subreddit", "n", "authors")
    levels = F.explode(F.array(F.lit(False), F.lit(True))).alias("whole")
    both = in_range.select("*", levels).filter(F.col("whole") | F.col("subreddit").isNotNull())
    both = both.withColumn("subreddit", F.when(~F.col("whole"), F.col("subreddit")))
    merged = both.groupBy("range_start", "range_end", "whole", "subreddit").agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("n_authors")
    )
    return merged.drop("whole")
