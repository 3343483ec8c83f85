"""Author sessions: runs of comments with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.operators.metrics import SCORE_UNITS, score_units
from commentpulse.schema import ARRIVAL_ORDER

PAUSE_MINUTES = 30


def author_sessions(scored: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``author, session_start, session_end, n, n_communities, avg_score, score_change`` per session.

    A new session begins where an author's event time is more than
    ``pause_minutes`` after their comment before.  Comments in the same slot of
    that length are always in one session, so rows are first added up per
    author, slot and community; only slots are then put in order.  An author
    who writes most of all comments for weeks has a few thousand slots.
    """
    pause = pause_minutes * 60_000_000
    micros = F.unix_micros("event_time")
    units = score_units().alias("units")
    written = scored.filter(F.col("author") != "").select(
        "author",
        "subreddit",
        F.floor(micros / F.lit(pause)).alias("slot"),
        F.struct(micros.alias("at"), *ARRIVAL_ORDER, units).alias("row"),
        units,
    )
    parts = written.groupBy("author", "slot", "subreddit").agg(
        F.count("*").alias("n"), F.sum("units").alias("units"), F.min("row").alias("first"), F.max("row").alias("last")
    )
    slots = parts.groupBy("author", "slot").agg(F.min("first.at").alias("start"), F.max("last.at").alias("end"))
    ordered = Window.partitionBy("author").orderBy("slot")
    begins = F.col("start") - F.lag("end").over(ordered)
    opened = slots.withColumn("opens", F.when(begins.isNull() | (begins > pause), F.col("start")))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = opened.select("author", "slot", F.max("opens").over(so_far).alias("session"))
    return (
        parts.join(placed, ["author", "slot"])
        .groupBy("author", "session", "subreddit")
        .agg(F.sum("n").alias("n"), F.sum("units").alias("units"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("author", "session")
        .agg(
            F.sum("n").alias("n"),
            F.count("subreddit").alias("n_communities"),
            F.sum("units").alias("units"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .select(
            "author",
            F.timestamp_micros("session").alias("session_start"),
            F.timestamp_micros("last.at").alias("session_end"),
            "n",
            "n_communities",
            (F.col("units") / (F.col("n") * F.lit(float(SCORE_UNITS)))).alias("avg_score"),
            ((F.col("last.units") - F.col("first.units")) / F.lit(float(SCORE_UNITS))).alias("score_change"),
        )
    )
