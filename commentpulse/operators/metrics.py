"""Aggregations and rankings over scored rows.

Means are computed exactly: scores carry four decimals, so they are summed as
whole ten-thousandths in a 64-bit integer and divided once.  The result is the
correctly rounded mean whatever the partitioning or summation order, which
keeps results reproducible across cluster layouts.

All groupings aggregate partially on the map side before they shuffle, so a
community or thread holding a third of the rows still sends one partial row
per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_UNITS = 10_000  # sentiment scores have four decimals
WEIGHTED_UNITS = 100_000  # a score times 1.5 has at most five


def exact_mean(c: Column | str, units: int = SCORE_UNITS) -> Column:
    """Mean of a column whose values are multiples of ``1 / units``; null when empty."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(F.round(col * F.lit(units)).cast("long"))
    n = F.count(col)
    return F.when(n > 0, total / (n * F.lit(float(units))))


def score_units(score: str = "sentiment_score") -> Column:
    """A score in whole ten-thousandths, which add up exactly."""
    return F.round(F.col(score) * F.lit(SCORE_UNITS)).cast("long")


def global_mean(scored: DataFrame, score: str = "sentiment_score") -> DataFrame:
    """``avg_score`` over all rows; no row when there are none."""
    return (
        scored.agg(F.count(F.lit(1)).alias("_n"), exact_mean(score).alias("avg_score"))
        .filter(F.col("_n") > 0)
        .select("avg_score")
    )


def community_mean(scored: DataFrame, key: str = "subreddit", score: str = "sentiment_score") -> DataFrame:
    """``key, avg_score`` per non-null community (exact text)."""
    return scored.filter(F.col(key).isNotNull()).groupBy(key).agg(exact_mean(score).alias("avg_score"))


def rank_rows(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition``), with ``rank`` from 1.

    Without a partition the input is first cut to ``k`` rows with a top-k sort,
    so the final numbering sees only those rows.  With a partition, the
    ``rank <= k`` filter lets Spark place a partial group limit before the
    shuffle, so a large group never sends more than ``k`` rows per task.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_communities(stats: DataFrame, k: int = 5, highest: bool = True, key: str = "subreddit") -> DataFrame:
    """``rank, key, avg_score``: the k highest (or lowest) means, ties by name."""
    by_score = F.col("avg_score").desc() if highest else F.col("avg_score").asc()
    ranked = rank_rows(stats, [by_score, F.col(key).asc()], k)
    return ranked.select(F.col("rank").cast("int"), key, "avg_score")


def sentiment_distribution(scored: DataFrame, key: str = "subreddit", label: str = "sentiment_label") -> DataFrame:
    """``key, label, n, share`` per community and occurring label."""
    counts = scored.filter(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(key))
    return counts.withColumn("share", F.col("n") / total).select(key, label, "n", "share")


def label_counts(label: str = "sentiment_label") -> list[Column]:
    return [
        F.count_if(F.col(label) == "positive").alias("n_positive"),
        F.count_if(F.col(label) == "negative").alias("n_negative"),
        F.count_if(F.col(label) == "neutral").alias("n_neutral"),
    ]


def community_summary(scored: DataFrame, key: str = "subreddit") -> DataFrame:
    """Volume, mean score, mean weighted score and label counts per community."""
    return (
        scored.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_mean("sentiment_score").alias("avg_score"),
            exact_mean("weighted_score", WEIGHTED_UNITS).alias("avg_weighted_score"),
            *label_counts(),
        )
    )


def volume_trend(scored: DataFrame, width: str = "1 hour", slide: str | None = None, key: str = "subreddit") -> DataFrame:
    """``window_start, window_end, key, n, avg_score`` per event-time window and community.

    Windows are aligned to the epoch, so hourly windows start on whole UTC hours.
    """
    win = F.window("event_time", width) if slide is None else F.window("event_time", width, slide)
    return (
        scored.filter(F.col(key).isNotNull())
        .groupBy(win.alias("w"), key)
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("sentiment_score").alias("avg_score"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            key,
            "n",
            "avg_score",
        )
    )


def platform_trend(scored: DataFrame, width: str = "1 hour") -> DataFrame:
    """``window_start, n, avg_score, n_positive, n_negative`` per event-time window."""
    return (
        scored.groupBy(F.window("event_time", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_mean("sentiment_score").alias("avg_score"),
            F.count_if(F.col("sentiment_label") == "positive").alias("n_positive"),
            F.count_if(F.col("sentiment_label") == "negative").alias("n_negative"),
        )
        .select(F.col("w.start").alias("window_start"), "n", "avg_score", "n_positive", "n_negative")
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def daily_top_communities(scored: DataFrame, k: int = 5, key: str = "subreddit") -> DataFrame:
    """``day, side, rank, key, avg_score``: per UTC day, the k most positive and most negative."""
    daily = (
        scored.filter(F.col(key).isNotNull())
        .groupBy(utc_day("event_time").alias("day"), key)
        .agg(exact_mean("sentiment_score").alias("avg_score"))
    )
    pos = rank_rows(daily, [F.col("avg_score").desc(), F.col(key).asc()], k, ["day"]).withColumn("side", F.lit("positive"))
    neg = rank_rows(daily, [F.col("avg_score").asc(), F.col(key).asc()], k, ["day"]).withColumn("side", F.lit("negative"))
    cols = ["day", "side", F.col("rank").cast("int").alias("rank"), key, "avg_score"]
    return pos.select(*cols).unionByName(neg.select(*cols))


def community_shifts(scored: DataFrame, key: str = "subreddit") -> DataFrame:
    """Each community's mean per UTC day against its previous day with rows.

    ``z`` is the change in standard errors (two-sample, unequal variances),
    null where either day has one row or neither day's scores vary.  Sums of
    squares are exact decimals, so equal scores have a variance of exactly 0.
    """
    units = score_units()
    daily = (
        scored.filter(F.col(key).isNotNull())
        .groupBy(key, utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(units).alias("total"), F.sum(units * units).alias("squares"))
    )
    n, total, squares = (F.col(c).cast("decimal(19,0)") for c in ("n", "total", "squares"))
    spread = (n * squares - total * total).cast("double") / (F.lit(float(SCORE_UNITS)) * SCORE_UNITS)
    size = F.col("n").cast("double")
    means = daily.select(
        key,
        "day",
        "n",
        (F.col("total") / (F.col("n") * F.lit(float(SCORE_UNITS)))).alias("avg_score"),
        # The squared standard error of the mean: sample variance / n.
        F.when(F.col("n") > 1, spread / (size * size * (size - 1))).alias("error"),
    )
    days = Window.partitionBy(key).orderBy("day")
    pairs = means.select(
        "*", *[F.lag(c).over(days).alias(f"previous_{c}") for c in ("day", "avg_score", "error")]
    ).filter(F.col("previous_day").isNotNull())
    error = F.col("error") + F.col("previous_error")
    z = F.when(error > 0, (F.col("avg_score") - F.col("previous_avg_score")) / F.sqrt(error))
    return pairs.select(key, "day", "n", "avg_score", "previous_day", "previous_avg_score", F.round(z, 4).alias("z"))


def vote(score: Column | str) -> Column:
    """A vote score given as text: a finite decimal number, spaces around it ignored; else null."""
    text = F.trim(F.col(score) if isinstance(score, str) else score)
    number = F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def votes_by_sentiment(records: DataFrame, key: str = "subreddit", label: str = "sentiment_label") -> DataFrame:
    """Votes and share of controversial records per community and label."""
    judged = F.count_if(F.col("controversiality").isin("0", "1"))
    return (
        records.withColumn("vote", vote("score"))
        .groupBy(key, label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("vote").alias("n_voted"),
            F.avg("vote").alias("avg_votes"),
            F.median("vote").alias("median_votes"),
            F.when(judged > 0, F.count_if(F.col("controversiality") == "1") / judged).alias("controversial_share"),
        )
    )


def thread_sentiment(scored: DataFrame, thread: str = "link_id", key: str = "subreddit") -> DataFrame:
    """Per thread: its communities, volume, mean score and first and last event time."""
    return (
        scored.filter(F.col(thread).isNotNull() & (F.col(thread) != ""))
        .groupBy(thread)
        .agg(
            F.array_sort(F.collect_set(key)).alias("subreddits"),
            F.count(F.lit(1)).alias("n"),
            exact_mean("sentiment_score").alias("avg_score"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
