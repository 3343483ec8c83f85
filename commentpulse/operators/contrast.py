"""Words that tell one group of comments from the others.

A comment has a word or not, however often.  For a group and a word, comments
fall into four cells (in the group or not, with the word or not); the score is
the log-likelihood ratio of that table, so frequent words that are spread
evenly score near zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.operators.metrics import rank_rows, utc_day
from commentpulse.operators.words import filter_stop_words

#: Days that a day's words are compared with.
WEEK = 7


def words_present(scored: DataFrame, *keep: str) -> DataFrame:
    """``keep, word``: one row for each distinct kept word of each comment."""
    words = F.array_distinct(F.split("content_clean", " "))
    return filter_stop_words(scored.select(*keep, F.explode(words).alias("word")))


def log_likelihood(inside: Column, outside: Column, all_inside: Column, all_outside: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the four cells."""
    inside, outside, all_inside, all_outside = (c.cast("double") for c in (inside, outside, all_inside, all_outside))
    total, having = all_inside + all_outside, inside + outside

    def cell(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.ln(count * total / (row * column))).otherwise(F.lit(0.0))

    return 2 * (
        cell(inside, all_inside, having)
        + cell(outside, all_outside, having)
        + cell(all_inside - inside, all_inside, total - having)
        + cell(all_outside - outside, all_outside, total - having)
    )


def most_telling(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` highest scoring words of each group that are more common in it than outside.

    ``counts`` has ``group, word, inside, outside, all_inside, all_outside``.
    """
    inside, outside, all_inside, all_outside = (F.col(c) for c in ("inside", "outside", "all_inside", "all_outside"))
    wide = "decimal(19, 0)"
    common = inside.cast(wide) * all_outside.cast(wide) > outside.cast(wide) * all_inside.cast(wide)
    scored = counts.filter(common).withColumn("score", log_likelihood(inside, outside, all_inside, all_outside))
    ranked = rank_rows(scored, [F.desc("score"), F.asc("word")], k, [group])
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "inside", "outside", "score")


def distinctive_words(scored: DataFrame, k: int = 10, key: str = "subreddit") -> DataFrame:
    """``key, rank, word, n_inside, n_outside, score``: what sets each community apart from all others."""
    named = scored.filter(F.col(key).isNotNull())
    counts = words_present(named, key).groupBy(key, "word").agg(F.count("*").alias("inside"))
    everywhere = counts.groupBy("word").agg(F.sum("inside").alias("everywhere"))
    sizes = named.groupBy(key).agg(F.count("*").alias("all_inside"))
    sizes = sizes.withColumn("all_outside", F.sum("all_inside").over(Window.partitionBy()) - F.col("all_inside"))
    table = counts.join(everywhere, "word").join(sizes, key).withColumn("outside", F.col("everywhere") - F.col("inside"))
    return most_telling(table, key, k).withColumnsRenamed({"inside": "n_inside", "outside": "n_outside"})


def trending_words(scored: DataFrame, k: int = 10, days: int = WEEK) -> DataFrame:
    """``day, rank, word, n_day, n_before, score``: what rises most each UTC day against the ``days`` before it."""
    dated = scored.withColumn("day", utc_day("event_time"))
    counts = words_present(dated, "day").groupBy("day", "word").agg(F.count("*").alias("inside"))
    sizes = dated.groupBy("day").agg(F.count("*").alias("all_inside"))

    def before(daily: DataFrame, count: str, name: str, *by: str) -> DataFrame:
        """What the days before each day add up to; every day counts for those that follow it."""
        later = F.explode(F.sequence(F.lit(1), F.lit(days)))
        moved = daily.select(*by, count, "day", later.alias("ahead")).withColumn("day", F.date_add("day", F.col("ahead")))
        return moved.groupBy("day", *by).agg(F.sum(count).alias(name))

    table = counts.join(before(counts, "inside", "outside", "word"), ["day", "word"], "left").fillna(0, ["outside"])
    table = table.join(sizes, "day").join(before(sizes, "all_inside", "all_outside"), "day")
    return most_telling(table, "day", k).withColumnsRenamed({"inside": "n_day", "outside": "n_before"})
