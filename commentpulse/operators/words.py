"""Word statistics over cleaned comment text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.operators.metrics import rank_rows

# The dashboard's English stop words: 73 distinct words, compared exactly.
STOP_WORDS = frozenset(
    """
    a about after all also and are as because been being but could does don't dont even
    for from going have i if in into is it it's just know like make more much my need not
    of on only other people please really should some someone still than that that's the
    their them then there they think this time to very wants we were what when will with
    would you you're your
    """.split()
)
MIN_WORD_LENGTH = 4

# More than the positions of any text: packs an offset and a position in one number.
POSITIONS = 10**10


def tokenize(scored: DataFrame, text: str = "content_clean", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep, pos, word``: one row per space-separated token, punctuation kept."""
    exploded = scored.select(*keep, F.posexplode(F.split(F.col(text), " ")).alias("pos", "word"))
    return exploded.filter(F.length("word") > 0)


def filter_stop_words(
    tokens: DataFrame,
    stop_words: frozenset[str] | set[str] = STOP_WORDS,
    min_len: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Tokens with at least ``min_len`` characters that are not stop words."""
    return tokens.filter((F.length("word") >= min_len) & ~F.col("word").isin(*sorted(stop_words)))


def word_counts(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by, word, n, first``: occurrences of each word and its first appearance.

    ``first`` is the least ``(timestamp, partition, offset, pos)`` among the
    word's occurrences.  Within a topic partition time rises with the offset,
    so the least time, and the least offset and position packed in one number,
    are those of the first occurrence there.  Such fixed-width values can be
    aggregated by hashing; the tuples are compared only among the few rows
    that remain for each word.
    """
    per_partition = tokens.groupBy(*by, "word", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("timestamp"),
        F.min(F.col("offset").cast("decimal(38,0)") * POSITIONS + F.col("pos")).cast("decimal(38,0)").alias("place"),
    )
    offset = F.expr(f"place div {POSITIONS}").alias("offset")
    pos = (F.col("place") % POSITIONS).cast("int").alias("pos")
    return per_partition.groupBy(*by, "word").agg(
        F.sum("n").alias("n"), F.min(F.struct("timestamp", "partition", offset, pos)).alias("first")
    )


def top_words(counts: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """``by, rank, word, n``: most frequent words, ties to the first seen."""
    ranked = rank_rows(counts, [F.col("n").desc(), F.col("first").asc()], k, list(by) or None)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "word", "n")
