"""Producer-side transforms: comment records to raw messages.

A comment record (from the CSV dump) becomes a nine-field raw message: blank
and deleted bodies are dropped, the rest get gapless ids in file order and
the ingest wall clock as their creation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.timefn import wall_clock_epoch

# Constants the producer writes into every message it builds from the dump.
DUMP_AUTHOR = "kaggle_user"
DUMP_TYPE = "comment"
MISSING_COMMUNITY = "unknown"
DELETED_MARKERS = ("[deleted]",)
# A character that is not white space: Unicode White_Space and U+001C-U+001F
# count as blank, as Python's str.isspace() has it.
NON_SPACE = r"(?U)[^\s\x1C-\x1F]"

# Rows per numbering block: the row_number of a block runs in one task.
ID_BLOCK_ROWS = 1 << 20


def map_comments(df: DataFrame, keep: tuple[str, ...] = ("file_name", "record_no")) -> DataFrame:
    """Comment records to raw-message fields (all but ``created_utc`` and ``comment_id``).

    ``subreddit`` is the record's, ``''`` when null or empty, and ``unknown``
    when the records have no subreddit column at all; ``content`` is the body
    unchanged (null when there is no body column).
    """
    if "subreddit" in df.columns:
        community = F.coalesce(F.col("subreddit"), F.lit(""))
    else:
        community = F.lit(MISSING_COMMUNITY)
    body = F.col("body") if "body" in df.columns else F.lit(None).cast("string")
    return df.select(
        *keep,
        community.alias("subreddit"),
        F.lit(DUMP_AUTHOR).alias("author"),
        body.alias("content"),
        F.lit("").alias("parent_post"),
        F.lit(DUMP_TYPE).alias("type"),
        F.lit("").alias("parent_id"),
        F.lit("").alias("link_id"),
    )


def has_content(c: Column | str = "content", markers: tuple[str, ...] = DELETED_MARKERS) -> Column:
    """True for a body that is not null, not blank and not exactly a marker."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(NON_SPACE) & ~col.isin(*markers), F.lit(False))


def drop_blank_deleted(df: DataFrame, c: str = "content", markers: tuple[str, ...] = DELETED_MARKERS) -> DataFrame:
    return df.filter(has_content(c, markers))


def sequence_ids(
    df: DataFrame,
    order: list[str],
    prefix: str = "m_",
    out: str = "comment_id",
    position: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """``df`` plus ``out``: ``prefix`` and the row's 0-based position in ``order``.

    With ``position`` set, the position itself is kept in that column as well;
    with ``total`` set, every row has the number of all rows in that column.

    Positions are gapless and unique.  Rows are cut into blocks of the order
    key, each at most ``ID_BLOCK_ROWS`` rows; block sizes are counted (one small
    row per block), their running start is summed over that small table, and
    each row adds its number within its block.  No task ever numbers more
    than one block, so a file or copy holding a third of all rows is spread
    over many tasks.
    """
    *lead, last = order
    blocked = df.withColumn("_blk", F.floor(F.col(last) / F.lit(ID_BLOCK_ROWS)))
    keys = [*lead, "_blk"]
    sizes = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per block: the running sum sees a table far smaller than the data.
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select(
        *keys,
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_start"),
        F.sum("_cnt").over(everything).alias("_total"),
    )
    # No broadcast hint: adaptive execution measures the start table once it
    # is built and broadcasts it only when it is actually small.
    within = Window.partitionBy(*keys).orderBy(F.col(last))
    numbered = blocked.join(starts, keys).withColumn("_pos", F.col("_start") + F.row_number().over(within) - 1)
    numbered = numbered.withColumn(out, F.concat(F.lit(prefix), F.col("_pos").cast("string")))
    if position:
        numbered = numbered.withColumnRenamed("_pos", position)
    if total:
        numbered = numbered.withColumnRenamed("_total", total)
    return numbered.drop("_blk", "_start", "_total", "_pos")


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the session's shuffle partitions, for work that grows its rows many times.

    The fixed number keeps adaptive execution from joining partitions that are small only until then.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def replicate(df: DataFrame, times: int = 50, out: str = "copy") -> DataFrame:
    """``out`` from 0 to ``times - 1`` and every row of ``df`` once per copy.

    Copies are generated inside the scan's stage, with no join or union, so
    the input is read once whatever ``times`` is.
    """
    return df.select(F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(out), "*")


def stamp_ingest_time(df: DataFrame, now: Column | None = None) -> DataFrame:
    """``created_utc``: the ingest wall clock (or ``now``) in fractional epoch seconds."""
    return df.withColumn("created_utc", wall_clock_epoch(now))
