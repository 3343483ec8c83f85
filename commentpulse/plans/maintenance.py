"""Upkeep of the scored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from commentpulse.functions.sentiment import SentimentLexicon, add_sentiment_score, sentiment_label
from commentpulse.operators.metrics import exact_mean, utc_day
from commentpulse.schema import RAW_FIELDS, SCORED_FIELDS, SCORED_SCHEMA
from commentpulse.streaming.versions import Versions, complete_versions, read_latest_version, read_version

DATED_SCHEMA = StructType([*SCORED_SCHEMA.fields, StructField("event_date", DateType())])


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DATED_SCHEMA).parquet(path)


def compact_archive(archive: DataFrame, target: str) -> None:
    """Write ``archive`` to the new folder ``target``, divided by UTC event date.

    Rows equal in all nine raw fields are one message sent again; one stays.
    Rebalancing makes few files a day and still splits a very large day.  The
    old archive is only read, so it stays whole if the job fails.
    """
    rows = archive.select(*SCORED_FIELDS).dropDuplicates(RAW_FIELDS)
    dated = rows.withColumn("event_date", utc_day("event_time")).hint("rebalance", "event_date")
    dated.write.partitionBy("event_date").parquet(target)


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows of an archive kept as versions under ``root``: those of its newest complete version."""
    return read_version(spark, root, SCORED_SCHEMA).select(*SCORED_FIELDS)


def rescore_archive(spark: SparkSession, root: str, lexicon: SentimentLexicon) -> DataFrame:
    """Score the archive under ``root`` again by ``lexicon``; return how each community's mood changes.

    Score, label and weighted score are new, the other columns stay as stored,
    and so do repeated rows.  The result is a new version, which readers see
    once it is complete; until then, and if the job fails, they see the old
    one.  Each row also keeps its previous score and label, so the report
    reads five columns of the new version and pairs no rows.
    """
    stored = read_versioned(spark, root)
    previous = stored.withColumns({"previous_score": F.col("sentiment_score"), "previous_label": F.col("sentiment_label")})
    scored = add_sentiment_score(previous, lexicon).withColumns(
        {
            "sentiment_label": sentiment_label("sentiment_score"),
            "weighted_score": F.col("sentiment_score") * F.col("weight"),
        }
    )
    number = max(complete_versions(spark, root), default=-1) + 1
    Versions(root).write(scored.select(*SCORED_FIELDS, "previous_score", "previous_label"), number)
    return mood_changes(read_latest_version(spark, root))


def mood_changes(rescored: DataFrame, key: str = "subreddit") -> DataFrame:
    """Per community: its rows, mean score before and after, and rows whose label changed."""
    relabelled = ~F.col("sentiment_label").eqNullSafe(F.col("previous_label"))
    return (
        rescored.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_mean("previous_score").alias("old_avg_score"),
            exact_mean("sentiment_score").alias("new_avg_score"),
            F.count_if(relabelled).alias("n_relabelled"),
        )
    )
