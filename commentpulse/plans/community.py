"""Reports on people and topics: who takes part, for how long, and what sets communities and days apart."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from commentpulse.operators import audience, contrast, intervals, sessions
from commentpulse.plans.batch import scored_messages
from commentpulse.sources.workdir import Scratch


def _utc(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 4, day, hour, tzinfo=timezone.utc)


#: The first two weeks of April 2026, one week within them, and one afternoon.
REPORT_RANGES = [(_utc(1), _utc(15)), (_utc(3), _utc(10)), (_utc(10, 6), _utc(10, 18))]


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each author's sittings last, where they write, and whether their mood turns."""
    return sessions.author_sessions(scored_messages(spark, tables_dir))


def distinct_authors_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per community and overall in the report ranges, from stored hourly summaries alone."""
    hourly = audience.hourly_authors(scored_messages(spark, tables_dir, ()))
    return audience.authors_in_ranges(Scratch(spark, "hourly-authors").store(hourly, "hours"), REPORT_RANGES)


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each community apart from all others."""
    return contrast.distinctive_words(scored_messages(spark, tables_dir, ()))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that rise most each day against the week before."""
    return contrast.trending_words(scored_messages(spark, tables_dir, ()))


def mean_score_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An interval for each community's mean score, and its chance of a top or bottom place."""
    return intervals.mean_score_intervals(scored_messages(spark, tables_dir, ()))
