"""Trends, shares, rankings and the two-speed dashboard on small rows worked out by hand."""

import json
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from commentpulse.operators import metrics, words

START = datetime(2026, 4, 3, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)

#: Made-up scored rows: minutes after START, community, thread, score, text.
ROWS = [
    (0, "a", "t1", 0.5, "green tea green"),
    (59, "a", "t1", -0.1, "green cups"),
    (60, "a", "t2", 0.0, "cups"),
    (60, "A", "t1", 0.2, "green"),
    (61, "b", "", -0.4, "cold rain cold"),
    (1439, "b", None, -0.6, "rain"),
    (1440, "b", "t2", 0.3, "sunshine"),
    (30, None, "t1", 0.9, "nowhere"),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (0, place, START + timedelta(minutes=minute), community, thread, score, text)
        for place, (minute, community, thread, score, text) in enumerate(ROWS)
    ]
    schema = (
        "partition int, offset bigint, event_time timestamp, subreddit string, link_id string,"
        " sentiment_score double, content_clean string"
    )
    label = F.expr("case when sentiment_score >= 0.05 then 'positive' when sentiment_score <= -0.05 then 'negative' else 'neutral' end")
    frame = spark.createDataFrame(rows, schema).withColumn("timestamp", F.col("event_time")).withColumn("sentiment_label", label)
    return frame.withColumn("weighted_score", F.col("sentiment_score") * 1.5).repartition(3)


def utc(moment):
    return moment.astimezone(timezone.utc)


def test_hourly_volume_of_communities(scored):
    found = {(utc(r.window_start), r.subreddit): (r.n, r.avg_score) for r in metrics.volume_trend(scored).collect()}
    assert found == {
        (START, "a"): (2, 0.2),
        (START + HOUR, "a"): (1, 0.0),
        (START + HOUR, "A"): (1, 0.2),
        (START + HOUR, "b"): (1, -0.4),
        (START + 23 * HOUR, "b"): (1, -0.6),
        (START + 24 * HOUR, "b"): (1, 0.3),
    }


def test_hourly_volume_of_the_platform(scored):
    found = {utc(r.window_start): tuple(r)[1:] for r in metrics.platform_trend(scored).collect()}
    assert found[START] == (3, pytest.approx(1.3 / 3), 2, 1)  # comments without a community count here
    assert found[START + HOUR] == (3, pytest.approx(-0.2 / 3), 1, 1)
    assert len(found) == 4


def test_shares_of_labels(scored):
    found = {(r.subreddit, r.sentiment_label): (r.n, r.share) for r in metrics.sentiment_distribution(scored).collect()}
    third = pytest.approx(1 / 3)
    assert found == {
        ("a", "positive"): (1, third),
        ("a", "negative"): (1, third),
        ("a", "neutral"): (1, third),
        ("A", "positive"): (1, 1.0),
        ("b", "negative"): (2, pytest.approx(2 / 3)),
        ("b", "positive"): (1, third),
    }


def test_totals_of_communities(scored):
    found = {r.subreddit: tuple(r)[1:] for r in metrics.community_summary(scored).collect()}
    assert found == {
        "a": (3, pytest.approx(0.4 / 3), pytest.approx(0.2), 1, 1, 1),
        "A": (1, 0.2, pytest.approx(0.3), 1, 0, 0),
        "b": (3, pytest.approx(-0.7 / 3), pytest.approx(-0.35), 1, 2, 0),
    }


def test_best_and_worst_of_each_day(scored):
    found = {(r.day, r.side, r.rank): r.subreddit for r in metrics.daily_top_communities(scored, 2).collect()}
    first, second = date(2026, 4, 3), date(2026, 4, 4)
    assert found == {
        (first, "positive", 1): "A",
        (first, "positive", 2): "a",
        (first, "negative", 1): "b",
        (first, "negative", 2): "a",
        (second, "positive", 1): "b",
        (second, "negative", 1): "b",
    }


def test_threads(scored):
    found = {r.link_id: (r.subreddits, r.n, r.avg_score, utc(r.first_event_time), utc(r.last_event_time)) for r in metrics.thread_sentiment(scored).collect()}
    assert found == {
        "t1": (["A", "a"], 4, 0.375, START, START + HOUR),
        "t2": (["a", "b"], 2, 0.15, START + HOUR, START + 24 * HOUR),
    }


def test_words_of_communities(scored):
    tokens = words.filter_stop_words(words.tokenize(scored, keep=("subreddit", "timestamp", "partition", "offset")))
    ranked = words.top_words(words.word_counts(tokens.filter("subreddit is not null"), ("subreddit",)), 2, ("subreddit",))
    found = {(r.subreddit, r["rank"]): (r.word, r.n) for r in ranked.collect()}
    assert found == {
        ("a", 1): ("green", 3),
        ("a", 2): ("cups", 2),
        ("A", 1): ("green", 1),
        ("b", 1): ("cold", 2),  # as frequent as "rain", but seen first
        ("b", 2): ("rain", 2),
    }
