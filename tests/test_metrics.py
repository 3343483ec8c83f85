"""Metrics and inputs on small rows worked out by hand."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from commentpulse.functions.codec import decode_value
from commentpulse.operators import metrics, words
from commentpulse.plans import batch
from commentpulse.sources import csvfiles, topics

START = datetime(2026, 4, 3, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (0, 0, 0, "b", 0.5, "good word good"),
        (0, 1, 60, "a", 0.5, "word this"),
        (1, 0, 30, "", -0.2, "tied late"),
        (1, 1, 90, None, 0.1, "late tied tied"),
        (1, 2, 7200, "c", -0.5, "word"),
    ]
    values = [(p, o, START + timedelta(seconds=s), c, v, t) for p, o, s, c, v, t in rows]
    schema = "partition int, offset bigint, timestamp timestamp, subreddit string, sentiment_score double, content_clean string"
    return spark.createDataFrame(values, schema).withColumn("event_time", F.col("timestamp")).repartition(3)


def test_means_and_rankings(scored):
    assert metrics.global_mean(scored).first()[0] == pytest.approx(0.08)
    means = metrics.community_mean(scored)
    assert {row.subreddit: row.avg_score for row in means.collect()} == {"a": 0.5, "b": 0.5, "": -0.2, "c": -0.5}
    top = metrics.top_communities(means, 2, highest=True).orderBy("rank").collect()
    low = metrics.top_communities(means, 2, highest=False).orderBy("rank").collect()
    assert [row.subreddit for row in top] == ["a", "b"] and [row.subreddit for row in low] == ["c", ""]


def test_word_counts_and_first_places(scored):
    kept = words.filter_stop_words(words.tokenize(scored, keep=("timestamp", "partition", "offset")))
    counts = words.word_counts(kept)
    found = {row.word: (row.n, row["first"].partition, row["first"].offset, row["first"].pos) for row in counts.collect()}
    assert found == {"good": (2, 0, 0, 0), "word": (3, 0, 0, 1), "tied": (3, 1, 0, 0), "late": (2, 1, 0, 1)}
    assert [row.word for row in words.top_words(counts, 3).orderBy("rank").collect()] == ["word", "tied", "good"]


def test_report_dates_are_utc(spark, scored, scratch):
    path = os.path.join(scratch, "archive")
    batch.write_report_archive(scored.unionByName(scored), path)
    zone = timezone(timedelta(hours=9))
    report = batch.archive_report(spark.read.parquet(path), START.astimezone(zone), (START + timedelta(hours=1)).astimezone(zone))
    assert report.count() == 0  # eight rows are too few
    whole = batch.archive_report(spark.read.parquet(path), START.astimezone(zone), (START + timedelta(hours=3)).astimezone(zone))
    assert whole.filter("metric = 'global_avg'").first().value == pytest.approx(0.08)


def test_only_one_strict_json_value_decodes(spark):
    values = ['{"content":"x"}', "{'content':'x'}", '{"content":"x"} junk', '{"content":"x"}{"a":1}', '{"content":"x","created_utc":NaN}']
    rows = spark.createDataFrame([(v.encode(),) for v in values], "value binary").select(decode_value("value")["content"]).collect()
    assert [row[0] for row in rows] == ["x", None, None, None, "x"]


def test_same_file_names_are_numbered_apart(spark, scratch):
    for folder in "ab":
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "part.csv"), "w") as file:
            file.write("subreddit,body\ns,one\ns,two\n")
    rows = csvfiles.read_comment_csv(spark, [os.path.join(scratch, folder) for folder in "ab"]).collect()
    assert sorted(row.record_no for row in rows) == [0, 0, 1, 1]


def test_order_comes_back_from_headers(spark):
    rows = spark.createDataFrame([(3, 7, START, b"v")], "partition int, offset bigint, timestamp timestamp, value binary")
    sent = topics._with_order_headers(rows)
    assert topics.order_from_headers(sent).collect() == rows.collect()
    bare = sent.withColumn("headers", F.filter("headers", lambda header: F.lit(False)))
    assert tuple(topics.order_from_headers(bare).first())[:3] == (None, None, None)


def test_shifts_between_active_days(spark):
    days = {1: [0.1, 0.3], 3: [0.5, 0.7, 0.9], 4: [0.2], 6: [0.4, 0.4], 7: [0.4, 0.4]}
    rows = [("a", START + timedelta(days=day), score) for day, scores in days.items() for score in scores]
    rows.append((None, START, 0.1))
    scored = spark.createDataFrame(rows, "subreddit string, event_time timestamp, sentiment_score double")
    found = metrics.community_shifts(scored).orderBy("day").collect()
    assert [(row.day.day, row.previous_day.day, row.n) for row in found] == [(6, 4, 3), (7, 6, 1), (9, 7, 2), (10, 9, 2)]
    # (0.7 - 0.2) / sqrt(0.04 / 3 + 0.02 / 2)
    assert [row.z for row in found] == [3.2733, None, None, None]


def test_votes(spark):
    texts = [" 7", "1e3", "-.5", "NaN", "", None, "1e999", "7 up", "Infinity", "3."]
    rows = [("", "neutral", text, flag) for text, flag in zip(texts, "01" + 8 * "x")]
    rows.append(("b", "neutral", None, None))
    records = spark.createDataFrame(rows, "subreddit string, sentiment_label string, score string, controversiality string")
    found = {row.subreddit: tuple(row)[2:] for row in metrics.votes_by_sentiment(records).collect()}
    assert found == {"": (10, 4, 252.375, 5.0, 0.5), "b": (1, 0, None, None, None)}
