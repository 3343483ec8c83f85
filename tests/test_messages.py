"""Decoding raw messages, enrichment drops and the feed encoding."""

import json

from pyspark.sql import functions as F

from commentpulse.functions.codec import decode_value
from commentpulse.functions.sentiment import SentimentLexicon
from commentpulse.operators import enrich
from commentpulse.schema import SCORED_FIELDS

MESSAGES = [
    b'{"content":"x","created_utc":1700000000.9}',
    b'{"content":"x","created_utc":-1.9}',
    b'{"content":7,"created_utc":1,"extra":true}',
    b'{"content":"x"}',
    b'{"content":"x","created_utc":"12.5"}',
    b'{"content":"x","created_utc":"NaN"}',
    b'{"Content":"x","created_utc":1}',
    b"not json",
    b'{"content":"caf\\u00e9","created_utc":NaN}',
    b"\xff\xfe{}",
    b"[]",
    None,
    b'{"content":"[deleted]","created_utc":5,"type":"comment","subreddit":"a"}',
]


def _topic(spark):
    rows = [(0, i, v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.col("offset"))
    )


def test_decode(spark):
    got = {r["offset"]: r for r in enrich.decode(_topic(spark)).collect()}
    assert got[0]["created_utc"] == 1700000000.9
    assert got[2]["content"] == "7"
    assert got[4]["content"] == "x" and got[4]["created_utc"] is None
    assert got[5]["created_utc"] != got[5]["created_utc"]  # NaN
    assert got[6]["content"] is None and got[6]["created_utc"] == 1.0
    assert got[8]["content"] == "café"
    for bad in (7, 9, 10, 11):
        assert all(got[bad][f] is None for f in ("content", "created_utc", "subreddit"))


def test_each_message_is_parsed_once(spark):
    """Spark computes a repeated expression once only where it finds it to be common to all rows."""
    plan = _topic(spark).select(decode_value("value").alias("m"))._jdf.queryExecution().executedPlan()
    repeated = spark._jvm.org.apache.spark.sql.catalyst.expressions.EquivalentExpressions(False)
    repeated.addExprTree(plan.expressions().head(), getattr(repeated, "addExprTree$default$2")())
    assert "from_json" in repeated.getCommonSubexpressions().toString()


def test_enrich_keeps_and_drops(spark):
    lex = SentimentLexicon.from_frames(
        spark.createDataFrame([("deleted", -1.0)], "term string, mean_valence double"),
        spark.createDataFrame([("not", "negator")], "term string, kind string"),
    )
    out = enrich.enrich(_topic(spark), lex).collect()
    kept = {r["offset"]: r for r in out}
    assert sorted(kept) == [0, 1, 2, 12]
    assert kept[12]["content_clean"] == "deleted" and kept[12]["sentiment_score"] < 0
    assert kept[12]["weight"] == 1.5 and kept[12]["weighted_score"] == kept[12]["sentiment_score"] * 1.5
    reasons = {r["reason"]: r["n"] for r in enrich.drop_reason_counts(_topic(spark)).collect()}
    assert reasons == {"kept": 4, "no_time": 4, "no_text": 1, "undecodable": 4}
    assert sum(reasons.values()) == len(MESSAGES)


def test_feed_json_omits_nulls(spark):
    lex = SentimentLexicon.from_frames(
        spark.createDataFrame([("x", 1.0)], "term string, mean_valence double"),
        spark.createDataFrame([("not", "negator")], "term string, kind string"),
    )
    scored = enrich.enrich(_topic(spark), lex).filter(F.col("offset") == 0)
    from commentpulse.functions.codec import encode_json

    value = scored.select(encode_json(SCORED_FIELDS).alias("v")).first()["v"]
    obj = json.loads(value)
    assert "subreddit" not in obj
    assert obj["event_time"].startswith("2023-11-14T22:13:20.000")
    assert set(obj) <= set(SCORED_FIELDS)
