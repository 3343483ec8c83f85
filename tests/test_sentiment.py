"""Scoring, labels and weights with a small invented lexicon."""

import pytest
from pyspark.sql import functions as F

from commentpulse.functions.sentiment import (
    SentimentLexicon,
    add_sentiment_score,
    sentiment_label,
    sentiment_score,
    type_weight,
)

# Invented valences for the tests; not any published lexicon.
TEST_VALENCES = [
    ("good", 2.0), ("great", 3.0), ("love", 3.0), ("best", 3.0), ("meh", -0.1),
    ("bad", -2.0), ("stupid", -2.0), ("idiot", -2.0), ("awful", -3.0), ("hate", -3.0),
]
TEST_MODIFIERS = [
    ("very", "booster"), ("really", "booster"), ("slightly", "dampener"),
    ("not", "negator"), ("never", "negator"), ("dont", "negator"),
]

SCORE_CASES = [
    (None, 0.0),
    ("", 0.0),
    ("table", 0.0),
    ("good", 0.4588),
    ("very good", 0.5095),
    ("not good", -0.3570),
    ("good!!", 0.5550),
    ("good but awful", -0.6705),
    ("slightly bad??", -0.4708),
    ("meh", -0.0258),
    ("i don't hate it", 0.4973),
    ("good.", 0.4588),
]


@pytest.fixture(scope="module")
def lexicon_frames(spark):
    lex = spark.createDataFrame(TEST_VALENCES, "term string, mean_valence double")
    mods = spark.createDataFrame(TEST_MODIFIERS, "term string, kind string")
    return lex, mods


@pytest.fixture(scope="module")
def lexicon(lexicon_frames):
    return SentimentLexicon.from_frames(*lexicon_frames)


def _texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SCORE_CASES)], "i int, content_clean string")


def test_scores_match_worked_cases(spark, lexicon):
    got = {r["i"]: r["sentiment_score"] for r in add_sentiment_score(_texts(spark), lexicon).collect()}
    for i, (text, want) in enumerate(SCORE_CASES):
        assert got[i] == pytest.approx(want, abs=1e-9), text


def test_single_expression_equals_staged(spark, lexicon):
    df = _texts(spark)
    a = {r["i"]: r["s"] for r in df.select("i", sentiment_score("content_clean", lexicon).alias("s")).collect()}
    b = {r["i"]: r["sentiment_score"] for r in add_sentiment_score(df, lexicon).collect()}
    assert a == b


def test_labels_and_weights(spark):
    df = spark.createDataFrame(
        [(0.05, "comment"), (-0.05, "Comment"), (0.0499, "post"), (-0.0499, None), (None, "comment ")],
        "s double, t string",
    )
    rows = df.select(sentiment_label("s").alias("l"), type_weight("t").alias("w")).collect()
    assert [r["l"] for r in rows] == ["positive", "negative", "neutral", "neutral", "neutral"]
    assert [r["w"] for r in rows] == [1.5, 1.0, 1.0, 1.0, 1.0]


def test_scores_stay_in_range(spark, lexicon):
    texts = ["good " * 40 + "!!!!!!", "awful hate bad " * 30 + "????", "not not not good", "but but good"]
    df = spark.createDataFrame([(t,) for t in texts], "content_clean string")
    scores = [r["sentiment_score"] for r in add_sentiment_score(df, lexicon).collect()]
    assert all(-1.0 <= s <= 1.0 for s in scores)
    assert F is not None
