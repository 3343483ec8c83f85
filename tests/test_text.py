"""Cleaning rules, tokens and event time on hand-made rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from commentpulse.functions.text import clean_text, tokens
from commentpulse.functions.timefn import event_time

CLEANING_CASES = [
    ("Look: https://a.io/x?y=1 NOW!", "look now!"),
    ("[doc](http://a.io/b) ok", "doc ok"),
    ("HTTP://A.IO", "httpa.io"),
    ("www.a.io/x", "www.a.iox"),
    ("ask /u/some_one in r/data-eng", "ask in"),
    ("either/or", "eithe"),
    ("R/Data", "rdata"),
    ("a\r\n\tb", "a b"),
    ("a\x0bb", "a b"),
    ("a b", "ab"),
    ("café \U0001F600 :) :-) <3", "caf - 3"),
    ("don't don’t", "don't dont"),
    ("&gt; x &amp; y", "gt x amp y"),
    ("...", "..."),
    ("https://a.io", ""),
    (None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEANING_CASES)], "i int, s string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_text("s").alias("c")).collect()}
    for i, (_, want) in enumerate(CLEANING_CASES):
        assert got[i] == want, CLEANING_CASES[i]


def test_clean_text_alphabet_and_idempotence(spark):
    samples = [
        "Tabs\tand\nlines\r\n  and   spaces ",
        "Emoji \U0001F600 and 　 ideographic space",
        "/r/x u/y r/ z http://x https://y/z?q=1 done.",
        "Mixed CASE, punctuation!? 'quoted' - dash",
        "\x0b\x0c\x1c vertical, form feed, separators",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    once = df.select(clean_text("s").alias("c"))
    twice = once.select("c", clean_text("c").alias("cc")).collect()
    for row in twice:
        assert row["c"] == row["cc"]
        assert re.fullmatch(r"[a-z0-9 .,!?'-]*", row["c"])
        assert "  " not in row["c"] and row["c"] == row["c"].strip()


def test_tokens_drop_empty(spark):
    df = spark.createDataFrame([("a b. c",), ("",)], "s string")
    got = [r["t"] for r in df.select(tokens("s").alias("t")).collect()]
    assert got == [["a", "b.", "c"], []]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        schema = StructType([StructField("i", StringType()), StructField("x", DoubleType())])
        rows = [
            ("frac", 1700000000.9),
            ("neg", -1.9),
            ("dst", 1730615400.0),
            ("nan", float("nan")),
            ("inf", float("inf")),
            ("big", 1e300),
            ("low", -1e13),
            ("null", None),
        ]
        df = spark.createDataFrame(rows, schema)
        got = {r["i"]: r["s"] for r in df.select("i", F.unix_seconds(event_time("x")).alias("s")).collect()}
        assert got["frac"] == 1700000000
        assert got["neg"] == -1
        assert got["dst"] == 1730615400
        for bad in ("nan", "inf", "big", "low", "null"):
            assert got[bad] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
