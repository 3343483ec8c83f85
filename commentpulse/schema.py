"""Schemas of the records that move through the service.

A *raw message* is the nine-field JSON object the producer publishes for each
comment.  A *scored row* is the raw message followed by the eight fields the
consumer derives from it.  Both lists are in output order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_FIELDS = [
    "subreddit",
    "author",
    "content",
    "parent_post",
    "type",
    "created_utc",
    "parent_id",
    "comment_id",
    "link_id",
]

RAW_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "created_utc" else StringType(), True)
        for name in RAW_FIELDS
    ]
)

DERIVED_FIELDS = [
    ("content_clean", StringType()),
    ("parent_post_clean", StringType()),
    ("processed_at", TimestampType()),
    ("sentiment_score", DoubleType()),
    ("sentiment_label", StringType()),
    ("weight", DoubleType()),
    ("weighted_score", DoubleType()),
    ("event_time", TimestampType()),
]

SCORED_FIELDS = RAW_FIELDS + [name for name, _ in DERIVED_FIELDS]

SCORED_SCHEMA = StructType(
    list(RAW_SCHEMA.fields) + [StructField(n, t, True) for n, t in DERIVED_FIELDS]
)


# Arrival order of a message on a topic: broker time, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# The CSV dump's columns, as the comment files carry them.
DUMP_FIELDS = ["subreddit", "body", "controversiality", "score"]
