"""Stream jobs: restarts, replays and the durable latest window."""

import os
from collections import Counter

from pyspark.sql import functions as F
from commentpulse.plans import batch, maintenance
from commentpulse.schema import SCORED_FIELDS
from commentpulse.sources import tables
from commentpulse.streaming import latest_window as lw

COMPARED = [c for c in SCORED_FIELDS if c != "processed_at"]


def _split_topic(spark, tables_dir, folder, parts=3):
    """Write the captured topic as ``parts`` files, each its own folder to add later."""
    raw = tables.topic_messages(spark, tables_dir).withColumn("_part", F.col("offset") % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"src-{p}")
        raw.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _add_file(src, topic):
    os.makedirs(topic, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(topic, os.path.basename(src) + "-" + name))


def _multiset(df, cols=COMPARED):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_no_snapshot_under_ten_rows(spark, small_tables, scratch):
    scored = batch.scored_messages(spark, small_tables).select(*lw.STATE_COLUMNS).limit(9)
    keeper = lw.LatestWindow(os.path.join(scratch, "win"), snapshots=os.path.join(scratch, "snap"))
    keeper(scored, 0)
    assert lw.current_window(spark, keeper.state).count() == 9
    assert lw.latest_snapshot(spark, keeper.snapshots).count() == 0


def test_compaction_keeps_every_message_once(spark, small_tables, scratch):
    scored = batch.scored_messages(spark, small_tables).select(*SCORED_FIELDS)
    once, twice = (os.path.join(scratch, name) for name in ("once", "twice"))
    maintenance.compact_archive(scored.unionByName(scored), once)
    maintenance.compact_archive(maintenance.read_compacted(spark, once), twice)
    rows = _multiset(maintenance.read_compacted(spark, once))
    assert rows == Counter(set(_multiset(scored)))
    assert rows == _multiset(maintenance.read_compacted(spark, twice))
