"""Reply trees, influence and delays, and mood alerts, against plain Python on made-up comments."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from commentpulse.operators import replies
from commentpulse.streaming import reply_delays

START = datetime(2026, 4, 1, tzinfo=timezone.utc)
SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, parent_partition int, parent_offset bigint,"
    " author string, subreddit string, sentiment_label string, sentiment_score double, n int"
)


def comment(at, parent=None, author="a", score=0.5, minutes=None, subreddit="s", label="positive"):
    time = START + timedelta(minutes=at if minutes is None else minutes)
    return (at % 2, at, time, None if parent is None else parent % 2, parent, author, subreddit, label, score, 1)


def chance_comments(size=300):
    chance = random.Random(3)
    found = [comment(at, at - 1, str(at % 7)) for at in range(1, 60)]  # one long chain
    for at in range(60, size):
        parent = chance.choice([None, 60, chance.randrange(0, at), at + 5, at, 10_000])
        author = chance.choice([None, "", "p", "q", "r", "s", "t", str(at)])
        found.append(comment(at, parent, author, round(chance.uniform(-1, 1), 4), label=chance.choice(["positive", "neutral"])))
    return found


def parents(rows):
    """Parent of each comment; unknown, later and own ones count as none."""
    known = {row[1] for row in rows}
    return {row[1]: row[4] if row[4] in known and row[4] < row[1] else None for row in rows}


def test_trees_of_any_shape(spark):
    rows = chance_comments()
    above, score = parents(rows), {row[1]: row[8] for row in rows}
    below = defaultdict(list)
    root, depth = {}, {}
    for at in above:
        up, steps = at, 0
        below[at].append(at)
        while above[up] is not None:
            up, steps = above[up], steps + 1
            below[up].append(at)
        root[at], depth[at] = up, steps
    found = replies.reply_trees(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        at = row.offset
        assert (row.parent_offset, row.root_offset, row.depth, row.n_below) == (above[at], root[at], depth[at], len(below[at]) - 1)
        assert (row.parent_partition is None) == (above[at] is None) and row.root_partition == root[at] % 2
        assert row.avg_score == pytest.approx(np.mean([score[i] for i in below[at]]), abs=1e-9)
    assert replies.reply_trees(spark.createDataFrame([], SCHEMA)).count() == 0


def test_influence_solves_its_equation(spark):
    rows = chance_comments(120)
    above, author = parents(rows), {row[1]: row[5] or None for row in rows}
    people = sorted({name for name in author.values() if name})
    weights = np.zeros((len(people), len(people)))
    for at, parent in above.items():
        if parent is not None and author[at] and author[parent] and author[at] != author[parent]:
            weights[people.index(author[at]), people.index(author[parent])] += 1
    given = weights.sum(1, keepdims=True)
    flow = np.where(given > 0, weights / np.maximum(given, 1), 1 / len(people))
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * flow.T, np.full(len(people), 0.15 / len(people)))
    found = {row.author: row for row in replies.reply_influence(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == people
    for at, name in enumerate(people):
        assert found[name].influence == pytest.approx(exact[at], rel=0.001)
        assert (found[name].n_replies, found[name].n_repliers) == (weights[:, at].sum(), (weights[:, at] > 0).sum())


@pytest.mark.parametrize("cuts", [[300], [100, 101, 250, 300]])
def test_delays_whatever_the_batches(spark, scratch, cuts):
    rows = [comment(0, minutes=0), comment(1, 0, minutes=48 * 60), comment(2, 0, minutes=48 * 60 + 1), comment(3, 2, minutes=49 * 60)]
    rows += [comment(4, 3, minutes=49 * 60 + 30, label="neutral"), comment(5, 3, minutes=50 * 60), comment(6, 4, minutes=6_000, subreddit=None)]
    rows += [comment(at, at - 3, minutes=6_000 + at, label="neutral") for at in range(10, 300)]
    first = {}
    times = {row[1]: row[2] for row in rows}
    for row in rows:
        if row[4] in times and row[2] - times[row[4]] <= timedelta(hours=48):
            first[row[4]] = min(first.get(row[4], row[2]), row[2])
    expected = {}
    for label in ("positive", "neutral"):
        asked = [row[1] for row in rows if row[6] == "s" and row[7] == label]
        waits = [(first[at] - times[at]).total_seconds() / 60 for at in asked if at in first]
        expected["s", label] = (len(asked), len(waits), pytest.approx(np.mean(waits)))
    folder, done = os.path.join(scratch, "stream"), -1
    for cut in cuts:  # each part is a new start of the queries
        part = spark.createDataFrame([row for row in rows if done < row[1] < cut], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(part.schema).parquet(folder)
        for query in reply_delays.start(stream, stream, os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoints")):
            query.awaitTermination()
        done = cut - 1
    report = reply_delays.read_report(spark, os.path.join(scratch, "tables")).collect()
    assert {(row.subreddit, row.sentiment_label): tuple(row)[2:] for row in report} == expected


def test_state_holds_a_waiting_comment_once(spark, scratch):
    folder = os.path.join(scratch, "stream")
    spark.createDataFrame([comment(at, at - 1) for at in range(1, 101)], SCHEMA).write.parquet(folder)
    stream = spark.readStream.schema(SCHEMA).parquet(folder)
    answers, totals = reply_delays.start(stream, stream, os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoints"))
    for query in (answers, totals):
        query.awaitTermination()
    held = [state["numRowsTotal"] for progress in answers.recentProgress for state in progress["stateOperators"]]
    assert 100 <= max(held) <= 200  # 100 comments that may be answered, each a reply too
