"""Reports on people and topics, against plain Python over the scored rows of the odd tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import log

import numpy as np
import pytest

from commentpulse.operators import intervals, sessions
from commentpulse.operators.words import STOP_WORDS
from commentpulse.plans import batch, community


@pytest.fixture(scope="module")
def scored(spark, odd_tables):
    return batch.scored_messages(spark, odd_tables).collect()


def expected_sessions(rows):
    found = {}
    by_author = defaultdict(list)
    for row in rows:
        if row.author:
            by_author[row.author].append(row)
    for author, written in by_author.items():
        written.sort(key=lambda row: (row.event_time, row.timestamp, row.partition, row.offset))
        session = []
        for row in written:
            if session and row.event_time - session[-1].event_time > timedelta(minutes=30):
                found[author, session[0].event_time] = session
                session = []
            session.append(row)
        found[author, session[0].event_time] = session
    return found


def check_sessions(found, rows):
    expected = expected_sessions(rows)
    assert len(found) == len(expected)
    for row in found:
        session = expected[row.author, row.session_start]
        names = {one.subreddit for one in session} - {None}
        assert (row.session_end, row.n, row.n_communities) == (session[-1].event_time, len(session), len(names))
        assert row.avg_score == pytest.approx(np.mean([one.sentiment_score for one in session]), abs=1e-9)
        assert row.score_change == pytest.approx(session[-1].sentiment_score - session[0].sentiment_score, abs=1e-9)


def test_sessions(spark, odd_tables, scored):
    check_sessions(community.author_sessions(spark, odd_tables).collect(), scored)


def test_pauses_of_just_half_an_hour(spark):
    start = datetime(2026, 4, 1, 10, 29, 59)
    minutes = [0, 0, 30, 60, 90.001, 91, 200, 229.999, 260]
    rows = [("a", f"s{i % 2}", start + timedelta(minutes=m), start, 0, i, i / 10) for i, m in enumerate(minutes)]
    schema = "author string, subreddit string, event_time timestamp, timestamp timestamp, partition int, offset bigint, sentiment_score double"
    frame = spark.createDataFrame(rows, schema)
    check_sessions(sessions.author_sessions(frame).collect(), frame.collect())


def test_authors_in_ranges(spark, odd_tables, scored):
    found = {(row.range_start, row.subreddit): row for row in community.distinct_authors_any_range(spark, odd_tables).collect()}
    expected = defaultdict(list)
    for start, end in community.REPORT_RANGES:
        start, end = start.replace(tzinfo=None), end.replace(tzinfo=None)
        for row in scored:
            if start <= row.event_time < end:
                for name in {row.subreddit, None}:
                    expected[start, name].append(row.author)
    assert found.keys() == expected.keys()
    for key, authors in expected.items():
        people = len(set(authors) - {None, ""})
        assert found[key].n == len(authors) and found[key].n_authors == pytest.approx(people, rel=0.1)


def most_telling(inside, outside, words_in, words_out):
    """Ten best words by the log-likelihood ratio of their four cells."""
    scores = []
    for word, a in words_in.items():
        c, total = words_out[word], inside + outside
        if not outside or a * outside <= c * inside:
            continue
        cells = [(a, inside, a + c), (c, outside, a + c), (inside - a, inside, total - a - c), (outside - c, outside, total - a - c)]
        score = 2 * sum(o * log(o * total / (row * column)) for o, row, column in cells if o)
        scores.append((-round(score, 9), word, a, c))
    return [(rank, word, a, c, pytest.approx(-score, rel=1e-6)) for rank, (score, word, a, c) in enumerate(sorted(scores)[:10], 1)]


def words_by(rows, key):
    sizes, words = Counter(), defaultdict(Counter)
    for row in rows:
        sizes[key(row)] += 1
        words[key(row)].update({word for word in row.content_clean.split(" ") if len(word) >= 4 and word not in STOP_WORDS})
    return sizes, words


def test_distinctive_words(spark, odd_tables, scored):
    sizes, words = words_by([row for row in scored if row.subreddit is not None], lambda row: row.subreddit)
    everywhere = sum(words.values(), Counter())
    found = defaultdict(list)
    for row in community.distinctive_words(spark, odd_tables).orderBy("subreddit", "rank").collect():
        found[row.subreddit].append(tuple(row)[1:])
    for name, of_name in words.items():
        outside = sum(sizes.values()) - sizes[name]
        rest = Counter({word: n - of_name[word] for word, n in everywhere.items()})
        assert found[name] == most_telling(sizes[name], outside, of_name, rest), name


def test_trending_words(spark, odd_tables, scored):
    sizes, words = words_by(scored, lambda row: row.event_time.date())
    found = defaultdict(list)
    for row in community.trending_words(spark, odd_tables).orderBy("day", "rank").collect():
        found[row.day].append(tuple(row)[1:])
    for day in words:
        week = [day - timedelta(days=ago) for ago in range(1, 8)]
        before = sum((words[other] for other in week if other in sizes), Counter())
        assert found[day] == most_telling(sizes[day], sum(sizes[other] for other in week), words[day], before), day


def test_intervals(spark):
    chance = np.random.default_rng(7)
    scores = {f"s{i}": chance.normal(i / 20, 0.3, 12 + 40 * i).clip(-1, 1).round(4) for i in range(8)}
    scores["small"] = np.ones(9)
    rows = [(name, float(score), 1) for name, values in scores.items() for score in values] + [(None, 0.5, 1)] * 20
    frame = spark.createDataFrame(rows, "subreddit string, sentiment_score double, n int")
    found = {row.subreddit: row for row in intervals.mean_score_intervals(frame).collect()}
    assert sorted(found) == [f"s{i}" for i in range(8)]
    drawn = np.array([chance.choice(scores[name], (20_000, len(scores[name]))).mean(1) for name in sorted(found)])
    places = (-drawn).argsort(0).argsort(0)
    for at, name in enumerate(sorted(found)):
        row = found[name]
        low, high = np.quantile(drawn[at], [0.005, 0.06]), np.quantile(drawn[at], [0.94, 0.995])
        assert row.n == len(scores[name]) and row.avg_score == pytest.approx(scores[name].mean(), abs=1e-9)
        assert low[0] <= row.low <= low[1] and high[0] <= row.high <= high[1]
        assert abs(row.p_top - (places[at] < 5).mean()) < 0.05 and abs(row.p_bottom - (places[at] > 2).mean()) < 0.05
    assert sum(row.p_top for row in found.values()) == pytest.approx(5)
    again = intervals.mean_score_intervals(frame.repartition(5)).collect()
    assert {row.subreddit: row for row in again} == found
