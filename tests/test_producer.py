"""Producer jobs: mapping, filtering, numbering, replication, CSV round trips and publishing."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from commentpulse.operators import ingest
from commentpulse.plans import producer
from commentpulse.schema import DUMP_FIELDS, RAW_FIELDS
from commentpulse.sources import csvfiles, topics, workdir

RECORD_SCHEMA = "file_name string, record_no bigint, subreddit string, body string, controversiality string, score string"

# Made-up records for the test, with the odd bodies a dump holds.
ODD_RECORDS = [
    ("b.csv", 0, "Books", "great read, really", "0", "3"),
    ("b.csv", 1, "Books", "[deleted]", "0", "1"),
    ("b.csv", 2, "", " [deleted]", "", ""),
    ("b.csv", 3, None, " 　\t", "0", "NaN"),
    ("a.csv", 0, "Cooking", 'say "hi",\r\nthen leave', "1", " 7"),
    ("a.csv", 1, "Cooking", None, None, None),
    ("a.csv", 2, "cooking", "[Deleted]", "0", "1e3"),
    ("a.csv", 3, "Cooking", "\x1c\x1f", "0", "2"),
    ("a.csv", 4, "Cooking", "  leading and trailing  ", "0", "-1"),
    ("c.csv", 0, "Books", "great read, really", "0", "3"),
]


def _records(spark):
    return spark.createDataFrame(ODD_RECORDS, RECORD_SCHEMA)


def _kept_by_hand():
    blank = set("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0     　") | {
        chr(c) for c in range(0x2000, 0x200B)
    }
    kept = [r for r in ODD_RECORDS if r[3] is not None and any(ch not in blank for ch in r[3]) and r[3] != "[deleted]"]
    return sorted(kept, key=lambda r: (r[0], r[1]))


def test_map_and_filter_match_brute_force(spark):
    got = producer.kept_messages(_records(spark)).collect()
    expected = _kept_by_hand()
    assert sorted((r.file_name, r.record_no) for r in got) == [(r[0], r[1]) for r in expected]
    for row in got:
        assert row.author == "kaggle_user" and row.type == "comment"
        assert row.parent_post == row.parent_id == row.link_id == ""
        assert row.subreddit is not None


def test_missing_columns_fall_back(spark):
    no_community = _records(spark).drop("subreddit")
    assert {r.subreddit for r in producer.kept_messages(no_community).collect()} == {"unknown"}
    no_body = _records(spark).drop("body")
    assert producer.kept_messages(no_body).count() == 0


def test_ids_are_gapless_in_file_order(spark):
    got = producer.numbered_messages(_records(spark)).select("file_name", "record_no", "comment_id").collect()
    expected = [(r[0], r[1], f"m_{i}") for i, r in enumerate(_kept_by_hand())]
    assert sorted((r.file_name, r.record_no, r.comment_id) for r in got) == sorted(expected)


def test_ids_span_blocks(spark, monkeypatch):
    # Tiny blocks force the running-start path across many blocks and files.
    monkeypatch.setattr(ingest, "ID_BLOCK_ROWS", 2)
    rows = spark.range(0, 37).select(
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("file_name"),
        (F.col("id") / 3).cast("long").alias("record_no"),
    )
    got = ingest.sequence_ids(rows, ["file_name", "record_no"], position="pos").collect()
    order = sorted((r.file_name, r.record_no) for r in got)
    assert sorted(r.pos for r in got) == list(range(37))
    assert all(order.index((r.file_name, r.record_no)) == r.pos for r in got)


def test_numbering_tells_how_many_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ID_BLOCK_ROWS", 2)
    # The same record twice, and one without a file name, which gets no id but counts.
    keys = [("a", 0), ("a", 0), ("a", 5), ("b", 1), (None, 0)]
    rows = spark.createDataFrame(keys, "file_name string, record_no bigint")
    got = ingest.sequence_ids(rows, ["file_name", "record_no"], position="pos", total="n").collect()
    assert len(got) == 4 and {r.n for r in got} == {rows.count()}
    assert ingest.sequence_ids(rows.limit(0), ["file_name", "record_no"], total="n").count() == 0


def test_replicate_keeps_counts_and_means(spark):
    rec = _records(spark).withColumn("x", F.col("record_no").cast("double"))
    copies = ingest.replicate(rec, 50)
    assert copies.count() == 50 * len(ODD_RECORDS)
    assert sorted(r.copy for r in copies.select("copy").distinct().collect()) == list(range(50))
    assert copies.agg(F.avg("x")).first()[0] == rec.agg(F.avg("x")).first()[0]


def test_replicated_ids_follow_copy_then_file_order(spark):
    copies = ingest.replicate(_records(spark), 3)
    got = producer.numbered_messages(copies).select("copy", "file_name", "record_no", "position").collect()
    kept = _kept_by_hand()
    expected = {(c, r[0], r[1]): c * len(kept) + i for c in range(3) for i, r in enumerate(kept)}
    assert {(r.copy, r.file_name, r.record_no): r.position for r in got} == expected


def test_csv_round_trip(spark, scratch):
    out = os.path.join(scratch, "csv")
    records = _records(spark)
    csvfiles.write_comment_csv(records.select(*DUMP_FIELDS), out)
    back = csvfiles.read_comment_csv(spark, out).select(*DUMP_FIELDS)
    expected = csvfiles.blank_to_null(records, DUMP_FIELDS).select(*DUMP_FIELDS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))
    # Writing again replaces the earlier output.
    csvfiles.write_comment_csv(records.select(*DUMP_FIELDS).limit(2), out)
    assert csvfiles.read_comment_csv(spark, out).count() == 2


def test_csv_record_numbers_follow_file_order(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    # Made-up CSV files: a quoted field with a line break, a short record.
    with open(os.path.join(folder, "one.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('subreddit,body,controversiality,score\n"A","x\ny","0","1"\n"B"\n"C","z ""q""","1",""\n')
    with open(os.path.join(folder, "two.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('subreddit,body,controversiality,score\n"D","w","0","2"\n')
    got = csvfiles.read_comment_csv(spark, folder).orderBy("file_name", "record_no").collect()
    assert [(r.file_name, r.record_no, r.subreddit, r.body) for r in got] == [
        ("one.csv", 0, "A", "x\ny"),
        ("one.csv", 1, "B", None),
        ("one.csv", 2, "C", 'z "q"'),
        ("two.csv", 0, "D", "w"),
    ]


def test_publish_and_read_back(spark, scratch):
    topic = os.path.join(scratch, "topic")
    producer.publish_records(_records(spark), topic, partitions=2)
    raw = topics.read_topic(spark, topic)
    rows = raw.collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(v) == list(range(len(v))) for v in by_part.values())
    decoded = producer.read_messages(spark, topic).collect()
    assert sorted(r.comment_id for r in decoded) == sorted(f"m_{i}" for i in range(len(_kept_by_hand())))
    assert all(r.created_utc is not None for r in decoded)
    assert list(decoded[0].asDict()) == RAW_FIELDS


def test_stored_dump_matches_sql(spark, small_tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_rows AS SELECT * FROM read_parquet('{small_tables}/dump_rows.parquet')")
    cases = [
        (producer.map_dump_to_messages, producer.KEPT_DUMP_MESSAGES_SQL),
        (producer.number_comments, producer.DUMP_COMMENT_IDS_SQL),
        (producer.replicate_dump, producer.DUMP_COPIES_SQL),
        (producer.write_comment_csv, producer.DUMP_CSV_FIELDS_SQL),
    ]
    for query, sql in cases:
        got = Counter(tuple(r) for r in query(spark, small_tables).collect())
        assert got == Counter(con.execute(sql).fetchall()), query.__name__


def test_odd_dump_matches_sql(spark, odd_tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_rows AS SELECT * FROM read_parquet('{odd_tables}/dump_rows.parquet')")
    got = Counter(tuple(r) for r in producer.number_comments(spark, odd_tables).collect())
    assert got == Counter(con.execute(producer.DUMP_COMMENT_IDS_SQL).fetchall())


def test_ingest_parses_each_file_once(spark, scratch, monkeypatch):
    """The parsed records are stored; record numbers, ids and messages come from the stored copy."""
    folder, topic = os.path.join(scratch, "csv"), os.path.join(scratch, "topic")
    csvfiles.write_comment_csv(_records(spark).select(*DUMP_FIELDS), folder)
    parsed, plans = [], []
    publish, store = topics.publish, workdir.Scratch.store

    def watched_store(scratch, rows, name):
        parsed.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return store(scratch, rows, name)

    def watched(rows, target):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        publish(rows, target)

    monkeypatch.setattr(topics, "publish", watched)
    monkeypatch.setattr(workdir.Scratch, "store", watched_store)
    producer.ingest_csv(spark, folder, topic, times=3)
    assert len(parsed) == 1 and parsed[0].count(" csv") == 1
    assert len(plans) == 1 and "csv" not in plans[0]
    ids = [row.comment_id for row in producer.read_messages(spark, topic).collect()]
    assert sorted(ids) == sorted(f"m_{i}" for i in range(3 * len(_kept_by_hand())))


def _long_records(spark, n):
    """Made-up records whose texts have little in common."""
    words = F.concat_ws(" ", *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(4)])
    return spark.range(n).select(F.lit("Books").alias("subreddit"), words.alias("body"), F.lit("0").alias("controversiality"), F.lit("1").alias("score"))


def test_amplified_files_stay_small(spark, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "amplified")
    csvfiles.write_comment_csv(_long_records(spark, 2000).coalesce(1), source)
    producer.amplify_csv(spark, source, out)

    def size(folder):
        return sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder))

    assert size(out) < 5 * size(source)
    copies = csvfiles.read_comment_csv(spark, out).groupBy(*DUMP_FIELDS).count()
    assert copies.select("count").distinct().collect() == [(50,)] and copies.count() == 2000


def test_reading_fields_without_record_numbers_joins_nothing(spark, scratch):
    csvfiles.write_comment_csv(_long_records(spark, 10), scratch)
    fields = csvfiles.read_comment_csv(spark, scratch).select(*DUMP_FIELDS)
    assert "Join" not in fields._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_one_file_are_published_by_many_tasks(spark, scratch):
    records = _long_records(spark, 200).withColumns({"file_name": F.lit("a.csv"), "record_no": F.monotonically_increasing_id()})
    topic = os.path.join(scratch, "topic")
    producer.publish_records(records.coalesce(1), topic, times=50)
    published = topics.read_topic(spark, topic)
    assert published.count() == 10_000
    assert len(published.inputFiles()) > 1
