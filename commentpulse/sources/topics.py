"""Message topics: the raw ingest topic and the scored feed.

A topic is named by a string.  ``kafka://host:port[,host:port]/name`` is a
Kafka topic, read and written with Spark's Kafka source and sink (the
``spark-sql-kafka`` package must be on the classpath).  Any other string is
a folder holding the topic as Parquet with Kafka's columns ``partition,
offset, timestamp, value``: the captured form the batch reports read, and a
stand-in for a broker where none runs.  Both read the same way, so every job
runs unchanged on either.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

KAFKA_PREFIX = "kafka://"

TOPIC_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Header names under which a feed message carries its raw message's order key.
ORDER_HEADERS = ("raw_partition", "raw_offset", "raw_timestamp")


def is_kafka(topic: str) -> bool:
    return topic.startswith(KAFKA_PREFIX)


def kafka_address(topic: str) -> tuple[str, str]:
    """``(bootstrap servers, topic name)`` of a ``kafka://`` topic."""
    servers, _, name = topic[len(KAFKA_PREFIX) :].partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {topic!r}")
    return servers, name


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Every message now on ``topic``, earliest first, as a batch DataFrame."""
    if is_kafka(topic):
        servers, name = kafka_address(topic)
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
        return raw.select(*TOPIC_COLUMNS)
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic)


def read_topic_stream(spark: SparkSession, topic: str, max_per_trigger: int | None = None) -> DataFrame:
    """``topic`` as a stream from its earliest message.

    ``max_per_trigger`` caps a micro-batch: messages for Kafka, files for a
    folder topic.  Consumed positions live in the reading query's checkpoint.
    """
    if is_kafka(topic):
        servers, name = kafka_address(topic)
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", name)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            # Split large offset ranges so every core works on a micro-batch.
            .option("minPartitions", str(spark.sparkContext.defaultParallelism))
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if _is_file(spark, topic):
        # A stream reads a folder: a topic captured as one file is read from
        # its folder, filtered to that file's name.
        folder, name = os.path.split(topic.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(topic)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def publish(messages: DataFrame, topic: str) -> None:
    """Append ``messages`` (``value``, and for a folder topic ``partition, offset,
    timestamp``) to ``topic``; returns once every message is written.
    """
    if is_kafka(topic):
        servers, name = kafka_address(topic)
        messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", name
        ).save()
        return
    messages.select(*TOPIC_COLUMNS).write.mode("append").parquet(topic)


def _with_order_headers(rows: DataFrame) -> DataFrame:
    """``value`` plus headers naming the raw message each feed message came from."""
    headers = F.array(
        *[
            F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
            for name, value in zip(ORDER_HEADERS, (F.col("partition"), F.col("offset"), F.unix_micros("timestamp")))
        ]
    )
    return rows.select("value", headers.alias("headers"))


def publish_stream(rows: DataFrame, topic: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer appending ``rows`` (``partition, offset, timestamp, value``) to ``topic``.

    A feed message keeps the order key of the raw message it came from: as
    its columns in a folder topic, as headers on Kafka.  The Kafka sink is
    at-least-once; the folder sink commits each micro-batch once.
    """
    if is_kafka(topic):
        servers, name = kafka_address(topic)
        return (
            _with_order_headers(rows)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", name)
            .option("checkpointLocation", checkpoint)
        )
    return (
        rows.select(*TOPIC_COLUMNS)
        .writeStream.format("parquet")
        .option("path", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def read_feed_stream(
    spark: SparkSession, topic: str, max_per_trigger: int | None = None, starting: str = "earliest"
) -> DataFrame:
    """A feed topic as a stream of ``partition, offset, timestamp, value`` of the raw messages.

    ``starting`` is ``earliest`` to replay the whole feed or ``latest`` to tail
    only new messages (Kafka); a folder topic is always read from the start.
    """
    if not is_kafka(topic):
        return read_topic_stream(spark, topic, max_per_trigger)
    servers, name = kafka_address(topic)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", name)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return order_from_headers(reader.load())


def order_from_headers(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp`` from a message's headers, and its ``value``.

    A message without such a header, from another producer, gets null there.
    """

    def header(name: str) -> Column:
        found = F.get(F.filter("headers", lambda header: header["key"] == F.lit(name)), F.lit(0))
        return found["value"].cast("string").try_cast("bigint")

    partition, offset, micros = map(header, ORDER_HEADERS)
    return messages.select(
        partition.cast("int").alias("partition"),
        offset.alias("offset"),
        F.timestamp_micros(micros).alias("timestamp"),
        "value",
    )
