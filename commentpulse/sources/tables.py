"""Readers for the service's stored tables.

A *tables directory* holds one Parquet dataset per table, named
``<table>.parquet``: ``topic_messages`` (a captured copy of the raw topic, with
Kafka's ``partition, offset, timestamp, value`` columns), ``dump_rows`` (parsed
records of the comment CSV dump), ``lexicon`` and ``modifiers``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_rows")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def modifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "modifiers")
