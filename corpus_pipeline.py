"""Corpus preparation: from raw documents to a mixed, tokenized training corpus.

Each stage takes the documents that the one before kept and returns the same
columns, except the last, which returns token ids.  :func:`run` writes every
stage's result to the shared work folder and goes on from there, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse.llm import bpe, exact_dedup, mixing, quality, similarity_join
from commentpulse.llm.texts import documents
from commentpulse.sources import workdir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy over all quality rules."""
    return quality.keep_accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, the one with the smallest id."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are similar by 80% or more."""
    return similarity_join.keep_one_of_each_group(docs, shingle=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixing order; one that is taken twice is there twice."""
    return mixing.take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit integers) and their number for each document."""
    return bpe.encode_documents(docs, bpe.rank_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a tables folder; only the last one's result stays stored."""
    scratch = workdir.Scratch(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
