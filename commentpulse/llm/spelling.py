"""Spelling variants: frequent words and the rarer ones a single letter away from them.

Words are looked up in a dictionary of trie nodes.  One trie holds the words,
another the reversed words; a node's number follows from its parent's number
and the letter, so every task numbers a node alike and no trie is ever shared.
Each place in a word then gives one pair of integers, the node of what stands
before it and the node of what stands after it:

* words that agree in a pair when both skip a letter there differ in that letter;
* a word that skips a letter and one that skips nothing there differ by it.

Joining equal pairs therefore finds every neighbour.  At most one word per
letter of the alphabet shares a pair, so no join key is ever hot.  A last check
of the words themselves drops what equal numbers of different nodes might add.

Null texts have no words, and words count each time that they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentpulse.sources import workdir

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Shortest and rarest word that is looked at.
SHORTEST = 6
RAREST = 5

#: How many times more frequent the form of a word must be.
DOMINANCE = 5

#: Following forms twice as far this often reaches the last: each is five times
#: as frequent as the one before, and counts have 63 bits.
DOUBLINGS = 5

#: Node numbers stay below this prime.
PRIME = (1 << 61) - 1
STEP = 1_000_003

#: Node pairs handed to Spark at a time.
ROWS = 100_000


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, A to Z in lower case."""
    lower = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lower, F.lit(f"({LETTERS})"))


def trie_path(word: str) -> list[int]:
    """Numbers of the nodes from the root to ``word``."""
    return list(accumulate(map(ord, word), lambda node, letter: (node * STEP + letter) % PRIME, initial=1))


def node_pairs(words: DataFrame) -> DataFrame:
    """``before, after, id, skips, last``: the node pairs of each word (id, word).

    ``last`` marks the last of equal letters in a row: leaving out any of them
    gives the same word, so one stands for all.
    """

    names = ["before", "after", "id", "skips", "last"]
    kinds = [pa.int64()] * 3 + [pa.bool_()] * 2

    def packed(columns: tuple[list, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for number, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()):
                ahead, behind = trie_path(word), trie_path(word[::-1])[::-1]
                size = len(word)
                columns[0].extend(ahead[:size] + ahead)
                columns[1].extend(behind[1:] + behind)
                columns[2].extend([number] * (2 * size + 1))
                columns[3].extend([True] * size + [False] * (size + 1))
                columns[4].extend([a != b for a, b in zip(word, word[1:] + " ")] + [False] * (size + 1))
                if len(columns[0]) > ROWS:
                    yield packed(columns)
                    columns = ([], [], [], [], [])
            yield packed(columns)

    return words.select("id", "word").mapInArrow(run, "before bigint, after bigint, id bigint, skips boolean, last boolean")


def neighbours(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for each two of ``words`` (id, word, n) that differ by one letter, both ways."""
    other = pairs.select("before", "after", F.col("id").alias("other"), F.col("skips").alias("other_skips"))
    replaced = F.col("other_skips") & (F.col("id") < F.col("other"))
    inserted = ~F.col("other_skips") & F.col("last")
    found = pairs.filter("skips").join(other, ["before", "after"]).filter(replaced | inserted)
    links = found.select("id", "other").distinct()
    named = links.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
    named = named.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    return named.union(named.select("near", "near_n", "word", "n"))


def group_variants(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words`` (word), one row per occurrence.

    ``form`` is the most frequent neighbour, the first in code-point order if
    several are, where it is ``dominance`` times as frequent; ``root`` is where
    following forms ends.  Words below ``shortest`` letters or ``rarest``
    occurrences are left out.
    """
    spark = words.sparkSession
    work = workdir.run_dir(spark, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(work, name))
        return spark.read.parquet(os.path.join(work, name))

    counts = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    # Numbered once and stored, so that a lost executor's words keep their numbers.
    known = stored(counts.filter(F.col("n") >= rarest).withColumn("id", F.monotonically_increasing_id()), "words")
    near = neighbours(known, stored(node_pairs(known), "pairs"))
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    joined = known.drop("id").join(best, "word", "left")
    form_n = -F.col("best.rank")
    dominant = form_n >= dominance * F.col("n")
    forms = stored(
        joined.select(
            "word",
            F.when(dominant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(dominant, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
        roots = stored(roots, f"roots-{turn}")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def variants(docs: DataFrame, text: str = "text", **bounds: int) -> DataFrame:
    """The spelling variants among all words of ``docs``."""
    return group_variants(docs.select(F.explode(words_of(F.col(text))).alias("word")), **bounds)
