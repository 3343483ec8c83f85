"""Phrases whose words occur together more often than apart, mined from a vertically partitioned suffix tree.

Every word of the corpus begins a suffix of its piece of text, cut after
``depth`` words.  All suffixes together form a tree; how often a phrase occurs
is the total of the leaves below its node.  The tree is never built as a whole:
a first scan counts the words, which are the prefixes of length one, and shares
them out over groups that each fit a memory budget.  A word that begins more
suffixes than a group may hold is extended by what follows it, over as many
groups as it fills.  A second scan then deals the suffixes, counted within each
slab of text first, to their groups, and each group adds up its own subtrees.

A null text counts as empty and a null language as ``und``.  Repeated rows
count each time.  Phrases never reach beyond the marks and line breaks that end
a piece.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentpulse.llm.texts import documents
from commentpulse.sources import workdir

NO_LANGUAGE = "und"

#: A full stop stands for every character that ends a piece; white space within a piece separates words.
MARKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + MARKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(MARKS)
)
END = b"."
SPACE = re.compile(rb"[ \t]")

#: Words counted at a time within a task, and bytes of text taken apart at a time.
SLAB = 1_000_000
SECTION = 1 << 20

#: Suffixes that one group of prefixes may hold.
GROUP = 1_000_000
#: At most this many prefixes are extended; the memory budget grows instead where a corpus has more.
EXTENDED = 100_000

#: Bits that tell frequent words from rare ones, 8 MB.
BITS = 1 << 26

#: Joins the hashes of several words into one.
RADIX = np.uint64(0x9E3779B97F4A7C15)

#: What makes a phrase a candidate, and what makes a longer one stand for it.
LEAST = 10
COVERED_PERCENT = 50
DEPTH = 3
KEPT = 2_000


def word_sections(text: bytes) -> Iterator[list[bytes]]:
    """Words and piece ends of ``text`` in order, about a million bytes at a time; the text's end is one too."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + SECTION)
        stop = space.start() if space else len(text)
        yield text[start:stop].translate(PLAIN).replace(END, b" . ").split()
        start = stop
    yield [END]


@dataclass(frozen=True)
class Groups:
    """How the second scan deals suffixes: which words count at all, and how many parts the extended ones have."""

    frequent: bytes
    parts: dict[tuple[str, bytes], int]


def count_words(lang: str, words: list[bytes]) -> Iterator[pa.RecordBatch]:
    found = Counter(words)
    del found[END]
    yield packed(lang, pa.array(list(found), pa.binary()), np.zeros(len(found)), np.array(list(found.values())))


def count_suffixes(lang: str, words: list[bytes], depth: int, groups: Groups) -> Iterator[pa.RecordBatch]:
    """How often each run of 2 to ``depth`` frequent words begins in ``words``, the last ``depth - 1`` places left out.

    A run is as long as it can be within its piece.  Runs are compared as
    numbers, and only distinct ones become text.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy().astype("i8")
    known = coded.dictionary.to_pylist()
    seed = crc32(lang.encode() + b" ")
    hashes = np.array([crc32(word, seed) for word in known], "u8")
    bits = hashes % BITS
    counts = np.frombuffer(groups.frequent, "u1")[bits >> 3] >> (bits & 7).astype("u1") & 1 == 1
    counts &= np.array([word != END for word in known], bool)
    parts = np.array([groups.parts.get((lang, word), 0) for word in known], "u8")

    inside = counts[ids]
    starts = np.flatnonzero(inside[: len(ids) - depth + 1] & inside[1 : len(ids) - depth + 2])
    going = np.ones(len(starts), bool)
    size = np.ones(len(starts), "i8")
    run = ids[starts]
    rest = np.zeros(len(starts), "u8")
    for step in range(1, depth):
        going &= inside[starts + step]
        following = ids[starts + step]
        size += going
        rest = rest * RADIX + np.where(going, hashes[following], 0)
        # Numbered anew after each word, runs stay below the square of the slab's size.
        _, first, run, n = np.unique(
            run * (len(known) + 1) + np.where(going, following + 1, 0), return_index=True, return_inverse=True, return_counts=True
        )
    starts, size, rest = starts[first], size[first], rest[first]
    head = ids[starts]
    home = (hashes[head] >> 1).astype("i8")
    split = np.flatnonzero(parts[head])
    home[split] = -1 - ((hashes[head[split]] + rest[split] % parts[head[split]] * RADIX) % (1 << 31)).astype("i8")
    for length in range(2, depth + 1):
        of_length = np.flatnonzero(size == length)
        columns = [coded.dictionary.take(pa.array(ids[starts[of_length] + step])) for step in range(length)]
        yield packed(lang, pc.binary_join_element_wise(*columns, b" "), home[of_length], n[of_length])


def packed(lang: str, suffix: pa.Array, home: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(suffix)), suffix, pa.array(home.astype("i4")), pa.array(n.astype("i8"))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "suffix", "home", "n"])


def count_in_slabs(docs: DataFrame, depth: int, count: Callable[..., Iterator[pa.RecordBatch]], *args) -> DataFrame:
    """``lang, suffix, home, n`` as ``count`` finds them in each slab of the words of ``docs`` (lang, text).

    Each language has slabs of its own; they overlap by ``depth - 1`` words.
    ``home`` numbers the suffix's group and is below zero if its first word is extended.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, of_lang in texts.items():
                words: list[bytes] = []
                for text in of_lang:
                    for section in word_sections(text):
                        words += section
                        if len(words) >= max(SLAB, depth):
                            yield from count(lang, words, *args)
                            words = words[len(words) - depth + 1 :]
                yield from count(lang, words + [END] * (depth - 1), *args)

    slabs = docs.mapInArrow(run, "lang string, suffix binary, home int, n bigint")
    return slabs.withColumn("suffix", F.col("suffix").cast("string"))


def share_out(words: DataFrame, least: int, budget: int) -> Groups:
    """Groups for the suffixes that begin with ``words`` (lang, phrase, n).

    The driver gets the bitmap and the extended words.  Both are bounded: the
    one by its size, the other as no more words than all words divided by
    ``budget`` can be that frequent.
    """
    bit = F.crc32(F.concat("lang", F.lit(" "), "phrase")) % BITS
    marked = words.filter(F.col("n") >= least).select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("cell"))
    cells = marked.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    frequent = np.zeros(BITS // 64, "<i8")
    frequent[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    extended = words.filter(F.col("n") > budget).collect()
    return Groups(frequent.tobytes(), {(word.lang, word.phrase.encode()): -(-word.n // budget) for word in extended})


def phrase_counts(docs: DataFrame, depth: int = DEPTH, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, n`` of every phrase of up to ``depth`` words found ``least`` times, and ``lang, n``, all words.

    ``docs`` has the columns ``lang`` and ``text`` (binary), neither null.
    """
    spark = docs.sparkSession
    work = workdir.run_dir(spark, "phrases")
    counted = count_in_slabs(docs, 1, count_words).groupBy("lang", F.col("suffix").alias("phrase"))
    counted.agg(F.sum("n").alias("n")).write.parquet(os.path.join(work, "words"))
    words = spark.read.parquet(os.path.join(work, "words"))

    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(GROUP, total // EXTENDED)
    tasks = max(total // budget + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    leaves = count_in_slabs(docs, depth, count_suffixes, depth, share_out(words, least, budget)).repartition(tasks, "home")
    length = F.length("suffix") - F.length(F.replace("suffix", F.lit(" "))) + 1
    nodes = leaves.select("home", "lang", "suffix", "n", F.explode(F.sequence(F.lit(2), length)).alias("size"))
    totals = nodes.groupBy("home", "lang", F.expr("substring_index(suffix, ' ', size)").alias("phrase"), "size").agg(
        F.sum("n").alias("n")
    )
    # Whole suffixes lie in one group, shorter phrases of an extended word in several.
    partial = (F.col("home") < 0) & (F.col("size") < depth)
    frequent = totals.filter(partial | (F.col("n") >= least)).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    frequent.filter(F.col("n") >= least).write.parquet(os.path.join(work, "phrases"))
    single = words.filter(F.col("n") >= least).select("lang", "phrase", F.lit(1).alias("size"), "n")
    return single.unionByName(spark.read.parquet(os.path.join(work, "phrases"))), words.groupBy("lang").agg(
        F.sum("n").alias("n")
    )


def collocations(
    docs: DataFrame,
    depth: int = DEPTH,
    least: int = LEAST,
    covered: int = COVERED_PERCENT,
    kept: int = KEPT,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases that hold together best.

    A phrase of up to ``depth`` words, found ``a`` times, scores by its weakest
    cut, whose sides are found ``l`` and ``r`` times: a million times a*a / (l*r).
    A phrase inside a longer one that is at least ``covered`` percent as
    frequent is left out.
    """
    plain = docs.select(
        F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    )
    counts, sizes = phrase_counts(plain, depth, least)
    found = counts.filter("size > 1").withColumnRenamed("n", "a")

    cuts = found.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    of_left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    a, l, r = (f"cast({count} as decimal(15, 0))" for count in "alr")
    scored = cuts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"])
    scored = scored.withColumn("score", F.expr(f"({a} * {a} * 1000000BD) div ({l} * {r})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.filter("size > 2").select("lang", "a", "phrase", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("k"))
    inner = inner.select("lang", "a", "phrase", "k", F.explode(F.expr("sequence(k, size)")).alias("to"))
    inner = inner.groupBy(
        "lang", F.expr("substring_index(substring_index(phrase, ' ', to), ' ', -k)").alias("phrase")
    ).agg(F.max("a").alias("longer"))
    alone = weakest.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= kept)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language of the documents."""
    return collocations(documents(spark, tables_dir))
