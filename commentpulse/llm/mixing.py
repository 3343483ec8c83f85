"""Mixing document sources to target weights by weighted fair queueing.

Each source is shuffled by a hash of its document ids and repeated as often as
it may be.  A document's virtual finish time is the number of its source's
words up to its end, divided by the source's target: a source that should fill
twice the share moves half as fast through time.  Taking documents in the
order of that time and stopping at the word budget gives every prefix of the
mix the wanted proportions.

Running sums are built in two steps, over blocks and inside each block, so no
task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentpulse.llm.sums import running_sum
from commentpulse.llm.texts import documents
from commentpulse.sources import workdir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
EPOCHS = 2
#: Documents that one block of a running sum should hold.
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS
) -> DataFrame:
    """Words wanted of each source: (source, source_size, target), and the budget of all together.

    Sources in code point order, null last, get the weights in turn.  The
    budget is ``share`` times all words.  No source gives more than ``epochs``
    times its words; what it cannot give goes to the others by weight.

    The windows here run over one row per source.  With sources in rising
    order of ``limit / weight``, those that reach their limit come first, so
    each row's fill level follows from sums over the rows before it.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", F.col("source_size") * epochs
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / weight_left)
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # Levels fall after the first source that stays under its limit; its level holds for all after it.
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("limit")).otherwise(level * F.col("weight")).cast("double")
    budget = F.floor(F.sum("source_size").over(everything) * share)
    return levels.select("source", "source_size", target.alias("target"), budget.alias("budget"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    epochs: int = EPOCHS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The copies that the mix takes or leaves: ``epochs`` rows for each document.

    Columns: id, source, size, source_size, target, copy (from 0), finish (the
    virtual time) and taken.  Rows of ``docs`` with the same id and source
    count as one document with their words together; null ids and null sources
    are values like any other.  A document without words is taken if its turn
    comes before the budget is used.  An empty table gives an empty mix.

    Sizes are written once to the shared work folder, so texts are read once.
    """
    spark = docs.sparkSession
    path = workdir.run_dir(spark, "mix-sizes")
    named = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    named.groupBy("id", "source").agg(F.sum("size").alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    n_blocks = sizes.count() // BLOCK_ROWS + 1

    shuffled = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "id")).withColumn("block", F.pmod("draw", F.lit(n_blocks)))
    placed = running_sum(shuffled, "size", ["source"], "block", ["draw", "id"], "words")
    targets = source_targets(sizes, weights, share, epochs).withColumnRenamed("source", "of_source")
    timed = (
        placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        # Documents of a source without words are spread over time by their draw, so no slice holds them all.
        .withColumn("finish", F.expr("if(target > 0, (copy * source_size + words) / target, copy + pmod(draw, 1048576) / 1048576D)"))
        .withColumn("slice", F.floor(F.col("finish") * n_blocks))
    )
    queued = running_sum(timed, "size", [], "slice", ["finish", "source", "draw", "id", "copy"], "queued")
    return queued.select(
        "id", "source", "size", "source_size", "target", "copy", "finish", (F.col("queued") <= F.col("budget")).alias("taken")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words the mix takes of it, and its source's size and target."""
    copies = mix(documents(spark, tables_dir))
    return copies.groupBy(F.col("id").alias("doc_id"), "source", "size", "source_size", "target").agg(
        F.sum(F.expr("if(taken, size, 0L)")).alias("taken")
    ).select("doc_id", "size", "source_size", "target", "taken", "source")


def take_mix(docs: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as the mix takes them, sorted by virtual time."""
    taken = mix(docs, key=key, source=source).filter("taken").select(
        F.col("id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("finish").alias("mix_finish")
    )
    same = F.col(key).eqNullSafe(F.col("mix_id")) & F.col(source).eqNullSafe(F.col("mix_source"))
    return docs.join(taken, same).orderBy("mix_finish", "mix_id").drop("mix_id", "mix_source", "mix_finish")
