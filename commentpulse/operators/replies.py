"""Reply trees: where each comment stands in its discussion, and who answers whom.

Comments are identified by ``partition, offset`` and name the comment they
answer by ``parent_partition, parent_offset``.  A comment whose parent is
missing, unknown or not earlier in arrival order is a root, so links never
form a circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.operators.metrics import SCORE_UNITS, score_units
from commentpulse.schema import ARRIVAL_ORDER
from commentpulse.sources.workdir import Scratch


def answers(comments: DataFrame) -> DataFrame:
    """Every comment with ``node``, its key, and ``parent``, the key of the comment it answers (null for a root)."""
    node = F.struct("partition", "offset")
    asked = F.struct(F.col("parent_partition").alias("partition"), F.col("parent_offset").alias("offset"))
    linked = comments.withColumns({"node": node, "asked": F.when(F.col("parent_offset").isNotNull(), asked)})
    earlier = comments.select(node.alias("asked"), F.struct(*ARRIVAL_ORDER).alias("asked_order"))
    found = linked.join(earlier, "asked", "left")
    in_order = F.col("asked_order") < F.struct(*ARRIVAL_ORDER)
    return found.withColumn("parent", F.when(in_order, F.col("asked"))).drop("asked", "asked_order")


def reply_trees(comments: DataFrame) -> DataFrame:
    """Each comment's parent, root and depth, and the number and mean score of the comments below it.

    Pointers double: after pass k every comment knows its ancestor 2^k steps
    up (or its root) and the totals of all comments less than 2^k steps below
    it.  Each pass adds the totals of those that are exactly 2^k steps below,
    so a chain of a million answers takes 20 passes.  Totals are added up
    within tasks before they move, so a comment that a third of all others
    answer is no burden.  Every pass is stored, and the one before deleted.
    """
    scratch = Scratch(comments.sparkSession, "reply-trees")
    linked = answers(comments).select("node", "parent", score_units().alias("units"))
    linked = scratch.store(linked, "links")
    passes = linked.select(
        "node",
        F.coalesce("parent", "node").alias("up"),
        F.col("parent").isNotNull().cast("bigint").alias("steps"),
        F.lit(1).cast("bigint").alias("n"),
        "units",
    )
    passes = scratch.store(passes, "pass-0")
    reach, turn = 1, 0
    while not passes.filter(F.col("steps") == reach).isEmpty():
        below = passes.filter(F.col("steps") == reach).groupBy(F.col("up").alias("node"))
        below = below.agg(F.sum("n").alias("more"), F.sum("units").alias("more_units"))
        above = passes.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more_steps"))
        joined = passes.join(above, "up").join(below, "node", "left")
        doubled = joined.select(
            "node",
            F.col("further").alias("up"),
            (F.col("steps") + F.col("more_steps")).alias("steps"),
            (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
            (F.col("units") + F.coalesce("more_units", F.lit(0))).alias("units"),
        )
        passes = scratch.store(doubled, f"pass-{turn + 1}")
        scratch.drop(f"pass-{turn}")
        reach, turn = 2 * reach, turn + 1
    return passes.join(linked.select("node", "parent"), "node").select(
        "node.partition",
        "node.offset",
        F.col("parent.partition").alias("parent_partition"),
        F.col("parent.offset").alias("parent_offset"),
        F.col("up.partition").alias("root_partition"),
        F.col("up.offset").alias("root_offset"),
        F.col("steps").cast("int").alias("depth"),
        (F.col("n") - 1).alias("n_below"),
        (F.col("units") / (F.col("n") * F.lit(float(SCORE_UNITS)))).alias("avg_score"),
    )


DAMPING = 0.85
PRECISION = 0.001


def reply_influence(comments: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """``author, n_replies, n_repliers, influence``: authors ranked by who answers them.

    Influence flows from each author to those they answer, in proportion to
    how often they do; authors who answer nobody share theirs with all.
    Answers are counted per pair of authors once, and each pass moves one row
    per pair.  Passes end when none changes an author by more than the part of
    ``precision`` that the remaining ones could still add up to.
    """
    scratch = Scratch(comments.sparkSession, "reply-influence")
    named = F.when(F.col("author") != "", F.col("author"))
    linked = answers(comments.withColumn("author", named)).select("node", "parent", "author")
    linked = scratch.store(linked, "links")
    asked = linked.select(F.col("node").alias("parent"), F.col("author").alias("to"))
    pairs = linked.join(asked, "parent").filter(F.col("author") != F.col("to")).groupBy("author", "to").agg(F.count("*").alias("w"))
    pairs = scratch.store(pairs, "pairs")
    given = pairs.groupBy("author").agg(F.sum("w").alias("given"))
    taken = pairs.groupBy(F.col("to").alias("author")).agg(F.sum("w").alias("n_replies"), F.count("*").alias("n_repliers"))
    people = linked.select("author").filter("author is not null").distinct()
    people = scratch.store(people.join(given, "author", "left").join(taken, "author", "left"), "people")
    shares = scratch.store(pairs.join(given, "author").select("author", "to", (F.col("w") / F.col("given")).alias("share")), "shares")

    size = people.count()
    ranks = scratch.store(people.select("author", "given", F.lit(1.0 / max(size, 1)).alias("influence"), F.lit(1.0).alias("change")), "pass-0")
    turn = 0
    while size:
        idle = ranks.filter("given is null").agg(F.sum("influence")).first()[0] or 0.0
        flow = shares.join(ranks, "author").groupBy(F.col("to").alias("author")).agg(F.sum(F.col("influence") * F.col("share")).alias("flow"))
        new = F.lit((1 - damping + damping * idle) / size) + damping * F.coalesce("flow", F.lit(0.0))
        moved = ranks.withColumnRenamed("influence", "old").drop("change").join(flow, "author", "left").withColumn("influence", new)
        moved = moved.select("author", "given", "influence", (F.abs(F.col("influence") - F.col("old")) / F.col("influence")).alias("change"))
        ranks = scratch.store(moved, f"pass-{turn + 1}")
        scratch.drop(f"pass-{turn}")
        turn += 1
        if ranks.agg(F.max("change")).first()[0] * damping / (1 - damping) <= precision:
            break
    counted = people.select("author", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_replies", "n_repliers")])
    return counted.join(ranks.select("author", "influence"), "author")
