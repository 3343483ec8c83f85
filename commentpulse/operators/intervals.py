"""How far the community rankings can be trusted, by resampling.

Scores have four decimals, so whatever its size a community is described by how
often each of at most 20,001 values occurs.  Drawing its rows again with
replacement is one multinomial draw over these counts, which is exact and
takes the same time for a thousand rows as for a billion.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.operators.metrics import SCORE_UNITS, score_units
from commentpulse.sources.workdir import Scratch

RESAMPLES = 2_000
LEAST_ROWS = 10
PLACES = 5
#: Resamples drawn at a time, which bounds a task's memory.
DRAWN = 100


def resampler(key: str, resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def means(counts: pd.DataFrame) -> pd.DataFrame:
        name, n = counts[key].iloc[0], int(counts["rows"].sum())
        counts = counts.sort_values("units")
        chance = np.random.default_rng([seed, crc32(name.encode())])
        share, units = counts["rows"].to_numpy() / n, counts["units"].to_numpy()
        drawn = [chance.multinomial(n, share, min(DRAWN, resamples - at)) @ units for at in range(0, resamples, DRAWN)]
        totals = np.concatenate(drawn)
        return pd.DataFrame({key: name, "n": n, "units": int(counts["rows"] @ counts["units"]), "resample": range(resamples), "total": totals})

    return means


def mean_score_intervals(
    scored: DataFrame, resamples: int = RESAMPLES, least: int = LEAST_ROWS, places: int = PLACES, seed: int = 1, key: str = "subreddit"
) -> DataFrame:
    """``key, n, avg_score, low, high, p_top, p_bottom`` of each community with ``least`` rows or more.

    ``low`` and ``high`` bound the middle 95% of its resampled means;
    ``p_top`` and ``p_bottom`` are the shares of resamples that place it among
    the ``places`` highest and lowest.  The same seed gives the same rows.
    """
    counts = scored.filter(F.col(key).isNotNull()).groupBy(key, score_units().alias("units")).agg(F.count("*").alias("rows"))
    sizes = counts.groupBy(key).agg(F.sum("rows").alias("size")).filter(F.col("size") >= least)
    schema = f"{key} string, n bigint, units bigint, resample int, total bigint"
    drawn = counts.join(sizes, key).drop("size").groupBy(key).applyInPandas(resampler(key, resamples, seed), schema)
    means = Scratch(scored.sparkSession, "resamples").store(
        drawn.withColumn("mean", F.col("total") / (F.col("n") * F.lit(float(SCORE_UNITS)))), "means"
    )
    in_resample = Window.partitionBy("resample")
    placed = means.select(
        "*",
        F.row_number().over(in_resample.orderBy(F.desc("mean"), key)).alias("from_top"),
        F.row_number().over(in_resample.orderBy("mean", key)).alias("from_bottom"),
    )
    bounds = F.percentile("mean", [0.025, 0.975])
    return (
        placed.groupBy(key, "n", (F.col("units") / (F.col("n") * F.lit(float(SCORE_UNITS)))).alias("avg_score"))
        .agg(
            bounds.alias("bounds"),
            (F.count_if(F.col("from_top") <= places) / resamples).alias("p_top"),
            (F.count_if(F.col("from_bottom") <= places) / resamples).alias("p_bottom"),
        )
        .select(key, "n", "avg_score", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"), "p_top", "p_bottom")
    )
