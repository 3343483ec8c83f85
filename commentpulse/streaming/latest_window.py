"""A durable count window of the latest scored rows, and snapshots over it.

Spark's windows are by event time; the dashboard's window is by count: the
``n`` rows latest in raw arrival order.  Each micro-batch merges its rows
into the saved window and keeps the latest ``n`` with a top-k sort, which
holds at most ``n`` rows per task, so a micro-batch of any size merges in
bounded memory and the window itself never grows.

The window is saved after every micro-batch as its own version, a folder
named by the batch id, written under the shared checkpoint folder.  A batch
merges into the newest complete version *older* than itself, so replaying a
batch after a failure rewrites the same version with the same rows, and a
restart with no new input leaves the window as it was.  With a snapshot
folder set, each batch also writes the dashboard metrics over its window as
a version of their own, once the window holds ``min_rows`` rows.  Only the
last few versions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse.operators import window
from commentpulse.schema import ARRIVAL_ORDER
from commentpulse.streaming.versions import Versions, read_latest_version, version_path

STATE_COLUMNS = ["timestamp", *window.WINDOW_COLUMNS]
SNAPSHOT_TRIGGER = "2 seconds"
WINDOW_SCHEMA = "partition int, offset bigint, subreddit string, sentiment_score double, content_clean string"


class LatestWindow:
    """``foreachBatch`` function keeping the ``n`` latest rows in ``state``."""

    def __init__(
        self,
        state: str,
        n: int = 3000,
        order: list[str] = ARRIVAL_ORDER,
        columns: list[str] = STATE_COLUMNS,
        snapshots: str | None = None,
        min_rows: int = 10,
    ):
        self.state = state
        self.n = n
        self.order = order
        self.columns = columns
        self.snapshots = snapshots
        self.windows = Versions(state)
        self.reports = Versions(snapshots) if snapshots else None
        self.min_rows = min_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*self.columns)
        prior = read_latest_version(spark, self.state, below=batch_id)
        if prior is not None:
            rows = prior.select(*self.columns).unionByName(rows)
        self.windows.write(window.latest_rows(rows, self.n, self.order), batch_id)
        if self.reports is not None:
            saved = spark.read.parquet(version_path(self.state, batch_id))
            # The window holds at most n rows: counting it is cheap.
            if saved.count() >= self.min_rows:
                self.reports.write(window.dashboard_metrics(saved, self.min_rows, order=self.order), batch_id)


def window_writer(rows: DataFrame, keeper: LatestWindow, checkpoint: str, every: str | None = None):
    """Stream writer running ``keeper`` on each micro-batch of ``rows``.

    A micro-batch function gets every column computed, so those not kept are dropped before it.
    """
    writer = rows.select(*keeper.columns).writeStream.foreachBatch(keeper).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=every) if every else writer


def current_window(spark: SparkSession, state: str) -> DataFrame:
    """The saved window's rows (no rows before the first micro-batch)."""
    saved = read_latest_version(spark, state)
    if saved is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return saved.select(*window.WINDOW_COLUMNS)


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest dashboard snapshot (no rows when none was written)."""
    saved = read_latest_version(spark, snapshots)
    if saved is None:
        return spark.createDataFrame([], "metric string, rank int, name string, value double")
    return saved.select("metric", "rank", "name", "value")
