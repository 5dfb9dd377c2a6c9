"""Streaming jobs over a landing folder: each takes (spark, root, **parameters).

Streams run with an availableNow trigger, so each job consumes everything
landed so far and stops; running it again with the same work folder resumes
from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlake.plans.bills import default_as_of
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.store import BillStore
from costlake.streaming import bills as streams


def stream_request_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly billing API health per provider from the streamed request log."""
    work = work or new_run_dir(spark, "stream-requests")
    return streams.request_stats_stream(spark, f"{root}/api_requests.parquet", f"{work}/result",
                                        f"{work}/checkpoint")


def stream_ingest(spark: SparkSession, root: str, as_of=None, work: str | None = None) -> DataFrame:
    """Stored row counts per table, granularity and period after streaming all landed pages."""
    work = work or new_run_dir(spark, "stream-ingest")
    as_of = as_of or default_as_of(Landing(spark, root))
    store = BillStore(spark, f"{work}/store")
    return streams.stream_ingest(spark, root, store, work, as_of)


def stream_cost_alerts(spark: SparkSession, root: str, threshold=0, as_of=None,
                       work: str | None = None) -> DataFrame:
    """Daily report rows for every date, kept current as bills stream in."""
    work = work or new_run_dir(spark, "stream-alerts")
    as_of = as_of or default_as_of(Landing(spark, root))
    store = BillStore(spark, f"{work}/store")
    return streams.stream_cost_alerts(spark, root, store, work, as_of, threshold)
