"""The hourly request figures that a stream keeps must equal those of one batch."""

from pyspark.sql import functions as F

from costlake import streaming_jobs
from costlake.session import new_run_dir

# Calls made up for the test: provider, time, milliseconds, success and rows.
EARLY = [("alicloud", "2024-11-01 10:00:00", 100, True, 5), ("alicloud", "2024-11-01 10:59:59", None, False, 0),
         ("volcengine", "2024-11-01 10:30:00", None, False, None)]
LATE = [("alicloud", "2024-11-01 10:15:00", 2000, True, 7), ("alicloud", "2024-11-01 11:00:00", 1000, True, 1)]


def _land(spark, root, rows):
    calls = spark.createDataFrame(rows, "provider string, at string, latency_ms long, success boolean, record_count long")
    calls.withColumn("requested_at", F.to_timestamp("at")).drop("at").coalesce(1).write.mode("append").parquet(f"{root}/api_requests.parquet")


def test_late_calls_revise_their_hour_after_a_restart(spark):
    root, work = new_run_dir(spark, "calls"), new_run_dir(spark, "calls-stream")
    _land(spark, root, EARLY)
    first = streaming_jobs.stream_request_stats(spark, root, work).collect()
    assert sorted((r.provider, r.requests) for r in first) == [("alicloud", 2), ("volcengine", 1)]
    _land(spark, root, LATE)
    out = streaming_jobs.stream_request_stats(spark, root, work).withColumn("hour", F.hour("window_start"))
    assert sorted(tuple(r) for r in out.select("provider", "hour", "requests", "failures", "mean_latency_ms", "slow_calls").collect()) == [
        ("alicloud", 10, 3, 1, 1050.0, 1), ("alicloud", 11, 1, 0, 1000.0, 0), ("volcengine", 10, 1, 1, None, 0)]
    assert {(r.provider, r.hour): r.rows for r in out.collect()}["alicloud", 10] == 12
