"""Task-run and API-request logs: merged runs, request statistics and sync history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOW_CALL_MS = 1000


def run_summary(runs: DataFrame) -> DataFrame:
    """Runs merged per type and provider; each run_id counts once."""
    runs = runs.dropDuplicates(["run_id"])
    msg = F.when(F.col("message") != "", F.struct("started_at", "run_id", "message"))
    agg = runs.groupBy("run_type", "provider").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records_fetched").cast("bigint").alias("records_fetched"),
        F.sum("records_processed").cast("bigint").alias("records_processed"),
        F.bool_and("success").alias("all_succeeded"),
        F.min("started_at").alias("first_start"),
        F.max("completed_at").alias("last_end"),
        F.array_sort(F.collect_list(msg)).alias("_msgs"))
    span = (F.unix_micros("last_end") - F.unix_micros("first_start")) / 1000
    return agg.select(
        "run_type", "provider", "runs", "records_fetched", "records_processed", "all_succeeded",
        "first_start", "last_end", F.floor(span).cast("bigint").alias("span_ms"),
        F.transform("_msgs", lambda m: m["message"]).alias("messages"))


def request_stats(requests: DataFrame) -> DataFrame:
    """Volume, success and error rates, rows, latency and slow calls per provider."""
    agg = requests.groupBy("provider").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success")).alias("_ok"),
        F.count_if(~F.col("success")).alias("_failed"),
        F.sum("record_count").cast("bigint").alias("rows"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_if(F.col("latency_ms") > SLOW_CALL_MS).alias("slow_calls"))
    return agg.select(
        "provider", "requests", (F.col("_ok") / F.col("requests")).alias("success_rate"),
        (F.col("_failed") / F.col("requests")).alias("error_rate"), "rows", "min_latency_ms",
        "mean_latency_ms", "max_latency_ms", "first_at", "last_at", "slow_calls")


def recent_runs(runs: DataFrame, n: int = 100) -> DataFrame:
    """The n latest finished runs of any type, then only the syncs among them."""
    latest = (runs.dropDuplicates(["run_id"]).where(F.col("completed_at").isNotNull())
              .orderBy(F.col("completed_at").desc(), F.col("run_id").asc()).limit(n))
    w = Window.orderBy(F.col("completed_at").desc(), F.col("run_id").asc())
    ranked = latest.withColumn("rank", F.row_number().over(w).cast("int"))
    syncs = ranked.where(F.col("run_type") == "sync")
    return syncs.select(
        "rank", "run_id", "provider", "period", "status", "completed_at",
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("returned"))


def hourly_request_stats(requests: DataFrame) -> DataFrame:
    """Requests, failures, mean latency, slow calls and rows per provider and UTC hour."""
    window = F.window("requested_at", "1 hour")
    agg = requests.groupBy("provider", window.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("success")).alias("failures"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.count_if(F.col("latency_ms") > SLOW_CALL_MS).alias("slow_calls"),
        F.sum("record_count").cast("bigint").alias("rows"))
    return agg.select("provider", F.col("w.start").alias("window_start"), "requests", "failures",
                      "mean_latency_ms", "slow_calls", "rows")
