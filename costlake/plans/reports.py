"""Cost reports that leave a trace: stored rows, alerts and documents, and a run-log row for each report."""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions.dates import to_date
from costlake.operators import costs
from costlake.session import new_run_dir
from costlake.sources.store import BillStore

_MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


@dataclass(frozen=True)
class BillSource:
    """A provider's bill table: how it maps to cost lines, and how to open it."""

    mapping: costs.ProviderMapping
    open: Callable[[], DataFrame]


def available_lines(sources: list[BillSource], allow_missing: bool = False) -> tuple[DataFrame | None, list[str]]:
    """Cost lines of all sources, and the providers left out because their table doesn't exist.

    Only with allow_missing may a table be missing; other failures always stop the report. An empty table
    isn't missing.
    """
    frames, skipped = [], []
    for source in sources:
        try:
            frames.append(source.mapping.cost_lines(source.open()))
        except AnalysisException as error:
            if not allow_missing or error.getCondition() not in _MISSING:
                raise
            skipped.append(source.mapping.provider)
    return functools.reduce(DataFrame.unionByName, frames) if frames else None, sorted(skipped, key=str.encode)


def run_reports(store: BillStore, sources: list[BillSource], start=None, end=None, threshold=0, allow_missing: bool = False) -> DataFrame:
    """Make and store the cost report of every date from start to end (default: all dates with spend).

    Reports of these dates that were stored before are replaced, also by nothing if a date has no spend any
    more. Nothing is stored if a table is missing and that isn't allowed. Returns a row for each report.
    """
    spark, started = store.spark, F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    start, end = (None if day is None else to_date(day) for day in (start, end))
    lines, skipped = available_lines(sources, allow_missing)
    summary = "report_date date, status string, skipped_providers array<string>, providers bigint, records bigint, alerts bigint"
    if lines is None:
        return spark.createDataFrame([], summary)
    # The report is worked out once; everything else comes from its few rows.
    path = new_run_dir(spark, "cost-reports")
    report = costs.cost_report(costs.daily_cost(lines), start, end, threshold)
    report.write.parquet(path)
    report = spark.read.schema(report.schema).parquet(path)
    old = store.read("cost_report").select("report_date").where(
        (F.lit(True) if start is None else F.col("report_date") >= F.lit(start)) & (F.lit(True) if end is None else F.col("report_date") <= F.lit(end)))
    dates = [row.report_date for row in report.select("report_date").union(old).distinct().collect()]
    alerts = costs.cost_alerts(report)
    for table, rows in (("cost_report", report), ("cost_alerts", alerts), ("report_documents", costs.report_documents(report, alerts))):
        store.replace_partitions(table, rows, dates)
    total = F.col("level") == "total"
    made = report.groupBy("report_date").agg(F.count_distinct("provider").alias("providers"),
                                             F.coalesce(F.sum(F.when(total, F.col("record_count"))), F.lit(0)).alias("records"))
    made = made.join(alerts.groupBy("report_date").agg(F.count("*").alias("alerts")), "report_date", "left").fillna(0, ["alerts"])
    left_out = F.array(*map(F.lit, skipped)).cast("array<string>")
    made = made.select("report_date", F.lit("partial" if skipped else "completed").alias("status"), left_out.alias("skipped_providers"),
                       "providers", "records", "alerts")
    store.append("run_log", made.select(
        F.concat(F.lit(f"cost_report-{uuid.uuid4().hex[:8]}-"), F.col("report_date").cast("string")).alias("run_id"),
        F.lit("cost_report").alias("run_type"), F.lit("all").alias("provider"), F.lit(None).alias("granularity"),
        F.col("report_date").cast("string").alias("period"), F.lit(None).alias("snapshot_id"), "status", F.lit(True).alias("success"),
        F.col("records").alias("records_fetched"), F.col("records").alias("records_processed"),
        F.concat_ws(" ", F.col("alerts").cast("string"), F.lit("alerts;"), F.lit("skipped:" if skipped else ""), F.array_join("skipped_providers", ", ")).alias("message"),
        F.lit("").alias("error"), started.alias("started_at"), F.current_timestamp().alias("completed_at")))
    return made
