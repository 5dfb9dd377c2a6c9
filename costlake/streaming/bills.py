"""Structured Streaming jobs over landed pages, their bill items and the request log.

Bill pages arrive as whole-period snapshots, possibly weeks after the period
closed, so a watermark would drop them and a running sum would count a
restated period twice. The bill streams therefore keep their state in
tables: every micro-batch appends the pages or items it delivers to a table
of those seen so far and notes their pages. A second stream follows these notes
and republishes each touched period in full from the tables, once for all
that has arrived since it last ran (a snapshot split across batches is
published only once its last page has arrived, and again when more of its items
do). Progress of both is checkpointed; replaying a batch appends copies, which
publication ignores (pages count once per page_id, items once per page_id and
pos), and republishes the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.dates import to_date
from costlake.operators import costs
from costlake.operators import runs as runs_ops
from costlake.plans import load
from costlake.plans.bills import PublishedBills
from costlake.schemas import API_REQUESTS, LANDING_SCHEMAS
from costlake.sources.landing import Landing
from costlake.sources.store import ORIGIN, BillStore, is_directory, path_exists

#: Provider, item table and page table of each bill stream.
BILL_STREAMS = [("alicloud", "instance_lines", "instance_pages"), ("volcengine", "detail_lines", "detail_pages")]


#: What the bill streams note of each micro-batch.
ARRIVALS = "provider string, page_id long"


def file_stream(spark: SparkSession, schema, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing table that is a folder of files or one file.

    Micro-batches take up to max_files files, or by default files of about 1 GB, so that many small
    files don't each cost a batch.
    """
    limit = ("maxBytesPerTrigger", 1 << 30) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def request_stats_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Hourly API health per provider, kept current as the request log streams in.

    No watermark: late rows are never dropped. Complete output mode re-emits
    every (provider, hour) window, so late rows update their window instead
    of adding rows; each batch's result is written to its own folder and the
    newest one is the answer.
    """
    stream = file_stream(spark, API_REQUESTS, source, max_files)
    hourly = runs_ops.hourly_request_stats(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    _run(hourly.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    batches = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(out).select("path"))
    latest = batches.select(F.regexp_extract("path", r"batch=(\d+)", 1).alias("b")).agg(
        F.max("b")).first()[0]
    result = hourly.schema
    return spark.read.schema(result).parquet(f"{out}/batch={latest}")


class BillStreamIngest:
    """Publishes snapshots into a store as their pages and items stream in.

    on_published, if given, is called once for all periods that are republished
    together, with the dates of all bills that they had before or have now.
    """

    def __init__(self, spark: SparkSession, landing_root: str, store: BillStore, state: str,
                 as_of, on_published=None):
        self.spark = spark
        self.landing_root = landing_root
        self.store = store
        self.state = state
        self.as_of = to_date(as_of)
        self.on_published = on_published

    def seen(self, table: str) -> DataFrame:
        path, schema = f"{self.state}/{table}", LANDING_SCHEMAS[table]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def take(self, table: str, batch: DataFrame) -> None:
        """Keeps what a micro-batch delivers and notes the pages that it belongs to."""
        provider = next(s[0] for s in BILL_STREAMS if table in s)
        # A folder for each batch: a micro-batch always reads all columns of its files, its copy only the page ids.
        folder = f"{self.state}/{table}/{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        kept = self.spark.read.schema(batch.schema).parquet(folder).select(F.lit(provider).alias("provider"), "page_id")
        kept.distinct().write.mode("append").parquet(f"{self.state}/arrivals")

    def publish_arrivals(self, arrivals: DataFrame) -> None:
        changed = set()
        for stream in BILL_STREAMS:
            changed |= self.republish(*stream, arrivals.where(F.col("provider") == stream[0]).select("page_id").distinct())
        if self.on_published is not None:
            self.on_published(changed)

    def republish(self, provider: str, items: str, pages: str, page_ids: DataFrame) -> set[dt.date]:
        """Republishes the complete periods that some pages belong to; returns the dates of their bills if these are asked for."""
        changed = set()
        known = self.seen(pages)
        if "granularity" not in known.columns:
            known = known.withColumn("granularity", F.lit("MONTHLY"))
        touched = known.join(page_ids, "page_id", "left_semi")
        by_granularity: dict[str, list[str]] = {}
        for row in touched.select("granularity", "period").distinct().collect():
            by_granularity.setdefault(row.granularity, []).append(row.period)
        for granularity, periods in by_granularity.items():
            first, last = known.where((F.col("granularity") == granularity) & F.col("period").isin(periods)).agg(
                F.min("page_id"), F.max("page_id")).first()
            lines = self.seen(items).where(F.col("page_id").between(first, last))
            bills = PublishedBills(Landing(self.spark, self.landing_root, {items: lines, pages: self.seen(pages)}), self.as_of)
            ready = sorted(set(periods) & load.complete_periods(bills, provider, granularity))
            if ready:
                changed |= self.publish(bills, provider, granularity, ready) or set()
        return changed

    def publish(self, bills: PublishedBills, provider: str, granularity: str, periods: list[str]) -> set[dt.date]:
        before = self.billed_dates(provider, granularity, periods)
        load.load_periods(self.store, bills, provider, granularity, periods, run_type="stream")
        return before | self.billed_dates(provider, granularity, periods)

    def billed_dates(self, provider: str, granularity: str, periods: list[str]) -> set[dt.date]:
        """The days that the stored bills fetched for some periods are dated; none if nobody asks for them."""
        if self.on_published is None:
            return set()
        table, mapping = (("instance_daily", costs.INSTANCE_MAPPING) if provider == "alicloud"
                          else ("detail", costs.DETAIL_MAPPING))
        bills = self.store.read(table, origin=True).where(F.col(ORIGIN).isin(load.origins(granularity, periods)))
        days = mapping.cost_lines(bills).select("expense_date").where("expense_date IS NOT NULL").distinct()
        return {row.expense_date for row in days.collect()}

    def run(self, checkpoint: str, max_files: int | None = None) -> None:
        for _, *tables in BILL_STREAMS:
            for table in tables:
                stream = file_stream(self.spark, LANDING_SCHEMAS[table], f"{self.landing_root}/{table}.parquet", max_files)
                _run(stream.writeStream.foreachBatch(lambda batch, _, table=table: self.take(table, batch))
                     .option("checkpointLocation", f"{checkpoint}/{table}")
                     .trigger(availableNow=True).start())
        if path_exists(self.spark, f"{self.state}/arrivals"):
            arrivals = self.spark.readStream.schema(ARRIVALS).parquet(f"{self.state}/arrivals")
            _run(arrivals.writeStream.foreachBatch(lambda batch, _: self.publish_arrivals(batch))
                 .option("checkpointLocation", f"{checkpoint}/arrivals").trigger(availableNow=True).start())


def stored_period_counts(store: BillStore) -> DataFrame:
    """Stored rows per table, granularity and fetched period."""
    instance = store.read("instance_monthly", origin=True).select(ORIGIN).union(
        store.read("instance_daily", origin=True).select(ORIGIN)).withColumn("table", F.lit("instance"))
    detail = store.read("detail", origin=True).select(ORIGIN, F.lit("detail").alias("table"))
    return instance.unionByName(detail).groupBy("table", ORIGIN).agg(F.count("*").alias("rows")).select(
        "table", F.substring_index(ORIGIN, " ", 1).alias("granularity"),
        F.expr(f"substr({ORIGIN}, instr({ORIGIN}, ' ') + 1)").alias("period"), "rows")


class CostAlertRefresher:
    """Recomputes the daily report and alerts of the days whose bills changed, and of the days after them."""

    def __init__(self, store: BillStore, threshold=0):
        self.store = store
        self.threshold = threshold

    def __call__(self, changed: set[dt.date]) -> None:
        if not changed:
            return
        store, day = self.store, dt.timedelta(days=1)
        dates = sorted(changed | {d + day for d in changed})
        read = sorted(set(dates) | {d - day for d in dates})
        lines = costs.union_cost_lines([
            (costs.INSTANCE_MAPPING, store.read("instance_daily").where(F.col("billing_date").isin(read))),
            (costs.DETAIL_MAPPING, store.read("detail").where(F.col("ExpenseDate").isin([d.isoformat() for d in read]))),
        ])
        report = costs.cost_report(costs.daily_cost(lines), dates[0], dates[-1], self.threshold)
        report = report.where(F.col("report_date").isin(dates)).persist()
        store.replace_partitions("cost_report", report, dates)
        report.unpersist()
        revised = store.read("cost_report").where(F.col("report_date").isin(dates))
        store.replace_partitions("cost_alerts", costs.cost_alerts(revised), dates)


def stream_ingest(spark: SparkSession, landing_root: str, store: BillStore, work: str, as_of,
                  max_files: int | None = None) -> DataFrame:
    """Run the page streams to the end of the available input; return stored period counts."""
    BillStreamIngest(spark, landing_root, store, f"{work}/state", as_of).run(
        f"{work}/checkpoints", max_files)
    return stored_period_counts(store)


def stream_cost_alerts(spark: SparkSession, landing_root: str, store: BillStore, work: str, as_of,
                       threshold=0, max_files: int | None = None) -> DataFrame:
    """Keep report rows and alerts current as bills are republished by the page streams."""
    refresher = CostAlertRefresher(store, threshold)
    BillStreamIngest(spark, landing_root, store, f"{work}/state", as_of, refresher).run(
        f"{work}/checkpoints", max_files)
    return store.read("cost_report")
