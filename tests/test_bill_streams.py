"""Streams must end with what the batch jobs store, however the landing tables are split and delayed."""

import pytest
from pyspark.sql import functions as F

from costlake import jobs, store_jobs
from costlake.session import new_run_dir
from costlake.sources.store import BillStore
from costlake.streaming import bills as streams

AS_OF = "2025-01-01"
TABLES = ("instance_lines", "instance_pages", "detail_lines", "detail_pages")


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """A landing folder of several files a table, holding two months; the second part comes later."""
    source, target = f"{data_dir}/odd", new_run_dir(spark, "landing")
    parts = {}
    for table in TABLES:
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        pages = spark.read.parquet(f"{source}/{table.replace('lines', 'pages')}.parquet").where(
            "period LIKE '2024-12%' OR period = '2024-11'").select("page_id").distinct()
        rows = rows.join(F.broadcast(pages), "page_id", "left_semi")
        late = F.pmod(F.xxhash64("page_id", *(["pos"] if "lines" in table else [])), F.lit(3)) == 0
        rows.where(~late).coalesce(1).write.parquet(f"{target}/{table}.parquet")
        parts[table] = rows.where(late)
    return target, parts


def digest(df):
    columns = [F.to_json(c) if t.startswith("map") else F.col(c) for c, t in df.dtypes if not c.endswith("_at")]
    return tuple(df.select(F.xxhash64(*columns).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first())


def test_late_pages_and_items_after_a_restart(spark, landed):
    root, parts = landed
    work = new_run_dir(spark, "stream")
    store = BillStore(spark, f"{work}/store")
    streams.stream_cost_alerts(spark, root, store, work, AS_OF, max_files=10)
    for table, late in parts.items():
        late.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    report = streams.stream_cost_alerts(spark, root, store, work, AS_OF, max_files=10)
    assert digest(store.instance()) == digest(store_jobs.ingest_instance_bills(spark, root, AS_OF))
    assert digest(store.read("detail")) == digest(store_jobs.ingest_detail_bills(spark, root, AS_OF))
    assert {r.period for r in streams.stored_period_counts(store).where("table = 'detail'").collect()} == {"2024-11", "2024-12"}
    expected = jobs.PublishedBills.at(jobs.Landing(spark, root), AS_OF).report_range()
    assert digest(report) == digest(expected.select(report.columns))


def test_pages_of_many_batches_are_published_once(spark, data_dir, monkeypatch):
    root, work, published = new_run_dir(spark, "files"), new_run_dir(spark, "stream"), []
    for table in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    monkeypatch.setattr(streams.BillStreamIngest, "publish", lambda self, bills, *fetches: published.append(fetches[:2]))
    ingest = streams.BillStreamIngest(spark, root, BillStore(spark, f"{work}/store"), f"{work}/state", AS_OF)
    ingest.run(f"{work}/checkpoints", max_files=1)
    assert sorted(published) == [("alicloud", "DAILY"), ("alicloud", "MONTHLY"), ("volcengine", "MONTHLY")]


def test_alerts_are_revised_once_for_all_bills_that_arrive_together(spark, landed):
    root, _ = landed
    work, revised = new_run_dir(spark, "stream"), []
    store = BillStore(spark, f"{work}/store")
    streams.BillStreamIngest(spark, root, store, f"{work}/state", AS_OF, revised.append).run(f"{work}/checkpoints")
    billed = {r[0] for r in store.read("instance_daily").select("billing_date").distinct().collect()}
    assert len(revised) == 1 and billed < revised[0]
