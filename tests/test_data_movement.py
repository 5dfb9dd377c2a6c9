"""Work on whole bills must not move them more than needed, nor gather them in one task."""

import pytest
from pyspark.sql import functions as F

from costlake import jobs
from costlake.operators import snapshots
from costlake.plans import load, maintenance
from costlake.plans.bills import PublishedBills
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.store import WIDE_ROWS, BillStore, settings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """What the store was told to write, as (table, rows)."""
    calls, overwrite = [], BillStore.overwrite
    monkeypatch.setattr(BillStore, "overwrite", lambda self, name, rows, *a, **k: calls.append((name, rows)) or overwrite(self, name, rows, *a, **k))
    return calls


def test_detail_items_are_written_where_they_are_read(spark, data_dir, written):
    store, bills = BillStore(spark, new_run_dir(spark, "moves")), PublishedBills.at(Landing(spark, f"{data_dir}/odd"))
    load.load_detail(store, bills)
    (name, rows), = written
    assert name == "detail" and "rangepartitioning" not in plan(rows)
    assert store.read("detail").count() == bills.detail().count() > 0


def test_only_items_of_pages_with_copies_are_moved(spark):
    # Made up for the test: item 1 of page 2 landed twice, page 3 isn't published.
    lines = spark.createDataFrame([(1, 0, "a"), (1, 1, "a"), (2, 0, "b"), (2, 1, "c"), (2, 1, "c"), (3, 0, "d")], "page_id long, pos int, text string")
    pages = spark.createDataFrame([(1, 7), (2, 8)], "page_id long, snapshot_id long")
    items = snapshots.items_in_place(lines, pages, new_run_dir(spark, "pages"))
    found = sorted((r.snapshot_id, r.pos, r.text) for r in items.collect())
    assert found == [(7, 0, "a"), (7, 1, "a"), (8, 0, "b"), (8, 1, "c")]


def test_pages_are_sent_to_their_items(spark, monkeypatch):
    lines = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (2, 0, "b")], "page_id long, pos int, text string")
    pages = spark.createDataFrame([(1, 7), (2, 8)], "page_id long, snapshot_id long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {threshold: -1}):
        sent = snapshots.items_in_place(lines, pages, new_run_dir(spark, "pages"))
        assert "SortMergeJoin" not in plan(sent) and sent.count() == 2
        monkeypatch.setattr(snapshots, "PAGES_SENT", 1)
        moved = snapshots.items_in_place(lines, pages, new_run_dir(spark, "pages"))
        assert "SortMergeJoin" in plan(moved) and moved.count() == 2


def test_wide_rows_are_hashed_and_written_by_compiled_code(spark, data_dir, monkeypatch):
    limits, as_stored, key = [], BillStore.as_stored, "spark.sql.codegen.hugeMethodLimit"
    monkeypatch.setattr(BillStore, "as_stored", lambda self, name, df: limits.append((name, spark.conf.get(key))) or as_stored(self, name, df))
    store, before = BillStore(spark, new_run_dir(spark, "moves")), spark.conf.get(key)
    load.load_detail(store, PublishedBills.at(Landing(spark, f"{data_dir}/sf0.001")))
    assert ("detail", "8000") in limits and spark.conf.get(key) == before
    # Comparing map entries by a function of their own takes far longer than the order that Spark has built in.
    assert "lambda" not in plan(store.as_stored("detail", store.read("detail", origin=True)))


def test_detail_items_are_joined_with_their_pages_by_compiled_code(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    pages = snapshots.published_detail_pages(landing.detail_pages)
    items = snapshots.items_in_place(landing.detail_lines, pages, new_run_dir(spark, "pages"))
    with settings(spark, WIDE_ROWS | {"spark.sql.adaptive.enabled": "false"}):
        joins = [line for line in plan(items.select("*")).splitlines() if "BroadcastHashJoin" in line]
    # A star marks compiled steps.
    assert len(joins) == 2 and all("*(" in line for line in joins)


def test_each_small_partition_is_compacted_by_its_own_task(spark, data_dir, written):
    store = BillStore(spark, new_run_dir(spark, "moves"))
    load.load_detail(store, PublishedBills.at(Landing(spark, f"{data_dir}/odd")))
    maintenance.compact_table(store)
    tasks = written[-1][1].groupBy(F.spark_partition_id()).agg(F.count_distinct(F.coalesce("BillPeriod", F.lit(""))).alias("periods")).collect()
    assert len(tasks) > 2 and {r.periods for r in tasks} == {1}


def test_items_are_counted_by_page(spark, data_dir):
    # Made up for the test: 130 items on a page, each landed twice.
    lines = spark.range(130).selectExpr("1L AS page_id", "CAST(id AS INT) AS pos")
    pages = spark.createDataFrame([(1, 7)], "page_id long, snapshot_id long")
    counts = snapshots.count_items(lines.union(lines), pages, all=F.lit(True), late=F.col("pos") > 99, none=F.lit(False))
    assert [tuple(r) for r in counts.collect()] == [(7, 130, 30, 0)]
    assert "Window" not in plan(jobs.load_summary(spark, f"{data_dir}/odd"))
