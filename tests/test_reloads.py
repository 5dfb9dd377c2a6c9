"""Reloading one period must leave the rows of all others as a full load stores them."""

import pytest
from pyspark.sql import functions as F

from costlake import store_jobs
from costlake.functions.tags import parse_tags
from costlake.operators import instance as instance_ops
from costlake.plans import load
from costlake.plans.bills import PublishedBills
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.store import BillStore

TABLES = ("instance_monthly", "instance_daily", "detail")


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    store = BillStore(spark, new_run_dir(spark, "reloads"))
    bills = PublishedBills.at(Landing(spark, f"{data_dir}/odd"), None)
    load.load_instance(store, bills)
    load.load_detail(store, bills)
    return store, bills


def contents(store):
    """Number of rows and an order-free digest of each table, without load times."""
    out = {}
    for name in TABLES:
        rows = store.read(name)
        columns = [F.to_json(c) if t.startswith("map") else F.col(c) for c, t in rows.dtypes if not c.endswith("_at")]
        out[name] = tuple(rows.select(F.xxhash64(*columns).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first())
    return out


@pytest.mark.parametrize(("provider", "granularity", "period"), [
    ("alicloud", "DAILY", "2024-12-02"), ("alicloud", "MONTHLY", "2024-11"), ("volcengine", "MONTHLY", "2024-11")])
def test_reload_keeps_other_periods(loaded, provider, granularity, period):
    store, bills = loaded
    before = contents(store)
    result = load.sync_standard(store, bills, provider, granularity, period).first()
    assert result.action == "loaded" and result.rows_written > 0
    assert contents(store) == before


def test_blank_period_can_be_removed(loaded):
    store, _ = loaded
    blank = store.read("detail").where("BillPeriod = ''").count()
    row = load.replace_periods(store, "detail", [""]).first()
    assert (row.rows_before, row.rows_after) == (blank, 0)


def test_pages_are_chosen_before_lines_are_joined(loaded):
    _, bills = loaded
    items = instance_ops.published_instance_items(bills.landing, page_filter=F.col("period") == "2024-11")
    plan = items._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("2024-11")


def test_tags_have_one_entry_for_each_key_at_any_length(spark):
    # Made-up tags: repeated keys in both forms, and values far longer than usual.
    long = "x" * 100_000
    texts = ['{"a":"1","b":null,"a":"2"}', "a:1; b:2;a:3", '{"k":"' + long + '"}', "k:" + long, "{" + ",".join(f'"k{i}":"v"' for i in range(9000)) + "}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, Tag string").select("i", F.explode(parse_tags("Tag")))
    got = {}
    for i, key, value in rows.collect():
        got.setdefault(i, []).append((key, value))
    assert sorted(got[0]) == [("a", "2"), ("b", "")] and sorted(got[1]) == [("a", "3"), ("b", "2")]
    assert got[2] == got[3] == [("k", long)] and len(got[4]) == 9000


def test_defaults_keep_all_rows(spark, data_dir):
    assert store_jobs.quality_rules(spark, f"{data_dir}/odd", rules=[]).collect() == []
