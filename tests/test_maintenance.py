"""Filtering while loading, updates, copies and damaged tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlake import jobs, store_jobs
from costlake.functions.money import money_or_zero
from costlake.plans import load, maintenance
from costlake.plans.bills import PublishedBills
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.store import BillStore
from costlake.streaming.bills import CostAlertRefresher


@pytest.fixture(scope="module")
def store(spark, data_dir):
    store = BillStore(spark, new_run_dir(spark, "maintenance"))
    bills = PublishedBills.at(Landing(spark, f"{data_dir}/odd"))
    load.load_instance(store, bills)
    load.load_detail(store, bills)
    return store


def rows(df):
    plain = df.drop("created_at", "updated_at")
    return sorted(map(str, plain.select(*[F.to_json(c) if t.startswith("map") else F.col(c) for c, t in plain.dtypes]).collect()))


def test_filtered_lines_are_neither_stored_nor_quarantined(spark, data_dir):
    path, root = f"{data_dir}/odd", new_run_dir(spark, "filtered")
    kept = store_jobs.custom_filter(spark, path, "Currency = 'USD'", store_root=root)
    bills = PublishedBills.at(Landing(spark, path))
    assert rows(kept) == rows(bills.instance().where("currency = 'USD'")) != []
    rejected = jobs.validate_bills(spark, path).where("reject_reason IS NOT NULL").count()
    assert BillStore(spark, root).read("instance_quarantine").count() < rejected
    # Without small amounts and refunds; a null amount isn't small, and is stored as 0.
    paid = store_jobs.custom_filter(spark, path, "Currency = 'USD'", drop_zero=True)
    assert 0 < paid.count() < kept.count() and paid.where("payment_amount < 0.001 AND payment_amount <> 0").count() == 0


def test_updates_touch_matching_rows_only(spark, store):
    before = store.instance().persist()
    matching = before.where("subscription_type = 'Subscription' AND currency = 'CNY'").count()
    after = maintenance.update_where(store, {"cost_unit": "shared", "payment_amount": 1}, {"subscription_type": "Subscription", "currency": "CNY"})
    changed = after.where("cost_unit = 'shared'")
    assert matching > 0 and changed.count() == matching == changed.where("payment_amount = 1.0 AND currency = 'CNY'").count()
    others = "NOT (coalesce(subscription_type = 'Subscription', false) AND coalesce(currency = 'CNY', false))"
    assert rows(after.where(others)) == rows(before.where(others))
    before.unpersist()


def test_a_copy_that_differs_is_removed(spark, store, monkeypatch):
    copy = maintenance.snapshot_table(store, "kept")
    assert rows(copy) == rows(store.read("detail"))
    digests = iter([(1, 1), (1, 2)])
    monkeypatch.setattr(maintenance, "_digest", lambda df: next(digests))
    with pytest.raises(RuntimeError):
        maintenance.snapshot_table(store, "broken")
    assert not spark.catalog.tableExists(f"{store.table_name('detail')}_broken")


def test_health_of_empty_damaged_and_missing_tables(spark, store):
    def status(one, *names):
        return {r.table_name: r.status for r in maintenance.table_health(one, names).collect()}

    assert status(store, "detail", "none") == {"detail": "HEALTHY", "none": "NOT_EXISTS"}
    other = BillStore(spark, new_run_dir(spark, "damaged"))
    other.read("detail").drop("BillPeriod").coalesce(1).write.parquet(other.path("detail"))
    store.read("instance_daily").limit(5).coalesce(1).write.parquet(other.path("instance_daily"))
    folder = other.path("instance_daily").removeprefix("file:")
    os.utime(next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")), (0, 0))
    os.makedirs(folder := other.path("instance_monthly").removeprefix("file:"), exist_ok=True)
    with open(f"{folder}/part-0.parquet", "wb") as file:
        file.write(b"this is no table")
    found = status(other, "detail", "instance_daily", "instance_monthly")
    assert found["instance_daily"] == "CORRUPTED" and found["instance_monthly"] == "ERROR" and found["detail"] in ("EMPTY", "CORRUPTED")


def test_alerts_are_revised_with_the_bills(spark, store):
    days = {dt.date(2024, 11, 9), dt.date(2024, 11, 10)}
    CostAlertRefresher(store, threshold=20)(days)
    alerts = store.read("cost_alerts")
    assert {r.report_date for r in store.read("cost_report").select("report_date").distinct().collect()} <= {d + dt.timedelta(i) for d in days for i in (0, 1)}
    assert alerts.count() == store.read("cost_report").where("is_significant AND level <> 'provider'").count() > 0


def test_summary_ranks_products_by_amount_then_name(spark, data_dir):
    found = {r.provider: r for r in jobs.bill_summary(spark, f"{data_dir}/odd", k=4).collect()}
    bills, lines = PublishedBills.at(Landing(spark, f"{data_dir}/odd")), {}
    lines["alicloud"] = [(r.product_name, Decimal(str(r.pretax_amount)), r.billing_cycle) for r in bills.instance().collect()]
    lines["volcengine"] = [(r.ProductZh, r.amount, r.BillPeriod) for r in bills.detail().withColumn("amount", money_or_zero(F.col("PayableAmount"))).collect()]
    for provider, own in lines.items():
        totals = Counter()
        for product, amount, _ in own:
            totals[product] += amount
        best = sorted(totals, key=lambda p: (-totals[p], p.encode()))[:4]
        row = found[provider]
        assert (row.rows, row.top_products, row.periods) == (len(own), best, sorted({p for _, _, p in own}))
        assert abs(row.total_amount - sum(totals.values())) < Decimal("0.001")
