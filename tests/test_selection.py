"""Selection, tags, labels and profiles of bills, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlake import jobs
from costlake.operators import bills, costs

DAY = dt.date(2024, 11, 5)


@pytest.fixture(scope="module")
def instance(spark):
    rows = [("i-1", "ecs", "2024-11", None, "PayAsYouGo", "o1", 10.0, "MONTHLY", {"project": "a"}),
            ("i-1", "ecs", "2024-11", None, "PayAsYouGo", "o1", 10.0, "MONTHLY", {"project": "a"}),
            ("i-2", "ECS", "2024-11", DAY, "Subscription", "o2", 0.0, "DAILY", {"project": " a"}),
            ("-", "oss", "2024-10", None, "PayAsYouGo", None, -3.0, "MONTHLY", {}),
            ("", "", "2024-11", DAY, "PayAsYouGo", "o1", 0.0009, "DAILY", {"Project": "a"}),
            ("i-3", "oss", "2024-11", DAY, "PayAsYouGo", "o1", None, "DAILY", None)]
    return spark.createDataFrame(rows, "instance_id string, product_code string, billing_cycle string, billing_date date, subscription_type string, "
                                 "owner_id string, payment_amount double, granularity string, tags map<string,string>").withColumn(
        "created_at", F.lit(dt.datetime(2025, 1, 1)))


def _ids(rows):
    return sorted(r.instance_id for r in rows.collect())


@pytest.mark.parametrize("criteria,ids", [
    ({}, ["", "-", "i-1", "i-1", "i-2", "i-3"]),
    ({"product_code": "ecs"}, ["i-1", "i-1"]),
    ({"billing_date": DAY}, ["", "i-2", "i-3"]),
    ({"billing_cycle": "2024-11", "owner_id": "o1"}, ["", "i-1", "i-1", "i-3"]),
    ({"instance_ids": ["i-2", "i-3", "i-9"]}, ["i-2", "i-3"]),
    ({"instance_ids": []}, []),
    ({"hide_zero": True}, ["", "-", "i-1", "i-1"]),
])
def test_instance_bills_match_every_criterion(instance, criteria, ids):
    assert _ids(bills.filter_instance_bills(instance, **criteria)) == ids


def test_dropping_zero_amounts_also_drops_refunds(instance):
    assert _ids(bills.drop_zero_amounts(instance)) == ["i-1", "i-1"]


def test_selected_rows_follow_conditions_and_order(instance):
    some = bills.select_rows(instance, {"product_code": "oss"}, ["instance_id", "payment_amount"], 1, ["payment_amount"])
    assert [tuple(r) for r in some.collect()] == [("i-3", None)]
    assert bills.select_rows(instance, {"owner_id": "o1"}).columns == bills.SELECT_DEFAULT_COLUMNS
    with pytest.raises(ValueError):
        bills.select_rows(instance, limit=1)


def test_tags_are_looked_up_exactly(instance):
    every = bills.filter_by_tag(instance, "project")
    assert sorted(r.tag_value for r in every.collect()) == ["", "", "", " a", "a", "a"]
    assert _ids(bills.filter_by_tag(instance, "project", "a")) == ["i-1", "i-1"]


def test_profiles_have_one_row_for_each_table_with_rows(instance):
    names = {"MONTHLY": "monthly", "DAILY": "daily"}
    stats = {r.table_name: r for r in bills.table_stats(instance, names).collect()}
    assert {n: (r.rows, r.instances, r.products, r.total_payment) for n, r in stats.items()} == {
        "monthly": (3, 2, 2, 17.0), "daily": (3, 3, 3, 0.0009)}
    assert stats["daily"].first_created == stats["daily"].last_created == dt.datetime(2025, 1, 1)
    counts = {r.table_name: tuple(r)[1:] for r in bills.integrity_counts(instance, names).collect()}
    assert counts == {"monthly": (3, 0, 0, 1), "daily": (3, 1, 1, 0)}
    assert bills.table_stats(instance.limit(0), names).collect() == []


@pytest.mark.parametrize("criteria,ids", [
    ({}, [1, 2, 3, 4]), ({"bill_period": "2024-11"}, [1, 2, 3]), ({"products": ["ecs", "cdn"], "payer_ids": ["p"]}, [1, 3]),
    ({"products": []}, []), ({"ignore_zero": True}, [1, 4]), ({"billing_modes": ["按量计费"]}, [1, 2]),
])
def test_detail_bills_match_every_criterion(spark, criteria, ids):
    rows = spark.createDataFrame(
        [(1, "2024-11", "ecs", "p", "按量计费", " 12.30 "), (2, "2024-11", "tos", "p", "按量计费", "abc"),
         (3, "2024-11", "cdn", "p", "按量计费 ", "0.00"), (4, " 2024-11", "ecs", None, None, "-1")],
        "id int, BillPeriod string, Product string, PayerID string, BillingMode string, PayableAmount string")
    assert sorted(r.id for r in bills.filter_detail_bills(rows, **criteria).collect()) == ids


def test_labels_fall_back_for_unknown_providers_and_currencies(spark):
    lines = spark.createDataFrame([("alicloud", "CNY"), ("alicloud", "CNY"), ("AWS", "USD"), ("acme", "JPY"), ("gcp", "")], "provider string, currency string")
    found = {r.provider: tuple(r)[1:] for r in costs.label_providers(lines).collect()}
    assert found == {"alicloud": ("CNY", "阿里云", "🐾", "¥"), "AWS": ("USD", "AWS", "🚀", "$"),
                     "acme": ("JPY", "acme", "☁️", "JPY "), "gcp": ("", "谷歌云", "🌐", "¥")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cost_by_tag_adds_up_to_the_daily_cost(spark, data_dir, folder):
    key = ["provider", "expense_date", "currency"]
    by_tag = jobs.cost_by_tag(spark, f"{data_dir}/{folder}").groupBy(*key).agg(F.sum("amount"), F.sum("lines"), F.max("tag_value") != "")
    whole = jobs.daily_cost(spark, f"{data_dir}/{folder}").groupBy(*key).agg(F.sum("total_amount"), F.sum("record_count"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in by_tag.collect()}
    assert {k: v[:2] for k, v in got.items()} == {tuple(r)[:3]: tuple(r)[3:] for r in whole.collect()}
    assert any(v[2] for v in got.values())


def test_approximations_are_close_to_exact_values(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    near = {tuple(r)[:3]: r for r in jobs.approx_cost_quantiles(spark, root).collect()}
    lines = costs.kept_for_daily(jobs.cost_lines(spark, root)).groupBy("provider", "product", "currency")
    for r in lines.agg(F.sort_array(F.collect_list(F.col("amount").cast("double"))).alias("all")).collect():
        found, n = near.pop(tuple(r)[:3]), len(r["all"])
        assert found.lines == n and found.p50 in r["all"]
        assert all(sum(a < q for a in r["all"]) <= p * n <= sum(a <= q for a in r["all"]) + 1
                   for q, p in ((found.p50, 0.5), (found.p90, 0.9), (found.p99, 0.99)))
    assert not near


def test_a_mapped_provider_costs_what_its_table_says(spark, data_dir):
    acme, detail = jobs.custom_provider(spark, f"{data_dir}/odd"), jobs.daily_cost(spark, f"{data_dir}/odd", ["volcengine"])
    rows = lambda df: {tuple(r)[1:] for r in df.collect()}
    assert rows(acme) == rows(detail) and acme.first().provider == "acme"
    assert isinstance(acme.first().total_amount, Decimal)
