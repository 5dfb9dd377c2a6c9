import datetime as dt
from decimal import Decimal

import pytest

from costlake.operators import costs

D0, D1, D2, D3 = (dt.date(2024, 1, d) for d in (14, 15, 16, 17))
SCHEMA = ("provider string, product string, expense_date date, currency string, "
          "total_amount decimal(30,8), record_count bigint")


def _daily(spark, rows):
    return spark.createDataFrame(
        [(p, prod, d, cur, Decimal(str(a)), n) for p, prod, d, cur, a, n in rows], SCHEMA)


def _report(spark, rows, day=D1, threshold=0):
    return {(r.level, r.currency, r.provider, r.product): r
            for r in costs.cost_report(_daily(spark, rows), day, day, threshold).collect()}


@pytest.mark.parametrize("prev,cur,alert", [(100, 120, True), (100, 80, True),
                                            (100, "119.99", False), ("1.00", "1.20", True)])
def test_threshold_is_inclusive_and_exact(spark, prev, cur, alert):
    rep = _report(spark, [("alicloud", "ecs", D0, "CNY", prev, 1),
                          ("alicloud", "ecs", D1, "CNY", cur, 1)])
    assert rep[("product", "CNY", "alicloud", "ecs")].is_significant is alert


def test_appearing_and_vanishing_products(spark):
    rep = _report(spark, [("alicloud", "new", D1, "CNY", 5, 2),
                          ("alicloud", "gone", D0, "CNY", 5, 3)])
    new, gone = rep[("product", "CNY", "alicloud", "new")], rep[("product", "CNY", "alicloud", "gone")]
    assert (new.change_percent, new.record_count) == (100.0, 2)
    assert (gone.change_percent, gone.record_count) == (-100.0, 0)
    assert gone.is_significant is True


def test_currencies_never_mix_and_children_sum(spark):
    rows = [("alicloud", "ecs", D1, "CNY", 10, 1), ("alicloud", "ecs", D1, "USD", 3, 1),
            ("volcengine", "cdn", D1, "CNY", 7, 2), ("volcengine", "cdn", D0, "CNY", 4, 1)]
    rep = _report(spark, rows)
    assert rep[("total", "CNY", None, None)].today_cost == Decimal("17")
    assert rep[("total", "USD", None, None)].today_cost == Decimal("3")
    assert rep[("provider", "CNY", "volcengine", None)].yesterday_cost == Decimal("4")
    assert rep[("total", "CNY", None, None)].record_count == 3


def test_no_lines_gives_no_rows(spark):
    assert _report(spark, [("alicloud", "ecs", D3, "CNY", 1, 1)]) == {}


def test_threshold_range_checked():
    with pytest.raises(ValueError):
        costs.resolve_threshold(101)
    assert costs.resolve_threshold(0) == 20.0


def test_series_uses_calendar_days(spark):
    daily = _daily(spark, [("alicloud", "ecs", D1, "CNY", 10, 1),
                           ("alicloud", "ecs", D3, "CNY", 10, 1)])
    out = {r.report_date: r for r in costs.cost_change_series(daily, D1, D3).collect()}
    assert out[D2].change_percent == -100.0 and out[D3].change_percent == 100.0


def test_series_equals_report_products(spark):
    rows = [("alicloud", "a", D0, "CNY", 3, 1), ("alicloud", "a", D1, "CNY", 5, 1),
            ("volcengine", "b", D1, "USD", 2, 1), ("volcengine", "b", D2, "USD", 1, 1)]
    daily = _daily(spark, rows)
    series = costs.cost_change_series(daily, D1, D2)
    report = costs.cost_report(daily, D1, D2).where("level = 'product'")
    cols = ["report_date", "currency", "provider", "product", "yesterday_cost", "today_cost",
            "change_amount", "change_percent", "record_count"]
    assert sorted(series.select(cols).collect()) == sorted(report.select(cols).collect())


def test_daily_cost_keeps_positive_payg_lines(spark):
    lines = spark.createDataFrame(
        [("alicloud", "ecs", D1, Decimal(10), "CNY", True),
         ("alicloud", "ecs", D1, Decimal(-4), "CNY", True),
         ("alicloud", "ecs", D1, Decimal(0), "CNY", True),
         ("alicloud", "ecs", D1, Decimal(8), "CNY", False),
         ("alicloud", "", D1, Decimal(8), "CNY", True),
         ("alicloud", "ecs", None, Decimal(8), "CNY", True)],
        "provider string, product string, expense_date date, amount decimal(20,8), "
        "currency string, is_payg boolean")
    out = costs.daily_cost(lines).collect()
    assert [(r.total_amount, r.record_count) for r in out] == [(Decimal(10), 1)]


def test_alert_order_total_first(spark):
    rows = [("alicloud", "b", D0, "CNY", 10, 1), ("alicloud", "b", D1, "CNY", 20, 1),
            ("alicloud", "a", D0, "CNY", 10, 1), ("alicloud", "a", D1, "CNY", 30, 1)]
    report = costs.cost_report(_daily(spark, rows), D1, D1)
    alerts = costs.cost_alerts(report).orderBy("seq").collect()
    assert [(a.level, a.product, a.direction) for a in alerts] == [
        ("total", None, "up"), ("product", "a", "up"), ("product", "b", "up")]
    firsts = costs.first_alerts(costs.cost_alerts(report), 2).collect()
    assert len(firsts) == 2 and all(r.remaining == 1 for r in firsts)
