import datetime as dt
import json

from costlake import jobs, spend_jobs
from costlake.operators import costs, spend
from costlake.operators.periods import default_period

LINES = "month string, provider string, product string, currency string, resource string, team string, amount decimal(20,8)"


def lines(spark, rows):
    return spark.createDataFrame([(m, "p", "x", "CNY", r, t, a) for m, r, t, a in rows],
                                 LINES.replace("decimal(20,8)", "double")).selectExpr("* except (amount)", "cast(amount as decimal(20,8)) amount")


def test_untagged_spend_is_shared_by_teams_with_spend(spark):
    got = {(r.month, r.team): (float(r.direct_amount), r.shared_amount, r.total) for r in spend.chargeback_statement(lines(spark, [
        ("2024-01", "r", "a", 30.0), ("2024-01", "r", "A", 10.0), ("2024-01", "r", "b", -5.0), ("2024-01", "r", "", 8.0),
        ("2024-02", "r", "", 8.0), ("2024-02", "r", "b", -1.0)])).collect()}
    assert got == {("2024-01", "a"): (30, 6, 36), ("2024-01", "A"): (10, 2, 12), ("2024-01", "b"): (-5, 0, -5),
                   ("2024-02", ""): (8, 0, 8), ("2024-02", "b"): (-1, 0, -1)}


def test_cost_drivers_split_the_change(spark):
    got = {r.month: (*map(float, r[4:7]), *r[7:]) for r in spend.cost_drivers(lines(spark, [
        ("2024-01", "kept", "", 3.0), ("2024-01", "gone", "", 4.0), ("2024-02", "kept", "", 5.0), ("2024-02", "new", "", 7.0),
        ("2024-02", "new", "", -7.0), ("bad", "new", "", 1.0)])).collect()}
    assert got == {"2024-01": (7, 0, 0, 2, 0, 0), "2024-02": (0, -4, 2, 1, 1, 1)}


def test_default_period_needs_more_days_than_last_month():
    assert default_period("2023-03-30") == (dt.date(2023, 2, 1), dt.date(2023, 3, 29), 28, 29, "2023-03")
    assert [default_period(d)[-1] for d in ("2024-03-30", "2024-12-31", "2025-01-01")] == ["2024-02", "2024-11", "2024-12"]


def test_one_document_a_date_with_all_alerts(spark):
    day = dt.date(2024, 1, 2)
    daily = spark.createDataFrame(
        [("p", f"x{i}", day, c, 5, 1) for i in range(8) for c in ("CNY", "USD")],
        "provider string, product string, expense_date date, currency string, total_amount long, record_count long").selectExpr(
        "* except (total_amount)", "cast(total_amount as decimal(30,8)) total_amount")
    report = costs.cost_report(daily, day, day)
    row, = costs.report_documents(report, costs.cost_alerts(report)).collect()
    document = json.loads(row.json_document)
    assert len(document["alerts"]) == 18 and len(document["nodes"]) == 20
    assert row.text_document.startswith("Cost report 2024-01-02\nTotal CNY: 0.00 -> 40.00")
    assert all(a in text for a in document["alerts"] for text in row[2:])


def test_summary_counts_all_lines(spark, data_dir):
    rows = {r.provider: r for r in jobs.bill_summary(spark, f"{data_dir}/odd", k=2).collect()}
    assert rows["volcengine"].rows == jobs.PublishedBills.at(jobs.Landing(spark, f"{data_dir}/odd")).detail().count()
    assert all(len(r.top_products) == 2 and len(set(r.periods)) == len(r.periods) for r in rows.values())


def test_effects_add_up_to_the_change(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    change = {(r.month, r.provider, r.product, r.currency): float(r.change) for r in jobs.month_over_month(spark, path).collect()}
    effects = {(r.month, r.provider, r.product, r.currency): r.price_effect + r.usage_effect + r.other_effect
               for r in spend_jobs.price_usage_effects(spark, path).collect()}
    assert effects.keys() == change.keys() and all(abs(effects[k] - change[k]) < 1e-4 for k in change)


def test_double_charges_of_made_up_lines(spark):
    at = lambda hour: f"2024-11-01 {hour:02d}:00:00"
    lines = [("a", "1", 0, 4), ("a", "1", 0, 4), ("a", "2", 2, 6), ("a", "3", 6, 8), ("a", "", 7, 8), ("a", "", 7, 8),  # overlaps and a copy
             ("b", "4", 0, 2), ("b", "5", 2, 3), ("c", "6", 5, 5), ("", "7", 0, 9), ("", "8", 0, 9)]  # touching, empty, no resource
    rows = [("p", "o", "2024-11", name, "e", number, at(begin), at(end), "1.0") for name, number, begin, end in lines]
    bills = spark.createDataFrame(rows, "PayerID string, OwnerID string, BillPeriod string, InstanceNo string, ElementCode string, "
                                        "BillDetailId string, ExpenseBeginTime string, ExpenseEndTime string, PayableAmount string")
    found = [(r.InstanceNo, r.charges, r.charged_seconds, r.covered_seconds, r.double_seconds) for r in spend.double_charged_time(bills).collect()]
    assert found == [("a", 5, 12 * 3600, 8 * 3600, 4 * 3600)]
