import datetime as dt

from costlake.operators.instance import reject_reason


def _reasons(spark, rows, as_of="2025-01-01"):
    df = spark.createDataFrame(rows, "InstanceID string, ProductCode string, BillingDate string")
    return [r[0] for r in df.select(reject_reason(as_of)).collect()]


def test_first_failure_wins(spark):
    rows = [("", "", "bad"), (None, "ecs", ""), ("-", "ecs", ""), ("i-1", "", "2024-01-01"),
            ("i-1", None, "")]
    assert _reasons(spark, rows) == ["empty_instance_id", "empty_instance_id", None,
                                     "empty_product_code", "empty_product_code"]


def test_dates(spark):
    rows = [("i", "p", "2025-02-30"), ("i", "p", " 2024-12-03"), ("i", "p", "2017-12-31"),
            ("i", "p", "2025-01-02"), ("i", "p", "2025-01-01"), ("i", "p", None),
            ("i", "p", "2024/12/09")]
    assert _reasons(spark, rows) == ["invalid_date", "invalid_date", "date_before_2018",
                                     "date_in_future", None, None, "invalid_date"]


def test_as_of_accepts_date_objects(spark):
    assert _reasons(spark, [("i", "p", "2024-06-01")], dt.date(2024, 5, 31)) == ["date_in_future"]
