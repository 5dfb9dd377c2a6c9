"""An append-only cost feed with late, future and repeated lines; all lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

from costlake.session import new_run_dir
from costlake.streaming.bills import file_stream
from costlake.streaming.feeds import FEED, follow_cost_feed, late_lines, running_totals

DAY = dt.date(2024, 9, 1)


def line(expense, landed, amount="1.5", product="p", currency="CNY"):
    """A line dated and landed so many days after the first of September."""
    return ("x", product, DAY + dt.timedelta(expense), Decimal(amount), currency, dt.datetime(2024, 9, 1, 12) + dt.timedelta(landed))


def append(spark, feed, lines):
    spark.createDataFrame(lines, FEED).coalesce(1).write.mode("append").parquet(feed)


def totals(rows):
    return {(r.product, (r.expense_date - DAY).days, r.currency): (float(r.total_amount), r.record_count, float(r.late_amount), r.late_count) for r in rows.collect()}


def test_late_lines_are_kept_apart_in_any_batching(spark):
    batches = [[line(0, 0), line(0, 0), line(400, 1), line(0, 2, currency=None)],
               [line(0, 10), line(0, 11), line(30, 30)], [line(0, 60), line(55, 60), line(50, 60)], [line(51, 61, "2")]]
    expected = {("p", 0, "CNY"): (4.5, 3, 3.0, 2), ("p", 400, "CNY"): (1.5, 1, 0, 0), ("p", 0, None): (1.5, 1, 0, 0),
                ("p", 30, "CNY"): (1.5, 1, 0, 0), ("p", 55, "CNY"): (1.5, 1, 0, 0), ("p", 50, "CNY"): (1.5, 1, 0, 0), ("p", 51, "CNY"): (2.0, 1, 0, 0)}
    feed, work = new_run_dir(spark, "feed"), new_run_dir(spark, "feed-work")
    for lines in batches:
        append(spark, feed, lines)
        found = follow_cost_feed(spark, feed, work, delay_days=10)
    assert totals(found) == expected
    assert sorted(r.landed_at.day for r in late_lines(spark, work).collect()) == [12, 31]
    # Nothing new changes nothing, and another reader of the same feed in one go finds the same.
    assert totals(follow_cost_feed(spark, feed, work, delay_days=10)) == expected
    assert totals(follow_cost_feed(spark, feed, new_run_dir(spark, "feed-work"), delay_days=10)) == expected


def test_state_of_closed_days_is_dropped(spark):
    feed, work = new_run_dir(spark, "feed"), new_run_dir(spark, "feed-work")
    append(spark, feed, [line(i, i) for i in range(20)])
    append(spark, feed, [line(90, 90)])
    query = running_totals(file_stream(spark, FEED, feed, 1), 10, 5).writeStream.outputMode("update").format("noop").option(
        "checkpointLocation", work).trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
