"""What a report run stores, with providers whose table is missing, empty or broken."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from costlake import jobs, store_jobs
from costlake.operators.costs import DETAIL_MAPPING
from costlake.plans.reports import BillSource, run_reports
from costlake.session import new_run_dir
from costlake.sources.store import BillStore


def rows(df):
    return sorted(map(str, df.collect()))


def acme(open_table):
    return BillSource(replace(DETAIL_MAPPING, provider="acme"), open_table)


def test_reports_are_stored_with_alerts_documents_and_log(spark, data_dir):
    path, root = f"{data_dir}/sf0.001", new_run_dir(spark, "reports")
    missing = acme(lambda: spark.table("no_such_bills"))
    made = store_jobs.run_cost_reports(spark, path, [missing], "2024-11-02", "2024-11-20", allow_missing=True, store_root=root).collect()
    store = BillStore(spark, root)
    day = dt.date(2024, 11, 10)
    assert len(made) == 19 and {(r.status, tuple(r.skipped_providers)) for r in made} == {("partial", ("acme",))}
    for table, job in (("cost_report", jobs.daily_cost_report), ("cost_alerts", jobs.cost_alerts)):
        assert rows(store.read(table).where(F.col("report_date") == day)) == rows(job(spark, path, day))
    one = next(r for r in made if r.report_date == day)
    report = store.read("cost_report").where(F.col("report_date") == day)
    assert one.alerts == store.read("cost_alerts").where(F.col("report_date") == day).count()
    assert one.records == report.where("level = 'total'").agg(F.sum("record_count")).first()[0]
    assert one.providers == report.select("provider").where("provider IS NOT NULL").distinct().count()
    assert rows(store.read("report_documents")) == rows(jobs.report_documents(spark, path, "2024-11-02", "2024-11-20"))
    log = store.read("run_log")
    assert log.count() == 19 and log.where("run_type = 'cost_report' AND status = 'partial' AND success").count() == 19


def test_a_missing_table_stops_the_run_unless_allowed(spark):
    root = new_run_dir(spark, "reports")
    store = BillStore(spark, root)
    bills = spark.createDataFrame([("p", "2024-11-02", "2.5", "CNY", "按量计费")], "ProductZh string, ExpenseDate string, PayableAmount string, Currency string, BillingMode string")
    known, missing = BillSource(DETAIL_MAPPING, lambda: bills), acme(lambda: spark.read.parquet(f"{root}/none"))
    with pytest.raises(AnalysisException):
        run_reports(store, [known, missing])
    assert store.read("cost_report").count() == store.read("run_log").count() == 0
    # An empty table isn't missing, and a table of another shape is an error even if tables may be missing.
    assert {r.status for r in run_reports(store, [known, acme(lambda: bills.limit(0))], allow_missing=True).collect()} == {"completed"}
    with pytest.raises(AnalysisException):
        run_reports(store, [known, acme(lambda: bills.drop("Currency"))], allow_missing=True)
    assert store.read("cost_report").select("report_date").distinct().count() == 2
    # Dates that have no spend any more lose their reports.
    assert run_reports(store, [acme(lambda: bills.limit(0))]).count() == 0
    assert [store.read(t).count() for t in ("cost_report", "cost_alerts", "report_documents")] == [0, 0, 0]
    assert run_reports(store, [missing], allow_missing=True).collect() == []
