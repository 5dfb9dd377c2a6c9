"""What loads leave in the store and its logs, on tables with nulls and repeated rows."""

import pytest

from costlake import jobs, store_jobs
from costlake.plans import load
from costlake.session import new_run_dir
from costlake.sources.store import BillStore


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_strict_loads_store_whole_snapshots_only(spark, odd):
    root = new_run_dir(spark, "strict")
    rows = {r.snapshot_id: r for r in store_jobs.strict_ingest(spark, odd, store_root=root).collect()}
    store = BillStore(spark, root)
    ids = [store.read(t, origin=True).select("arrival.snapshot_id") for t in ("instance_monthly", "instance_daily")]
    stored = {r.snapshot_id: r["count"] for r in ids[0].union(ids[1]).groupBy("snapshot_id").count().collect()}
    assert {r.status for r in rows.values()} == {"loaded", "failed"}
    assert stored == {i: r.lines for i, r in rows.items() if r.status == "loaded" and r.lines}
    assert all((r.first_error is None) == (r.status == "loaded") for r in rows.values())


def test_append_and_reload_log_and_quarantine_once(spark, odd):
    root = new_run_dir(spark, "append")
    written = [store_jobs.sync_standard(spark, odd, "alicloud", "MONTHLY", "2024-11", mode, store_root=root).first()
               for mode in ("replace", "append", "if_changed")]
    store = BillStore(spark, root)
    kept = written[0].rows_written
    assert [w.rows_written for w in written] == [kept] * 3 and written[0].rows_rejected > 0
    assert store.instance().count() == kept
    assert store.read("instance_quarantine").count() == written[0].rows_rejected
    skipped = store_jobs.sync_standard(spark, odd, "alicloud", "MONTHLY", store_root=root).first()
    assert (skipped.period, skipped.action) == ("2025-01", "skipped") and store.instance().count() == kept
    assert BillStore(spark, root).read("run_log").count() == 4


def test_backfill_goes_on_past_a_period_that_fails(spark, odd, monkeypatch):
    whole = load.load_periods

    def breaks(store, bills, provider, granularity, periods, **options):
        if "2024-11" in periods:
            raise OSError("unreadable page")
        return whole(store, bills, provider, granularity, periods, **options)

    monkeypatch.setattr(load, "load_periods", breaks)
    root = new_run_dir(spark, "backfill")
    rows = store_jobs.backfill(spark, odd, "volcengine", "MONTHLY", "2024-11", "2025-01", store_root=root).collect()
    assert [(r.period, r.action, r.rows_written > 0) for r in rows] == [
        ("2024-11", "failed", False), ("2024-12", "loaded", True), ("2025-01", "skipped", False)]
    log = {r.period: (r.status, r.success, r.error) for r in BillStore(spark, root).read("run_log").collect()}
    assert log == {"2024-11": ("failed", False, "unreadable page"), "2024-12": ("completed", True, ""), "2025-01": ("skipped", True, "")}


def test_compaction_keeps_the_last_arrived_row(spark, odd):
    compact, latest = (df.drop("other_fields", "created_at", "updated_at") for df in (
        store_jobs.compact_table(spark, odd, dedup=True), jobs.dedup_latest(spark, odd)))
    assert compact.exceptAll(latest).count() == latest.exceptAll(compact).count() == 0


def test_healthy_tables_are_called_healthy(spark, odd):
    assert [r.status for r in store_jobs.table_health(spark, odd).collect()] == ["HEALTHY"] * 3 + ["NOT_EXISTS"]


@pytest.mark.parametrize("job,periods", [
    (store_jobs.scheduled_sync_instance_bills, ["2024-12", "2024-12-31"]),
    (store_jobs.scheduled_sync_detail_bills, ["2024-11", "2024-12", "2025-01"]),
])
def test_nightly_sync_loads_what_differs_and_then_changes_nothing(spark, odd, job, periods):
    root = new_run_dir(spark, "nightly")
    first, second = ({r.period: r for r in job(spark, odd, store_root=root).collect()} for _ in range(2))
    assert sorted(first) == sorted(second) == periods
    assert all(r.db_count == 0 and r.need_sync and not r.need_cleanup for r in first.values())
    assert any(r.db_count for r in second.values())
    assert all(r.need_sync == (r.api_count != r.db_count) for r in second.values())
    assert BillStore(spark, root).read("run_log").count() == 2 * len(periods)


def test_partition_rows_add_up_to_each_table(spark, odd):
    root = new_run_dir(spark, "profile")
    rows = store_jobs.partition_profile(spark, odd, store_root=root).collect()
    store = BillStore(spark, root)
    totals = {r.table_name: r for r in rows if r.partition_value is None}
    assert len(totals) == 3 and sum(r.rows for r in totals.values()) == store.instance().count() + store.read("detail").count()
    for name, total in totals.items():
        parts = [r for r in rows if r.table_name == name and r.partition_value is not None]
        assert (sum(r.rows for r in parts), sum(r.bytes for r in parts)) == (total.rows, total.bytes)
