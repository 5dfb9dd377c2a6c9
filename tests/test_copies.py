"""Copies of bills: backups of stored tables and batches written to several sinks."""

import pytest

from costlake.plans import maintenance
from costlake.schemas import DETAIL_BILLS
from costlake.session import new_run_dir
from costlake.sources.store import BillStore, path_exists


@pytest.fixture(scope="module")
def store(spark):
    """A store with three detail bills made up for the test: two are equal, one has no period."""
    store = BillStore(spark, new_run_dir(spark, "copies"))
    rows = [{"BillDetailId": "a", "BillPeriod": "2024-11"}] * 2 + [{"BillDetailId": "b", "BillPeriod": ""}]
    rows = [tuple(row.get(name) for name in DETAIL_BILLS.names) for row in rows]
    store.append("detail", spark.createDataFrame(rows, DETAIL_BILLS))
    return store


def test_backup_keeps_repeated_rows_and_blank_periods(store):
    copy = maintenance.snapshot_table(store, "before_cleanup")
    assert copy.schema.names == DETAIL_BILLS.names
    assert sorted((r.BillDetailId, r.BillPeriod) for r in copy.collect()) == [("a", "2024-11"), ("a", "2024-11"), ("b", "")]
    with pytest.raises(ValueError):
        maintenance.snapshot_table(store, "before_cleanup")
    assert copy.count() == store.read("detail").count() == 3


def test_failed_backup_leaves_no_table(spark, store, monkeypatch):
    def broken(df):
        raise RuntimeError("cannot compare")

    monkeypatch.setattr(maintenance, "_digest", broken)
    with pytest.raises(RuntimeError):
        maintenance.snapshot_table(store, "broken")
    assert not spark.catalog.tableExists(f"{store.table_name('detail')}_broken")


@pytest.mark.parametrize("mode, last", [("stop_first", "not_attempted"), ("total", "written")])
def test_each_sink_holds_the_whole_batch_or_nothing(spark, mode, last):
    folder = new_run_dir(spark, "sinks")
    sinks = [f"{folder}/{name}" for name in ("a", "a", "b")]
    out = maintenance.write_many(spark, spark.range(5), sinks, mode).orderBy("ordinal").collect()
    assert [(r.status, r.rows) for r in out] == [("written", 5), ("failed", 0), (last, 5 if last == "written" else 0)]
    assert sorted(r.id for r in spark.read.parquet(sinks[0]).collect()) == [0, 1, 2, 3, 4]
    assert path_exists(spark, sinks[2]) == (last == "written")
