import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from costlake.plans import load, maintenance
from costlake.plans.bills import PublishedBills
from costlake.sources.landing import Landing
from costlake.sources.store import BillStore


def _store(spark):
    return BillStore(spark, tempfile.mkdtemp(prefix="costlake-store-"))


def _loaded(spark, data_dir):
    store = _store(spark)
    bills = PublishedBills.at(Landing(spark, os.path.join(data_dir, "sf0.001")))
    load.load_instance(store, bills)
    return store, bills


def test_reload_is_idempotent(spark, data_dir):
    store, bills = _loaded(spark, data_dir)
    first = sorted(store.instance().drop("created_at", "updated_at", "tags").collect())
    load.load_instance(store, bills)
    second = sorted(store.instance().drop("created_at", "updated_at", "tags").collect())
    assert first == second
    assert len(first) == bills.instance().count()


def test_delete_keeps_null_predicate_rows_and_matches_preview(spark, data_dir):
    store, _ = _loaded(spark, data_dir)
    before = store.instance().count()
    pred = "CASE WHEN payment_amount < 0 THEN true WHEN payment_amount > 50 THEN NULL END"
    preview = maintenance.preview_delete(store, pred).agg(F.sum("matching")).first()[0]
    after = maintenance.delete_where(store, pred).count()
    assert before - after == preview
    assert store.instance().where("payment_amount > 50").count() > 0


def test_emptied_partition_is_removed(spark, data_dir):
    store, _ = _loaded(spark, data_dir)
    day = store.read("instance_daily").agg(F.min("billing_date")).first()[0]
    maintenance.delete_where(store, f"billing_date = DATE'{day.isoformat()}'")
    assert store.read("instance_daily").where(F.col("billing_date") == day).count() == 0
    folders = os.listdir(store.path("instance_daily"))
    assert f"billing_date={day.isoformat()}" not in folders


def test_update_where_refuses_partition_columns(spark, data_dir):
    store, _ = _loaded(spark, data_dir)
    try:
        maintenance.update_where(store, {"billing_cycle": "x"}, {"product_code": "ecs"})
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_retention_dry_run_changes_nothing(spark, data_dir):
    store, bills = _loaded(spark, data_dir)
    before = store.read("instance_daily").count()
    out = maintenance.apply_retention(store, days=10, as_of=bills.as_of, dry_run=True)
    assert out.agg(F.sum("rows")).first()[0] == before
    assert store.read("instance_daily").count() == before
    cutoff = bills.as_of - dt.timedelta(days=10)
    maintenance.apply_retention(store, days=10, as_of=bills.as_of)
    assert store.read("instance_daily").where(F.col("billing_date") < cutoff).count() == 0


def test_quality_rules_warning_passes(spark, data_dir):
    store, _ = _loaded(spark, data_dir)
    rules = [maintenance.QualityRule("w", "", "SELECT 1", 2, "warning"),
             maintenance.QualityRule("broken", "", "SELECT * FROM no_such_table", 0, "warning")]
    rows = {r.name: r for r in maintenance.quality_rules(store, rules).collect()}
    assert rows["w"].passed and rows["w"].mismatch
    assert rows["broken"].actual is None and not rows["broken"].passed
    assert rows["w"].overall_success is False


def test_rules_on_rows_share_one_pass_and_fail_alone(spark, data_dir, monkeypatch):
    store, bills = _loaded(spark, data_dir)
    daily = store.read("instance_daily")
    passes = []
    count = maintenance.count_matches
    monkeypatch.setattr(maintenance, "count_matches", lambda df, rules: passes.append(len(rules)) or count(df, rules))
    rules = [maintenance.RowRule(f"r{i}", "", "instance_daily", f"payment_amount > {i}", daily.where(f"payment_amount > {i}").count()) for i in range(10)]
    rows = maintenance.quality_rules(store, rules).collect()
    assert [p for p in passes if p] == [10] and all(r.passed and not r.mismatch for r in rows) and rows[0].actual > 0
    # One predicate names no column, one fails while it runs, one table doesn't exist.
    bad = [maintenance.RowRule("no_column", "", "instance_daily", "no_such_column = 1"), maintenance.RowRule("stops", "", "instance_daily", "CAST(instance_id AS INT) = 1"),
           maintenance.RowRule("no_table", "", "none", "true"), maintenance.RowRule("listed", "", "instance_daily", "true", severity="warning")]
    found = {r.name: (r.actual is None, r.passed) for r in maintenance.quality_rules(store, rules + bad).collect()}
    assert found == {r.name: (False, True) for r in rules} | {"no_column": (True, False), "stops": (True, False), "no_table": (True, False), "listed": (False, True)}


def _comparable(df):
    return sorted(map(str, df.drop("other_fields").collect()))


def test_compaction_leaves_one_sorted_file_for_each_small_partition(spark, data_dir):
    store = _store(spark)
    load.load_detail(store, PublishedBills.at(Landing(spark, os.path.join(data_dir, "sf0.001"))))
    rows = store.spark.table(store.table_name("detail")).persist()
    before = _comparable(rows)
    store.overwrite("detail", rows.repartition(3))
    assert max(files for files, _ in store.partition_files("detail").values()) == 3
    compacted = maintenance.compact_table(store)
    assert {files for files, _ in store.partition_files("detail").values()} == {1}
    assert _comparable(store.spark.table(store.table_name("detail"))) == before and compacted.count() == len(before)
    month = store.spark.table(store.table_name("detail")).where("BillPeriod = '2024-11'").coalesce(1)
    keys = [(r.ExpenseDate, r.InstanceNo) for r in month.select("ExpenseDate", "InstanceNo").collect()]
    assert len(keys) > 10 and keys == sorted(keys)
    # Partitions above the size of a file are cut into several.
    maintenance.compact_table(store, file_bytes=20_000)
    assert max(files for files, _ in store.partition_files("detail").values()) > 1
    assert _comparable(store.spark.table(store.table_name("detail"))) == before
    rows.unpersist()


def test_reloading_a_period_reads_only_its_partitions(spark, data_dir, monkeypatch):
    store = _store(spark)
    bills = PublishedBills.at(Landing(spark, os.path.join(data_dir, "sf0.001")))
    load.load_detail(store, bills)
    months = {r[0] for r in store.read("detail").select("BillPeriod").distinct().collect()}
    held = store.places("detail", ["MONTHLY 2024-11"])
    stored = store.read("detail", origin=True)
    assert set(held) == {r[0] for r in stored.where("fetched_period = 'MONTHLY 2024-11'").select("BillPeriod").distinct().collect()} < months
    # Without the partitions of other months a reload still works, so it can't have read them.
    read = {}
    monkeypatch.setattr(store, "replace_partitions", lambda name, rows, *rest: read.update(files=set(rows.inputFiles())))
    load.load_periods(store, bills, "volcengine", "MONTHLY", ["2024-11"])
    names = {f.split("BillPeriod=")[1].split("/")[0] for f in read["files"] if "BillPeriod=" in f}
    assert names and names <= set(held) | {"__HIVE_DEFAULT_PARTITION__"} and len(names) < len(months)
    # A store made without notes of its partitions gets them when it is opened.
    bare = BillStore(spark, tempfile.mkdtemp(prefix="costlake-store-"))
    bare.as_stored("detail", stored).write.partitionBy("BillPeriod").parquet(bare.path("detail"))
    assert sorted(BillStore(spark, bare.root).places("detail", ["MONTHLY 2024-11"])) == sorted(held)
