"""Jobs that load bills into a store and maintain it.

Each job takes (spark, root, **parameters), where root holds the landing
tables. Unless a store folder is given, a fresh store is made under the
shared folder named by spark.checkpoint.dir, loaded from the landing tables,
and the job runs against it; the returned DataFrame reads the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.dates import add_months, month_label
from costlake.operators import costs, monthly
from costlake.operators.periods import default_period
from costlake.plans import load, maintenance
from costlake.plans.bills import PublishedBills
from costlake.plans.reports import BillSource, run_reports
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.store import RESOURCE_SUMMARIES, BillStore


def _setup(spark: SparkSession, root: str, as_of=None, store_root: str | None = None,
           name: str = "store") -> tuple[BillStore, PublishedBills]:
    bills = PublishedBills.at(Landing(spark, root), as_of)
    store = BillStore(spark, store_root or new_run_dir(spark, name))
    return store, bills


def _loaded(spark: SparkSession, root: str, as_of=None, store_root: str | None = None,
            name: str = "store", detail: bool = True,
            instance: bool = True) -> tuple[BillStore, PublishedBills]:
    store, bills = _setup(spark, root, as_of, store_root, name)
    if instance:
        load.load_instance(store, bills)
    if detail:
        load.load_detail(store, bills)
    return store, bills


# ------------------------------------------------------------------- ingest

def ingest_instance_bills(spark: SparkSession, root: str, as_of=None,
                          store_root: str | None = None) -> DataFrame:
    """Validated monthly and daily instance bill tables from the landed pages."""
    store, _ = _loaded(spark, root, as_of, store_root, "ingest-instance", detail=False)
    return store.instance()


def ingest_detail_bills(spark: SparkSession, root: str, as_of=None,
                        store_root: str | None = None) -> DataFrame:
    """The detail bill table from the landed pages."""
    store, _ = _loaded(spark, root, as_of, store_root, "ingest-detail", instance=False)
    return store.read("detail")


def custom_filter(spark: SparkSession, root: str, predicate="Currency = 'CNY'",
                  drop_zero: bool = False, as_of=None, store_root: str | None = None) -> DataFrame:
    """Instance ingest with a caller's row predicate over the API fields.

    Lines are first removed when drop_zero is set and PaymentAmount < 0.001,
    then removed unless the predicate is true; removed lines are neither
    stored nor quarantined.
    """
    store, bills = _setup(spark, root, as_of, store_root, "custom-filter")
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    if drop_zero:
        pred = F.coalesce(F.col("PaymentAmount") >= 0.001, F.lit(True)) & pred
    load.load_instance(store, bills, item_filter=pred)
    return store.instance()


# ---------------------------------------------------------------- syncs

def sync_standard(spark: SparkSession, root: str, provider: str = "volcengine",
                  granularity: str = "MONTHLY", period: str | None = None, mode: str = "replace",
                  as_of=None, store_root: str | None = None) -> DataFrame:
    """Load one provider's period (default: the month of as_of) from the landed pages."""
    store, bills = _setup(spark, root, as_of, store_root, "sync")
    return load.sync_standard(store, bills, provider, granularity, period, mode)


def sync_default_period(spark: SparkSession, root: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Reload the detail bills of last month, or of this month once more of its days have passed."""
    store, bills = _setup(spark, root, as_of, store_root, "sync-default")
    start, end, last_days, this_days, period = default_period(bills.as_of)
    done = load.sync_standard(store, bills, "volcengine", "MONTHLY", period).first()
    return spark.createDataFrame(
        [("volcengine", period, start, end, last_days, this_days, done.action, done.rows_written)],
        "provider string, period string, window_start date, window_end date, last_month_days int, "
        "current_month_days int, action string, rows_written bigint")


def strict_ingest(spark: SparkSession, root: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Load instance bills all or nothing: one invalid line fails its snapshot's whole load."""
    store, bills = _setup(spark, root, as_of, store_root, "strict")
    return load.load_strict(store, bills)


def backfill(spark: SparkSession, root: str, provider: str = "alicloud", granularity: str = "both",
             start: str | None = None, end: str | None = None, as_of=None,
             store_root: str | None = None) -> DataFrame:
    """Reload a range of periods (default: the six months before as_of)."""
    store, bills = _setup(spark, root, as_of, store_root, "backfill")
    if start is None or end is None:
        first = bills.as_of.replace(day=1)
        start = start or month_label(add_months(first, -6))
        end = end or month_label(add_months(first, -1))
    return load.backfill(store, bills, provider, granularity, start, end)


def scheduled_sync_instance_bills(spark: SparkSession, root: str, as_of=None,
                                  store_root: str | None = None) -> DataFrame:
    """Nightly check of last month and yesterday; reload only inconsistent periods."""
    store, bills = _setup(spark, root, as_of, store_root, "nightly-instance")
    return load.scheduled_sync(store, bills, "alicloud")


def scheduled_sync_detail_bills(spark: SparkSession, root: str, as_of=None,
                                store_root: str | None = None) -> DataFrame:
    """Nightly check of this month and the two before; reload only inconsistent periods."""
    store, bills = _setup(spark, root, as_of, store_root, "nightly-detail")
    return load.scheduled_sync(store, bills, "volcengine")


def replace_periods(spark: SparkSession, root: str, table: str = "detail", periods=None,
                    as_of=None, store_root: str | None = None) -> DataFrame:
    """Remove periods from the monthly, daily or detail table (default: its latest period and one never stored)."""
    table = {"monthly": "instance_monthly", "daily": "instance_daily"}.get(table, table)
    store, _ = _loaded(spark, root, as_of, store_root, "replace",
                       detail=table == "detail", instance=table != "detail")
    if periods is None:
        part = {"detail": "BillPeriod", "instance_monthly": "billing_cycle",
                "instance_daily": "billing_date"}[table]
        latest = store.read(table).agg(F.max(part).alias("p")).first()["p"]
        periods = [str(latest)] if latest is not None else []
        periods.append("1999-01")
    return load.replace_periods(store, table, list(periods))


# --------------------------------------------------------------- reports

def run_cost_reports(spark: SparkSession, root: str, further: list[BillSource] | None = None, start=None, end=None, threshold=0,
                     allow_missing: bool = False, as_of=None, store_root: str | None = None) -> DataFrame:
    """Make and store the daily cost reports of a range (default: the whole history), with alerts, documents and log rows.

    `further` adds the bill tables of other providers.
    """
    store, bills = _setup(spark, root, as_of, store_root, "reports")
    sources = [BillSource(costs.INSTANCE_MAPPING, bills.instance), BillSource(costs.DETAIL_MAPPING, bills.detail), *(further or [])]
    return run_reports(store, sources, start, end, threshold, allow_missing)


def active_resources(spark: SparkSession, root: str, months: list[str] | None = None, as_of=None,
                     store_root: str | None = None) -> DataFrame:
    """Approximate distinct resources in every range of months, answered from stored monthly summaries.

    Only the bills of the given months (default: all) are read, to renew their summaries; those of other
    months stay as they are. An empty list answers from what is stored.
    """
    store, bills = _setup(spark, root, as_of, store_root, "summaries")
    if months is None or months:
        # The months of both kinds of bills are plain text, so the choice reaches the scans.
        chosen = [None if months is None else F.col(c).isin(months) for c in ("billing_cycle", "BillPeriod")]
        frames = [df if only is None else df.where(only) for df, only in zip((bills.instance(), bills.detail()), chosen)]
        path = new_run_dir(spark, "resource-summaries")
        monthly.resource_summaries(monthly.monthly_lines(*frames)).write.parquet(path)
        store.replace_partitions("resource_summaries", spark.read.schema(RESOURCE_SUMMARIES).parquet(path), months)
    return monthly.active_resources(store.read("resource_summaries"))


# ---------------------------------------------------------- maintenance

def delete_where(spark: SparkSession, root: str, predicate="payment_amount < 0",
                 truncate: bool = False, as_of=None, store_root: str | None = None) -> DataFrame:
    """Delete stored instance rows where the predicate is true (default: refund lines)."""
    store, _ = _loaded(spark, root, as_of, store_root, "delete", detail=False)
    return maintenance.delete_where(store, None if truncate else predicate, truncate)


def preview_delete(spark: SparkSession, root: str, predicate="payment_amount < 0", as_of=None,
                   store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "preview", detail=False)
    return maintenance.preview_delete(store, predicate)


def apply_retention(spark: SparkSession, root: str, days: int = 30, start=None, end=None,
                    dry_run: bool = False, as_of=None, store_root: str | None = None) -> DataFrame:
    """Remove daily instance bills older than as_of minus days (or within start..end)."""
    store, bills = _loaded(spark, root, as_of, store_root, "retention", detail=False)
    if start is not None and end is not None:
        return maintenance.apply_retention(store, start=start, end=end, dry_run=dry_run)
    return maintenance.apply_retention(store, days=days, as_of=bills.as_of, dry_run=dry_run)


def update_where(spark: SparkSession, root: str, updates=None, conditions=None, as_of=None,
                 store_root: str | None = None) -> DataFrame:
    """Set columns on matching stored instance rows (default: cost unit of subscriptions)."""
    store, _ = _loaded(spark, root, as_of, store_root, "update", detail=False)
    updates = updates or {"cost_unit": "shared-platform"}
    conditions = conditions or {"subscription_type": "Subscription"}
    return maintenance.update_where(store, updates, conditions)


def compact_table(spark: SparkSession, root: str, dedup: bool = False, as_of=None,
                  store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "compact", instance=False)
    return maintenance.compact_table(store, "detail", dedup)


def snapshot_table(spark: SparkSession, root: str, backup: str = "detail_backup", as_of=None,
                   store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "backup", instance=False)
    return maintenance.snapshot_table(store, backup, "detail")


def write_many(spark: SparkSession, root: str, sinks=None, mode: str = "stop_first",
               as_of=None) -> DataFrame:
    """Write the published instance bills to several sinks.

    By default to three fresh folders and once more to the first, which
    already exists and fails, so the last one is not attempted.
    """
    bills = PublishedBills.at(Landing(spark, root), as_of)
    if sinks is None:
        base = new_run_dir(spark, "sinks")
        sinks = [f"{base}/a", f"{base}/b", f"{base}/a", f"{base}/c"]
    return maintenance.write_many(spark, bills.instance(), list(sinks), mode)


def partition_profile(spark: SparkSession, root: str, as_of=None,
                      store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "profile")
    return maintenance.partition_profile(store)


def table_health(spark: SparkSession, root: str, as_of=None,
                 store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "health")
    return maintenance.table_health(store)


DEFAULT_RULES = [
    maintenance.RowRule("no_empty_instance_ids", "validated rows carry an instance id", "instance_daily", "instance_id = ''"),
    maintenance.RowRule("no_refunds_in_daily", "refund lines in daily bills", "instance_daily", "payment_amount < 0", severity="warning"),
    maintenance.RowRule("detail_periods_valid", "detail bill periods that are not yyyy-MM", "detail_bills",
                        "try_to_date(BillPeriod, 'yyyy-MM') IS NULL", severity="warning"),
    maintenance.QualityRule("monthly_has_rows", "the monthly table is not empty",
                            "SELECT CAST(count(*) > 0 AS INT) FROM instance_monthly", 1, "error"),
]


def quality_rules(spark: SparkSession, root: str, rules=None, as_of=None,
                  store_root: str | None = None) -> DataFrame:
    store, _ = _loaded(spark, root, as_of, store_root, "quality")
    return maintenance.quality_rules(store, list(DEFAULT_RULES if rules is None else rules))
