"""Loading published bills into a store: ingest, period replacement and syncs.

Every load replaces whole stored partitions with the published rows of the
periods it touches, writing the new rows completely before any old partition
is replaced, so repeating a load changes nothing. Each load writes run-log rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from costlake.functions.dates import add_months, day_text, days_in_month, month_label, to_date
from costlake.operators import instance as instance_ops
from costlake.operators import detail as detail_ops
from costlake.operators import reconcile as reconcile_ops
from costlake.operators import snapshots as snapshot_ops
from costlake.plans.bills import PublishedBills
from costlake.session import new_run_dir
from costlake.sources.store import ARRIVAL, ARRIVAL_TYPE, ORIGIN, WIDE_ROWS, BillStore, settings

def _run_rows(counts: DataFrame, run_type: str, provider: str, started: dt.datetime) -> DataFrame:
    """Run-log rows from (snapshot_id, granularity, period, fetched, written, message)."""
    status = F.when(F.col("fetched").isNull(), "skipped").when(
        F.col("written") == F.col("fetched"), "completed").otherwise("partial")
    return counts.select(
        F.concat(F.lit(f"{run_type}-{uuid.uuid4().hex[:8]}-"),
                 F.coalesce(F.col("snapshot_id").cast("string"), F.col("period"))).alias("run_id"),
        F.lit(run_type).alias("run_type"), F.lit(provider).alias("provider"),
        "granularity", "period", "snapshot_id", status.alias("status"), F.lit(True).alias("success"),
        F.coalesce("fetched", F.lit(0)).cast("bigint").alias("records_fetched"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("records_processed"),
        "message", F.lit("").alias("error"), F.lit(started).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("completed_at"),
    )


def log_untouched(store: BillStore, provider: str, granularity: str, reasons: dict[str, str], run_type: str = "sync",
                  failed: bool = False) -> None:
    """One run-log row for each period that a sync looked at and left as it was, or failed to load."""
    if reasons:
        rows = store.spark.createDataFrame(
            [(None, granularity, period, None, None, reason) for period, reason in reasons.items()],
            "snapshot_id bigint, granularity string, period string, fetched bigint, written bigint, message string")
        log = _run_rows(rows, run_type, provider, _now())
        if failed:
            log = log.withColumns({"status": F.lit("failed"), "success": F.lit(False), "error": F.col("message")})
        store.append("run_log", log)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fetched(granularity: str, periods: list[str] | None) -> Column | None:
    """The published pages of the given periods, or None for all pages."""
    return None if periods is None else (F.col("granularity") == granularity) & F.col("period").isin(periods)


def origins(granularity: str, periods: list[str]) -> list[str]:
    """How stored rows name the fetches of the given periods."""
    return [f"{granularity} {period}" for period in periods]


def provenance() -> list[Column]:
    """The fetch that an item came from and its place there."""
    return [F.concat_ws(" ", "granularity", "period").alias(ORIGIN), F.struct(*ARRIVAL_TYPE.names).alias(ARRIVAL)]


def quarantined(rejected: DataFrame) -> DataFrame:
    """Quarantine rows of rejected items."""
    return rejected.select("page_id", "pos", "snapshot_id", "period", "InstanceID", "ProductCode", "BillingDate",
                           "reject_reason", F.current_timestamp().alias("quarantined_at"), ORIGIN)


def log_reloads(store: BillStore, changed: DataFrame) -> None:
    """One run-log row for each fetch that was reloaded because its content had changed."""
    for provider in ("alicloud", "volcengine"):
        counts = changed.where(F.col("provider") == provider).select(
            F.col("newest").alias("snapshot_id"), "granularity", "period", F.col("source_rows").alias("fetched"),
            F.col("source_rows").alias("written"), F.lit("content changed").alias("message"))
        store.append("run_log", _run_rows(counts, "content-sync", provider, _now()))


def _store_rows(store: BillStore, table: str, rows: DataFrame, granularity: str, periods: list[str] | None,
                append: bool, sort_by: list[str]) -> None:
    """Adds rows, or lets them replace the given periods' rows, or for None the partitions they fall in."""
    if append:
        store.append(table, rows)
    elif periods is None:
        store.replace_partitions(table, rows, sort_by=sort_by)
    else:
        store.replace_fetched(table, rows, origins(granularity, periods), sort_by=sort_by)


def _lines_of(pages: DataFrame, chosen: Column | None) -> Column | None:
    """A range of page ids that holds all chosen pages, so that reads skip most other lines; None for all pages."""
    if chosen is None:
        return None
    if "granularity" not in pages.columns:
        pages = pages.withColumn("granularity", F.lit("MONTHLY"))
    first, last = pages.where(chosen).agg(F.min("page_id"), F.max("page_id")).first()
    return F.lit(False) if first is None else F.col("page_id").between(first, last)


def _items(store: BillStore, lines: DataFrame, near: Column | None, pages: DataFrame, chosen: Column | None) -> DataFrame:
    """Items of the chosen published pages with the fetch that they came from."""
    lines, pages = lines if near is None else lines.where(near), pages if chosen is None else pages.where(chosen)
    items = snapshot_ops.items_in_place(lines, pages.drop("landed_at", "account_id"), new_run_dir(store.spark, "pages"))
    return items.select("*", *provenance())


def staged(store: BillStore, items: DataFrame) -> DataFrame:
    """Fetched items, written once so that the tables and counts made from them needn't fetch them again."""
    path = new_run_dir(store.spark, "fetched")
    with settings(store.spark, WIDE_ROWS):
        items.write.parquet(path)
    return store.spark.read.schema(items.schema).parquet(path)


def _counts(items: DataFrame, snapshots: DataFrame, pages: Column | None, rejected: Column, removed: Column) -> DataFrame:
    """Items fetched, written and rejected of each published snapshot, those without items included."""
    published = snapshot_ops.latest_complete(snapshots)
    published = (published if pages is None else published.where(pages)).select("snapshot_id", "granularity", "period")
    found = items.groupBy("snapshot_id").agg(
        F.count("*").alias("fetched"), F.count_if(~rejected & ~removed).alias("written"),
        F.count_if(rejected).alias("rejected"), F.count_if(removed).alias("removed"))
    counts = published.join(found, "snapshot_id", "left").fillna(0, ["fetched", "written", "rejected", "removed"])
    return counts.withColumn("message", F.when(F.col("removed") > 0, F.concat("removed", F.lit(" lines removed by a filter")))
                             .otherwise(""))


def _by_period(counts: DataFrame) -> DataFrame:
    return counts.groupBy("granularity", "period").agg(
        F.max("snapshot_id").alias("snapshot_id"), F.max("message").alias("message"),
        *[F.sum(c).alias(c) for c in ("fetched", "written", "rejected")])


def load_instance(store: BillStore, bills: PublishedBills, granularity: str = "MONTHLY", periods: list[str] | None = None,
                  item_filter: Column | None = None, run_type: str = "sync", append: bool = False) -> dict[str, Row]:
    """Validate, normalize and store the published instance items.

    Without periods all snapshots are loaded, else those fetched for the
    periods at the granularity, whose old rows are replaced wherever they lie
    (or kept, with append). item_filter removes items before validation (they
    are neither stored nor quarantined). Quarantined items replace those that
    an earlier load of the period left. The run log gets one row for each
    snapshot, or for each of the given periods. Returns the counts of fetched,
    written and rejected items by period.
    """
    started, pages = _now(), _fetched(granularity, periods)
    removed = F.lit(False) if item_filter is None else ~F.coalesce(item_filter, F.lit(False))
    lines = _lines_of(bills.landing.instance_pages, pages)
    published = snapshot_ops.published_instance_pages(bills.landing.instance_pages)
    items = staged(store, _items(store, bills.landing.instance_lines, lines, published, pages).select(
        "*", removed.alias("filtered_out"),
        F.when(~removed, instance_ops.reject_reason(bills.as_of)).alias("reject_reason")))
    is_rejected = F.col("reject_reason").isNotNull()
    counts = _counts(items, snapshot_ops.instance_snapshots(bills.landing.instance_pages), pages, is_rejected,
                     F.col("filtered_out"))
    loaded = {row.period: row for row in _by_period(counts).collect()}
    accepted = instance_ops.normalize_instance(items.where(~is_rejected & ~F.col("filtered_out")), keep=(ORIGIN, ARRIVAL))
    for table, kind in (("instance_monthly", "MONTHLY"), ("instance_daily", "DAILY")):
        _store_rows(store, table, accepted.where(F.col("granularity") == kind), granularity, periods, append, [ARRIVAL])
    rejected = quarantined(items.where(is_rejected))
    checked = [f"{row.granularity} {row.period}" for row in loaded.values()]
    store.replace_partitions("instance_quarantine", rejected, checked)
    store.append("run_log", _run_rows(counts if periods is None else _by_period(counts), run_type, "alicloud", started))
    return loaded


def load_detail(store: BillStore, bills: PublishedBills, periods: list[str] | None = None,
                run_type: str = "sync", append: bool = False) -> dict[str, Row]:
    """Store the published detail items, partitioned by BillPeriod; otherwise as load_instance.

    Detail items are wide and fall in few partitions, so they are written by the tasks that read them.
    """
    started, pages = _now(), _fetched("MONTHLY", periods)
    lines = _lines_of(bills.landing.detail_pages, pages)
    published = snapshot_ops.published_detail_pages(bills.landing.detail_pages)
    items = _items(store, bills.landing.detail_lines, lines, published, pages)
    counts = _counts(items, snapshot_ops.detail_snapshots(bills.landing.detail_pages), pages, F.lit(False), F.lit(False))
    loaded = {row.period: row for row in _by_period(counts).collect()}
    _store_rows(store, "detail", detail_ops.normalize_detail(items, keep=(ORIGIN, ARRIVAL)), "MONTHLY", periods, append, [])
    store.append("run_log", _run_rows(counts if periods is None else _by_period(counts), run_type, "volcengine", started))
    return loaded


def load_strict(store: BillStore, bills: PublishedBills) -> DataFrame:
    """Load each published instance snapshot whole, or not at all if any of its items is invalid.

    A loaded snapshot replaces what its account had stored for the granularity
    and period; a failed one leaves that as it was. One row for each snapshot.
    """
    started, fetch = _now(), ["account_id", "granularity", "period"]
    snapshots = snapshot_ops.instance_snapshots(bills.landing.instance_pages).fillna("", fetch)
    items = staged(store, instance_ops.published_instance_items(bills.landing).select(
        "*", *provenance(), instance_ops.reject_reason(bills.as_of).alias("reject_reason")))
    error = F.when(F.col("reject_reason").isNotNull(), F.struct("page_no", "page_id", "pos", "reject_reason"))
    found = items.groupBy("snapshot_id").agg(F.count("*").alias("lines"), F.min(error)["reject_reason"].alias("first_error"))
    loads = snapshot_ops.latest_complete(snapshots).select("snapshot_id", *fetch).join(found, "snapshot_id", "left").fillna(0, ["lines"])
    valid = loads.where("first_error IS NULL")
    rows = instance_ops.normalize_instance(items.join(valid.select("snapshot_id"), "snapshot_id", "left_semi"), keep=(ORIGIN, ARRIVAL))
    replaced = snapshots.join(valid.select(*fetch), fetch, "left_semi").select(
        F.col("snapshot_id").alias("replaced_id"), F.lit(True).alias("old"))
    for table, kind in (("instance_monthly", "MONTHLY"), ("instance_daily", "DAILY")):
        stored = store.read(table, origin=True)
        stored = stored.join(replaced, F.col(ARRIVAL)["snapshot_id"] == F.col("replaced_id"), "left").drop("replaced_id")
        store.replace_marked(table, rows.where(F.col("granularity") == kind), stored.fillna(False, ["old"]), [ARRIVAL])
    ok = F.col("first_error").isNull()
    outcome = loads.select("snapshot_id", "granularity", "period", F.when(ok, "loaded").otherwise("failed").alias("status"),
                           "lines", F.when(ok, F.col("lines")).otherwise(0).alias("rows_written"), "first_error")
    log = _run_rows(outcome.select("*", F.col("lines").alias("fetched"), F.col("rows_written").alias("written"),
                                   F.coalesce("first_error", F.lit("")).alias("message")), "strict", "alicloud", started)
    store.append("run_log", log.withColumns({
        "success": F.col("message") == "", "status": F.when(F.col("message") == "", "completed").otherwise("failed")}))
    return outcome


# Periods and the stored partitions that hold them.
def stored_period_rows(store: BillStore, provider: str, granularity: str, periods: list[str]) -> DataFrame:
    """Stored rows (period, rows) of some periods of one provider and granularity; only their partitions are read."""
    if provider == "volcengine":
        rows, period = store.read("detail"), F.col("BillPeriod")
    elif granularity == "MONTHLY":
        rows, period = store.read("instance_monthly").where("billing_date IS NULL"), F.col("billing_cycle")
    else:
        rows, period = store.read("instance_daily"), day_text(F.col("billing_date"))
    return rows.where(period.isin(periods)).groupBy(period.alias("period")).agg(F.count("*").alias("rows"))


def replace_periods(store: BillStore, table: str, periods: list[str]) -> DataFrame:
    """Remove the listed periods from a stored table; emptied partitions are removed.

    The monthly table matches billing_cycle only on rows whose billing_date is
    null. Returns rows before and after per listed period.
    """
    part = {"instance_monthly": "billing_cycle", "instance_daily": "billing_date",
            "detail": "BillPeriod"}[table]
    df = store.read(table, origin=True)
    key = day_text(F.col(part)) if part == "billing_date" else F.col(part)
    listed = key.isin(list(periods))
    if table == "instance_monthly":
        listed = listed & F.col("billing_date").isNull()
    before = (df.where(listed).groupBy(key.alias("period")).agg(F.count(F.lit(1)).alias("n"))
              .collect())
    before_counts = {r["period"]: r["n"] for r in before}
    touched = [p for p in periods if before_counts.get(p)]
    if touched:
        keep = df.where(key.isin(touched) & ~listed)
        values = [to_date(p) if part == "billing_date" else p for p in touched]
        store.replace_partitions(table, keep, values)
    after = {r["period"]: r["n"] for r in store.read(table).where(listed).groupBy(
        key.alias("period")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(table, p, int(before_counts.get(p, 0)), int(after.get(p, 0))) for p in periods]
    return store.spark.createDataFrame(
        rows, "table_name string, period string, rows_before bigint, rows_after bigint")


def api_count_for(bills: PublishedBills, provider: str, granularity: str) -> DataFrame:
    snaps = (snapshot_ops.instance_snapshots(bills.landing.instance_pages)
             if provider == "alicloud" else snapshot_ops.detail_snapshots(bills.landing.detail_pages))
    return reconcile_ops.api_counts(snaps).where(F.col("granularity") == granularity).select(
        "period", "api_count")


def complete_periods(bills: PublishedBills, provider: str, granularity: str) -> set[str]:
    snaps = (snapshot_ops.instance_snapshots(bills.landing.instance_pages)
             if provider == "alicloud" else snapshot_ops.detail_snapshots(bills.landing.detail_pages))
    rows = (snaps.where(F.col("complete") & (F.col("granularity") == granularity))
            .select("period").distinct().collect())
    return {r[0] for r in rows}


def load_periods(store: BillStore, bills: PublishedBills, provider: str, granularity: str,
                 periods: list[str], run_type: str = "sync", append: bool = False) -> dict[str, Row]:
    """Replace the stored rows fetched for the listed periods with their published rows.

    Rows fetched for other periods stay, also where both share a partition.
    With append the old rows stay too. Returns the counts by period.
    """
    if provider == "alicloud":
        return load_instance(store, bills, granularity, list(periods), run_type=run_type, append=append)
    return load_detail(store, bills, list(periods), run_type=run_type, append=append)


def sync_plan(store: BillStore, bills: PublishedBills, provider: str, granularity: str,
              periods: list[str]) -> DataFrame:
    """Source and stored counts of the listed periods, with sync and cleanup flags."""
    spark = store.spark
    wanted = spark.createDataFrame([(p,) for p in periods], "period string")
    api = api_count_for(bills, provider, granularity)
    db = stored_period_rows(store, provider, granularity, periods)
    joined = wanted.join(api, "period", "left").join(db, "period", "left")
    a, d = F.col("api_count"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    sync = a.isNull() | (a != d)
    clean = sync & a.isNotNull() & (d > 0)
    reason = (F.when(a.isNull(), "no successful first page; source count unknown")
              .when(clean, "counts differ; clean and reload")
              .when(sync, "nothing stored; load")
              .otherwise("consistent"))
    return joined.select(F.lit(provider).alias("provider"), F.lit(granularity).alias("granularity"),
                         "period", "api_count", d.alias("db_count"), sync.alias("need_sync"),
                         clean.alias("need_cleanup"), reason.alias("reason"))


def scheduled_sync(store: BillStore, bills: PublishedBills, provider: str) -> DataFrame:
    """Check the fixed recent periods and reload only the inconsistent ones.

    Instance bills: last month (MONTHLY) and yesterday (DAILY). Detail bills:
    this month and the two before (MONTHLY).
    """
    as_of = bills.as_of
    first = as_of.replace(day=1)
    if provider == "alicloud":
        checks = [("MONTHLY", [month_label(add_months(first, -1))]),
                  ("DAILY", [(as_of - dt.timedelta(days=1)).isoformat()])]
    else:
        checks = [("MONTHLY", [month_label(add_months(first, -i)) for i in (2, 1, 0)])]
    plans = []
    for granularity, periods in checks:
        plan = sync_plan(store, bills, provider, granularity, periods)
        rows = plan.collect()
        loadable = complete_periods(bills, provider, granularity)
        # A period without a complete snapshot keeps its rows, unless the source says that it is empty.
        todo = [r.period for r in rows if r.need_sync and (r.period in loadable or r.api_count == 0)]
        loaded = load_periods(store, bills, provider, granularity, todo) if todo else {}
        log_untouched(store, provider, granularity, {
            r.period: "no complete snapshot" if r.need_sync else r.reason for r in rows if r.period not in loaded})
        plans.append(store.spark.createDataFrame(rows, plan.schema))
    return functools.reduce(DataFrame.unionByName, plans)


OUTCOME = ("provider string, granularity string, period string, action string, api_count bigint, "
           "rows_written bigint, rows_rejected bigint")


def sync_standard(store: BillStore, bills: PublishedBills, provider: str, granularity: str,
                  period: str | None = None, mode: str = "replace") -> DataFrame:
    """Load one period (default: the month of as_of) from landed pages: replace, if_changed or append."""
    if mode not in ("replace", "if_changed", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    period = period or month_label(bills.as_of)
    plan = sync_plan(store, bills, provider, granularity, [period]).first()
    loaded = {}
    if period not in complete_periods(bills, provider, granularity):
        log_untouched(store, provider, granularity, {period: "no complete snapshot"})
    elif mode == "if_changed" and not plan.need_sync:
        log_untouched(store, provider, granularity, {period: plan.reason})
    else:
        loaded = load_periods(store, bills, provider, granularity, [period], append=mode == "append")
    return store.spark.createDataFrame([_outcome(provider, granularity, period, plan.api_count, loaded)], OUTCOME)


def _outcome(provider: str, granularity: str, period: str, api_count: int | None, loaded: dict[str, Row]) -> tuple:
    row = loaded.get(period)
    return (provider, granularity, period, "loaded" if row else "skipped", api_count,
            row.written if row else 0, row.rejected if row else 0)


def _load_what_can_be(store: BillStore, bills: PublishedBills, provider: str, granularity: str,
                      periods: list[str]) -> tuple[dict[str, Row], dict[str, str]]:
    """Loads the periods in one job, or one by one if that fails; returns counts and errors by period."""
    if not periods:
        return {}, {}
    try:
        return load_periods(store, bills, provider, granularity, periods, run_type="backfill"), {}
    except Exception as error:
        if len(periods) == 1:
            log_untouched(store, provider, granularity, {periods[0]: str(error)}, "backfill", failed=True)
            return {}, {periods[0]: str(error)}
    loaded, failed = {}, {}
    for period in periods:
        counts, errors = _load_what_can_be(store, bills, provider, granularity, [period])
        loaded |= counts
        failed |= errors
    return loaded, failed


def backfill(store: BillStore, bills: PublishedBills, provider: str, granularity: str,
             start: str, end: str) -> DataFrame:
    """Reload every period from start to end inclusive, skipping those with no complete snapshot.

    Daily periods are all calendar days of the months in range. All periods
    of a granularity are loaded in one job, or one by one if that fails, so
    that a period that can't be loaded doesn't stop the others. Each gets one
    outcome row (loaded, skipped or failed) and one run-log row.
    """
    months = [to_date(f"{start[:7]}-01")]
    while months[-1] < to_date(f"{end[:7]}-01"):
        months.append(add_months(months[-1], 1))
    out = []
    for gran in ["MONTHLY", "DAILY"] if granularity == "both" else [granularity]:
        if gran == "DAILY":
            periods = [d.isoformat() for m in months for d in days_in_month(m)]
            periods = [p for p in periods if (len(start) < 10 or p >= start) and (len(end) < 10 or p <= end)]
        else:
            periods = [month_label(m) for m in months]
        loadable = sorted(set(periods) & complete_periods(bills, provider, gran))
        api = {r.period: r.api_count for r in api_count_for(bills, provider, gran).where(
            F.col("period").isin(periods)).collect()}
        loaded, failed = _load_what_can_be(store, bills, provider, gran, loadable)
        log_untouched(store, provider, gran, {p: "no complete snapshot" for p in periods if p not in loadable}, "backfill")
        for p in periods:
            row = _outcome(provider, gran, p, api.get(p), loaded)
            out.append((*row[:3], "failed", *row[4:]) if p in failed else row)
    return store.spark.createDataFrame(out, OUTCOME)
