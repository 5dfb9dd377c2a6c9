"""Reconciliation: what the source declares against what is stored, and snapshot history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions.dates import day_text, strict_day, strict_month, to_date
from costlake.functions.money import money_or_zero
from costlake.operators.snapshots import (
    SNAPSHOT_KEY,
    detail_snapshots,
    instance_snapshots,
    snapshot_items,
)
from costlake.schemas import CHANGE, DETAIL_KEY, TOTAL

PERIOD_KEY = ["provider", "granularity", "period"]


def source_counts(instance_pages: DataFrame, instance_lines: DataFrame,
                  detail_pages: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Per landed snapshot: declared total, pages, items landed and completeness."""
    frames = []
    for snaps, lines, pages in (
        (instance_snapshots(instance_pages), instance_lines, instance_pages),
        (detail_snapshots(detail_pages), detail_lines, detail_pages),
    ):
        items = snapshot_items(lines, pages)
        frames.append(snaps.join(items, "snapshot_id", "left").select(
            "provider", "snapshot_id", "account_id", "granularity", "period", "declared_total",
            "pages_ok", "pages_failed",
            F.coalesce("items_landed", F.lit(0)).cast("bigint").alias("items_landed"),
            "complete", "first_landed", "last_landed"))
    return frames[0].unionByName(frames[1])


def api_counts(snapshots: DataFrame) -> DataFrame:
    """Per provider, granularity and period: the sum over accounts of the declared total of
    each account's newest snapshot whose page 1 succeeded."""
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("snapshot_id").desc())
    newest = (snapshots.where(F.col("declared_total").isNotNull())
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1))
    return newest.groupBy(*PERIOD_KEY).agg(F.sum("declared_total").cast("bigint").alias("api_count"))


def stored_periods(instance_bills: DataFrame, detail_bills: DataFrame) -> DataFrame:
    """(provider, granularity, period) of every stored row, as counted by reconciliation.

    Monthly instance rows count under billing_cycle only when billing_date is
    null; daily rows under billing_date; detail rows under BillPeriod as stored.
    """
    inst = instance_bills.select(
        F.lit("alicloud").alias("provider"),
        F.when(F.col("billing_date").isNull(), "MONTHLY").otherwise("DAILY").alias("granularity"),
        F.when(F.col("billing_date").isNull(), F.col("billing_cycle"))
        .otherwise(day_text(F.col("billing_date"))).alias("period"))
    det = detail_bills.select(F.lit("volcengine").alias("provider"),
                              F.lit("MONTHLY").alias("granularity"),
                              F.col("BillPeriod").alias("period"))
    return inst.unionByName(det)


def stored_counts(instance_bills: DataFrame, detail_bills: DataFrame) -> DataFrame:
    return (stored_periods(instance_bills, detail_bills).groupBy(*PERIOD_KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*PERIOD_KEY, "rows", (F.col("rows") > 0).alias("has_rows")))


def _reason(api: Column, db: Column, sync: Column, clean: Column) -> Column:
    return (F.when(api.isNull(), "source count unavailable; load")
            .when(clean, F.format_string("source %d vs stored %d; clean and load", api, db))
            .when(sync, F.format_string("source %d vs stored %d; load", api, db))
            .otherwise(F.format_string("consistent at %d rows", db)))


def reconcile_counts(api: DataFrame, stored: DataFrame) -> DataFrame:
    """Periods of either side with source and stored counts and the sync and cleanup flags."""
    joined = api.join(stored.select(*PERIOD_KEY, F.col("rows").alias("_db")), PERIOD_KEY, "full")
    a, db = F.col("api_count"), F.coalesce(F.col("_db"), F.lit(0)).cast("bigint")
    sync = a.isNull() | (a != db)
    clean = sync & a.isNotNull() & (db > 0)
    return joined.select(*PERIOD_KEY, "api_count", db.alias("db_count"), sync.alias("need_sync"),
                         clean.alias("need_cleanup"), _reason(a, db, sync, clean).alias("reason"))


def sync_decisions(reconciled: DataFrame) -> DataFrame:
    """Skip, load, or clean and load; a source reporting 0 keeps the stored rows."""
    a, db = F.col("api_count"), F.col("db_count")
    action = (F.when(a.isNull(), "load")
              .when((a == 0) & (db == 0), "skip")
              .when(a == 0, "skip_keep")
              .when(db == 0, "load")
              .when(a == db, "skip")
              .otherwise("clean_and_load"))
    reasons = {
        "load": "stored period empty or source count unavailable; load",
        "skip": "nothing to do",
        "skip_keep": "source reports no rows; keep stored rows",
        "clean_and_load": "counts differ; clean and load",
    }
    reason = F.when(F.lit(False), F.lit(""))
    for key, text in reasons.items():
        reason = reason.when(F.col("_action") == key, text)
    return reconciled.withColumn("_action", action).select(
        *PERIOD_KEY, "api_count", "db_count",
        F.col("_action").isin("load", "clean_and_load").alias("need_sync"),
        (F.col("_action") == "clean_and_load").alias("need_cleanup"),
        reason.alias("reason"))


def distinct_counts(instance_bills: DataFrame, detail_bills: DataFrame) -> DataFrame:
    """Stored rows per period and the number of distinct storage keys among them."""
    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("_key").alias("distinct_rows"))

    inst = instance_bills.select(
        F.lit("alicloud").alias("provider"),
        F.when(F.col("billing_date").isNull(), "MONTHLY").otherwise("DAILY").alias("granularity"),
        F.when(F.col("billing_date").isNull(), F.col("billing_cycle"))
        .otherwise(day_text(F.col("billing_date"))).alias("period"),
        F.struct(F.coalesce(F.col("billing_date").cast("string"), F.col("billing_cycle")),
                 "product_code", "instance_id", "bill_account_id", "subscription_type",
                 "payment_amount").alias("_key"))
    det = detail_bills.select(
        F.lit("volcengine").alias("provider"), F.lit("MONTHLY").alias("granularity"),
        F.col("BillPeriod").alias("period"), F.struct(*DETAIL_KEY).alias("_key"))
    return count(inst).unionByName(count(det))


def precheck_summary(decisions: DataFrame, spark, provider: str, granularity: str,
                     periods: list[str] | None = None) -> DataFrame:
    """One summary row over the chosen periods of a provider and granularity."""
    chosen = decisions.where((F.col("provider") == provider) & (F.col("granularity") == granularity))
    if periods is not None:
        wanted = spark.createDataFrame([(p,) for p in periods], "period string")
        chosen = wanted.join(chosen, "period", "left").select(
            "period", "api_count", F.coalesce("db_count", F.lit(0)).alias("db_count"),
            F.coalesce("need_sync", F.lit(False)).alias("need_sync"),
            F.coalesce("need_cleanup", F.lit(False)).alias("need_cleanup"))
    agg = chosen.agg(
        F.count(F.lit(1)).alias("periods_checked"),
        F.coalesce(F.sum("api_count"), F.lit(0)).cast("bigint").alias("api_total"),
        F.coalesce(F.sum("db_count"), F.lit(0)).cast("bigint").alias("db_total"),
        F.count_if("need_sync").alias("periods_to_sync"),
        F.count_if("need_cleanup").alias("periods_to_clean"))
    return agg.select(F.lit(provider).alias("provider"), F.lit(granularity).alias("granularity"),
                      "periods_checked", "api_total", "db_total", "periods_to_sync",
                      "periods_to_clean", (F.col("periods_to_sync") == 0).alias("skip"))


def _snapshot_lines(lines: DataFrame, pages: DataFrame, snaps: DataFrame, ok: Column,
                    extra_page_cols: list) -> DataFrame:
    """Items of the given snapshots' successful pages, once per (page_id, pos)."""
    chosen_pages = (pages.where(ok).select("page_id", "snapshot_id", *extra_page_cols)
                    .dropDuplicates(["page_id"]).join(snaps, "snapshot_id"))
    return lines.join(chosen_pages, "page_id").dropDuplicates(
        ["page_id", "pos"])


def restatement_history(instance_pages: DataFrame, instance_lines: DataFrame,
                        detail_pages: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Per complete snapshot: lines, total amount and its change from the previous version."""
    frames = []
    for snaps, pages, lines, ok, amount in (
        (instance_snapshots(instance_pages), instance_pages, instance_lines,
         F.col("success") == F.lit(True),
         F.coalesce(F.col("PaymentAmount").cast("decimal(20,8)"), F.lit(0).cast("decimal(20,8)"))),
        (detail_snapshots(detail_pages), detail_pages, detail_lines, F.col("error_code").isNull(),
         money_or_zero(F.col("PayableAmount"))),
    ):
        complete = snaps.where("complete").select("snapshot_id")
        items = _snapshot_lines(lines, pages, complete, ok, [])
        totals = items.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(amount).cast(TOTAL).alias("amount"))
        frames.append(snaps.where("complete").join(totals, "snapshot_id", "left").select(
            *SNAPSHOT_KEY, "snapshot_id", F.col("first_landed"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("amount", F.lit(0).cast(TOTAL)).alias("amount")))
    snaps = frames[0].unionByName(frames[1])
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("snapshot_id")
    return snaps.select(
        "provider", "account_id", "granularity", "period", "snapshot_id",
        F.row_number().over(w).cast("int").alias("version"), "first_landed", "lines", "amount",
        (F.col("amount") - F.lag("amount").over(w)).cast(CHANGE).alias("amount_delta"))


def diff_snapshots(instance_pages: DataFrame, instance_lines: DataFrame, detail_pages: DataFrame,
                   detail_lines: DataFrame, reject_reason: Column) -> DataFrame:
    """Newest complete snapshot against the previous complete one, per account and period.

    Lines are matched on the storage key without its amount; each side is
    reduced to a line count and an amount sum per key before the comparison.
    """
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("snapshot_id").desc())
    out = []
    sources = (
        (instance_snapshots(instance_pages), instance_pages, instance_lines,
         F.col("success") == F.lit(True), [F.coalesce("billing_cycle", F.lit("")).alias("_cycle")],
         F.coalesce(F.col("PaymentAmount").cast("decimal(20,8)"), F.lit(0).cast("decimal(20,8)")),
         [F.when(F.col("granularity") == "DAILY", F.coalesce("BillingDate", F.lit("")))
          .otherwise(F.col("_cycle")), "ProductCode", "InstanceID", "BillAccountID",
          "SubscriptionType"],
         reject_reason),
        (detail_snapshots(detail_pages), detail_pages, detail_lines, F.col("error_code").isNull(),
         [], money_or_zero(F.col("PayableAmount")),
         [c for c in DETAIL_KEY if c != "PayableAmount"], F.lit(None).cast("string")),
    )
    for snaps, pages, lines, ok, page_cols, amount, key, reason in sources:
        ranked = (snaps.where("complete").withColumn("_r", F.row_number().over(w))
                  .where(F.col("_r") <= 2))
        pairs = ranked.groupBy(*SNAPSHOT_KEY).agg(
            F.max(F.when(F.col("_r") == 1, F.col("snapshot_id"))).alias("new_snapshot_id"),
            F.max(F.when(F.col("_r") == 2, F.col("snapshot_id"))).alias("old_snapshot_id"),
        ).where(F.col("old_snapshot_id").isNotNull())
        sides = ranked.select("snapshot_id", *SNAPSHOT_KEY, (F.col("_r") == 1).alias("_new"))
        items = _snapshot_lines(lines, pages, sides, ok, page_cols)
        key_cols = [(F.coalesce(k, F.lit("")) if isinstance(k, Column) else
                     F.coalesce(F.col(k), F.lit(""))) for k in key]
        per_key = items.select(
            *SNAPSHOT_KEY, "_new", F.struct(*key_cols).alias("_key"), amount.alias("_amount"),
            reason.isNotNull().alias("_rejected"),
        ).groupBy(*SNAPSHOT_KEY, "_key").agg(
            F.count_if("_new").alias("n_new"), F.count_if(~F.col("_new")).alias("n_old"),
            F.sum(F.when(F.col("_new"), F.col("_amount"))).alias("s_new"),
            F.sum(F.when(~F.col("_new"), F.col("_amount"))).alias("s_old"),
            F.count_if(F.col("_new") & F.col("_rejected")).alias("n_rej"))
        cls = (F.when(F.col("n_old") == 0, "new").when(F.col("n_new") == 0, "removed")
               .when((F.col("n_new") == F.col("n_old")) & (F.col("s_new") == F.col("s_old")),
                     "unchanged").otherwise("updated"))
        counts = per_key.withColumn("_cls", cls).groupBy(*SNAPSHOT_KEY).agg(
            F.count_if(F.col("_cls") == "new").alias("new_keys"),
            F.count_if(F.col("_cls") == "updated").alias("updated_keys"),
            F.count_if(F.col("_cls") == "unchanged").alias("unchanged_keys"),
            F.count_if(F.col("_cls") == "removed").alias("removed_keys"),
            F.sum("n_rej").cast("bigint").alias("rejected"))
        out.append(pairs.join(counts, SNAPSHOT_KEY, "left").select(
            *SNAPSHOT_KEY, "old_snapshot_id", "new_snapshot_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
              ("new_keys", "updated_keys", "unchanged_keys", "removed_keys", "rejected")]))
    return out[0].unionByName(out[1])


def token_chain_check(instance_pages: DataFrame) -> DataFrame:
    """Walk each snapshot's token chain from its first page, by pointer doubling.

    Each successful page points to the page of its snapshot fetched with its
    next_token (lowest page_no when several). The set reached from the start
    page doubles each round: R' = R + jump(R), jump' = jump(jump). After
    ceil(log2(pages)) rounds R holds every page the walk visits, loops
    included, without ever gathering a snapshot into one task. Each round is
    checkpointed to keep the plan short.
    """
    pages = (instance_pages.where(F.col("success") == F.lit(True))
             .select("page_id", "snapshot_id", "page_no", "request_token", "next_token")
             .dropDuplicates(["page_id"]))
    by_token = pages.groupBy("snapshot_id", F.col("request_token").alias("next_token")).agg(
        F.min_by("page_id", F.struct("page_no", "page_id")).alias("target"))
    jump = (pages.where(F.col("next_token") != "")
            .join(by_token, ["snapshot_id", "next_token"])
            .select(F.col("page_id").alias("src"), F.col("target").alias("dst")))
    starts = (pages.where(F.col("request_token") == "").groupBy("snapshot_id")
              .agg(F.min_by("page_id", F.struct("page_no", "page_id")).alias("page_id")))
    reached = starts.select("snapshot_id", "page_id")
    longest = pages.groupBy("snapshot_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    for _ in range(rounds):
        step = reached.join(jump, reached["page_id"] == jump["src"]).select(
            "snapshot_id", F.col("dst").alias("page_id"))
        reached = reached.unionByName(step).distinct().checkpoint()
        jump = (jump.alias("a").join(jump.alias("b"), F.col("a.dst") == F.col("b.src"))
                .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")).checkpoint())
    walk = reached.join(pages.select("page_id", "next_token"), "page_id").groupBy(
        "snapshot_id").agg(F.count(F.lit(1)).alias("chain_pages"),
                           F.bool_or(F.col("next_token") == "").alias("ends_cleanly"))
    totals = pages.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_pages"))
    all_snaps = instance_pages.select("snapshot_id").distinct()
    return (all_snaps.join(totals, "snapshot_id", "left").join(walk, "snapshot_id", "left")
            .select("snapshot_id", F.col("chain_pages").isNotNull().alias("has_start"),
                    F.coalesce("chain_pages", F.lit(0)).cast("bigint").alias("chain_pages"),
                    F.coalesce("ends_cleanly", F.lit(False)).alias("ends_cleanly"),
                    (F.coalesce("_pages", F.lit(0)) - F.coalesce("chain_pages", F.lit(0)))
                    .cast("bigint").alias("unreached_pages")))


def data_freshness(snapshots: DataFrame, as_of) -> DataFrame:
    """Latest complete period, last landing and lag per provider, account and granularity."""
    as_of = to_date(as_of)
    key = ["provider", "account_id", "granularity"]
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("snapshot_id").desc())
    newest = snapshots.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    incomplete = newest.groupBy(*key).agg(F.count_if(~F.col("complete")).alias("incomplete_periods"))
    agg = snapshots.groupBy(*key).agg(
        F.max(F.when(F.col("complete"), F.col("period"))).alias("latest_complete"),
        F.max("last_landed").alias("last_landed"))
    p = F.col("latest_complete")
    last_day = F.coalesce(strict_day(p), F.last_day(strict_month(p)))
    return agg.join(incomplete, key, "left").select(
        *key, "latest_complete", "last_landed",
        F.coalesce("incomplete_periods", F.lit(0)).cast("bigint").alias("incomplete_periods"),
        F.datediff(F.lit(as_of), last_day).cast("int").alias("lag_days"))
