"""Snapshots of landed pages: completeness, declared totals and publication.

A snapshot is one fetch of one account, granularity and period. Page rows
landed twice are copies (same page_id) and count once; bill items count once
per (page_id, pos). Of the complete snapshots of an account, granularity and
period, only the newest (largest snapshot_id) is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


INSTANCE_PROVIDER = "alicloud"
DETAIL_PROVIDER = "volcengine"

SNAPSHOT_KEY = ["provider", "account_id", "granularity", "period"]

#: So many pages, with about 100 bytes each, are sent to every executor rather than moving their items, which take 100 KB a page.
PAGES_SENT = 1_000_000


def _instance_ok() -> Column:
    return F.col("success") == F.lit(True)


def _detail_ok() -> Column:
    return F.col("error_code").isNull()


def instance_snapshots(pages: DataFrame) -> DataFrame:
    """One row per instance snapshot: declared total, page counts and completeness.

    Complete: successful pages numbered 1..n without a gap, and page n has an
    empty next_token.
    """
    ok = _instance_ok()
    page_no = F.when(ok, F.col("page_no"))
    summary = (
        pages.dropDuplicates(["page_id"])
        .groupBy("snapshot_id")
        .agg(
            F.max("account_id").alias("account_id"),
            F.max("granularity").alias("granularity"),
            F.max("period").alias("period"),
            F.max(F.when(ok & (F.col("page_no") == 1), F.col("total_count"))).cast("bigint")
            .alias("declared_total"),
            F.count_distinct(page_no).alias("pages_ok"),
            F.count(F.when(~ok, F.lit(1))).alias("pages_failed"),
            F.min(page_no).alias("_first_ok"),
            F.max(page_no).alias("_last_ok"),
            F.max_by(F.col("next_token"), page_no).alias("_last_token"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    complete = (
        (F.col("pages_ok") > 0) & (F.col("_first_ok") == 1)
        & (F.col("_last_ok") == F.col("pages_ok")) & (F.col("_last_token") == "")
    )
    return summary.select(
        F.lit(INSTANCE_PROVIDER).alias("provider"), "snapshot_id", "account_id", "granularity",
        "period", "declared_total", "pages_ok", "pages_failed",
        F.coalesce(complete, F.lit(False)).alias("complete"), "first_landed", "last_landed",
    )


def detail_snapshots(pages: DataFrame) -> DataFrame:
    """One row per detail snapshot: declared total, page counts and completeness.

    Complete: successful pages numbered 1..n without a gap, and page n is short
    or reaches the total declared on page 1.
    """
    ok = _detail_ok()
    page_no = F.when(ok, F.col("page_no"))
    summary = (
        pages.dropDuplicates(["page_id"])
        .groupBy("snapshot_id")
        .agg(
            F.max("account_id").alias("account_id"),
            F.max("period").alias("period"),
            F.max(F.when(ok & (F.col("page_no") == 1), F.col("total"))).cast("bigint")
            .alias("declared_total"),
            F.count_distinct(page_no).alias("pages_ok"),
            F.count(F.when(~ok, F.lit(1))).alias("pages_failed"),
            F.min(page_no).alias("_first_ok"),
            F.max(page_no).alias("_last_ok"),
            F.max_by(F.struct("item_count", "page_limit", "page_offset"), page_no).alias("_last"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    last = F.col("_last")
    ends = (last["item_count"] < last["page_limit"]) | (
        (last["page_offset"] + last["item_count"]) >= F.col("declared_total"))
    complete = (
        (F.col("pages_ok") > 0) & (F.col("_first_ok") == 1)
        & (F.col("_last_ok") == F.col("pages_ok")) & F.coalesce(ends, F.lit(False))
    )
    return summary.select(
        F.lit(DETAIL_PROVIDER).alias("provider"), "snapshot_id", "account_id",
        F.lit("MONTHLY").alias("granularity"), "period", "declared_total", "pages_ok",
        "pages_failed", F.coalesce(complete, F.lit(False)).alias("complete"),
        "first_landed", "last_landed",
    )


def latest_complete(snapshots: DataFrame) -> DataFrame:
    """The newest complete snapshot of each provider, account, granularity and period.

    An aggregate (max_by over snapshot_id, which is unique), so many snapshots
    of one period are combined map-side rather than sorted in one task.
    """
    others = [c for c in snapshots.columns if c not in SNAPSHOT_KEY]
    newest = snapshots.where(F.col("complete")).groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(F.struct(*others), F.col("snapshot_id")).alias("_s"))
    return newest.select(*SNAPSHOT_KEY, "_s.*").select(*snapshots.columns)


def published_pages(pages: DataFrame, snapshots: DataFrame, ok: Column,
                    page_columns: list[str]) -> DataFrame:
    """Successful pages of the published snapshots, one row per page_id."""
    chosen = latest_complete(snapshots).select("snapshot_id", "account_id", "granularity", "period")
    return (
        pages.where(ok)
        .select("page_id", "snapshot_id", "page_no", "landed_at", *page_columns)
        .dropDuplicates(["page_id"])
        .join(chosen, "snapshot_id")
    )


def once_each(lines: DataFrame) -> DataFrame:
    """One row for each (page_id, pos); copies of an item are identical rows.

    Rows are numbered rather than aggregated: an aggregate would need an expression for each of about a
    hundred columns, which takes Spark more than twice as long.
    """
    copies = Window.partitionBy("page_id", "pos").orderBy("pos")
    return lines.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def published_lines(lines: DataFrame, pages: DataFrame, once: bool = True) -> DataFrame:
    """Bill items of the given pages, once per (page_id, pos), with page metadata.

    Copies of an item are identical rows; with
    once=False they are kept, for callers whose own aggregate collapses them
    (that saves a shuffle of the whole line table).
    """
    joined = lines.join(pages, "page_id")
    return once_each(joined) if once else joined


def items_in_place(lines: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """As published_lines, for reading whole items: those of pages without copies stay in the tasks that read them.

    The pages are written to a new folder first, each with a note whether any of its items landed more than once,
    so Spark needn't move the items to join them: up to PAGES_SENT pages are sent to the items instead.
    """
    copied = lines.groupBy("page_id", "pos").count().where("count > 1").select("page_id", F.lit(True).alias("copied")).distinct()
    noted = pages.join(copied, "page_id", "left").fillna(False, ["copied"])
    noted.write.parquet(folder)
    noted = pages.sparkSession.read.schema(noted.schema).parquet(folder)
    if noted.count() <= PAGES_SENT:
        noted = noted.hint("broadcast")
    single, repeated = (published_lines(lines, noted.where(F.col("copied") == kind).drop("copied"), once=kind) for kind in (False, True))
    return single.unionByName(repeated)


def count_items(lines: DataFrame, pages: DataFrame, **kinds: Column) -> DataFrame:
    """How many items of each kind the pages' snapshots hold, every (page_id, pos) counted once.

    The places of up to 64 items of a page are the bits of one number. Copies of an item set the same bit, so
    no task needs to hold a row for each item.
    """
    bit = F.expr("shiftleft(1L, pos & 63)")
    places = lines.groupBy("page_id", F.shiftright("pos", 6)).agg(*[F.bit_or(F.when(kind, bit)).alias(name) for name, kind in kinds.items()])
    return places.join(pages.select("page_id", "snapshot_id"), "page_id").groupBy("snapshot_id").agg(
        *[F.coalesce(F.sum(F.bit_count(name)), F.lit(0)).alias(name) for name in kinds])


def published_instance_pages(instance_pages: DataFrame) -> DataFrame:
    return published_pages(
        instance_pages, instance_snapshots(instance_pages), _instance_ok(),
        [F.coalesce(F.col("billing_cycle"), F.lit("")).alias("page_billing_cycle")],
    )


def published_detail_pages(detail_pages: DataFrame) -> DataFrame:
    return published_pages(detail_pages, detail_snapshots(detail_pages), _detail_ok(), [])


def snapshot_items(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct (page_id, pos) items landed per snapshot."""
    page_snap = pages.select("page_id", "snapshot_id").dropDuplicates(["page_id"])
    return (
        lines.select("page_id", "pos").dropDuplicates(["page_id", "pos"])
        .join(page_snap, "page_id")
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("items_landed"))
    )
