"""Maintenance of stored bill tables: deletes, retention, updates, compaction, copies,
profiles, health checks and data-quality rules.

Row changes rewrite only the partitions holding matched rows (through the
store's staged partition replacement); partitions left empty are removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.dates import day_text, strict_day, to_date
from costlake.operators.bills import dedup_latest
from costlake.sources.store import ARRIVAL, OPEN_FILES, OPEN_FILES_SETTING, TABLES, BillStore, hadoop_path, path_exists, settings

INSTANCE_TABLES = ("instance_monthly", "instance_daily")
PARTITION_COLUMNS = ("granularity", "billing_cycle", "billing_date")


def _predicate(predicate) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def _matches(predicate) -> Column:
    """True only where the predicate is true; false and null keep the row."""
    return F.coalesce(_predicate(predicate), F.lit(False))


def _partition_text(name: str) -> Column:
    part = TABLES[name].partition
    return day_text(F.col(part)) if part == "billing_date" else F.col(part)


def preview_delete(store: BillStore, predicate) -> DataFrame:
    """Rows and matching rows per stored instance partition; nothing changes."""
    frames = []
    for name in INSTANCE_TABLES:
        gran = "MONTHLY" if name == "instance_monthly" else "DAILY"
        frames.append(store.read(name).groupBy(_partition_text(name).alias("period")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(_matches(predicate)).alias("matching"))
            .select(F.lit(gran).alias("granularity"), "period", "rows", "matching",
                    (F.col("rows") == F.col("matching")).alias("whole")))
    return frames[0].unionByName(frames[1])


def _rewrite(store: BillStore, name: str, change: Column, new_rows) -> int:
    """Rewrite the partitions of `name` where `change` holds for some row."""
    part = TABLES[name].partition
    df = store.read(name, origin=True)
    touched = [r[0] for r in df.where(change).select(part).distinct().collect()]
    if not touched:
        return 0
    rows = new_rows(df.where(F.col(part).isin(touched)))
    store.replace_partitions(name, rows, touched, sort_by=TABLES[name].key)
    return len(touched)


def delete_where(store: BillStore, predicate=None, truncate: bool = False) -> DataFrame:
    """Delete stored instance rows where the predicate is true; truncate only when asked."""
    if predicate is None and not truncate:
        raise ValueError("an empty delete predicate needs truncate=True")
    match = F.lit(True) if truncate else _matches(predicate)
    for name in INSTANCE_TABLES:
        _rewrite(store, name, match, lambda d: d.where(~match))
    return store.instance()


def apply_retention(store: BillStore, start=None, end=None, days: int | None = None,
                    as_of=None, dry_run: bool = False) -> DataFrame:
    """Remove daily instance bills in [start, end], or strictly older than as_of - days."""
    d = F.col("billing_date")
    if days is not None:
        cutoff = to_date(as_of) - dt.timedelta(days=int(days))
        match = d < F.lit(cutoff)
    elif start is not None and end is not None:
        match = d.between(F.lit(to_date(start)), F.lit(to_date(end)))
    else:
        raise ValueError("give either start and end dates, or days with as_of")
    match = F.coalesce(match, F.lit(False))
    report = (store.read("instance_daily").groupBy("billing_date")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(match).alias("removed")))
    rows = report.collect()
    if not dry_run:
        # A billing_date partition is either wholly inside the range or outside it.
        for r in rows:
            if r["removed"]:
                store.drop_partition("instance_daily", r["billing_date"])
        store.refresh("instance_daily")
    return store.spark.createDataFrame(rows, report.schema)


def update_where(store: BillStore, updates: dict, conditions: dict) -> DataFrame:
    """Set columns on stored instance rows matching all equality conditions."""
    refused = [c for c in updates if c in PARTITION_COLUMNS]
    if refused:
        raise ValueError(f"partition columns cannot be updated: {refused}")
    match = F.lit(True)
    for column, value in conditions.items():
        match = match & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    now = F.current_timestamp()

    def apply(df: DataFrame) -> DataFrame:
        sets = {c: F.when(match, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
                for c, v in updates.items()}
        sets["updated_at"] = F.when(match, now).otherwise(F.col("updated_at"))
        return df.withColumns(sets)

    for name in INSTANCE_TABLES:
        _rewrite(store, name, match, apply)
    return store.instance()


def compact_table(store: BillStore, name: str = "detail", dedup: bool = False, file_bytes: int = 64 << 20) -> DataFrame:
    """Rewrite a table into few files sorted by the storage key, then refresh its statistics.

    A partition of up to file_bytes becomes one file, written by a task of its own. Larger ones are cut by key
    ranges into files of about that size, so no task writes more. On their way to a task rows take about six times
    the room that they have in a file. With dedup only the row of each storage key that arrived last is kept.
    """
    part, key = TABLES[name].partition, list(TABLES[name].key)
    sizes = {value: size for value, (_, size) in store.partition_files(name).items()}
    small = [value for value, size in sizes.items() if size <= file_bytes]
    for values in (small, [value for value in sizes if value not in small]):
        if not values:
            continue
        known = [v for v in values if v is not None]
        # Places in the list count from 1; rows without a partition value go to task 0.
        task = F.coalesce(F.array_position(F.array(*map(F.lit, known)), F.col(part)), F.lit(0)).cast("int") if known else F.lit(0)
        listed = F.col(part).isin(known) | (F.col(part).isNull() if None in values else F.lit(False))
        rows = store.spark.table(store.table_name(name)).where(F.coalesce(listed, F.lit(False)))
        if dedup:
            # The storage key holds the partition column, so each partition can be done by itself.
            rows = dedup_latest(rows, key, [ARRIVAL])
        files = -(-sum(sizes[v] for v in values) // file_bytes)
        rows = rows.repartitionById(len(known) + 1, task) if values is small else rows.repartitionByRange(files, part, *key)
        store.overwrite(name, rows.sortWithinPartitions(part, *key))
    store.analyze(name)
    return store.read(name)


def snapshot_table(store: BillStore, backup: str, name: str = "detail") -> DataFrame:
    """Copy a stored table (schema, rows, partitioning) to a new backup table in the store.

    The backup is checked equal to the source by a digest of all rows; on any failure
    the backup table made here is dropped again.
    """
    if backup in TABLES or backup.startswith("_"):
        raise ValueError(f"invalid backup name {backup!r}")
    spark = store.spark
    # A fresh folder of its own, so that a failed copy can be removed safely.
    target = f"{store.root}/_backups/{backup}-{uuid.uuid4().hex}"
    table = f"{store.table_name(name)}_{backup}"
    if spark.catalog.tableExists(table):
        raise ValueError(f"backup {backup!r} exists already")
    spec = TABLES[name]
    source = store.spark.table(store.table_name(name))
    part = f" PARTITIONED BY (`{spec.partition}`)" if spec.partition else ""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    created = False
    try:
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{part} LOCATION '{target}'")
        created = True
        with settings(spark, {OPEN_FILES_SETTING: OPEN_FILES}):
            source.write.insertInto(table)
        spark.catalog.refreshTable(table)
        if _digest(spark.table(table)) != _digest(source):
            raise RuntimeError("backup differs from its source")
    except Exception:
        if created:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            _remove_own_folder(spark, target)
        raise
    out = spark.table(table)
    if spec.partition == "BillPeriod":
        out = out.withColumn("BillPeriod", F.coalesce(F.col("BillPeriod"), F.lit("")))
    return out.select(*[f.name for f in spec.schema.fields])


def _digest(df: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which tells multisets of rows apart without moving them."""
    columns = [F.sort_array(F.map_entries(name)) if kind.startswith("map") else F.col(name) for name, kind in df.dtypes]
    row_hash = F.xxhash64(*columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())


def _remove_own_folder(spark, path: str) -> None:
    """Remove the uniquely named folder that a failed copy just created."""
    hpath, fs = hadoop_path(spark, path)
    fs.delete(hpath, True)


def _write_whole(spark, batch: DataFrame, sink: str, expected: int) -> None:
    """Write the batch to a sink that doesn't exist yet, or raise and leave nothing there."""
    if path_exists(spark, sink):
        raise ValueError(f"{sink} exists already")
    fresh = f"{sink.rstrip('/')}-{uuid.uuid4().hex}"
    try:
        batch.write.parquet(fresh)
        written = spark.read.schema(batch.schema).parquet(fresh).count()
        if written != expected:
            raise RuntimeError(f"{written} rows written instead of {expected}")
        source, fs = hadoop_path(spark, fresh)
        if not fs.rename(source, hadoop_path(spark, sink)[0]):
            raise RuntimeError(f"cannot create {sink}")
    except Exception:
        _remove_own_folder(spark, fresh)
        raise


def write_many(spark, batch: DataFrame, sinks: list[str], mode: str = "stop_first") -> DataFrame:
    """Write one batch to several Parquet sinks; report one outcome per sink.

    stop_first stops at the first failure (later sinks are not attempted);
    total attempts every sink. A sink must not exist yet. Rows are written to
    a new folder beside it, which takes the sink's name once they are counted
    and is removed if anything fails, so a sink holds the whole batch or isn't
    there.
    """
    if mode not in ("stop_first", "total"):
        raise ValueError(f"unknown mode {mode!r}")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    expected = batch.count()
    outcomes, failed = [], False
    for i, sink in enumerate(sinks, start=1):
        if failed and mode == "stop_first":
            outcomes.append((i, sink, "not_attempted", 0))
            continue
        try:
            _write_whole(spark, batch, sink, expected)
            outcomes.append((i, sink, "written", expected))
        except Exception:
            failed = True
            outcomes.append((i, sink, "failed", 0))
    batch.unpersist()
    return spark.createDataFrame(outcomes, "ordinal int, sink string, status string, rows bigint")


def partition_profile(store: BillStore) -> DataFrame:
    """Rows, files, bytes and date range per stored partition, plus a total row per table."""
    labels = {"instance_monthly": "alicloud_bill_monthly", "instance_daily": "alicloud_bill_daily",
              "detail": "volcengine_bill_details"}
    frames = []
    for name, label in labels.items():
        spec = TABLES[name]
        df = store.spark.table(store.table_name(name))
        if name == "instance_daily":
            day = F.col("billing_date")
        elif name == "detail":
            day = strict_day(F.col("ExpenseDate"))
        else:
            day = F.lit(None).cast("date")
        per_file = df.select(
            _partition_text(name).alias("pv") if spec.partition != "BillPeriod"
            else F.coalesce(F.col("BillPeriod"), F.lit("")).alias("pv"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"), day.alias("day"),
        ).groupBy("pv", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"),
                                    F.min("day").alias("lo"), F.max("day").alias("hi"))
        per_part = per_file.groupBy("pv").agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
            F.sum("size").alias("bytes"), F.min("lo").alias("min_date"),
            F.max("hi").alias("max_date"))
        total = per_part.agg(F.sum("rows").alias("rows"), F.sum("files").alias("files"),
                             F.sum("bytes").alias("bytes"), F.min("min_date").alias("min_date"),
                             F.max("max_date").alias("max_date")).withColumn(
            "pv", F.lit(None).cast("string")).where(F.col("rows").isNotNull())
        frames.append(per_part.unionByName(total).select(
            F.lit(label).alias("table_name"), F.col("pv").alias("partition_value"),
            F.col("rows").cast("bigint").alias("rows"), F.col("files").cast("bigint").alias("files"),
            F.col("bytes").cast("bigint").alias("bytes"), "min_date", "max_date"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_health(store: BillStore, names=("instance_monthly", "instance_daily", "detail",
                                          "missing_table")) -> DataFrame:
    """Classify stored tables as NOT_EXISTS, ERROR, CORRUPTED, HEALTHY or EMPTY from their files.

    Files are listed with the binaryFile source (contents are not read); a
    file with no rows, no bytes or an epoch modification time marks the table
    corrupted. Files without rows are those missing among the files that rows
    come from.
    """
    spark = store.spark
    results = []
    for name in names:
        if name not in TABLES:
            results.append((name, "NOT_EXISTS", 0, 0, 0))
            continue
        path = store.path(name)
        try:
            listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                       .option("recursiveFileLookup", "true").load(path)
                       .select("path", "length", "modificationTime"))
            stored = (spark.read.schema(TABLES[name].schema).option("recursiveFileLookup", "true")
                      .parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.count("*").alias("rows"))
                      .agg(F.count("*").alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))).first()
            s = listing.agg(
                F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                F.count_if((F.col("length") == 0) | (F.unix_seconds("modificationTime") <= 0)).alias("damaged")).first()
        except Exception as exc:
            status = "NOT_EXISTS" if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                else "ERROR"
            results.append((name, status, 0, 0, 0))
            continue
        if s.damaged or stored.files < s.files:
            status = "CORRUPTED"
        elif stored.rows > 0:
            status = "HEALTHY"
        else:
            status = "EMPTY"
        results.append((name, status, s.files, stored.rows, s.bytes))
    return spark.createDataFrame(
        results, "table_name string, status string, files bigint, rows bigint, bytes bigint")


@dataclass(frozen=True)
class QualityRule:
    """A data-quality rule: a SQL query returning one integer, its expected value and severity."""

    name: str
    description: str
    query: str
    expected: int
    severity: str = "error"


@dataclass(frozen=True)
class RowRule:
    """A data-quality rule on single rows: how many rows of a table a SQL predicate should be true for.

    All such rules on one table are checked in one pass over it.
    """

    name: str
    description: str
    table: str
    predicate: str
    expected: int = 0
    severity: str = "error"


#: Names under which rules see the stored tables.
RULE_VIEWS = {"instance_monthly": "instance_monthly", "instance_daily": "instance_daily", "detail_bills": "detail"}


def count_matches(df: DataFrame, predicates: list[str]) -> list[int | None]:
    """Rows that each predicate is true for, from one aggregate; None for a predicate that can't run.

    If the aggregate fails, its halves are tried separately, so one bad predicate among n costs about
    2 log n more passes and doesn't touch the others.
    """
    if not predicates:
        return []
    try:
        row = df.agg(*[F.count_if(F.expr(p)).alias(f"rule_{i}") for i, p in enumerate(predicates)]).first()
        return list(row)
    except Exception:
        if len(predicates) == 1:
            return [None]
        half = len(predicates) // 2
        return count_matches(df, predicates[:half]) + count_matches(df, predicates[half:])


def _run_query(spark: SparkSession, query: str) -> tuple[bool, int | None]:
    """Whether a query could run, and the number it gave."""
    try:
        row = spark.sql(query).first()
        return True, None if row is None or row[0] is None else int(row[0])
    except Exception:
        return False, None


def quality_rules(store: BillStore, rules: list[QualityRule | RowRule]) -> DataFrame:
    """Run each rule over the stored tables and give per-rule and overall verdicts.

    The stored tables are visible to rules as instance_monthly, instance_daily and detail_bills. A
    mismatch fails a rule only at severity 'error'; a rule that cannot run fails.
    """
    spark = store.spark
    for view, table in RULE_VIEWS.items():
        store.read(table).createOrReplaceTempView(view)
    actual = {i: _run_query(spark, rule.query) for i, rule in enumerate(rules) if isinstance(rule, QualityRule)}
    for view, table in RULE_VIEWS.items():
        own = [i for i, rule in enumerate(rules) if isinstance(rule, RowRule) and rule.table == view]
        counts = count_matches(store.read(table), [rules[i].predicate for i in own])
        actual |= {i: (n is not None, n) for i, n in zip(own, counts)}
    results = []
    for i, rule in enumerate(rules):
        ran, found = actual.get(i, (False, None))
        mismatch = found != rule.expected
        results.append((rule.name, rule.severity, int(rule.expected), found, mismatch, ran and not (mismatch and rule.severity == "error")))
    df = spark.createDataFrame(results, "name string, severity string, expected bigint, actual bigint, mismatch boolean, passed boolean")
    return df.withColumn("overall_success", F.lit(all(r[5] for r in results)))
