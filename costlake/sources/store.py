"""The bill store: partitioned Parquet tables under one root folder.

Each table lives at `<root>/<table>` and is registered in the session catalog
as an external table over that folder, so partition replacement uses Spark's
own INSERT OVERWRITE semantics:

* rows for a set of partitions are written with a dynamic partition overwrite,
  which puts new files in place of old ones only once all are written;
* a partition left with no rows is removed by a static partition overwrite
  with no rows.

Old rows of a partition are therefore never removed before the new rows are
fully written. The store assumes a single writer.
"""

from __future__ import annotations

import contextlib
import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.functions.text import sql_literal
from costlake.schemas import (
    DAILY_KEY,
    DETAIL_BILLS,
    DETAIL_KEY,
    INSTANCE_BILLS,
    MONTHLY_KEY,
    SYNC_RUNS,
)

QUARANTINE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("InstanceID", T.StringType()),
    T.StructField("ProductCode", T.StringType()),
    T.StructField("BillingDate", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])


COST_REPORT = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("level", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("yesterday_cost", T.DecimalType(30, 8)),
    T.StructField("today_cost", T.DecimalType(30, 8)),
    T.StructField("change_amount", T.DecimalType(31, 8)),
    T.StructField("change_percent", T.DoubleType()),
    T.StructField("is_significant", T.BooleanType()),
    T.StructField("record_count", T.LongType()),
])

COST_ALERTS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("change_percent", T.DoubleType()),
    T.StructField("change_amount", T.DecimalType(31, 8)),
    T.StructField("message", T.StringType()),
])


REPORT_DOCUMENTS = T.StructType([
    T.StructField("report_date", T.DateType()),
    *[T.StructField(f"{kind}_document", T.StringType()) for kind in ("json", "text", "markdown", "card")],
])


#: One row for each provider and month, with a sketch of the resources billed in it.
RESOURCE_SUMMARIES = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("resources", T.BinaryType()),
])


#: The fetch that a stored bill came from, such as "MONTHLY 2024-11". Bills may lie in the partition
#: of another period, so a reload finds its old rows by this column. Reads leave it out by default.
ORIGIN = "fetched_period"


#: Where a stored bill stood in the fetch it came from; the greater one arrived later. Also left out by default.
ARRIVAL = "arrival"
ARRIVAL_TYPE = T.StructType([T.StructField("page_no", T.IntegerType()), T.StructField("pos", T.IntegerType()),
                             T.StructField("snapshot_id", T.LongType())])
#: A hash of everything that a stored bill says, but for when it was stored; worked out at each write.
CONTENT = "content"
AUDIT = ("created_at", "updated_at")
HIDDEN = {ORIGIN: T.StringType(), ARRIVAL: ARRIVAL_TYPE, CONTENT: T.LongType()}


#: Which partitions of a bill table may hold rows of a fetch. Written before the rows are, and never taken
#: back, so it may list a partition too many but never misses one.
FETCH_PLACES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("fetch", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    partition: str | None
    key: list[str] | None

    @property
    def stored(self) -> dict[str, T.DataType]:
        """Types of all stored columns by name; bill tables also keep each row's origin and arrival."""
        types = {f.name: f.dataType for f in self.schema.fields}
        return types | (HIDDEN if self.key else {ORIGIN: T.StringType()} if self.partition == ORIGIN else {})


TABLES = {
    "instance_monthly": TableSpec(INSTANCE_BILLS, "billing_cycle", MONTHLY_KEY),
    "instance_daily": TableSpec(INSTANCE_BILLS, "billing_date", DAILY_KEY),
    "detail": TableSpec(DETAIL_BILLS, "BillPeriod", DETAIL_KEY),
    "instance_quarantine": TableSpec(QUARANTINE, ORIGIN, None),
    "run_log": TableSpec(SYNC_RUNS, None, None),
    "fetch_places": TableSpec(FETCH_PLACES, None, None),
    "cost_report": TableSpec(COST_REPORT, "report_date", None),
    "cost_alerts": TableSpec(COST_ALERTS, "report_date", None),
    "report_documents": TableSpec(REPORT_DOCUMENTS, "report_date", None),
    "resource_summaries": TableSpec(RESOURCE_SUMMARIES, "month", None),
}


#: How many partitions' files a task may write side by side when its rows aren't sorted by partition.
OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

#: The JVM leaves methods with more bytes of code than this uncompiled, and rows of a hundred columns get such
#: methods. Within the limit Spark makes several smaller ones instead.
#: Nor does Spark compile the steps of such rows, unless told to: it copies each row at every step, also those that a
#: join then drops.
WIDE_ROWS = {"spark.sql.codegen.hugeMethodLimit": 8000, "spark.sql.codegen.maxFields": 200}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict):
    """Session settings that hold inside the block only."""
    previous = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _ddl_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


class BillStore:
    """Stored bill tables, quarantine, run log and any further tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, further: dict[str, TableSpec] | None = None):
        self.tables = TABLES | (further or {})
        self.spark = spark
        self.root = root.rstrip("/")
        self._prefix = "costlake_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        for name in self.tables:
            self._register(name)
        if not path_exists(spark, self.path("fetch_places")):
            for name, spec in self.tables.items():
                if spec.key and path_exists(spark, self.path(name)):
                    self._note_places(name, self.read(name, origin=True))

    # -- catalog ---------------------------------------------------------
    def table_name(self, name: str) -> str:
        return f"{self._prefix}_{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _columns(self, name: str) -> list[str]:
        """Columns in table order: data columns, then the partition column."""
        spec = self.tables[name]
        cols = [name for name in spec.stored if name != spec.partition]
        return cols + ([spec.partition] if spec.partition else [])

    def _register(self, name: str) -> None:
        spec = self.tables[name]
        cols = ", ".join(f"`{c}` {_ddl_type(spec.stored[c])}" for c in self._columns(name))
        part = f" PARTITIONED BY (`{spec.partition}`)" if spec.partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({cols}) USING parquet{part} "
            f"LOCATION {sql_literal(self.path(name))}")
        if spec.partition and path_exists(self.spark, self.path(name)):
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} RECOVER PARTITIONS")

    def refresh(self, name: str) -> None:
        self.spark.catalog.refreshTable(self.table_name(name))

    # -- reads -----------------------------------------------------------
    def read(self, name: str, origin: bool = False) -> DataFrame:
        """The table's rows in its schema's column order, with their origin and arrival last if asked for."""
        spec = self.tables[name]
        df = self.spark.table(self.table_name(name))
        if spec.partition and spec.stored[spec.partition] == T.StringType():
            # '' is written as the default partition and reads back as null.
            df = df.withColumn(spec.partition, F.coalesce(F.col(spec.partition), F.lit("")))
        return df.select(*[c for c in spec.stored if origin or c not in HIDDEN])

    def instance(self) -> DataFrame:
        return self.read("instance_monthly").unionByName(self.read("instance_daily"))

    # -- writes ----------------------------------------------------------
    def as_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Rows as the table would hold them: its columns in table order, hidden ones included."""
        spec = self.tables[name]
        rows = df.select(*[(F.lit(None) if c in HIDDEN and c not in df.columns else F.col(c))
                           .cast(spec.stored[c]).alias(c) for c in self._columns(name) if c != CONTENT])
        if CONTENT in spec.stored:
            # An empty partition value reads back as null, so the two must count as the same.
            said = [F.sort_array(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType)
                    else self._place(name) if f.name == spec.partition else F.col(f.name)
                    for f in spec.schema.fields if f.name not in AUDIT]
            rows = rows.withColumn(CONTENT, F.xxhash64(*said))
        return rows.select(*self._columns(name))

    def _place(self, name: str) -> Column:
        """The partition of a row as text; '' and null share one."""
        return F.coalesce(F.col(self.tables[name].partition).cast("string"), F.lit(""))

    def _note_places(self, name: str, rows: DataFrame) -> set:
        """Notes in which partitions the fetches of new rows will lie; returns the partitions' values."""
        spec = self.tables[name]
        fetch = F.col(ORIGIN) if spec.key else F.lit(None).cast("string")
        found = rows.select(F.col(spec.partition).alias("value"), self._place(name).alias("place"), fetch.alias("fetch")).distinct().collect()
        places = {(name, row.place, row.fetch) for row in found if row.fetch is not None}
        if places:
            places -= {tuple(row) for row in self.read("fetch_places").where(F.col("table_name") == name).collect()}
        if places:
            self.append("fetch_places", self.spark.createDataFrame(sorted(places), FETCH_PLACES).coalesce(1))
        return {row.value for row in found}

    def places(self, name: str, origins: list[str]) -> list[str]:
        """The partitions that may hold rows of the given fetches."""
        found = self.read("fetch_places").where((F.col("table_name") == name) & F.col("fetch").isin(origins))
        return [row.place for row in found.select("place").distinct().collect()]

    def append(self, name: str, df: DataFrame) -> None:
        if self.tables[name].key:
            df = self.as_stored(name, df)
            self._note_places(name, df)
        self.as_stored(name, df).write.insertInto(self.table_name(name))
        self.refresh(name)

    def replace_partitions(self, name: str, rows: DataFrame, partitions: list | None = None,
                           sort_by: list[str] | None = None) -> None:
        """Make the given partitions hold exactly `rows`.

        Partitions present in rows are overwritten; listed partitions with no
        rows are removed. `rows` may be read from the table itself, as no old
        file goes before all new ones are written. Each file is in sort_by
        order (the arrival order for loads, the storage key for compaction).

        Rows are range-partitioned on the partition column and then the sort
        columns (or a row hash), so a partition holding most of the rows is
        split over many tasks instead of landing in one; each task writes few
        files because it holds one contiguous range. With an empty sort_by, rows
        are neither moved nor sorted: each task writes a file for every partition
        that it has rows of, which suits wide rows of few partitions.
        """
        part = self.tables[name].partition
        rows = self.as_stored(name, rows)
        present = self._note_places(name, rows) if partitions or self.tables[name].key else set()
        stale = []
        if missing := [v for v in partitions or [] if v not in present]:
            # Only the listed partitions are scanned, and most stale values were never written at all.
            stale = [r[0] for r in self.read(name, origin=True).where(F.col(part).isin(missing)).select(part).distinct().collect()]
        if sort_by is None:
            rows = rows.repartitionByRange(F.col(part), F.xxhash64(*[F.col(c) for c, t in rows.dtypes if not t.startswith("map")]))
        elif sort_by:
            rows = rows.repartitionByRange(part, *sort_by).sortWithinPartitions(part, *sort_by)
        self.overwrite(name, rows, open_files=0 if sort_by != [] else OPEN_FILES)
        for value in stale:
            self.drop_partition(name, value)
        self.refresh(name)

    def overwrite(self, name: str, rows: DataFrame, open_files: int = 0) -> None:
        """Put rows, laid out as they are, in place of the partitions that they fall in.

        A task that may hold several files open needn't sort its rows by partition first.
        """
        with settings(self.spark, WIDE_ROWS | {"spark.sql.sources.partitionOverwriteMode": "dynamic", OPEN_FILES_SETTING: open_files}):
            self.as_stored(name, rows).write.insertInto(self.table_name(name), overwrite=True)
        self.refresh(name)

    def partition_files(self, name: str) -> dict:
        """Files and bytes of each partition, from the files' metadata alone."""
        part = self.tables[name].partition
        files = self.spark.table(self.table_name(name)).select(part, "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = files.groupBy(part).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        return {row[part]: (row.files, row.bytes) for row in sizes.collect()}

    def replace_fetched(self, name: str, rows: DataFrame, origins: list[str],
                        sort_by: list[str] | None = None) -> None:
        """Make `rows` the only rows of the given fetches; rows of all other fetches stay."""
        old = F.coalesce(F.col(ORIGIN).isin(origins), F.lit(False))
        self.replace_marked(name, rows, self.read(name, origin=True).withColumn("old", old), sort_by, origins)

    def replace_marked(self, name: str, rows: DataFrame, stored: DataFrame, sort_by: list[str] | None = None,
                       origins: list[str] | None = None) -> None:
        """Let `rows` take the place of the stored rows that are marked old.

        Partitions that hold old or new rows are rewritten together with the
        other rows there. If the fetches of all old rows are given, no other
        partition is read.
        """
        part, place = self.tables[name].partition, self._place(name)
        if origins is not None and self.tables[name].key:
            stored = stored.where(place.isin(self.places(name, origins) + [r[0] for r in rows.select(place).distinct().collect()]))
        touched = [r[0] for r in rows.select(part).union(stored.where("old").select(part)).distinct().collect()]
        others = stored.where(F.col(part).isin(touched) & ~F.col("old")).drop("old")
        self.replace_partitions(name, rows.unionByName(others, allowMissingColumns=True), touched, sort_by)

    def drop_partition(self, name: str, value) -> None:
        """Remove one partition by overwriting it statically with no rows."""
        spec = self.tables[name]
        nulls = ", ".join(
            f"CAST(NULL AS {_ddl_type(spec.stored[c])}) AS `{c}`"
            for c in self._columns(name) if c != spec.partition)
        literal = "NULL" if value in (None, "") else sql_literal(str(value))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table_name(name)} PARTITION (`{spec.partition}` = "
            f"{literal}) SELECT {nulls} WHERE false")

    def partitions(self, name: str) -> DataFrame:
        """Partition values that hold rows, with their row counts."""
        part = self.tables[name].partition
        return self.read(name).groupBy(part).agg(F.count(F.lit(1)).alias("rows"))

    def analyze(self, name: str) -> None:
        self.spark.sql(f"ANALYZE TABLE {self.table_name(name)} COMPUTE STATISTICS")
