"""Daily totals over an append-only feed of cost lines.

Unlike snapshots, lines of such a feed are never restated: each arrives once and adds to its day. A line
is late when it lands more than the allowed delay after the day that it is dated, whatever batch it comes
in. Totals of on-time lines are kept as stream state, which a watermark drops once a day can't change any
more; late lines go to a table of their own, so that nothing is lost and nobody's closed day changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.schemas import AMOUNT, TOTAL
from costlake.sources.store import path_exists
from costlake.streaming.bills import _run, file_stream

FEED = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("expense_date", T.DateType()),
    T.StructField("amount", AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

KEY = ["provider", "product", "expense_date", "currency"]


def is_late(delay_days: int) -> Column:
    """Whether a line landed more than so many days after its expense date; dates ahead of their arrival are on time."""
    return F.datediff(F.to_date("landed_at"), "expense_date") > delay_days


def running_totals(on_time: DataFrame, delay_days: int, disorder_days: int) -> DataFrame:
    """Amount and number of lines of each day so far, as stream state that ends with the day's delay.

    The watermark follows the days that lines are dated, but no further than the day they landed, so a
    date in the future can't close earlier days. Lines may overtake each other by disorder_days.
    """
    day = F.least(F.col("expense_date"), F.to_date("landed_at")).cast("timestamp")
    return (on_time.withColumn("day", day).withWatermark("day", f"{delay_days + disorder_days} days")
            .groupBy(F.window("day", "1 day").alias("day"), *KEY)
            .agg(F.sum("amount").cast(TOTAL).alias("total_amount"), F.count("*").alias("record_count")))


def _folder(path: str):
    """Writes each batch to a folder of its own; a batch that is repeated after a failure replaces its first try."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    schema = T.StructType([*schema, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def late_lines(spark: SparkSession, work: str) -> DataFrame:
    """The late lines that a feed has brought so far."""
    return _written(spark, f"{work}/late", FEED).drop("batch")


def follow_cost_feed(spark: SparkSession, feed: str, work: str, delay_days: int = 35, disorder_days: int = 7,
                     max_files: int = 16) -> DataFrame:
    """Reads what is new in a folder of feed files, and returns the totals of all days so far.

    Each row has the exact amount and number of a day's on-time lines, and the same of its late ones. The
    folder `work` keeps progress and results: a later call, also after a failure, goes on where the last
    one ended. Files are read in the order in which they were written.
    """
    lines = file_stream(spark, FEED, feed, max_files)
    totals = running_totals(lines.where(~is_late(delay_days)), delay_days, disorder_days)
    for name, rows, mode in (("totals", totals, "update"), ("late", lines.where(is_late(delay_days)), "append")):
        _run(rows.writeStream.outputMode(mode).foreachBatch(_folder(f"{work}/{name}"))
             .option("checkpointLocation", f"{work}/checkpoints/{name}").trigger(availableNow=True).start())
    newest = _written(spark, f"{work}/totals", totals.schema).groupBy("day", *KEY).agg(
        F.max_by(F.struct("total_amount", "record_count"), "batch").alias("of"))
    nothing = F.lit(0).cast(TOTAL)
    on_time = newest.select(*KEY, "of.*", nothing.alias("late_amount"), F.lit(0).cast("long").alias("late_count"))
    late = late_lines(spark, work).select(*KEY, nothing.alias("total_amount"), F.lit(0).cast("long").alias("record_count"),
                                          F.col("amount").alias("late_amount"), F.lit(1).cast("long").alias("late_count"))
    return on_time.unionByName(late).groupBy(*KEY).agg(
        *[F.sum(c).cast(TOTAL if "amount" in c else "long").alias(c) for c in ("total_amount", "record_count", "late_amount", "late_count")])
