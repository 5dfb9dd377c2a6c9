"""Billing API responses as the APIs send them: one nested JSON document for each page.

Documents are read with fixed schemas into the landing tables' rows: a page envelope, and its bill
items. Documents that report an error or can't be read are set aside with the reason and their text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.functions.money import double_amount, money_or_zero
from costlake.schemas import DETAIL_LINES, DETAIL_PAGES, INSTANCE_LINES, INSTANCE_PAGES, TOTAL

#: What the fetcher notes about a page, beside the document itself.
DOCUMENTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("request_token", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _items(lines: T.StructType) -> T.ArrayType:
    return T.ArrayType(T.StructType([f for f in lines if f.name not in ("page_id", "pos")]))


TEXT, WHOLE = T.StringType(), T.IntegerType()

TOKEN_RESPONSE = _struct(
    RequestId=TEXT, Success=T.BooleanType(), Code=TEXT, Message=TEXT,
    Data=_struct(BillingCycle=TEXT, AccountID=TEXT, AccountName=TEXT, TotalCount=WHOLE, NextToken=TEXT, MaxResults=WHOLE,
                 Items=_items(INSTANCE_LINES)))

OFFSET_RESPONSE = _struct(
    ResponseMetadata=_struct(RequestId=TEXT, Action=TEXT, Version=TEXT, Service=TEXT, Region=TEXT, Error=_struct(Code=TEXT, Message=TEXT)),
    Result=_struct(List=_items(DETAIL_LINES), Total=WHOLE, Limit=WHOLE, Offset=WHOLE))


@dataclass(frozen=True)
class ResponseShape:
    """Where a provider's API puts what the landing tables hold."""

    provider: str
    document: T.StructType
    pages: T.StructType
    lines: T.StructType
    #: SQL over the document `r` for page columns that the fetcher doesn't note itself.
    envelope: dict[str, str]
    items: str
    failed: str
    error_code: str
    error_message: str
    amount: str

    def line_amount(self, item: Column) -> Column:
        value = item[self.amount]
        return money_or_zero(value) if self.lines[self.amount].dataType == TEXT else double_amount(value)


TOKEN_PAGES = ResponseShape(
    "alicloud", TOKEN_RESPONSE, INSTANCE_PAGES, INSTANCE_LINES,
    {"request_id": "r.RequestId", "success": "r.Success", "code": "r.Code", "message": "r.Message", "billing_cycle": "r.Data.BillingCycle",
     "account_id": "r.Data.AccountID", "account_name": "r.Data.AccountName", "total_count": "r.Data.TotalCount",
     "next_token": "r.Data.NextToken", "max_results": "r.Data.MaxResults"},
    items="r.Data.Items", failed="NOT coalesce(r.Success, false)", error_code="r.Code", error_message="r.Message", amount="PaymentAmount")

OFFSET_PAGES = ResponseShape(
    "volcengine", OFFSET_RESPONSE, DETAIL_PAGES, DETAIL_LINES,
    {"request_id": "r.ResponseMetadata.RequestId", "action": "r.ResponseMetadata.Action", "version": "r.ResponseMetadata.Version",
     "service": "r.ResponseMetadata.Service", "region": "r.ResponseMetadata.Region", "error_code": "r.ResponseMetadata.Error.Code",
     "error_message": "r.ResponseMetadata.Error.Message", "total": "r.Result.Total", "page_limit": "r.Result.Limit", "page_offset": "r.Result.Offset"},
    items="r.Result.List", failed="r.ResponseMetadata.Error IS NOT NULL", error_code="r.ResponseMetadata.Error.Code",
    error_message="r.ResponseMetadata.Error.Message", amount="PayableAmount")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents from JSON lines, each holding the fetcher's notes and the response's text as `body`."""
    return spark.read.schema(DOCUMENTS).json(path)


def parse_documents(documents: DataFrame, shape: ResponseShape) -> DataFrame:
    """One row for each document: its page columns, items, status and, unless it's ok, the reason and text.

    A document is `broken` if it is no whole JSON document of the API's shape, `failed` if the API
    reports an error in it, else `ok`. Only ok documents have items. Nothing stops at a bad document.
    """
    schema = T.StructType([*shape.document, T.StructField("unreadable", TEXT)])
    read = documents.withColumn("r", F.from_json("body", schema, {"columnNameOfCorruptRecord": "unreadable"}))
    broken = F.coalesce(F.expr("r.unreadable IS NOT NULL OR r IS NULL"), F.lit(True)) | ~F.coalesce(F.rtrim("body", F.lit(" \t\r\n")).endswith("}"), F.lit(False))
    read = read.withColumn("status", F.when(broken, "broken").when(F.expr(shape.failed), "failed").otherwise("ok"))
    ok, failed = F.col("status") == "ok", F.col("status") == "failed"
    items = F.when(ok, F.coalesce(F.expr(shape.items), F.array().cast(_items(shape.lines))))
    envelope = {name: F.when(~broken, F.expr(sql)) for name, sql in shape.envelope.items()}
    envelope["item_count"] = F.when(ok, F.size(items)).otherwise(0)
    columns = [envelope.get(f.name, F.col(f.name) if f.name in documents.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in shape.pages]
    reason = F.when(failed, F.coalesce(F.expr(shape.error_message), F.lit(""))).when(broken, "no whole JSON document of the expected shape")
    return read.select(F.struct(*columns).alias("page"), "status", F.when(failed, F.expr(shape.error_code)).alias("failure_code"),
                       reason.alias("reason"), F.when(~ok, F.col("body")).alias("body"), items.alias("items"))


def document_lines(parsed: DataFrame, shape: ResponseShape) -> DataFrame:
    """Bill items of the ok documents as rows of the landing table, positions counted from 0."""
    lines = parsed.where("status = 'ok'").select("page.page_id", F.posexplode("items").alias("pos", "item"))
    return lines.select("page_id", "pos", "item.*").select(*[f.name for f in shape.lines])


def document_summary(parsed: DataFrame, shape: ResponseShape) -> DataFrame:
    """Status, lines and exact amount of each document."""
    zero = F.lit(0).cast(TOTAL)
    amount = F.aggregate("items", zero, lambda total, item: (total + shape.line_amount(item)).cast(TOTAL))
    return parsed.select(F.lit(shape.provider).alias("provider"), "page.page_id", "status", F.col("failure_code").alias("error_code"),
                         F.when(F.col("status") == "ok", F.size("items")).otherwise(0).cast("long").alias("lines"),
                         F.coalesce(amount, zero).alias("amount"))
