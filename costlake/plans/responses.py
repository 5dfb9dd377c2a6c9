"""Loading API responses: from nested JSON documents to a landing folder and a table of rejects."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.session import new_run_dir
from costlake.sources.responses import OFFSET_PAGES, TOKEN_PAGES, document_lines, document_summary, parse_documents

#: Names of the landing tables for each shape of response.
LANDING_TABLES = ((TOKEN_PAGES, "instance_pages", "instance_lines"), (OFFSET_PAGES, "detail_pages", "detail_lines"))


def ingest_responses(token_documents: DataFrame, offset_documents: DataFrame, out: str) -> DataFrame:
    """Reads both APIs' documents into the landing folder `out`, and returns a row for each document.

    The folder gets the page and line tables that all other jobs read, made from the ok documents, the
    envelopes of failed ones, and `rejected_responses` with the reason and text of every other document.
    Each document is parsed once; what it holds is kept in an intermediate table.
    """
    spark, summaries, rejects = token_documents.sparkSession, [], []
    for documents, (shape, pages, lines) in zip((token_documents, offset_documents), LANDING_TABLES):
        path = new_run_dir(spark, "parsed-responses")
        parsed = parse_documents(documents, shape)
        parsed.write.parquet(path, compression="zstd")
        parsed = spark.read.schema(parsed.schema).parquet(path)
        parsed.where("status <> 'broken'").select("page.*").write.parquet(f"{out}/{pages}.parquet")
        document_lines(parsed, shape).write.parquet(f"{out}/{lines}.parquet", compression="zstd")
        rejects.append(parsed.where("status <> 'ok'").select(
            F.lit(shape.provider).alias("provider"), "page.page_id", "page.snapshot_id", "status", F.col("failure_code").alias("error_code"), "reason", "body"))
        summaries.append(document_summary(parsed, shape))
    functools.reduce(DataFrame.unionByName, rejects).write.parquet(f"{out}/rejected_responses.parquet")
    return functools.reduce(DataFrame.unionByName, summaries)
