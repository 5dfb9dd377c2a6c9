"""Landed billing API pages, read with fixed schemas.

A landing folder holds one Parquet table per kind of record: the page
envelopes and bill items of both billing APIs, the API request log and the
task run log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from costlake.schemas import LANDING_SCHEMAS


@dataclass(frozen=True)
class Landing:
    """The landing tables under one folder, as `<folder>/<table>.parquet`.

    overrides replaces some tables by other DataFrames, e.g. the pages a
    stream has delivered so far.
    """

    spark: SparkSession
    root: str
    overrides: dict = field(default_factory=dict, hash=False, compare=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = LANDING_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def instance_pages(self) -> DataFrame:
        return self.table("instance_pages")

    @property
    def instance_lines(self) -> DataFrame:
        return self.table("instance_lines")

    @property
    def detail_pages(self) -> DataFrame:
        return self.table("detail_pages")

    @property
    def detail_lines(self) -> DataFrame:
        return self.table("detail_lines")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def sync_runs(self) -> DataFrame:
        return self.table("sync_runs")
