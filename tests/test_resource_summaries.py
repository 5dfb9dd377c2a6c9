"""Distinct resources over ranges of months against exact counts."""

from pyspark.sql import functions as F

from costlake import jobs, store_jobs
from costlake.session import new_run_dir


def test_ranges_are_close_to_exact_counts(spark, data_dir):
    path, root = f"{data_dir}/sf0.01", new_run_dir(spark, "summaries")
    lines = jobs._monthly(spark, path).select("provider", "month", "resource").where("try_to_date(month, 'yyyy-MM') IS NOT NULL").persist()
    found = {(r.provider, r.from_month, r.to_month): r for r in store_jobs.active_resources(spark, path, store_root=root).collect()}
    months = {p: sorted(r.month for r in lines.where(F.col("provider") == p).select("month").distinct().collect()) for p in ("alicloud", "volcengine")}
    assert set(found) == {(p, a, b) for p, own in months.items() for a in own for b in own if a <= b}
    for (provider, first, last), row in found.items():
        own = lines.where((F.col("provider") == provider) & F.col("month").between(first, last))
        exact, n = own.agg(F.count_distinct("resource"), F.count("*")).first()
        assert row.lines == n and abs(row.resources - exact) <= 0.05 * exact
    # A month can be renewed by itself, and stored summaries answer alone.
    again = store_jobs.active_resources(spark, path, ["2024-11"], store_root=root).collect()
    assert sorted(again) == sorted(found.values()) == sorted(store_jobs.active_resources(spark, "/nowhere", [], store_root=root).collect())
