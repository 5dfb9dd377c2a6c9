import math
import os

import duckdb
import pytest

from costlake import jobs, spend_jobs

# Jobs with a <JOB>_SQL constant beside them, and that constant.
QUERIES = {name[:-4].lower(): (getattr(module, name[:-4].lower()), getattr(module, name))
           for module in (jobs, spend_jobs) for name in dir(module)
           if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None))}

TABLES = ["instance_pages", "instance_lines", "detail_pages", "detail_lines", "api_requests",
          "sync_runs", "budgets"]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    """The job and its reference SQL agree, on regular tables and on ones with nulls and repeats."""
    job, sql = QUERIES[name]
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected_df = con.execute(sql).df()
    cols = list(expected_df.columns)
    expected = sorted((tuple(_norm(v) for v in row) for row in
                       con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()),
                      key=_key)
    got_df = job(spark, root).select(*cols)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=_key)
    assert got == expected
