from costlake.operators.reconcile import reconcile_counts, sync_decisions

PAIRS = [("p00", 0, 0), ("p05", 0, 5), ("p50", 5, 0), ("p55", 5, 5), ("p53", 5, 3)]


def _frames(spark):
    api = spark.createDataFrame([("alicloud", "MONTHLY", p, a) for p, a, _ in PAIRS] +
                                [("alicloud", "MONTHLY", "pnull", None)],
                                "provider string, granularity string, period string, api_count bigint")
    stored = spark.createDataFrame([("alicloud", "MONTHLY", p, d) for p, _, d in PAIRS if d] +
                                   [("alicloud", "MONTHLY", "pnull", 4)],
                                   "provider string, granularity string, period string, rows bigint")
    return api, stored


def test_reconcile_flags(spark):
    out = {r.period: (r.need_sync, r.need_cleanup, r.db_count)
           for r in reconcile_counts(*_frames(spark)).collect()}
    assert out == {"p00": (False, False, 0), "p05": (True, True, 5), "p50": (True, False, 0),
                   "p55": (False, False, 5), "p53": (True, True, 3), "pnull": (True, False, 4)}


def test_sync_decisions_keep_when_source_empty(spark):
    out = {r.period: (r.need_sync, r.need_cleanup)
           for r in sync_decisions(reconcile_counts(*_frames(spark))).collect()}
    assert out == {"p00": (False, False), "p05": (False, False), "p50": (True, False),
                   "p55": (False, False), "p53": (True, True), "pnull": (True, False)}
