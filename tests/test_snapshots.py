import datetime as dt
import random

from costlake.operators.reconcile import token_chain_check
from costlake.operators.snapshots import detail_snapshots, instance_snapshots, latest_complete
from costlake.schemas import DETAIL_PAGES, INSTANCE_PAGES

T0 = dt.datetime(2024, 8, 1)


def _ipage(page_id, snap, no, req, nxt, ok=True, period="2024-07", account="a1"):
    return (page_id, snap, "MONTHLY", period, no, T0, f"r{page_id}", req, ok,
            "Success" if ok else "Throttling", "", "2024-07" if ok else None,
            account if ok else None, None, 10 if ok else None, nxt if ok else None, 100,
            100 if ok else 0)


def test_instance_completeness(spark):
    pages = [
        _ipage(1, 10, 1, "", "t1"), _ipage(2, 10, 2, "t1", ""),            # complete
        _ipage(3, 11, 1, "", "t1"), _ipage(4, 11, 3, "t2", ""),            # gap
        _ipage(5, 12, 1, "", "t1"),                                        # stops early
        _ipage(6, 13, 1, "", "t1"), _ipage(7, 13, 2, "t1", "", ok=False),
        _ipage(8, 13, 2, "t1", ""), _ipage(8, 13, 2, "t1", ""),            # retry, landed twice
    ]
    df = spark.createDataFrame(pages, INSTANCE_PAGES)
    out = {r.snapshot_id: r for r in instance_snapshots(df).collect()}
    assert {k: v.complete for k, v in out.items()} == {10: True, 11: False, 12: False, 13: True}
    assert (out[13].pages_ok, out[13].pages_failed) == (2, 1)
    latest = latest_complete(instance_snapshots(df)).collect()
    assert [r.snapshot_id for r in latest] == [13]


def test_detail_completeness(spark):
    def page(pid, snap, no, offset, count, total=120, limit=50, err=None):
        return (pid, snap, "2024-07", no, T0, "acct", f"r{pid}", "List", "v", "billing",
                "cn", err, None, None if err else total, limit, offset, count)

    pages = [page(1, 1, 1, 0, 50), page(2, 1, 2, 50, 50), page(3, 1, 3, 100, 20),   # short page
             page(4, 2, 1, 0, 50, total=100), page(5, 2, 2, 50, 50, total=100),     # reaches total
             page(6, 3, 1, 0, 50), page(7, 3, 2, 50, 50)]                           # stops early
    df = spark.createDataFrame(pages, DETAIL_PAGES)
    assert {r.snapshot_id: r.complete for r in detail_snapshots(df).collect()} == {
        1: True, 2: True, 3: False}


def _walk(pages):
    """Plain walk of each snapshot's token chain, as a check."""
    out = {}
    for snap in {p[1] for p in pages}:
        ok = [p for p in pages if p[1] == snap and p[8]]
        starts = sorted((p for p in ok if p[7] == ""), key=lambda p: (p[4], p[0]))
        if not starts:
            out[snap] = (False, 0, False, len(ok))
            continue
        seen, cur = [], starts[0]
        while cur is not None and cur[0] not in seen:
            seen.append(cur[0])
            if cur[15] == "":
                break
            nxt = sorted((p for p in ok if p[7] == cur[15]), key=lambda p: (p[4], p[0]))
            cur = nxt[0] if nxt else None
        last = next(p for p in ok if p[0] == seen[-1])
        out[snap] = (True, len(seen), last[15] == "", len(ok) - len(seen))
    return out


def test_token_chain_matches_plain_walk(spark):
    rng = random.Random(7)
    pages, pid = [], 0
    for snap in range(1, 30):
        n = rng.randint(1, 9)
        tokens = [""] + [f"s{snap}t{i}" for i in range(1, n)] + [""]
        for no in range(1, n + 1):
            pid += 1
            nxt = tokens[no]
            if rng.random() < 0.1:
                nxt = f"s{snap}t{rng.randint(1, n)}"        # may loop back
            if rng.random() < 0.05:
                nxt = "missing"
            req = tokens[no - 1] if not (no == 1 and snap % 11 == 0) else "x"
            pages.append(_ipage(pid, snap, no, req, nxt))
    df = spark.createDataFrame(pages, INSTANCE_PAGES)
    got = {r.snapshot_id: (r.has_start, r.chain_pages, r.ends_cleanly, r.unreached_pages)
           for r in token_chain_check(df).collect()}
    assert got == _walk(pages)
