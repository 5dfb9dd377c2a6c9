"""Reading API responses; the documents are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from costlake.plans.responses import ingest_responses
from costlake.session import new_run_dir
from costlake.sources.landing import Landing
from costlake.sources.responses import DOCUMENTS, read_documents


def note(page_id, body, **more):
    return {"page_id": page_id, "snapshot_id": 1, "granularity": "MONTHLY", "period": "2024-11", "page_no": page_id,
            "landed_at": "2024-12-01T00:00:00Z", "body": body} | more


def token_page(items, success=True, **more):
    return json.dumps({"RequestId": "r", "Success": success, "Code": "Success" if success else "Throttled", "Message": "m",
                       "Data": {"BillingCycle": "2024-11", "AccountID": "a", "TotalCount": 2, "NextToken": "", "Items": items} | more})


def test_good_documents_load_and_bad_ones_are_set_aside(spark, tmp_path):
    good = token_page([{"InstanceID": "i-1", "PaymentAmount": 1.25, "Tag": ""}, {"InstanceID": None, "PaymentAmount": None, "New": [1]}])
    bodies = [good, good[: len(good) // 2], token_page([], success=False), "", None, "[1]", '"text"', token_page(None), good + "\n", "{}"]
    with open(tmp_path / "pages.json", "w") as file:
        file.writelines(json.dumps(note(i, body)) + "\n" for i, body in enumerate(bodies))
    detail = json.dumps({"ResponseMetadata": {"RequestId": "r", "Action": "List"}, "Result": {"List": [
        {"PayableAmount": " 12.30 ", "RoundAmount": 0.5}, {"PayableAmount": "abc"}, {"PayableAmount": "1e2"}], "Total": 3, "Limit": 50, "Offset": 0}})
    error = json.dumps({"ResponseMetadata": {"RequestId": "r", "Error": {"Code": "Denied", "Message": "no"}}, "Result": None})
    offset = spark.createDataFrame([(7, 2, None, "2024-11", 1, dt.datetime(2024, 12, 1), "p", None, detail), (8, 2, None, "2024-11", 2, None, "p", None, error)], DOCUMENTS)
    out = new_run_dir(spark, "responses")
    rows = {(r.provider, r.page_id): (r.status, r.error_code, r.lines, r.amount) for r in ingest_responses(read_documents(spark, str(tmp_path)), offset, out).collect()}
    ok, broken = ("ok", None, 2, Decimal("1.25")), ("broken", None, 0, Decimal(0))
    assert [rows["alicloud", i] for i in range(10)] == [
        ok, broken, ("failed", "Throttled", 0, 0), broken, broken, broken, broken, ("ok", None, 0, 0), ok, ("failed", None, 0, 0)]
    assert rows["volcengine", 7] == ("ok", None, 3, Decimal("112.3")) and rows["volcengine", 8] == ("failed", "Denied", 0, 0)
    landing = Landing(spark, out)
    lines = {(r.page_id, r.pos): (r.InstanceID, r.PaymentAmount, r.Tag) for r in landing.instance_lines.collect()}
    assert lines == {(p, k): v for p in (0, 8) for k, v in enumerate([("i-1", 1.25, ""), (None, None, None)])}
    page = landing.detail_pages.where("page_id = 7").first()
    assert (page.account_id, page.total, page.page_limit, page.item_count, page.error_code) == ("p", 3, 50, 3, None)
    rejects = {(r.provider, r.page_id): (r.reason, r.body) for r in spark.read.parquet(f"{out}/rejected_responses.parquet").collect()}
    assert len(rejects) == 8 and rejects["alicloud", 1][1] == bodies[1] and rejects["volcengine", 8] == ("no", error)


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert ingest_responses(none, none, new_run_dir(spark, "responses")).count() == 0
