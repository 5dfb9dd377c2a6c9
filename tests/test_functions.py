from decimal import Decimal

from pyspark.sql import functions as F

from costlake.functions.money import money_is_bad, money_or_zero
from costlake.functions.tags import parse_tags
from costlake.operators.bills import resource_keys


def _tags(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "Tag string")
    return [r[0] for r in df.select(parse_tags("Tag")).collect()]


def test_tag_json_object_of_strings(spark):
    assert _tags(spark, ['{"env":"prod"}'])[0] == {"env": "prod"}


def test_tag_empty_and_null(spark):
    assert _tags(spark, ["", None]) == [{}, {}]


def test_tag_pairs_trim_skip_and_last_wins(spark):
    out = _tags(spark, ["a:1; url:http://x ; junk; :v; a:2"])[0]
    assert out == {"a": "2", "url": "http://x"}


def test_tag_non_string_json_is_split_as_pairs(spark):
    assert _tags(spark, ['{"a":1}'])[0] == {'{"a"': "1}"}


def test_tag_json_null_and_duplicate_keys(spark):
    out = _tags(spark, ['{"k":null}', '{"k":"x","k":"y"}'])
    assert out == [{"k": ""}, {"k": "y"}]


def test_tag_unicode_whitespace_trimmed(spark):
    out = _tags(spark, ["\tteam :　data\t; env :prod"])[0]
    assert out == {"team": "data", "env": "prod"}


def test_money_text(spark):
    df = spark.createDataFrame([(v,) for v in ["", "abc", "1e2", "-3", " 12.30 ", "NaN",
                                               "1,204.50", None]], "v string")
    rows = df.select(money_or_zero(F.col("v")).alias("m"), money_is_bad(F.col("v")).alias("b")
                     ).collect()
    assert [r.m for r in rows] == [Decimal(0), Decimal(0), Decimal(100), Decimal(-3),
                                   Decimal("12.3"), Decimal(0), Decimal(0), Decimal(0)]
    assert [r.b for r in rows] == [True, True, False, False, False, True, True, True]


def test_resource_keys_fallbacks(spark):
    df = spark.createDataFrame(
        [("-", "", "ecs", "acct", "hz"), ("", "web-1", "rds", "acct", "bj"),
         ("i-1", "x", "ecs", "acct", "hz")],
        "instance_id string, instance_name string, product_code string, "
        "bill_account_id string, region string")
    rows = resource_keys(df).collect()
    assert [(r.resource_id, r.resource_identifier) for r in rows] == [
        ("ecs-acct", "ecs-hz"), ("rds-acct", "web-1"), ("i-1", "i-1")]
