from costlake.operators.periods import daily_coverage, lookback_months


def test_calendar_days_per_cycle(spark):
    cycles = spark.createDataFrame([("2024-01",), ("2024-02",), ("2023-02",), ("2024-8",)],
                                   "cycle string")
    daily = spark.createDataFrame([], "billing_date date")
    out = daily_coverage(spark, daily, cycles).groupBy("cycle").count().collect()
    assert {r.cycle: r[1] for r in out} == {"2024-01": 31, "2024-02": 29, "2023-02": 28}


def test_lookback_windows():
    assert lookback_months("2025-03-31", "last_n", 3) == ["2025-01", "2025-02", "2025-03"]
    assert lookback_months("2025-03-31", "last_n", 0) == []
    assert lookback_months("2025-03-31", "last_n", -1) == []
    assert lookback_months("2025-03-31", "last_12_closed")[-1] == "2025-02"
    assert len(lookback_months("2025-03-31", "last_18")) == 18
