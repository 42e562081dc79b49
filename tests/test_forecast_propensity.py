"""The forecast is exact on a clean linear history and the propensity model
separates a planted signal on held-out orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from omspark.plans import forecast, propensity
from tests.builders import frame


def _fact_rows(spark, rows):
    typed = [(s, d, Decimal(str(r))) for s, d, r in rows]
    return spark.createDataFrame(typed, "storeid bigint, orderdate date, revenue decimal(31,2)")


def test_flat_history_forecasts_its_level(spark):
    # Made-up history: store 1 is flat at 500 with a month without orders,
    # store 2 grows by 100 a month (trend reported, level used).
    rows = []
    for m in range(1, 11):
        if m != 4:
            rows.append((1, dt.date(2025, m, 9), 500))
        rows.append((2, dt.date(2025, m, 3), 1000 + 100 * m))
    # October is complete; the few orders of November must not count as a month.
    rows += [(1, dt.date(2025, 10, 31), 0), (1, dt.date(2025, 11, 10), 20), (2, dt.date(2025, 11, 2), 30)]
    fact = _fact_rows(spark, rows)
    targets = frame(spark, "salestargets", [dict(storeid=1, salestarget=6000)])
    out = {r.storeid: r for r in forecast.forecast_next_month(fact, targets).collect()}
    assert out[1].forecast_month == dt.date(2025, 11, 1)
    assert out[1].history_months == 10
    assert float(out[1].forecast_revenue) == 450.0
    assert float(out[1].monthly_target) == 500.0
    assert abs(out[1].forecast_attainment - 0.9) < 1e-9
    assert out[2].monthly_target is None
    assert float(out[2].trend_per_month) == 100.0
    assert out[2].seasonal_index == 1.0


def test_seasonal_month_blends_last_year_and_level(spark):
    # Made-up history: flat 1000 a month, December doubles.
    rows = []
    for year in (2023, 2024):
        for m in range(1, 13):
            rows.append((7, dt.date(year, m, 1), 2000 if m == 12 else 1000))
    fact = _fact_rows(spark, rows)
    targets = frame(spark, "salestargets", [])
    out = forecast.forecast_next_month(fact, targets, "2024-12-01").first()
    assert out.history_months == 23
    mean = (22 * 1000 + 2000) / 23
    assert abs(out.seasonal_index - 2000 / mean) < 1e-9
    assert abs(float(out.forecast_revenue) - 2000.0) <= 0.01


def test_backtest_reports_errors(spark):
    rows = [(1, dt.date(2025, m, 1), 1000) for m in range(1, 13)]
    rows += [(1, dt.date(2025, 12, 31), 0)]
    fact = _fact_rows(spark, rows)
    targets = frame(spark, "salestargets", [])
    bt = forecast.backtest(fact, targets).first()
    assert bt.month == dt.date(2025, 12, 1)
    assert bt.actual == 1000.0
    assert bt.abs_error < 1e-6 and bt.naive_abs_error < 1e-6


def test_propensity_learns_a_planted_signal(spark):
    # Made-up orders: customers 1-20 cancel most orders, others complete them.
    orders, facts = [], []
    oid = 0
    for c in range(1, 101):
        for k in range(12):
            oid += 1
            bad = c <= 20
            status = "03" if (bad and k % 6 != 0) or (not bad and k % 11 == 5) else "02"
            if k == 11:
                status = "01"
            orders.append(dict(orderid=oid, orderdate=f"2025-0{1 + k % 9}-1{k % 9}", customerid=c,
                               storeid=1 + oid % 5, status=status, updatedat="2025-10-01 00:00:00"))
            facts.append((oid, 1 + k % 4, 100.0 + k, 60.0 + c % 7))
    order_df = frame(spark, "order_headers", orders)
    fact_df = spark.createDataFrame(facts, "orderid bigint, ordercount bigint, revenue double, cost double")
    assert propensity.model_evaluation(order_df, fact_df, 0.3).first().holdout_auc > 0.8

    until = dt.date(2025, 6, 30)
    features = propensity.order_features(order_df, fact_df)
    changed = features.withColumn("label", F.when(F.col("orderdate") > F.lit(until), 1 - F.col("label")).otherwise(F.col("label")))
    rates = lambda df: sorted(
        propensity.with_target_rates(df, until).select("orderid", "customer_rate", "customer_history", "store_rate").collect()
    )
    assert rates(features) == rates(changed)
    scored = propensity.cancellation_propensity(order_df, fact_df)
    assert scored.count() == 100
    by_group = (
        scored.groupBy((F.col("customerid") <= 20).alias("bad"))
        .agg(F.avg("cancel_probability").alias("p"))
        .collect()
    )
    p = {r.bad: r.p for r in by_group}
    assert p[True] > 3 * p[False]
    assert scored.where("cancel_probability < 0 or cancel_probability > 1").count() == 0


def test_model_scores_after_the_session_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Made-up orders: large ones are cancelled.
    orders = [
        dict(orderid=i, orderdate=f"2025-03-{1 + i % 28:02d}", customerid=i, storeid=1,
             status=("01", "02", "03")[i % 3], updatedat="2025-10-01 00:00:00")
        for i in range(60)
    ]
    facts = [(i, 1, 900.0 if i % 3 == 2 else 10.0, 5.0) for i in range(60)]
    order_df = frame(spark, "order_headers", orders)
    fact_df = spark.createDataFrame(facts, "orderid bigint, ordercount bigint, revenue double, cost double")
    assert propensity.cancellation_propensity(order_df, fact_df).count() == 20
    assert propensity.model_evaluation(order_df, fact_df).first().holdout_auc == 1.0
