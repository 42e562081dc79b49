"""Next-month revenue forecast per store, to set against sales targets.

Per store, daily fact revenue is summed into calendar months on a gap-free
month grid (a month without orders counts as zero). Each calendar month gets a
seasonal index (its average over the store's average month). The forecast is
the current level (the last three months with their season divided out) times
the target month's index, averaged with the same month one year earlier when
the store has it. Backtests over every month of the second year of order
history favoured this over a least-squares trend, which is still reported
(fitted in closed form from five sums in one aggregate) but not used.
Everything is a Spark aggregate over at most (stores x months) rows; no
per-store Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omspark.functions.expressions import month_start
from omspark.sources.storage import cut_lineage

MONEY = T.DecimalType(38, 2)
RECENT_MONTHS = 3
"""Months averaged (with their season removed) for the current revenue level."""


def daily_store_revenue(fact_with_store: DataFrame) -> DataFrame:
    """Fact revenue per store and order date (known store and date only)."""
    return (
        fact_with_store.where(F.col("storeid").isNotNull() & F.col("orderdate").isNotNull())
        .groupBy("storeid", "orderdate")
        .agg(F.sum("revenue").alias("revenue"))
    )


def _months_between(later: Column, earlier: Column) -> Column:
    return (
        (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    ).cast("int")


def monthly_history(daily: DataFrame, before_month: Column) -> DataFrame:
    """Monthly revenue per store for complete months before ``before_month``, gaps as 0."""
    monthly = (
        daily.withColumn("month", month_start("orderdate"))
        .where(F.col("month") < before_month)
        .groupBy("storeid", "month")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    spans = monthly.groupBy("storeid").agg(F.min("month").alias("first_month"))
    grid = spans.select(
        "storeid",
        "first_month",
        F.explode(
            F.sequence(
                F.col("first_month"), F.add_months(before_month, -1), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("month"),
    )
    return grid.join(monthly, ["storeid", "month"], "left").select(
        "storeid",
        "month",
        _months_between(F.col("month"), F.col("first_month")).alias("t"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def forecast_next_month(
    fact_with_store: DataFrame,
    salestargets: DataFrame,
    forecast_month: Column | str | None = None,
) -> DataFrame:
    """Forecast of each store's revenue in ``forecast_month`` from the months before it.

    ``forecast_month`` (a date column or ``'YYYY-MM-01'``) defaults to the
    month after the last complete one, so an unfinished month never counts as history.
    """
    # Daily revenue per store is small (stores x days): materialise it once so
    # the history, the fit and the seasonal index do not each rebuild the fact.
    daily = cut_lineage(daily_store_revenue(fact_with_store))
    if forecast_month is None:
        forecast_month = F.add_months(F.lit(last_complete_month(daily)).cast("date"), 1)
    return forecast_from_daily(daily, salestargets, forecast_month)


def forecast_from_daily(
    daily: DataFrame, salestargets: DataFrame, forecast_month: Column | str
) -> DataFrame:
    """The forecast built from daily store revenue (see :func:`forecast_next_month`).

    Returns one row per store with history: the forecast month, months of
    history, last month's revenue, the fitted trend per month (for reading
    only), the target month's seasonal index, the forecast, the monthly share of
    the yearly target and the forecast's share of it.
    """
    if isinstance(forecast_month, str):
        forecast_month = F.lit(forecast_month).cast("date")
    history = monthly_history(daily, forecast_month)

    fit = history.groupBy("storeid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.max("t").alias("last_t"),
        F.max_by("revenue", "t").alias("last_month_revenue"),
        F.avg("revenue").alias("mean_month"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)

    # Seasonal index of each calendar month: its average over the store's mean month.
    calendar = (
        history.groupBy("storeid", F.month("month").alias("calendar_month"))
        .agg(F.avg("revenue").alias("calendar_mean"))
        .join(fit.select("storeid", "mean_month"), "storeid")
        .select(
            "storeid",
            "calendar_month",
            F.when(F.col("mean_month") > 0, F.col("calendar_mean") / F.col("mean_month")).alias(
                "index"
            ),
        )
    )
    # Level: the last three months with their season divided out.
    recent = (
        history.join(fit.select("storeid", "last_t"), "storeid")
        .where(F.col("t") > F.col("last_t") - F.lit(RECENT_MONTHS))
        .withColumn("calendar_month", F.month("month"))
        .join(calendar, ["storeid", "calendar_month"], "left")
        .groupBy("storeid")
        .agg(
            F.avg(
                F.when(F.col("index") > 0, F.col("revenue") / F.col("index")).otherwise(
                    F.col("revenue")
                )
            ).alias("level")
        )
    )
    target_index = calendar.where(F.col("calendar_month") == F.month(forecast_month)).select(
        "storeid", F.col("index").alias("target_index")
    )
    last_year = history.where(F.col("month") == F.add_months(forecast_month, -12)).select(
        "storeid", F.col("revenue").alias("same_month_last_year")
    )
    model = (
        fit.join(recent, "storeid", "left")
        .join(target_index, "storeid", "left")
        .join(last_year, "storeid", "left")
        .withColumn("seasonal_index", F.coalesce(F.col("target_index"), F.lit(1.0)))
    )
    seasonal_level = F.coalesce(F.col("level"), F.col("mean_month")) * F.col("seasonal_index")
    forecast = F.greatest(
        F.when(
            F.col("same_month_last_year").isNotNull(),
            (F.col("same_month_last_year") + seasonal_level) / 2,
        ).otherwise(seasonal_level),
        F.lit(0.0),
    )
    monthly_target = (F.col("salestarget").cast(T.DecimalType(38, 2)) / F.lit(12)).cast(MONEY)
    return model.join(salestargets, "storeid", "left").select(
        "storeid",
        forecast_month.alias("forecast_month"),
        F.col("n").cast("int").alias("history_months"),
        F.col("last_month_revenue").cast(MONEY).alias("last_month_revenue"),
        F.coalesce(slope, F.lit(0.0)).cast(MONEY).alias("trend_per_month"),
        F.col("seasonal_index"),
        forecast.cast(MONEY).alias("forecast_revenue"),
        monthly_target.alias("monthly_target"),
        F.when(monthly_target > 0, forecast / monthly_target.cast("double")).alias(
            "forecast_attainment"
        ),
    )


def last_complete_month(daily: DataFrame):
    """First day of the last calendar month fully covered by the order dates."""
    last = daily.agg(F.max("orderdate")).first()[0]
    if last is None:
        return None
    probe = daily.sparkSession.range(1).select(
        F.add_months(F.trunc(F.date_add(F.lit(last), 1), "month"), -1).alias("m")
    )
    return probe.first()[0]


def backtest(
    fact_with_store: DataFrame, salestargets: DataFrame, month: str | None = None
) -> DataFrame:
    """Forecast a month that already happened and set it against the actual revenue.

    ``month`` (``'YYYY-MM-01'``) defaults to the last complete month. Returns
    per store the forecast, the actual revenue and the absolute error, plus the
    error of the naive forecast (last month's revenue) for comparison.
    """
    daily = cut_lineage(daily_store_revenue(fact_with_store))
    if month is None:
        found = last_complete_month(daily)
        month = str(found) if found is not None else "1900-01-01"
    target_month = F.lit(month).cast("date")
    predicted = forecast_from_daily(daily, salestargets, target_month)
    actual = (
        daily.where(month_start("orderdate") == target_month)
        .groupBy("storeid")
        .agg(F.sum("revenue").cast("double").alias("actual"))
    )
    joined = predicted.join(actual, "storeid", "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0.0))
    )
    return joined.select(
        "storeid",
        F.col("forecast_month").alias("month"),
        F.col("forecast_revenue").cast("double").alias("forecast"),
        "actual",
        F.abs(F.col("forecast_revenue").cast("double") - F.col("actual")).alias("abs_error"),
        F.abs(F.col("last_month_revenue").cast("double") - F.col("actual")).alias("naive_abs_error"),
    )
