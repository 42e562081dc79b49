"""Management hierarchy reports: reporting chains and team revenue roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.operators.hierarchy import ancestors
from omspark.plans.reports import MONEY_TOTAL


def manager_reporting_chain(employees: DataFrame) -> DataFrame:
    """Each employee with every direct and indirect manager and the levels between."""
    return ancestors(employees.select("employeeid", "managerid"))


def manager_team_revenue(
    employees: DataFrame, sales: DataFrame, chain: DataFrame
) -> DataFrame:
    """Own and team (self plus everyone below) fact orders and revenue per employee.

    ``sales`` is one row per employee id with ``orders`` and ``revenue``;
    ``chain`` is the reporting chain. Descendant sales are summed per ancestor
    with a partial aggregate, so a top manager with every employee below it is
    reduced map-side.
    """
    zero = F.lit(0).cast(MONEY_TOTAL)
    own = (
        employees.select("employeeid")
        .join(sales.select("employeeid", "orders", "revenue"), "employeeid", "left")
        .select(
            "employeeid",
            F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("own_orders"),
            F.coalesce(F.col("revenue").cast(MONEY_TOTAL), zero).alias("own_revenue"),
        )
    )
    below = (
        chain.join(own, "employeeid")
        .groupBy(F.col("ancestorid").alias("employeeid"))
        .agg(
            F.sum("own_orders").alias("below_orders"),
            F.sum("own_revenue").alias("below_revenue"),
        )
    )
    return own.join(below, "employeeid", "left").select(
        "employeeid",
        "own_orders",
        "own_revenue",
        (F.col("own_orders") + F.coalesce(F.col("below_orders"), F.lit(0).cast("bigint"))).alias(
            "team_orders"
        ),
        (F.col("own_revenue") + F.coalesce(F.col("below_revenue"), zero))
        .cast(MONEY_TOTAL)
        .alias("team_revenue"),
    )
