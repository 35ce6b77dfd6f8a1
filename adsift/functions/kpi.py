"""Per-event funnel and spend measures, and the aggregates that sum them.

An event can add to several measures at once.  *Billable* means
`iseffective = 1 AND isbilling = 1`.  Bids exclude one advertising order
(`excluded_order_id`): the region report excludes order 0, the other reports
order 1.

Money is summed exactly: each price is rounded to six decimals and summed as
a decimal, so that a report's totals do not depend on partitioning or on the
order in which partial sums meet.  Non-finite prices and prices of 10^12 or
more in absolute value add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,6)"
MONEY_LIMIT = 1e12


def day(requestdate: Column | str = "requestdate") -> Column:
    """The report day: the first ten characters of the request time text.

    Shorter text is kept as is and NULL stays NULL.
    """
    col = F.col(requestdate) if isinstance(requestdate, str) else requestdate
    return F.substring(col, 1, 10)


def _billable() -> Column:
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1)


def _won() -> Column:
    return _billable() & (F.col("iswin") == 1)


def money(price: Column) -> Column:
    """A price as decimal(18,6) when it counts, else NULL."""
    counts = ~F.isnan(price) & (F.abs(price) < F.lit(MONEY_LIMIT))
    return F.when(counts, price.try_cast(MONEY_TYPE))


def kpi_conditions(excluded_order_id: int) -> dict[str, Column]:
    """Boolean condition of each count measure."""
    rm, pn = F.col("requestmode"), F.col("processnode")
    return {
        "orig_req": (rm == 1) & (pn >= 1),
        "val_req": (rm == 1) & (pn >= 2),
        "adv_req": (rm == 1) & (pn == 3),
        "bidding": _billable() & (F.col("isbid") == 1)
        & (F.col("adorderid") != F.lit(excluded_order_id)),
        "bid_succ": _won(),
        "adv_display": (rm == 2) & (F.col("iseffective") == 1),
        "adv_cli": (rm == 3) & (F.col("iseffective") == 1),
    }


def kpi_money() -> dict[str, Column]:
    """Decimal amount (before dividing by 1000) of each money measure, or NULL."""
    return {
        "adv_consum": F.when(_won(), money(F.col("winprice"))),
        "adv_costs": F.when(_won(), money(F.col("adpayment"))),
    }


def kpi_flag_columns(excluded_order_id: int = 1) -> list[Column]:
    """The nine per-event measures as named columns (7 bigint, 2 double)."""
    cols = [
        F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(name)
        for name, cond in kpi_conditions(excluded_order_id).items()
    ]
    cols += [
        F.coalesce((amount.cast("double") / 1000), F.lit(0.0)).alias(name)
        for name, amount in kpi_money().items()
    ]
    return cols


def kpi_aggregates(excluded_order_id: int) -> list[Column]:
    """Aggregate expressions of the nine KPIs over raw event rows.

    All nine are computed in one pass; Spark runs them as a partial
    (map-side) and a final hash aggregate around a single shuffle.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in kpi_conditions(excluded_order_id).items()]
    aggs += [money_total(F.sum(amount)).alias(name) for name, amount in kpi_money().items()]
    return aggs


def money_total(decimal_sum: Column) -> Column:
    """A decimal sum of prices in thousandths, as a double amount."""
    return F.coalesce(decimal_sum.cast("double") / 1000, F.lit(0.0))
