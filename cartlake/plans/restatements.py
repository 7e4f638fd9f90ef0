"""How later landings changed the orders and revenue already reported for a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import month_start, utc_date
from cartlake.functions.money import DECIMAL_LIMIT, EXACT, exact_sum, round_money
from cartlake.functions.status import status_group
from cartlake.functions.text import lower_text
from cartlake.operators.relational import Sort, first_per_key
from cartlake.plans.current_orders import CART
from cartlake.plans.staging import priced_lines

GROUP = ["month_start", "status_group"]


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Each order as known at the end of every calendar month in which it landed."""
    landed = raw_orders.where("order_id IS NOT NULL AND user_id IS NOT NULL").select(
        "order_id", month_start("run_date").alias("known_month"), "run_date", *CART)
    key = ["order_id", "known_month"]
    latest = first_per_key(landed, key, [Sort("run_date", descending=True)] + [Sort(c) for c in CART])
    totals = priced_lines(latest, key).groupBy(*key).agg(round_money(exact_sum("discounted_line_total")).alias("net"))
    return latest.select(*key, month_start(utc_date("date")).alias("month_start"),
                         status_group(lower_text("status")).alias("status_group")).join(totals, key, "left")


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """Figures of each order month and outcome, whenever a month's landings changed them.

    A new version of an order adds to its group and takes the version before
    from that one's group.  These changes are summed by landing month first, so
    the running totals see one row per group and month.
    """
    version = F.struct(*GROUP, "net")
    before = F.lag(version).over(Window.partitionBy("order_id").orderBy("known_month"))
    changes = order_versions(raw_orders).select("known_month", version.alias("new"), before.alias("old")).select(
        "known_month", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")),
                                         F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))).alias("c"),
    ).where("c.v IS NOT NULL").select("known_month", "c.sign", "c.v.*")
    signed = F.col("net") * F.col("sign")
    monthly = changes.groupBy(*GROUP, "known_month").agg(
        F.sum("sign").alias("orders"),
        # Totals too large for a decimal are added as doubles.
        F.sum(F.when(F.abs("net") < DECIMAL_LIMIT, signed).cast(EXACT)).alias("ordinary"),
        F.sum(F.when(F.abs("net") >= DECIMAL_LIMIT, signed)).alias("extreme"))
    by_month = Window.partitionBy(*GROUP).orderBy("known_month")

    def figures(last: int) -> list:
        until = by_month.rowsBetween(Window.unboundedPreceding, last)
        orders, ordinary, extreme = (F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("orders", "ordinary", "extreme"))
        return [orders, ordinary.cast("double") + extreme]

    (orders, net), (prev_orders, prev_net) = figures(0), figures(-1)
    return monthly.select(
        *GROUP, "known_month", orders.alias("orders"), net.alias("net_revenue"),
        prev_orders.alias("prev_orders"), prev_net.alias("prev_net_revenue"),
    ).where("orders != prev_orders OR net_revenue != prev_net_revenue")
