"""Orders that pass the fixed rules and still look wrong.

Three things are learned from the orders themselves, and each gives an order a surprise ``s``,
meaning that about one ordinary order in ``10^s`` is as odd:

* its amount, against what the venue takes, adjusted for the customer and the day;
* its meal plan, against the plans that the customer's other orders use;
* its date, against how long other orders take to be loaded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log10,
    percentile,
    rint,
    struct,
    when,
)

from tillproof.feeds import (
    ORDERS,
    passes_business_rules,
    latest_orders,
    order_money,
    with_location_id,
)
from tillproof.functions.text import blank_to_null, is_true
from tillproof.functions.times import utc_date
from tillproof.operators.joins import join_lookup
from tillproof.operators.summaries import row_count
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table
from tillproof.storage.scratch import materialize

# How many orders a venue, customer or day needs before its own figures weigh as much as the prior.
_VENUE_PRIOR_ORDERS = 10
_CUSTOMER_PRIOR_ORDERS = 20
_DAY_PRIOR_ORDERS = 100

_IQR_PER_STDDEV = 1.349
_MIN_SPREAD = 0.1


def suspect_order_scores(
    spark: SparkSession,
    data: Data,
    settings: Settings = DEFAULTS,
    threshold: float = 3.0,
) -> DataFrame:
    """Score the latest row of every order by its greatest surprise, and name the ``reason``.

    ``needs_review`` marks the orders that reach ``threshold`` although they pass the fixed rules.
    """
    located = with_location_id(
        latest_orders(ORDERS.read(spark, data)), read_table(spark, data, "locations")
    )
    orders = materialize(
        located.select(
            "order_id",
            "location_id",
            blank_to_null("customer_id").alias("customer_id"),
            coalesce("meal_plan_id", lit("")).alias("plan"),
            ORDERS.day().alias("order_day"),
            date_diff(utc_date("loaded_at"), ORDERS.day()).alias("load_delay"),
            order_money().alias("amount"),
        )
    )
    checked = orders.withColumn(
        "passes_rules", passes_business_rules(col("order_day"), col("amount"), settings)
    )
    scored = _with_anomaly_scores(
        _with_peer_totals(_with_venue_baseline(checked)), row_count(orders)
    )

    surprises = {
        reason: F.round(f"{reason}_surprise", 3)
        for reason in ("amount", "plan", "date")
    }
    score = greatest(*surprises.values())
    return scored.select(
        "order_id",
        "location_id",
        "customer_id",
        "order_day",
        "amount",
        F.round(exp("expected_size"), 2).alias("expected_amount"),
        *(
            surprise.alias(f"{reason}_surprise")
            for reason, surprise in surprises.items()
        ),
        score.alias("score"),
        coalesce(
            *(when(surprise == score, reason) for reason, surprise in surprises.items())
        ).alias("reason"),
        "passes_rules",
        (col("passes_rules") & is_true(score >= threshold)).alias("needs_review"),
    )


def _with_venue_baseline(orders: DataFrame) -> DataFrame:
    """Add each order's ``size``, its venue's ``centre`` and ``spread``, and its ``residual`` if that is ordinary.

    Amounts are compared by their logarithm and against medians, which errors hardly move.
    """
    amount = col("amount").cast("double")
    size = when(amount.isNotNull(), log(greatest(amount, lit(0.01))))
    sized = orders.withColumns(
        {"size": size, "venue": coalesce("location_id", lit(""))}
    )

    # Sizes in steps of 1% take a few thousand values, so exact quartiles need little memory.
    steps = materialize(
        sized.filter(amount > 0)
        .groupBy("venue", (rint(size * 100) / 100).alias("step"))
        .count()
    )
    quartiles = percentile("step", [0.25, 0.5, 0.75], col("count"))
    low, middle, high = steps.agg(quartiles).first()[0] or (0.0, 0.0, 0.0)
    venues = steps.groupBy("venue").agg(
        quartiles.alias("quartiles"), F.sum("count").alias("venue_orders")
    )

    def pooled(own: Column, overall: float) -> Column:
        weight = col("venue_orders") / (col("venue_orders") + _VENUE_PRIOR_ORDERS)
        return overall + coalesce(weight * (own - overall), lit(0.0))

    own_low, own_middle, own_high = (get("quartiles", index) for index in range(3))
    spread = greatest(
        pooled(own_high - own_low, high - low) / _IQR_PER_STDDEV, lit(_MIN_SPREAD)
    )
    normed = join_lookup(sized, venues, "venue").withColumns(
        {"centre": pooled(own_middle, middle), "spread": spread}
    )
    residual = col("size") - col("centre")
    return normed.withColumn(
        "residual", when(F.abs(residual) <= 3 * col("spread"), residual)
    )


def _with_peer_totals(orders: DataFrame) -> DataFrame:
    """Add the totals of the orders with the ``same_`` day, plan, customer and habit (customer and plan).

    ``as_delayed`` counts the orders that pass the rules and were loaded at least as late, or as early.
    """
    totals = struct(
        count("*").alias("orders"),
        count("residual").alias("n"),
        F.sum("residual").alias("sum"),
    )
    habits = materialize(
        orders.groupBy("customer_id", "plan").agg(totals.alias("same_habit"))
    )
    sums = (F.sum(f"same_habit.{name}").alias(name) for name in ("orders", "n", "sum"))
    customers = habits.groupBy("customer_id").agg(struct(*sums).alias("same_customer"))
    joined = join_lookup(
        orders, join_lookup(habits, customers, "customer_id"), "customer_id", "plan"
    )

    # The windows have a row per day of delay.
    tails = (
        F.sum("passing").over(Window.orderBy(order("load_delay")))
        for order in (asc, desc)
    )
    lookups = {
        "order_day": col("totals").alias("same_order_day"),
        "plan": col("totals").alias("same_plan"),
        "load_delay": least(*tails).alias("as_delayed"),
    }
    by_each_key = orders.groupingSets([[key] for key in lookups], *lookups)
    groups = materialize(
        by_each_key.agg(
            totals.alias("totals"), count_if("passes_rules").alias("passing")
        )
    )
    for key, looked_up in lookups.items():
        joined = join_lookup(
            joined, groups.dropna(subset=key).select(key, looked_up), key
        )
    return joined


def _with_anomaly_scores(orders: DataFrame, all_orders: Column) -> DataFrame:
    """Add the three surprises. An order must not vouch for itself, so it is taken out of its peers' totals."""
    own = col("residual")

    def effect(peers: str, prior_orders: int) -> Column:
        others = col(f"{peers}.n") - own.isNotNull().cast("int")
        return coalesce(
            (col(f"{peers}.sum") - coalesce(own, lit(0.0))) / (others + prior_orders),
            lit(0.0),
        )

    effects = effect("same_order_day", _DAY_PRIOR_ORDERS) + effect(
        "same_customer", _CUSTOMER_PRIOR_ORDERS
    )
    deviations = (col("size") - col("expected_size")) / col("spread")
    # A customer's habit starts from the plans of all orders, and sharpens with each of their own.
    plan_share = col("same_plan.orders") / all_orders
    plan_chance = coalesce(
        (col("same_habit.orders") - 1 + plan_share) / col("same_customer.orders"),
        plan_share,
    )
    return orders.withColumn("expected_size", col("centre") + effects).withColumns(
        {
            "amount_surprise": deviations**2 / (2 * math.log(10)),
            "plan_surprise": F.abs(log10(plan_chance)),
            # A wrong year, or a swapped day and month, shows as a load delay that few orders reach.
            "date_surprise": F.abs(
                log10(
                    (col("as_delayed") + (~col("passes_rules")).cast("int"))
                    / all_orders
                )
            ),
        }
    )
