"""Business marts built from the latest version of each sale and swipe count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    year,
)

from tillproof.feeds import (
    KIOSK,
    ORDERS,
    SWIPES,
    latest_orders,
    latest_sales,
    dedup_order_columns,
    order_money,
    with_location_id,
)
from tillproof.functions.numbers import money, percent, ratio
from tillproof.functions.text import blank_to_null, is_filled, is_true
from tillproof.functions.times import instant, local_date, week_start
from tillproof.operators.deduplicate import get_latest_rows
from tillproof.operators.joins import join_lookup
from tillproof.operators.projection import evaluate_once
from tillproof.operators.summaries import union_with_label
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table
from tillproof.storage.warehouse import MARTS, Warehouse


def location_daily_revenue(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish order and kiosk revenue per location and local date. Unknown locations are grouped under a null id."""
    locations = read_table(spark, data, "locations")
    orders = with_location_id(latest_orders(ORDERS.read(spark, data)), locations)
    kiosk_day = local_date(instant("txn_time"), settings.time_zone)

    def select_valid_sales(
        df: DataFrame, location_col: str, day: Column, amount: Column
    ) -> DataFrame:
        parsed = evaluate_once(df, business_day=day, amount=amount).dropna(
            subset=["business_day", "amount"]
        )
        return parsed.select("business_day", "amount", col(location_col).alias("place"))

    sales_by_feed = {
        ORDERS.name: select_valid_sales(
            orders, "location_id", ORDERS.day(), order_money()
        ),
        KIOSK.name: select_valid_sales(
            latest_sales(KIOSK.read(spark, data)), "kiosk_id", kiosk_day, money("total")
        ),
    }
    location_lookup = locations.select(
        col("location_id").alias("place"), "location_id", "building", "profit_center"
    )
    enriched_sales = join_lookup(
        union_with_label(sales_by_feed, "feed"), location_lookup, "place"
    )
    revenue = enriched_sales.groupBy(
        "feed", "business_day", "location_id", "building", "profit_center"
    ).agg(count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    return Warehouse(spark, warehouse).publish(MARTS, "location_daily_revenue", revenue)


def plan_allowance_use(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's meal plan orders per fiscal week with the plan's allowance.

    Each order counts as one meal. The year in which a week starts is used as a proxy for its semester.
    """
    orders = evaluate_once(latest_orders(ORDERS.read(spark, data)), day=ORDERS.day())
    plan_orders = orders.filter(
        is_filled("customer_id")
        & is_filled("meal_plan_id")
        & col("day").between(*settings.season)
    )
    weekly_meals = plan_orders.groupBy(
        "customer_id",
        col("meal_plan_id").alias("plan_id"),
        _week_start_column(settings),
    ).agg(count("*").alias("meals"))
    semester_window = Window.partitionBy(
        "customer_id", "plan_id", year("week_start")
    ).orderBy("week_start")
    plan_usage = join_lookup(
        weekly_meals, read_table(spark, data, "meal_plans"), "plan_id", how="inner"
    )
    plan_usage = plan_usage.withColumn(
        "meals_to_date", F.sum("meals").over(semester_window)
    )

    def select_by_plan_type(weekly_col: str, semester_col: str) -> Column:
        plan_type = col("plan_type")
        return when(plan_type == "weekly", col(weekly_col)).when(
            plan_type == "semester", col(semester_col)
        )

    allowance = select_by_plan_type("meals_per_week", "meals_per_semester")
    return plan_usage.select(
        "customer_id",
        "plan_id",
        "week_start",
        "plan_type",
        "meals",
        "meals_to_date",
        allowance.alias("allowance"),
        is_true(select_by_plan_type("meals", "meals_to_date") > allowance).alias(
            "over_allowance"
        ),
    )


def plan_tender_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Find locations that have meal plan orders but do not accept meal plans according to the master table."""
    locations = read_table(spark, data, "locations")
    ineligible_locations = locations.filter(~col("accepts_meal_plan")).select(
        "location_id", "location_name"
    )
    orders = with_location_id(latest_orders(ORDERS.read(spark, data)), locations)
    is_plan_order = is_filled("meal_plan_id")
    location_stats = (
        join_lookup(orders, ineligible_locations, "location_id", how="inner")
        .groupBy("location_id", "location_name")
        .agg(
            count_if(is_plan_order).alias("violations"),
            count_distinct(when(is_plan_order, blank_to_null("customer_id"))).alias(
                "customers"
            ),
            F.sum(when(is_plan_order, order_money())).alias("amount"),
            percent(count_if(is_plan_order), count("*")).alias("violation_pct"),
        )
    )
    return location_stats.filter(col("violations") > 0)


def plan_swipes_by_fiscal_week(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate dining hall swipes per plan and fiscal week, with the equivalent number of weekly allowances."""
    latest_rows = get_latest_rows(
        SWIPES.read(spark, data),
        ["site_id", "report_date", "plan_id"],
        dedup_order_columns(SWIPES.table),
    )
    daily_swipes = evaluate_once(
        latest_rows, day=SWIPES.day(), count=SWIPES.value()
    ).dropna(subset=["day", "count"])
    weekly_swipes = daily_swipes.groupBy(_week_start_column(settings), "plan_id").agg(
        F.sum("count").alias("total_swipes"),
        count_distinct("site_id").alias("sites"),
        bit_count(bit_or(expr("shiftleft(1, weekday(day))"))).alias("days"),
    )
    has_weekly_limit = (col("plan_type") == "weekly") & (col("meals_per_week") > 0)
    return join_lookup(
        weekly_swipes, read_table(spark, data, "meal_plans"), "plan_id", how="inner"
    ).select(
        "week_start",
        "plan_id",
        "plan_type",
        "total_swipes",
        "sites",
        "days",
        when(has_weekly_limit, ratio("total_swipes", "meals_per_week")).alias(
            "allowances_used"
        ),
    )


def _week_start_column(settings: Settings) -> Column:
    return week_start("day", settings.week_start_day).alias("week_start")
