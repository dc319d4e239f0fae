"""Reports on the typed order table. Each uses partial aggregation before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import is_above, is_finite, nan_as_null
from hoptally.operators.ranking import top_k
from hoptally.plans.orders.export import DEFAULT_FILTER, OrderFilter

# 2**14 HyperLogLog registers give a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14


def filter_funnel(
    orders: DataFrame, order_filter: OrderFilter = DEFAULT_FILTER
) -> DataFrame:
    """Count orders by the outcome of each filter predicate: 'pass', 'fail' or 'missing' (no value)."""

    def label_outcome(predicate: Column) -> Column:
        return F.when(predicate, "pass").when(~predicate, "fail").otherwise("missing")

    return orders.groupBy(
        label_outcome(F.col("category") == order_filter.category).alias(
            "category_test"
        ),
        label_outcome(nan_as_null(F.col("price")) > order_filter.price_above).alias(
            "price_test"
        ),
        label_outcome(F.col("payment_method") == order_filter.payment_method).alias(
            "payment_test"
        ),
    ).agg(F.count("*").alias("orders"))


def revenue_by_city_month(orders: DataFrame) -> DataFrame:
    """Compute the order count, distinct customer count and revenue for each city and month."""
    revenue = F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0))
    return orders.groupBy("city", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.round(revenue, 2).alias("revenue"),
    )


def top_products(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` products in each category by order row count."""
    valid_orders = orders.where("category IS NOT NULL AND product_name IS NOT NULL")
    counts = valid_orders.groupBy("category", "product_name").agg(
        F.count("*").alias("orders")
    )
    ranked = top_k(counts, ["category"], [F.desc("orders"), "product_name"], k)
    return ranked.select("category", "rank", "product_name", "orders")


def price_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite prices per category, with a relative rank error of at most 1/10,000."""
    estimates = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        orders.where(is_finite(F.col("price")))
        .groupBy("category")
        .agg(
            F.lit(list(percentiles)).alias("percent"),
            estimates.alias("price"),
            F.count("*").alias("prices"),
        )
        .select("category", F.inline(F.arrays_zip("percent", "price")), "prices")
    )


def customers_per_segment(
    orders: DataFrame, price_above: float = DEFAULT_FILTER.price_above
) -> DataFrame:
    """Count orders and estimate distinct customers per export segment (category and payment method)."""
    approx_customer_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS)
    )
    return (
        orders.where(is_above(F.col("price"), price_above))
        .where("category IS NOT NULL AND payment_method IS NOT NULL")
        .groupBy("category", "payment_method")
        .agg(F.count("*").alias("orders"), approx_customer_count.alias("customers"))
    )
