"""Predict the probability that an order is returned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import is_finite
from hoptally.operators.classifier import TermClassifier, is_held_out

SETTLED_STATUSES = ("Delivered", "Returned")
OPEN_STATUSES = ("Shipped", "Pending")
BINS_PER_DOUBLING = 3


def _log_bin(amount: Column) -> Column:
    """Bin `amount` on a log scale to limit the influence of outliers; return null unless it is finite and positive."""
    return F.when(
        is_finite(amount) & (amount > 0), F.floor(F.log2(amount) * BINS_PER_DOUBLING)
    )


def score_return_risk(orders: DataFrame) -> DataFrame:
    """Score each settled or open order's `risk`: the probability it ends as 'Returned' rather than 'Delivered'.

    A logistic regression on category, payment method, price bin and quantity bin is trained on the
    settled orders that are not `held_out`. The holdout set is reserved for evaluation.
    """
    features = [
        F.col("category"),
        F.col("payment_method"),
        _log_bin(F.col("price")),
        _log_bin(F.col("quantity")),
    ]
    hashed_features = F.array(
        *(F.hash(F.lit(i), feature) for i, feature in enumerate(features))
    )
    eligible_orders = orders.where(
        F.col("order_id").isNotNull()
        & F.col("order_status").isin(*SETTLED_STATUSES, *OPEN_STATUSES)
    )
    eligible_orders = eligible_orders.withColumn(
        "held_out", is_held_out(F.col("order_id"))
    )
    training_orders = eligible_orders.where(
        F.col("order_status").isin(*SETTLED_STATUSES) & ~F.col("held_out")
    )
    classifier = TermClassifier.fit(
        training_orders,
        hashed_features,
        F.col("order_status") == "Returned",
        slots=1 << 12,
        penalty=1e-4,
    )
    return eligible_orders.select(
        "order_id", "order_status", "held_out", classifier.probability().alias("risk")
    )
