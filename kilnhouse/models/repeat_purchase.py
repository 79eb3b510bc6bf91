"""Predict which customers will order again within a quarter.

Uses logistic regression on recency, frequency and spend. Training examples are taken as of earlier
dates whose label window ends before the cutoff, which prevents data leakage from the prediction quarter.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.models.linear import LinearModel
from kilnhouse.plans.star import read_product_orders
from kilnhouse.session import create_session_folder

CUTOFF = date(2024, 7, 1)
QUARTER_DAYS = 92
RECENT_DAYS = (30, 90, 180, 365)

FEATURES = {
    "silence": "ln(recency)",
    "silence_years": "least(recency, 730) / 365",
    "silence_in_usual_gaps": "ln(1 + recency * past_orders / (tenure - recency + 30))",
    "seniority": "ln(tenure)",
    "frequency": "ln(past_orders)",
    "spend": "ln(1 + greatest(money, 0))",
    **{f"frequency_{days}": f"ln(1 + orders_{days})" for days in RECENT_DAYS},
}


class RepeatPurchaseModel:
    """Logistic regression on customer order history, with persisted weights."""

    def __init__(self, spark: SparkSession, path: str):
        self.weights = LinearModel(spark, path, FEATURES)

    def train(self, orders: DataFrame, cutoff: date) -> None:
        """Train on the last quarter before `cutoff` and on the quarter starting a year before `cutoff`."""
        history = orders.filter(F.col("order_created_date") < cutoff)
        training_df = _histories(
            history, [cutoff - timedelta(QUARTER_DAYS), cutoff - timedelta(365)]
        )
        self.weights.fit(training_df, "ordered_again", family="binomial", penalty=1e-4)

    def score(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Return the predicted `probability` and observed outcome for each customer with an order before `cutoff`."""
        probability = (1 / (1 + F.exp(-self.weights.score()))).alias("probability")
        return _histories(orders, [cutoff]).select(
            "customer_id", "past_orders", "ordered_again", probability
        )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Return predicted and actual repeat purchases per customer for the quarter starting at `cutoff`."""
    orders = read_product_orders(spark, data_dir, "left")
    model = RepeatPurchaseModel(
        spark, keep_in or create_session_folder(spark, "repeat-model")
    )
    model.train(orders, cutoff)
    return model.score(orders, cutoff)


def _histories(orders: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Aggregate prior orders per customer and as-of date, and label whether another followed within a quarter."""
    return (
        orders.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .withColumn("age", F.datediff("as_of", "order_created_date"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr("sum(double(product_price)) FILTER (WHERE age > 0) AS money"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS orders_{days}")
                for days in RECENT_DAYS
            ),
            F.expr(f"bool_or(age <= 0 AND age > -{QUARTER_DAYS}) AS ordered_again"),
        )
        .filter("past_orders > 0")
    )
