"""Score incoming orders against warehouse history to flag anomalies for review before a load.

Prices and durations are compared on an inverse hyperbolic sine scale, which is logarithmic for
large values and defined for zero and negative values, the most important ones to detect. Each
score is a distance in standard deviations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CRAFTSMAN, CUSTOMER, PRODUCT, Dimension
from kilnhouse.functions.dates import completion_days
from kilnhouse.operators.relations import lookup
from kilnhouse.plans.star import Star
from kilnhouse.session import materialize
from kilnhouse.sources.extracts import read_extracts, get_staged_orders

MEASURES = ("price", "duration")
# Prior weight, in orders, for shrinking a category's baseline towards the marketplace baseline.
PRIOR_CATEGORY_ORDERS = 30
MIN_SPREAD = 0.1
# Prior weight, in orders, for shrinking a buyer's mean price and a craftsman's mean duration towards the baseline.
PRIOR_ORDERS = 5
# Added to the buyer score when the customer has no order history in the warehouse.
NEW_BUYER_SCORE = 1
REVIEW_THRESHOLD = 6


def compute_anomaly_scores(staged_orders: DataFrame, star: Star) -> DataFrame:
    """Add three scores to each staged order, their L2 norm as `anomaly_score`, and the largest as `main_reason`.

    Price is compared with the category baseline, and duration with the craftsman's mean duration. The buyer
    score measures deviation from the customer's typical price; it first clips the price to the category's
    plausible range, so that an incorrect price is not penalized twice. Missing values score 0.
    """
    history = _with_scaled_measures(star.joined(PRODUCT))
    baselines = materialize(_compute_category_baselines(history))
    overall_row = baselines.filter("is_overall").first()
    weights = {
        f"{measure}_{stat}": F.col(f"{measure}_orders")
        for measure in MEASURES
        for stat in ("centre", "spread")
    }
    priors = {
        name: F.lit(overall_row and overall_row[name]).cast("double")
        for name in weights
    }
    smoothed_baselines = {
        name: priors[name]
        + F.zeroifnull(
            (F.col(name) - priors[name]) * count / (count + PRIOR_CATEGORY_ORDERS)
        )
        for name, count in weights.items()
    }
    orders = _with_scaled_measures(staged_orders).join(
        baselines.filter("NOT is_overall"), "product_type", "left"
    )
    orders = lookup(
        orders,
        _aggregate_history_by_key(history, star, CRAFTSMAN, "duration"),
        CRAFTSMAN.key,
        "left",
    )
    return (
        lookup(
            orders,
            _aggregate_history_by_key(history, star, CUSTOMER, "price"),
            CUSTOMER.key,
            "left",
        )
        .withColumns(smoothed_baselines)
        .withColumns(
            {
                "market_centre": priors["price_centre"],
                "market_spread": priors["price_spread"],
            }
        )
        .selectExpr(
            "*",
            "price - sign(price - price_centre) * greatest(abs(price - price_centre) - 3 * price_spread, 0) AS level",
            f"(customer_sum + {PRIOR_ORDERS} * market_centre) / (customer_orders + {PRIOR_ORDERS}) AS usual_level",
            f"(craftsman_sum + {PRIOR_ORDERS} * duration_centre) / (craftsman_orders + {PRIOR_ORDERS}) AS pace",
        )
        .selectExpr(
            *schemas.STAGED.names,
            "zeroifnull(abs(price - price_centre) / price_spread) AS price_score",
            "zeroifnull(abs(duration - coalesce(pace, duration_centre)) / duration_spread) AS duration_score",
            f"""zeroifnull(abs(level - coalesce(usual_level, market_centre)) / market_spread)
                + if(customer_orders IS NULL, {NEW_BUYER_SCORE}, 0) AS buyer_score""",
            "hypot(hypot(price_score, duration_score), buyer_score) AS anomaly_score",
            """CASE greatest(price_score, duration_score, buyer_score)
               WHEN price_score THEN 'price' WHEN duration_score THEN 'duration' ELSE 'buyer' END AS main_reason""",
            f"anomaly_score >= {REVIEW_THRESHOLD} AS needs_review",
        )
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged order against the stored warehouse."""
    return compute_anomaly_scores(
        get_staged_orders(read_extracts(spark, data_dir)), Star.read(spark, data_dir)
    )


def _with_scaled_measures(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "price": _asinh_scale(F.col("product_price")),
            "duration": _asinh_scale(completion_days()),
        }
    )


def _asinh_scale(value: Column) -> Column:
    """Apply `asinh` to the absolute value and restore the sign, as Spark loses all precision on large negatives."""
    return F.signum(value) * F.asinh(F.abs(value))


def _compute_category_baselines(history: DataFrame) -> DataFrame:
    """Compute centre and spread per category and overall, using quantiles for robustness to historical outliers."""
    agg_exprs = ["grouping_id() = 1 AS is_overall"]
    for measure in MEASURES:
        agg_exprs.append(f"count({measure}) AS {measure}_orders")
        quantiles = f"approx_percentile({measure}, array(0.16, 0.5, 0.84), 1000)"
        agg_exprs.append(f"{quantiles}[1] AS {measure}_centre")
        agg_exprs.append(
            f"greatest(({quantiles}[2] - {quantiles}[0]) / 2, {MIN_SPREAD}) AS {measure}_spread"
        )
    return history.rollup("product_type").agg(*map(F.expr, agg_exprs))


def _aggregate_history_by_key(
    history: DataFrame, star: Star, dimension: Dimension, measure: str
) -> DataFrame:
    """Return the count and sum of a scaled measure for each natural key of a dimension."""
    return (
        history.groupBy(dimension.id)
        .agg(F.count(measure).alias("orders"), F.sum(measure).alias("sum"))
        .join(star[dimension], dimension.id)
        .groupBy(*dimension.key)
        .agg(
            F.sum("orders").alias(f"{dimension.name}_orders"),
            F.sum("sum").alias(f"{dimension.name}_sum"),
        )
    )
