"""Best seller, price history and cross-sell reports. Facts are aggregated per product before the dimension join."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import ORDER, PRODUCT
from kilnhouse.functions.dates import month_start, period
from kilnhouse.operators.overlap import find_overlapping_sets
from kilnhouse.operators.ranking import get_top_n_per_group
from kilnhouse.operators.relations import shared
from kilnhouse.plans.star import Star
from kilnhouse.session import materialize


def top_products_by_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top products by revenue for each month and category."""
    star = Star.read(spark, data_dir, (ORDER, PRODUCT))
    sales = (
        star.facts.groupBy("product_id", month_start().alias("month"))
        .agg(F.count("*").alias("count_order"))
        .join(star[PRODUCT].filter(F.isnotnull("product_price")), "product_id")
        .withColumn(
            "order_money",
            F.expr("count_order * product_price").cast(schemas.MONEY_TOTAL),
        )
    )
    top_n = get_top_n_per_group(
        sales,
        ["month", "product_type"],
        [F.desc("order_money"), F.asc("product_id")],
        places,
    )
    return top_n.withColumn("report_period", period("month")).select(
        "report_period",
        "product_type",
        "place",
        "product_id",
        "product_name",
        "count_order",
        "order_money",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each listing (name and description) ordered at more than one price.

    A generic listing may have a very large number of prices. To limit skew, prices are numbered
    within their first order date, and the listing-wide window sorts only one row per day.
    """
    star = Star.read(spark, data_dir, (ORDER, PRODUCT))
    listing_key = ["product_name", "product_description"]
    listing_day_key = [*listing_key, "first_order_date"]
    order_stats = star.facts.groupBy("product_id").agg(
        F.min("order_created_date").alias("first"),
        F.max("order_created_date").alias("last"),
        F.count("*").alias("count"),
    )
    prices = shared(
        order_stats.join(star[PRODUCT].filter(PRODUCT.has_key()), "product_id")
        .groupBy(*PRODUCT.key)
        .agg(
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.sum("count").alias("count_order"),
        )
    )
    listing_window = Window.partitionBy(*listing_key).orderBy("first_order_date")
    daily_stats = (
        prices.groupBy(*listing_day_key)
        .agg(
            F.count("*").alias("prices"), F.max("product_price").alias("closing_price")
        )
        .select(
            *listing_day_key,
            (F.sum("prices").over(listing_window) - F.col("prices")).alias(
                "earlier_prices"
            ),
            F.lag("closing_price").over(listing_window).alias("opening_price"),
            F.sum("prices").over(Window.partitionBy(*listing_key)).alias("all_prices"),
        )
        .filter("all_prices > 1")
    )
    day_window = Window.partitionBy(*listing_day_key).orderBy("product_price")
    previous_price = F.coalesce(
        F.lag("product_price").over(day_window), "opening_price"
    )
    return prices.join(daily_stats, listing_day_key).select(
        *PRODUCT.key,
        (F.col("earlier_prices") + F.row_number().over(day_window))
        .cast("int")
        .alias("price_no"),
        "first_order_date",
        "last_order_date",
        "count_order",
        (F.col("product_price") - previous_price).alias("price_change"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_buyers: int = 5
) -> DataFrame:
    """Return product pairs with at least `min_buyers` buyers in common, with their confidence and lift.

    Confidence is the fraction of one product's buyers who also bought the other. Lift is the ratio of observed
    common buyers to the number expected by chance. All orders are included, regardless of status or date.
    """
    purchases = materialize(
        Star.read(spark, data_dir, [ORDER])
        .facts.select("product_id", "customer_id")
        .distinct()
    )
    buyer_counts = materialize(purchases.groupBy("product_id").count())
    total_customers = purchases.select(F.count_distinct("customer_id")).scalar()
    common_buyers = F.col("common_buyers").cast("double")
    return (
        find_overlapping_sets(purchases, min_buyers)
        .toDF("product_id", "other_id", "common_buyers")
        .join(buyer_counts.toDF("product_id", "buyers"), "product_id")
        .join(buyer_counts.toDF("other_id", "other_buyers"), "other_id")
        .select(
            *("product_id", "other_id", "buyers", "other_buyers", "common_buyers"),
            (common_buyers / F.col("buyers")).alias("confidence"),
            (common_buyers / F.col("other_buyers")).alias("other_confidence"),
            (
                common_buyers
                * total_customers
                / F.col("buyers")
                / F.col("other_buyers")
            ).alias("lift"),
        )
    )
