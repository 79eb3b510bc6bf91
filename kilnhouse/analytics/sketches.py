"""Approximate metrics for dashboards. Tasks shuffle fixed-size sketches instead of raw keys."""

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import CUSTOMER, DIMENSIONS, ORDER
from kilnhouse.functions.dates import completion_days, month_number, month_start, period
from kilnhouse.plans.star import read_product_orders
from kilnhouse.session import create_session_folder
from kilnhouse.sources.extracts import SOURCES, read_members
from kilnhouse.sources.parquet import read_table
from kilnhouse.sources.table import save

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# Overlap combines three estimates by inclusion-exclusion, so halve the standard error of each.
OVERLAP_BITS = 16
QUANTILE_PERCENTS = [25, 50, 75, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Number of groups used to pre-aggregate sketches before the final single-task merge.
MERGE_GROUPS = 64
# Number of top-k counters, which keeps the count error below 0.03% of all rows.
TRACKED_KEYS = 10_000
# Minimum share of fact rows for a hot key: halfway between 1%, which must never be missed, and 0.5%.
HOT_SHARE = 0.0075


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and craftsman counts per month and category."""
    return (
        read_product_orders(spark, data_dir)
        .groupBy(month_start().alias("month"), "product_type")
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_BITS)).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("craftsman_id", HLL_BITS)).alias(
                "approx_craftsmen"
            ),
        )
        .withColumn("month", period("month"))
        .withColumnRenamed("month", "report_period")
    )


def monthly_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Return one row per month with its order count and a mergeable HLL sketch of its buyers."""
    return facts.groupBy(month_start().alias("month")).agg(
        F.count("*").alias("count_order"),
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
    )


def trailing_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and lifetime distinct buyers using only the monthly sketches.

    Each sketch is replicated to its own and all later months, so the cost scales with months rather than orders.
    """
    monthly = sketches.withColumn("month_no", month_number("month"))
    all_months = monthly.select(F.collect_set("month_no")).scalar()
    age = F.col("as_of") - F.col("month_no")
    exploded = (
        monthly.withColumn("calendar", all_months)
        .withColumn("as_of", F.explode("calendar"))
        .filter(age >= 0)
    )
    lookback_filters = {
        "month_customers": age == 0,
        "trailing_customers": age < 12,
        "lifetime_customers": F.lit(True),
    }
    return (
        exploded.groupBy("as_of")
        .agg(
            period(F.max(F.when(age == 0, F.col("month")))).alias("report_period"),
            F.max(F.when(age == 0, F.col("count_order"))).alias("count_order"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(condition, F.col("buyers")))
                ).alias(name)
                for name, condition in lookback_filters.items()
            ),
        )
        .filter(F.isnotnull("count_order"))
        .drop("as_of")
    )


def approx_trailing_customers(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches and use them to estimate trailing and lifetime distinct buyers."""
    sketches = monthly_buyer_sketches(read_table(spark, data_dir, ORDER.table))
    return trailing_buyers(
        save(
            sketches,
            f"{keep_in or create_session_folder(spark, 'sketches')}/monthly_buyers",
        )
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of order value and completion time per category."""
    measures = {"price": F.col("product_price"), "days": completion_days()}
    quantiles = [percent / 100 for percent in QUANTILE_PERCENTS]
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(column).alias("value_count"),
            F.percentile_approx(
                column.cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name, column in measures.items()
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(QUANTILE_PERCENTS), "estimates")
    ).alias("pct", "estimate")
    return (
        read_product_orders(spark, data_dir)
        .groupBy("product_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("product_type", F.inline("summaries"))
        .select("*", exploded_estimates)
        .select("product_type", "measure", "pct", "value_count", "estimate")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, craftsman and product keys that skew joins by covering about 1% or more of fact rows."""
    facts = read_table(spark, data_dir, ORDER.table)
    partial_sketches = facts.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("orders"),
        *(
            F.expr(f"approx_top_k_accumulate({dim.id}, {TRACKED_KEYS}) AS {dim.name}")
            for dim in DIMENSIONS
        ),
    )
    merged = (
        partial_sketches.unpivot(
            "orders", [dim.name for dim in DIMENSIONS], "entity", "sketch"
        )
        .groupBy("entity")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch"),
        )
    )
    # At most 1 / HOT_SHARE keys can reach the threshold, so this top-k includes all of them.
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / HOT_SHARE)})) AS (entity_id, approx_orders)"
    return merged.selectExpr("entity", top_k_expr, "total_orders").filter(
        f"approx_orders >= total_orders * {HOT_SHARE}"
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers for each pair of sources: per source, in their union and in their intersection."""
    names = sorted(source.name for source in SOURCES)
    customers = read_members(spark, data_dir, CUSTOMER).filter(CUSTOMER.has_key())
    sketch_exprs = (
        f"hll_sketch_agg(key, {OVERLAP_BITS}) FILTER (WHERE source = '{name}') AS {name}"
        for name in names
    )
    sketches = (
        customers.withColumn("key", F.xxhash64(*CUSTOMER.key))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(*map(F.expr, sketch_exprs))
        .select(*(F.hll_union_agg(name).alias(name) for name in names))
    )
    pairs = ", ".join(f"'{a}', '{b}', {a}, {b}" for a, b in combinations(names, 2))
    return sketches.selectExpr(
        f"stack({comb(len(names), 2)}, {pairs}) AS (source_a, source_b, a, b)"
    ).selectExpr(
        "source_a",
        "source_b",
        "hll_sketch_estimate(a) AS customers_a",
        "hll_sketch_estimate(b) AS customers_b",
        "hll_sketch_estimate(hll_union(a, b)) AS customers_either",
        "greatest(customers_a + customers_b - customers_either, 0) AS customers_both",
    )
