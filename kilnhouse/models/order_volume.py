"""Forecast daily order volume per category for the coming weeks.

A Poisson regression models the marketplace's daily total from trend, weekday and seasonality.
Small categories have too few orders to estimate these effects, so the total is allocated to
categories by their share of recent orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.models.linear import LinearModel
from kilnhouse.plans.star import read_product_orders
from kilnhouse.session import materialize, create_session_folder
from kilnhouse.sources.table import save

FORECAST_START_DATE = date(2024, 10, 1)
HORIZON_DAYS = 56
FOURIER_ORDER = 5
SHARE_HALF_LIFE_DAYS = 120
# With under a year of history, trend and seasonality are confounded and extrapolate poorly. Regularize
# with two years of low-weight pseudo-observations at the daily mean, which a long history outweighs.
PRIOR_DAYS, PRIOR_DAY_WEIGHT = 730, 0.01

# `day` is the offset from the first forecast day, so it is negative for historical data.
FEATURES = {
    "trend": "day / 365.25",
    **{f"weekday_{weekday}": f"pmod(day, 7) = {weekday}" for weekday in range(1, 7)},
    **{
        f"season_{trig_fn}_{harmonic}": f"{trig_fn}({harmonic} * 2 * pi() * day / 365.25)"
        for harmonic in range(1, FOURIER_ORDER + 1)
        for trig_fn in ("sin", "cos")
    },
}


def write_forecast(
    orders: DataFrame, first_day: date, output_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Train on orders before `first_day`, then write and return the forecast alongside the actuals to date."""
    day_offset = F.datediff("order_created_date", F.lit(first_day)).alias("day")
    daily_counts = materialize(
        orders.filter(F.isnotnull("product_type"))
        .groupBy("product_type", day_offset)
        .count()
    )
    history = daily_counts.filter("day < 0")
    decayed_count = F.expr(f"sum(count * pow(2, day / {SHARE_HALF_LIFE_DAYS}))")
    history_start, daily_mean, decayed_total = history.select(
        F.zeroifnull(F.min("day")),
        F.expr("coalesce(sum(count) / -min(day), 1D)"),
        decayed_count,
    ).first()

    spark = orders.sparkSession
    model = LinearModel(spark, f"{output_dir}/order_volume_model", FEATURES)
    date_spine = spark.range(history_start, 0, numPartitions=1).selectExpr(
        "id AS day", "0 AS count"
    )
    totals = (
        history.select("day", "count")
        .union(date_spine)
        .groupBy("day")
        .agg(F.sum("count").alias("orders"))
    )
    prior = spark.range(-PRIOR_DAYS, 0, numPartitions=1).select(
        "id", F.lit(daily_mean), F.lit(PRIOR_DAY_WEIGHT)
    )
    model.fit(
        totals.withColumn("weight", F.lit(1)).union(prior),
        "orders",
        "poisson",
        penalty=1e-3,
        weight="weight",
    )

    shares = history.groupBy("product_type").agg(
        F.try_divide(decayed_count, F.lit(decayed_total)).alias("share")
    )
    predicted_orders = F.exp(model.score()) * F.zeroifnull("share")
    forecast = (
        shares.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(daily_counts, ["product_type", "day"], "left")
        .select(
            "product_type",
            F.date_add(F.lit(first_day), "day").alias("forecast_date"),
            F.zeroifnull("count").alias("actual_orders"),
            predicted_orders.alias("predicted_orders"),
        )
    )
    return save(forecast, f"{output_dir}/order_volume_forecast")


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START_DATE,
    keep_in: str | None = None,
) -> DataFrame:
    """Return predicted and actual order counts per category and day over an eight-week horizon."""
    return write_forecast(
        read_product_orders(spark, data_dir),
        first_day,
        keep_in or create_session_folder(spark, "forecast"),
    )
